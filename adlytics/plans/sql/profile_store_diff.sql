-- Added, replaced or kept status of each user under an upsert.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
stopwords AS (
  SELECT DISTINCT split_part(value, chr(9), 1) AS word FROM stop_word_lines
),
ev AS (
  SELECT e.*, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END AS resolved, COALESCE(CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IM:' || imei END, CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'mac:' || mac END, CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudid:' || openudid END, CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androidid:' || androidid END, CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfa:' || idfa END, CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMmd5:' || imeimd5 END, CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'macmd5:' || macmd5 END, CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudidmd5:' || openudidmd5 END, CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androididmd5:' || androididmd5 END, CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfamd5:' || idfamd5 END, CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMsha1:' || imeisha1 END, CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'macsha1:' || macsha1 END, CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudidsha1:' || openudidsha1 END, CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androididsha1:' || androididsha1 END, CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfasha1:' || idfasha1 END) AS user_id
  FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
  WHERE imei <> '' OR mac <> '' OR openudid <> '' OR androidid <> '' OR idfa <> '' OR imeimd5 <> '' OR macmd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR idfamd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> '' OR idfasha1 <> ''
),
users AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
tags AS (
  SELECT user_id AS k, 'LC0' || CAST(adspacetype AS VARCHAR) AS tag FROM users WHERE adspacetype BETWEEN 1 AND 9
  UNION ALL SELECT user_id, 'LC' || CAST(adspacetype AS VARCHAR) FROM users WHERE adspacetype >= 10
  UNION ALL SELECT user_id, 'LN' || adspacetypename FROM users WHERE (adspacetypename IS NOT NULL AND regexp_matches(adspacetypename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT user_id, 'APP' || resolved FROM users WHERE (resolved IS NOT NULL AND regexp_matches(resolved, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT user_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM users WHERE adplatformproviderid IS NOT NULL
  UNION ALL SELECT k, 'K' || w FROM (SELECT user_id AS k, unnest((CASE WHEN keywords = '' THEN [''] WHEN regexp_replace(keywords, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(keywords, '\|+$', ''), '|') END)) AS w FROM users WHERE (keywords IS NOT NULL AND regexp_matches(keywords, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) kw WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords)
  UNION ALL SELECT user_id, 'APP' || provincename FROM users WHERE (provincename IS NOT NULL AND regexp_matches(provincename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT user_id, 'APP' || cityname FROM users WHERE (cityname IS NOT NULL AND regexp_matches(cityname, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
),
profiles AS (SELECT k AS user_id, tag, count(*) AS weight FROM tags GROUP BY k, tag),
inc AS (SELECT DISTINCT user_id FROM profiles),
st AS (SELECT DISTINCT user_id FROM profile_store)
SELECT COALESCE(st.user_id, inc.user_id) AS user_id,
  CASE WHEN st.user_id IS NOT NULL AND inc.user_id IS NOT NULL THEN 'replaced' WHEN inc.user_id IS NOT NULL THEN 'added' ELSE 'kept' END AS status
FROM st FULL OUTER JOIN inc ON st.user_id = inc.user_id
