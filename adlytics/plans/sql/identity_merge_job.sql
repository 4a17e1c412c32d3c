-- Tag profiles merged over connected components of device IDs.
WITH RECURSIVE app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
stopwords AS (
  SELECT DISTINCT split_part(value, chr(9), 1) AS word FROM stop_word_lines
),
withids AS (
  SELECT e.*, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END AS resolved, list_filter([CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IM: ' || imei END, CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MC: ' || mac END, CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'OD: ' || openudid END, CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'AD: ' || androidid END, CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ID: ' || idfa END, CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMM: ' || imeimd5 END, CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCM: ' || macmd5 END, CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODM: ' || openudidmd5 END, CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADM: ' || androididmd5 END, CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDM: ' || idfamd5 END, CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMS: ' || imeisha1 END, CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCS: ' || macsha1 END, CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODS: ' || openudidsha1 END, CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADS: ' || androididsha1 END, CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDS: ' || idfasha1 END], lambda x: x IS NOT NULL) AS ids
  FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
),
ev AS (SELECT *, ids[1] AS first_id FROM withids WHERE len(ids) > 0),
tags AS (
  SELECT first_id AS k, 'LC0' || CAST(adspacetype AS VARCHAR) AS tag FROM ev WHERE adspacetype BETWEEN 1 AND 9
  UNION ALL SELECT first_id, 'LC' || CAST(adspacetype AS VARCHAR) FROM ev WHERE adspacetype >= 10
  UNION ALL SELECT first_id, 'LN' || adspacetypename FROM ev WHERE (adspacetypename IS NOT NULL AND regexp_matches(adspacetypename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT first_id, 'APP' || resolved FROM ev WHERE (resolved IS NOT NULL AND regexp_matches(resolved, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT first_id, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM ev WHERE adplatformproviderid IS NOT NULL
  UNION ALL SELECT k, 'K' || w FROM (SELECT first_id AS k, unnest((CASE WHEN keywords = '' THEN [''] WHEN regexp_replace(keywords, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(keywords, '\|+$', ''), '|') END)) AS w FROM ev WHERE (keywords IS NOT NULL AND regexp_matches(keywords, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) kw WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords)
  UNION ALL SELECT first_id, 'APP' || provincename FROM ev WHERE (provincename IS NOT NULL AND regexp_matches(provincename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT first_id, 'APP' || cityname FROM ev WHERE (cityname IS NOT NULL AND regexp_matches(cityname, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
),
vertices AS (
  SELECT id, tag, sum(weight)::BIGINT AS weight FROM (
    SELECT k AS id, tag, 1 AS weight FROM tags
    UNION ALL
    SELECT id, id AS tag, 0 AS weight FROM (SELECT unnest(ids) AS id FROM ev)
  ) GROUP BY id, tag
),
edges AS (
  SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst
  FROM (SELECT list_filter([CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IM: ' || imei END, CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MC: ' || mac END, CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'OD: ' || openudid END, CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'AD: ' || androidid END, CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ID: ' || idfa END, CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMM: ' || imeimd5 END, CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCM: ' || macmd5 END, CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODM: ' || openudidmd5 END, CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADM: ' || androididmd5 END, CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDM: ' || idfamd5 END, CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMS: ' || imeisha1 END, CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCS: ' || macsha1 END, CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODS: ' || openudidsha1 END, CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADS: ' || androididsha1 END, CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDS: ' || idfasha1 END], lambda x: x IS NOT NULL) AS ids FROM ad_events) WHERE len(ids) > 0
),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, r) AS (
  SELECT a, a FROM und
  UNION
  SELECT reach.id, und.b FROM reach JOIN und ON reach.r = und.a
),
components AS (SELECT id, min(r) AS component FROM reach GROUP BY id),
merged AS (
  SELECT c.component, v.tag, sum(v.weight)::BIGINT AS weight
  FROM vertices v JOIN components c ON v.id = c.id
  GROUP BY c.component, v.tag
)
SELECT component, tag, weight FROM merged
