-- All ad-slot, app, channel, keyword and area tags of each event.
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
  SELECT e.*, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END AS resolved
  FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
),
tags AS (
  SELECT sessionid AS k, 'LC0' || CAST(adspacetype AS VARCHAR) AS tag FROM ev WHERE adspacetype BETWEEN 1 AND 9
  UNION ALL SELECT sessionid, 'LC' || CAST(adspacetype AS VARCHAR) FROM ev WHERE adspacetype >= 10
  UNION ALL SELECT sessionid, 'LN' || adspacetypename FROM ev WHERE (adspacetypename IS NOT NULL AND regexp_matches(adspacetypename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT sessionid, 'APP' || resolved FROM ev WHERE (resolved IS NOT NULL AND regexp_matches(resolved, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM ev WHERE adplatformproviderid IS NOT NULL
  UNION ALL SELECT k, 'K' || w FROM (SELECT sessionid AS k, unnest((CASE WHEN keywords = '' THEN [''] WHEN regexp_replace(keywords, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(keywords, '\|+$', ''), '|') END)) AS w FROM ev WHERE (keywords IS NOT NULL AND regexp_matches(keywords, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) kw WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords)
  UNION ALL SELECT sessionid, 'APP' || provincename FROM ev WHERE (provincename IS NOT NULL AND regexp_matches(provincename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
  UNION ALL SELECT sessionid, 'APP' || cityname FROM ev WHERE (cityname IS NOT NULL AND regexp_matches(cityname, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
)
SELECT k AS sessionid, tag, CAST(1 AS BIGINT) AS weight FROM tags
