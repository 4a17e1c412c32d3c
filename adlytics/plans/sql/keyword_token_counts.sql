-- Keyword token occurrences and rows containing each token.
WITH r AS (
  SELECT row_number() OVER () AS rid, (CASE WHEN keywords = '' THEN [''] WHEN regexp_replace(keywords, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(keywords, '\|+$', ''), '|') END) AS tokens
  FROM ad_events
  WHERE (keywords IS NOT NULL AND regexp_matches(keywords, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
),
t AS (SELECT rid, unnest(tokens) AS token FROM r)
SELECT token, count(*) AS ct, count(DISTINCT rid) AS rows
FROM t
GROUP BY token
