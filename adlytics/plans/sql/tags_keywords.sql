-- Keyword tags per event, 3 to 8 UTF-16 units and not a stop word.
WITH stopwords AS (
  SELECT DISTINCT split_part(value, chr(9), 1) AS word FROM stop_word_lines
),
kw AS (SELECT sessionid, unnest((CASE WHEN keywords = '' THEN [''] WHEN regexp_replace(keywords, '\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(keywords, '\|+$', ''), '|') END)) AS w FROM ad_events WHERE (keywords IS NOT NULL AND regexp_matches(keywords, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')))
SELECT sessionid, 'K' || w AS tag, CAST(1 AS BIGINT) AS weight
FROM kw WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stopwords)
