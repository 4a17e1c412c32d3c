-- Category tokens of POIs.
WITH ok AS (
  SELECT value FROM geocode_responses
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND regexp_full_match(json_extract_string(value, '$.status'), '[+-]?[0-9]+')
    AND TRY_CAST(json_extract_string(value, '$.status') AS INTEGER) = 1
),
elems AS (
  SELECT unnest(json_extract(value, '$.regeocode.pois[*]')) AS poi
  FROM ok WHERE json_type(json_extract(value, '$.regeocode.pois')) = 'ARRAY'
),
pois AS (
  SELECT json_extract_string(poi, '$.businessarea') AS businessarea, json_extract_string(poi, '$.type') AS type
  FROM elems WHERE json_type(poi) = 'OBJECT'
),
toks AS (SELECT unnest((CASE WHEN type = '' THEN [''] WHEN regexp_replace(type, ';+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(type, ';+$', ''), ';') END)) AS type FROM pois WHERE type IS NOT NULL)
SELECT type, count(*) AS ct FROM toks GROUP BY type
