-- POIs per usable business area.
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
)
SELECT businessarea, count(*) AS ct FROM pois WHERE (businessarea IS NOT NULL AND regexp_matches(businessarea, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) AND businessarea <> '[]' GROUP BY businessarea
