-- Successful geocoder responses (status 1).
WITH ok AS (
  SELECT value FROM geocode_responses
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND regexp_full_match(json_extract_string(value, '$.status'), '[+-]?[0-9]+')
    AND TRY_CAST(json_extract_string(value, '$.status') AS INTEGER) = 1
)
SELECT value FROM ok
