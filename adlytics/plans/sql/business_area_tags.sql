-- Business areas at the place nearest to each event, by measuring every distance.
WITH ok AS (SELECT value FROM @geocode_load@
), elems AS (
  SELECT json_extract_string(value, '$.regeocode.location') AS location, unnest(json_extract(value, '$.regeocode.pois[*]')) AS poi
  FROM ok WHERE json_type(json_extract(value, '$.regeocode.pois')) = 'ARRAY'
), places AS (
  SELECT DISTINCT split_part(location, ',', 1)::DOUBLE AS lon, split_part(location, ',', 2)::DOUBLE AS lat, json_extract_string(poi, '$.businessarea') AS area
  FROM elems
  WHERE json_type(poi) = 'OBJECT' AND regexp_matches(area, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]') AND area <> '[]'
    AND regexp_full_match(location, '[+-]?[0-9]+(\.[0-9]+)?,[+-]?[0-9]+(\.[0-9]+)?')
), events AS (
  SELECT sessionid, longing::DOUBLE AS elon, lat::DOUBLE AS elat FROM ad_events
  WHERE regexp_full_match(longing, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(lat, '[+-]?[0-9]+(\.[0-9]+)?')
), points AS (
  SELECT DISTINCT elon, elat FROM events WHERE abs(elon) <= 180 AND abs(elat) <= 90 AND (elon <> 0 OR elat <> 0)
), far AS (
  SELECT elon, elat, area, 2 * 6371 * asin(sqrt(pow(sin(radians(lat - elat) / 2), 2) + cos(radians(lat)) * cos(radians(elat)) * pow(sin(radians(lon - elon) / 2), 2))) AS km
  FROM points, places WHERE abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0) AND abs(lat - elat) < 0.2
), near AS (SELECT *, min(km) OVER (PARTITION BY elon, elat) AS least FROM far)
SELECT DISTINCT ON (e.rowid, area) sessionid, area AS tag, 1::BIGINT AS weight
FROM (SELECT *, row_number() OVER () AS rowid FROM events) e JOIN near n ON e.elon = n.elon AND e.elat = n.elat
WHERE least <= 20 AND km <= least + 0.001
