-- Area tags per event from province and city.
SELECT sessionid, 'APP' || provincename AS tag, CAST(1 AS BIGINT) AS weight FROM ad_events WHERE (provincename IS NOT NULL AND regexp_matches(provincename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
UNION ALL SELECT sessionid, 'APP' || cityname, 1 FROM ad_events WHERE (cityname IS NOT NULL AND regexp_matches(cityname, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
