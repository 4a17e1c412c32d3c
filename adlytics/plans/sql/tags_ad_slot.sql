-- Ad-slot code and name tags per event.
SELECT sessionid, 'LC0' || CAST(adspacetype AS VARCHAR) AS tag, CAST(1 AS BIGINT) AS weight FROM ad_events WHERE adspacetype BETWEEN 1 AND 9
UNION ALL SELECT sessionid, 'LC' || CAST(adspacetype AS VARCHAR), 1 FROM ad_events WHERE adspacetype >= 10
UNION ALL SELECT sessionid, 'LN' || adspacetypename, 1 FROM ad_events WHERE (adspacetypename IS NOT NULL AND regexp_matches(adspacetypename, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
