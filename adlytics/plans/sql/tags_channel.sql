-- Channel tag per event.
SELECT sessionid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_events WHERE adplatformproviderid IS NOT NULL
