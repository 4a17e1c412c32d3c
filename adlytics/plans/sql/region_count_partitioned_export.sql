-- Region counts as read back from province/city folders (empty names read as NULL).
SELECT count(*) AS ct, NULLIF(provincename, '') AS provincename, NULLIF(cityname, '') AS cityname
FROM ad_events
GROUP BY provincename, cityname
