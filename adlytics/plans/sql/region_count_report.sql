-- Events per province and city, sorted by province.
SELECT count(*) AS ct, provincename, cityname
FROM ad_events
GROUP BY provincename, cityname
ORDER BY provincename NULLS FIRST
