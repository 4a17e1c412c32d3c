-- Region counts as (count,province,city) text lines.
SELECT '(' || CAST(count(*) AS VARCHAR) || ',' || COALESCE(provincename, 'null') || ',' || COALESCE(cityname, 'null') || ')' AS value
FROM ad_events
GROUP BY provincename, cityname
