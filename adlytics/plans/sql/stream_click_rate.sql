-- Hourly click rates per campaign; a click counts up to one hour after its impression.
SELECT campaign, date_trunc('hour', imp_time)::TIMESTAMP AS window_start, count(*) AS impressions,
       count(*) FILTER (clicked) AS clicked_impressions, count(*) FILTER (clicked) / count(*) AS ctr
FROM (
  SELECT *, EXISTS (SELECT 1 FROM ad_clicks c WHERE c.imp_id = i.imp_id
                    AND c.click_time BETWEEN i.imp_time AND i.imp_time + INTERVAL 1 HOUR) AS clicked
  FROM ad_impressions i
) GROUP BY 1, 2
