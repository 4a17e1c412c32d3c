-- Viewing sessions per user, closed by 30 minutes without an impression.
WITH clicks AS (
  SELECT i.imp_id, count(*) AS clicks
  FROM ad_clicks c JOIN ad_impressions i ON c.imp_id = i.imp_id AND c.click_time >= i.imp_time GROUP BY i.imp_id
), marked AS (
  SELECT *, coalesce(imp_time - lag(imp_time) OVER w >= INTERVAL 30 MINUTE, true) AS fresh
  FROM ad_impressions LEFT JOIN clicks USING (imp_id) WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY imp_time, imp_id)
), numbered AS (
  SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY user_id ORDER BY imp_time, imp_id) AS part FROM marked
)
SELECT user_id, min(imp_time) AS session_start, max(imp_time) AS session_end, count(*) AS impressions,
       count(DISTINCT campaign) AS campaigns, coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(price), 0) / 1000 AS spend
FROM numbered GROUP BY user_id, part
