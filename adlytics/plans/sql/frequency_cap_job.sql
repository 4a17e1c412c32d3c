-- Users who saw a campaign more than 3 times within 24 hours.
WITH ranked AS (
  SELECT a.campaign, a.user_id, a.imp_id, a.imp_time, a.price, count(b.imp_id) + 1 AS rank
  FROM ad_impressions a LEFT JOIN ad_impressions b
    ON a.user_id = b.user_id AND a.campaign = b.campaign AND (b.imp_time, b.imp_id) < (a.imp_time, a.imp_id)
   AND b.imp_time > a.imp_time - INTERVAL 24 HOUR
  WHERE a.user_id IS NOT NULL GROUP BY ALL
)
SELECT campaign, user_id, count(*) AS impressions, count(*) FILTER (rank > 3) AS surplus, max(rank) AS peak,
       min(imp_time) FILTER (rank > 3) AS first_surplus, coalesce(sum(price) FILTER (rank > 3), 0) / 1000 AS surplus_spend
FROM ranked GROUP BY campaign, user_id HAVING max(rank) > 3
