-- The 100 users (and ties) most like those who clicked each campaign.
WITH profiles AS MATERIALIZED (SELECT * FROM @user_profiles@
), units AS (
  SELECT user_id, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS part FROM profiles
), seeds AS (
  SELECT DISTINCT campaign, user_id FROM ad_impressions
  WHERE imp_id IN (SELECT imp_id FROM ad_clicks) AND user_id IN (SELECT user_id FROM profiles)
), sums AS (SELECT campaign, tag, sum(part) AS part FROM seeds JOIN units USING (user_id) GROUP BY ALL
), lengths AS (SELECT campaign, sqrt(sum(part * part)) AS length FROM sums GROUP BY campaign
), scores AS (
  SELECT campaign, u.user_id, sum(u.part * s.part) / any_value(length) AS score
  FROM units u JOIN sums s USING (tag) JOIN lengths USING (campaign)
  GROUP BY ALL HAVING sum(u.part * s.part) > 0
), others AS (SELECT * FROM scores ANTI JOIN seeds USING (campaign, user_id)
), ranked AS (SELECT *, nth_value(score, 100) OVER (PARTITION BY campaign ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS least FROM others)
SELECT campaign, user_id, score FROM ranked WHERE score > coalesce(least, 0) - 1e-9
