-- Users that every two campaigns both reached.
WITH reached AS (SELECT DISTINCT campaign, user_id FROM ad_impressions WHERE user_id IS NOT NULL),
sizes AS (SELECT campaign, count(*) AS users FROM reached GROUP BY campaign),
pairs AS (
  SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS users_both
  FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.campaign < b.campaign GROUP BY ALL
)
SELECT campaign_a, campaign_b, a.users AS users_a, b.users AS users_b, users_both,
       users_both / (a.users + b.users - users_both) AS overlap
FROM pairs JOIN sizes a ON a.campaign = campaign_a JOIN sizes b ON b.campaign = campaign_b
