-- Click rate, spend and cost per click of each campaign.
WITH clicked AS (
  SELECT i.campaign, count(*) AS clicks, count(DISTINCT i.imp_id) AS clicked_impressions
  FROM ad_clicks c JOIN ad_impressions i ON c.imp_id = i.imp_id AND c.click_time >= i.imp_time
  GROUP BY i.campaign
), shown AS (
  SELECT campaign, count(*) AS impressions, coalesce(sum(price), 0) / 1000 AS spend FROM ad_impressions GROUP BY campaign
)
SELECT campaign, impressions, coalesce(clicks, 0) AS clicks, coalesce(clicked_impressions, 0) AS clicked_impressions,
       coalesce(clicked_impressions, 0) / impressions AS ctr, spend, spend / clicked_impressions AS cost_per_click
FROM shown LEFT JOIN clicked USING (campaign)
