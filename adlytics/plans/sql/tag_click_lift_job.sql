-- Click rate of users with each tag, relative to all profiled users of the campaign.
WITH profiles AS MATERIALIZED (SELECT * FROM @user_profiles@
), taken AS (
  SELECT i.imp_id, i.user_id, i.campaign,
         i.imp_id IN (SELECT c.imp_id FROM ad_clicks c JOIN ad_impressions j ON c.imp_id = j.imp_id AND c.click_time >= j.imp_time) AS clicked
  FROM ad_impressions i WHERE user_id IN (SELECT user_id FROM profiles)
), totals AS (SELECT campaign, count(*) FILTER (clicked) / count(*) AS rate FROM taken GROUP BY campaign)
SELECT campaign, tag, count(*) AS impressions, count(*) FILTER (clicked) AS clicked_impressions,
       count(*) FILTER (clicked) / count(*) / nullif(any_value(rate), 0) AS lift
FROM taken JOIN profiles USING (user_id) JOIN totals USING (campaign) GROUP BY campaign, tag
