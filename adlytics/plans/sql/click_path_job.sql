-- Clicks by clicked campaign and the campaign the user had seen last before.
WITH valid AS (
  SELECT c.click_id, c.click_time, i.imp_id, i.user_id, i.campaign
  FROM ad_clicks c JOIN ad_impressions i ON c.imp_id = i.imp_id AND c.click_time >= i.imp_time
), earlier AS (
  SELECT v.click_id, i.campaign AS previous_campaign, epoch_us(v.click_time) - epoch_us(i.imp_time) AS micros
  FROM valid v JOIN ad_impressions i ON v.user_id = i.user_id AND i.imp_time < v.click_time AND i.imp_id <> v.imp_id
  QUALIFY row_number() OVER (PARTITION BY v.click_id ORDER BY i.imp_time DESC, i.imp_id DESC) = 1
)
SELECT campaign, previous_campaign, count(*) AS clicks, avg(micros) / 1000000 AS mean_seconds
FROM valid LEFT JOIN earlier USING (click_id) GROUP BY campaign, previous_campaign
