-- Impressions, user IDs and people reached per campaign.
WITH prefixes(long, short) AS (
  VALUES ('IM:', 'IM: '), ('mac:', 'MC: '), ('openudid:', 'OD: '), ('androidid:', 'AD: '), ('idfa:', 'ID: '),
         ('IMmd5:', 'IMM: '), ('macmd5:', 'MCM: '), ('openudidmd5:', 'ODM: '), ('androididmd5:', 'ADM: '), ('idfamd5:', 'IDM: '),
         ('IMsha1:', 'IMS: '), ('macsha1:', 'MCS: '), ('openudidsha1:', 'ODS: '), ('androididsha1:', 'ADS: '), ('idfasha1:', 'IDS: ')
), components AS MATERIALIZED (SELECT * FROM @connected_components@
), people AS (
  SELECT user_id, coalesce('c' || component, 'u' || user_id) AS person
  FROM (SELECT DISTINCT user_id FROM ad_impressions WHERE user_id IS NOT NULL)
  LEFT JOIN prefixes ON starts_with(user_id, long)
  LEFT JOIN components ON id = short || substr(user_id, length(long) + 1)
), seen AS (
  SELECT campaign, person, count(*) AS n FROM ad_impressions JOIN people USING (user_id) GROUP BY ALL
), most AS (
  SELECT campaign, count(*) AS people, max(n) AS n FROM seen GROUP BY campaign
)
SELECT i.campaign, count(*) AS impressions, count(DISTINCT user_id) AS user_ids,
       coalesce(any_value(people), 0) AS people, coalesce(any_value(n), 0) AS max_per_person
FROM ad_impressions i LEFT JOIN most ON i.campaign = most.campaign GROUP BY i.campaign
