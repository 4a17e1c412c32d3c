-- Stored profiles in long form.
WITH scanned AS (
  SELECT user_id, t.tag AS tag, COALESCE(sum(t.weight), 0)::BIGINT AS weight
  FROM (SELECT user_id, unnest(tags) AS t FROM profile_store)
  WHERE t IS NOT NULL AND t.tag IS NOT NULL
  GROUP BY user_id, t.tag
)
SELECT user_id, tag, weight FROM scanned
