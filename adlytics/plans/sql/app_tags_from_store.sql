-- App tags per event with names from the published app lookup.
WITH ev AS (
  SELECT e.sessionid, CASE WHEN p.appid IS NOT NULL THEN p.appname ELSE e.appname END AS resolved
  FROM ad_events e LEFT JOIN published_apps p ON e.appid = p.appid
)
SELECT sessionid, 'APP' || resolved AS tag, CAST(1 AS BIGINT) AS weight FROM ev WHERE (resolved IS NOT NULL AND regexp_matches(resolved, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
