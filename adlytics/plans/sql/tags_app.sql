-- App tags per event from the resolved app name.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
ev AS (
  SELECT e.*, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END AS resolved
  FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
)
SELECT sessionid, 'APP' || resolved AS tag, CAST(1 AS BIGINT) AS weight FROM ev WHERE (resolved IS NOT NULL AND regexp_matches(resolved, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))
