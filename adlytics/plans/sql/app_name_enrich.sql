-- Each event's app name resolved by the app dictionary.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT e.sessionid, e.appid, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END AS appname
FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
