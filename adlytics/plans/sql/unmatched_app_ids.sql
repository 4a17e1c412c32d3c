-- Log app IDs missing from the app dictionary, with event and name counts.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT e.appid, count(*) AS events, count(DISTINCT e.appname) AS logged_names
FROM ad_events e
WHERE e.appid IS NOT NULL AND e.appid NOT IN (SELECT appid FROM app_dict WHERE appid IS NOT NULL)
GROUP BY e.appid
