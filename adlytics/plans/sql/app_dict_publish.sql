-- The published app lookup after publishing the app dictionary.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT appid, appname FROM published_apps WHERE appid NOT IN (SELECT appid FROM app_dict WHERE appid IS NOT NULL)
UNION ALL
SELECT appid, appname FROM app_dict
