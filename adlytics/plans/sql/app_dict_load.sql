-- App dictionary: one name per app ID, the last line winning.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT appid, appname FROM app_dict
