-- Device code dictionary: one code per key, the last line winning.
WITH device_dict AS (
  SELECT f[1] AS key, arg_max(f[2], line_no) AS code
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM device_dict_lines)
  WHERE len(f) >= 2
  GROUP BY f[1]
)
SELECT key, code FROM device_dict
