-- Operating-system, network and carrier code tags per event.
WITH device_dict AS (
  SELECT f[1] AS key, arg_max(f[2], line_no) AS code
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM device_dict_lines)
  WHERE len(f) >= 2
  GROUP BY f[1]
)
SELECT e.sessionid, t.tag, CAST(1 AS BIGINT) AS weight
FROM ad_events e
LEFT JOIN device_dict o ON o.key = CAST(e.client AS VARCHAR)
LEFT JOIN device_dict n ON n.key = e.networkmannername
LEFT JOIN device_dict c ON c.key = e.ispname,
LATERAL (
  SELECT '操作系统' || COALESCE(o.code, (SELECT code FROM device_dict WHERE key = '4')) AS tag
  UNION ALL SELECT '联网方' || COALESCE(n.code, (SELECT code FROM device_dict WHERE key = 'NETWORKOTHER'))
  UNION ALL SELECT '运营商' || COALESCE(c.code, (SELECT code FROM device_dict WHERE key = 'OPERATOROTHER'))
) t
