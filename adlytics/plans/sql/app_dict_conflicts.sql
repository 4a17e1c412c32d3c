-- App IDs on two or more usable dictionary lines, with the winning name.
SELECT f[5] AS appid, count(*) AS lines, count(DISTINCT f[2]) AS distinct_names, arg_max(f[2], line_no) AS winning_name
FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
WHERE len(f) >= 5
GROUP BY f[5]
HAVING count(*) >= 2
