-- Raw log lines with at least 85 comma-separated fields.
SELECT value, string_split(value, ',') AS fields FROM ad_log_lines WHERE len(string_split(value, ',')) >= 85 AND NOT regexp_full_match(value, ',*')
