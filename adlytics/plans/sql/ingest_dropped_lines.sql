-- Raw log lines that ingest rejects, with their field counts.
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields FROM ad_log_lines WHERE NOT (len(string_split(value, ',')) >= 85 AND NOT regexp_full_match(value, ',*'))
