-- Usable values and distinct values per device-ID column.
SELECT 'imei' AS column_name, count(*) FILTER (WHERE (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN imei END) AS distinct_values, count(*) FILTER (WHERE imei <> '' AND NOT (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'mac' AS column_name, count(*) FILTER (WHERE (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN mac END) AS distinct_values, count(*) FILTER (WHERE mac <> '' AND NOT (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'openudid' AS column_name, count(*) FILTER (WHERE (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN openudid END) AS distinct_values, count(*) FILTER (WHERE openudid <> '' AND NOT (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'androidid' AS column_name, count(*) FILTER (WHERE (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN androidid END) AS distinct_values, count(*) FILTER (WHERE androidid <> '' AND NOT (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'idfa' AS column_name, count(*) FILTER (WHERE (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN idfa END) AS distinct_values, count(*) FILTER (WHERE idfa <> '' AND NOT (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'imeimd5' AS column_name, count(*) FILTER (WHERE (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN imeimd5 END) AS distinct_values, count(*) FILTER (WHERE imeimd5 <> '' AND NOT (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'macmd5' AS column_name, count(*) FILTER (WHERE (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN macmd5 END) AS distinct_values, count(*) FILTER (WHERE macmd5 <> '' AND NOT (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'openudidmd5' AS column_name, count(*) FILTER (WHERE (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN openudidmd5 END) AS distinct_values, count(*) FILTER (WHERE openudidmd5 <> '' AND NOT (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'androididmd5' AS column_name, count(*) FILTER (WHERE (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN androididmd5 END) AS distinct_values, count(*) FILTER (WHERE androididmd5 <> '' AND NOT (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'idfamd5' AS column_name, count(*) FILTER (WHERE (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN idfamd5 END) AS distinct_values, count(*) FILTER (WHERE idfamd5 <> '' AND NOT (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'imeisha1' AS column_name, count(*) FILTER (WHERE (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN imeisha1 END) AS distinct_values, count(*) FILTER (WHERE imeisha1 <> '' AND NOT (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'macsha1' AS column_name, count(*) FILTER (WHERE (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN macsha1 END) AS distinct_values, count(*) FILTER (WHERE macsha1 <> '' AND NOT (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'openudidsha1' AS column_name, count(*) FILTER (WHERE (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN openudidsha1 END) AS distinct_values, count(*) FILTER (WHERE openudidsha1 <> '' AND NOT (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'androididsha1' AS column_name, count(*) FILTER (WHERE (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN androididsha1 END) AS distinct_values, count(*) FILTER (WHERE androididsha1 <> '' AND NOT (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
UNION ALL
SELECT 'idfasha1' AS column_name, count(*) FILTER (WHERE (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS non_blank_rows, count(DISTINCT CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN idfasha1 END) AS distinct_values, count(*) FILTER (WHERE idfasha1 <> '' AND NOT (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]'))) AS whitespace_only_rows FROM ad_events
