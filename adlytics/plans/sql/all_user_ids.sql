-- Every non-blank device ID of each event with its short prefix.
SELECT sessionid, list_filter([CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IM: ' || imei END, CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MC: ' || mac END, CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'OD: ' || openudid END, CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'AD: ' || androidid END, CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ID: ' || idfa END, CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMM: ' || imeimd5 END, CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCM: ' || macmd5 END, CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODM: ' || openudidmd5 END, CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADM: ' || androididmd5 END, CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDM: ' || idfamd5 END, CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMS: ' || imeisha1 END, CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'MCS: ' || macsha1 END, CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ODS: ' || openudidsha1 END, CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'ADS: ' || androididsha1 END, CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IDS: ' || idfasha1 END], lambda x: x IS NOT NULL) AS ids
FROM ad_events
