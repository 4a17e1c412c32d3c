-- Primary user ID of each identified event.
SELECT sessionid, COALESCE(CASE WHEN (imei IS NOT NULL AND regexp_matches(imei, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IM:' || imei END, CASE WHEN (mac IS NOT NULL AND regexp_matches(mac, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'mac:' || mac END, CASE WHEN (openudid IS NOT NULL AND regexp_matches(openudid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudid:' || openudid END, CASE WHEN (androidid IS NOT NULL AND regexp_matches(androidid, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androidid:' || androidid END, CASE WHEN (idfa IS NOT NULL AND regexp_matches(idfa, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfa:' || idfa END, CASE WHEN (imeimd5 IS NOT NULL AND regexp_matches(imeimd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMmd5:' || imeimd5 END, CASE WHEN (macmd5 IS NOT NULL AND regexp_matches(macmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'macmd5:' || macmd5 END, CASE WHEN (openudidmd5 IS NOT NULL AND regexp_matches(openudidmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudidmd5:' || openudidmd5 END, CASE WHEN (androididmd5 IS NOT NULL AND regexp_matches(androididmd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androididmd5:' || androididmd5 END, CASE WHEN (idfamd5 IS NOT NULL AND regexp_matches(idfamd5, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfamd5:' || idfamd5 END, CASE WHEN (imeisha1 IS NOT NULL AND regexp_matches(imeisha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'IMsha1:' || imeisha1 END, CASE WHEN (macsha1 IS NOT NULL AND regexp_matches(macsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'macsha1:' || macsha1 END, CASE WHEN (openudidsha1 IS NOT NULL AND regexp_matches(openudidsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'openudidsha1:' || openudidsha1 END, CASE WHEN (androididsha1 IS NOT NULL AND regexp_matches(androididsha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'androididsha1:' || androididsha1 END, CASE WHEN (idfasha1 IS NOT NULL AND regexp_matches(idfasha1, '[^\s\x{0B}\x{1C}-\x{1F}\p{Z}]')) THEN 'idfasha1:' || idfasha1 END) AS user_id
FROM ad_events
WHERE imei <> '' OR mac <> '' OR openudid <> '' OR androidid <> '' OR idfa <> '' OR imeimd5 <> '' OR macmd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR idfamd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> '' OR idfasha1 <> ''
