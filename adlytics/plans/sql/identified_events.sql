-- Events carrying at least one non-empty device ID.
SELECT * FROM ad_events WHERE imei <> '' OR mac <> '' OR openudid <> '' OR androidid <> '' OR idfa <> '' OR imeimd5 <> '' OR macmd5 <> '' OR openudidmd5 <> '' OR androididmd5 <> '' OR idfamd5 <> '' OR imeisha1 <> '' OR macsha1 <> '' OR openudidsha1 <> '' OR androididsha1 <> '' OR idfasha1 <> ''
