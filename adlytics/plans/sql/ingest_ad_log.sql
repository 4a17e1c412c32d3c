-- The typed 85-column ad log built from raw lines.
WITH kept AS (SELECT string_split(value, ',') AS f FROM ad_log_lines WHERE len(string_split(value, ',')) >= 85 AND NOT regexp_full_match(value, ',*'))
SELECT
  f[1] AS sessionid,
  CASE WHEN (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL) THEN CAST(f[2] AS INTEGER) ELSE 0 END AS advertisersid,
  CASE WHEN (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL) THEN CAST(f[3] AS INTEGER) ELSE 0 END AS adorderid,
  CASE WHEN (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL) THEN CAST(f[4] AS INTEGER) ELSE 0 END AS adcreativeid,
  CASE WHEN (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL) THEN CAST(f[5] AS INTEGER) ELSE 0 END AS adplatformproviderid,
  f[6] AS sdkversion,
  f[7] AS adplatformkey,
  CASE WHEN (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL) THEN CAST(f[8] AS INTEGER) ELSE 0 END AS putinmodeltype,
  CASE WHEN (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL) THEN CAST(f[9] AS INTEGER) ELSE 0 END AS requestmode,
  CASE WHEN regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adprice,
  CASE WHEN regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adppprice,
  f[12] AS requestdate,
  f[13] AS ip,
  f[14] AS appid,
  f[15] AS appname,
  f[16] AS uuid,
  f[17] AS device,
  CASE WHEN (regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL) THEN CAST(f[18] AS INTEGER) ELSE 0 END AS client,
  f[19] AS osversion,
  f[20] AS density,
  CASE WHEN (regexp_full_match(f[21], '[+-]?[0-9]+') AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL) THEN CAST(f[21] AS INTEGER) ELSE 0 END AS pw,
  CASE WHEN (regexp_full_match(f[22], '[+-]?[0-9]+') AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL) THEN CAST(f[22] AS INTEGER) ELSE 0 END AS ph,
  f[23] AS longing,
  f[24] AS lat,
  f[25] AS provincename,
  f[26] AS cityname,
  CASE WHEN (regexp_full_match(f[27], '[+-]?[0-9]+') AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL) THEN CAST(f[27] AS INTEGER) ELSE 0 END AS ispid,
  f[28] AS ispname,
  CASE WHEN (regexp_full_match(f[29], '[+-]?[0-9]+') AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL) THEN CAST(f[29] AS INTEGER) ELSE 0 END AS networkmannerid,
  f[30] AS networkmannername,
  CASE WHEN (regexp_full_match(f[31], '[+-]?[0-9]+') AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL) THEN CAST(f[31] AS INTEGER) ELSE 0 END AS iseffective,
  CASE WHEN (regexp_full_match(f[32], '[+-]?[0-9]+') AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL) THEN CAST(f[32] AS INTEGER) ELSE 0 END AS isbilling,
  CASE WHEN (regexp_full_match(f[33], '[+-]?[0-9]+') AND TRY_CAST(f[33] AS INTEGER) IS NOT NULL) THEN CAST(f[33] AS INTEGER) ELSE 0 END AS adspacetype,
  f[34] AS adspacetypename,
  CASE WHEN (regexp_full_match(f[35], '[+-]?[0-9]+') AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL) THEN CAST(f[35] AS INTEGER) ELSE 0 END AS devicetype,
  CASE WHEN (regexp_full_match(f[36], '[+-]?[0-9]+') AND TRY_CAST(f[36] AS INTEGER) IS NOT NULL) THEN CAST(f[36] AS INTEGER) ELSE 0 END AS processnode,
  CASE WHEN (regexp_full_match(f[37], '[+-]?[0-9]+') AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL) THEN CAST(f[37] AS INTEGER) ELSE 0 END AS apptype,
  f[38] AS district,
  CASE WHEN (regexp_full_match(f[39], '[+-]?[0-9]+') AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL) THEN CAST(f[39] AS INTEGER) ELSE 0 END AS paymode,
  CASE WHEN (regexp_full_match(f[40], '[+-]?[0-9]+') AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL) THEN CAST(f[40] AS INTEGER) ELSE 0 END AS isbid,
  CASE WHEN regexp_full_match(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS bidprice,
  CASE WHEN regexp_full_match(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS winprice,
  CASE WHEN (regexp_full_match(f[43], '[+-]?[0-9]+') AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL) THEN CAST(f[43] AS INTEGER) ELSE 0 END AS iswin,
  f[44] AS cur,
  CASE WHEN regexp_full_match(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS rate,
  CASE WHEN regexp_full_match(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS cnywinprice,
  f[47] AS imei,
  f[48] AS mac,
  f[49] AS idfa,
  f[50] AS openudid,
  f[51] AS androidid,
  f[52] AS rtbprovince,
  f[53] AS rtbcity,
  f[54] AS rtbdistrict,
  f[55] AS rtbstreet,
  f[56] AS storeurl,
  f[57] AS realip,
  CASE WHEN (regexp_full_match(f[58], '[+-]?[0-9]+') AND TRY_CAST(f[58] AS INTEGER) IS NOT NULL) THEN CAST(f[58] AS INTEGER) ELSE 0 END AS isqualityapp,
  CASE WHEN regexp_full_match(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS bidfloor,
  CASE WHEN (regexp_full_match(f[60], '[+-]?[0-9]+') AND TRY_CAST(f[60] AS INTEGER) IS NOT NULL) THEN CAST(f[60] AS INTEGER) ELSE 0 END AS aw,
  CASE WHEN (regexp_full_match(f[61], '[+-]?[0-9]+') AND TRY_CAST(f[61] AS INTEGER) IS NOT NULL) THEN CAST(f[61] AS INTEGER) ELSE 0 END AS ah,
  f[62] AS imeimd5,
  f[63] AS macmd5,
  f[64] AS idfamd5,
  f[65] AS openudidmd5,
  f[66] AS androididmd5,
  f[67] AS imeisha1,
  f[68] AS macsha1,
  f[69] AS idfasha1,
  f[70] AS openudidsha1,
  f[71] AS androididsha1,
  f[72] AS uuidunknow,
  f[73] AS userid,
  CASE WHEN (regexp_full_match(f[74], '[+-]?[0-9]+') AND TRY_CAST(f[74] AS INTEGER) IS NOT NULL) THEN CAST(f[74] AS INTEGER) ELSE 0 END AS iptype,
  CASE WHEN regexp_full_match(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS initbidprice,
  CASE WHEN regexp_full_match(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adpayment,
  CASE WHEN regexp_full_match(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS agentrate,
  CASE WHEN regexp_full_match(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS lomarkrate,
  CASE WHEN regexp_full_match(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)') THEN COALESCE(TRY_CAST(regexp_replace(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END AS adxrate,
  f[80] AS title,
  f[81] AS keywords,
  f[82] AS tagid,
  f[83] AS callbackdate,
  f[84] AS channelid,
  CASE WHEN (regexp_full_match(f[85], '[+-]?[0-9]+') AND TRY_CAST(f[85] AS INTEGER) IS NOT NULL) THEN CAST(f[85] AS INTEGER) ELSE 0 END AS mediatype
FROM kept
