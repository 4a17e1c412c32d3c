-- Billed KPIs per request day and province.
SELECT (CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) END) AS day, provincename,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS bid_num_success,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS ad_num_show,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment END), 0) / 1000.0 AS ad_payment
FROM ad_events
GROUP BY (CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE) END), provincename
