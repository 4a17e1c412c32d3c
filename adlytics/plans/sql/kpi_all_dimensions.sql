-- Carrier, network, device type, OS and channel KPIs under the exclusive rules.
WITH x AS (SELECT *, COALESCE(requestmode, 0) AS c_requestmode, COALESCE(processnode, 0) AS c_processnode, COALESCE(iseffective, 0) AS c_iseffective, COALESCE(isbilling, 0) AS c_isbilling, COALESCE(isbid, 0) AS c_isbid, COALESCE(iswin, 0) AS c_iswin, COALESCE(adorderid, 0) AS c_adorderid, COALESCE(winprice, 0.0) AS c_winprice, COALESCE(adpayment, 0.0) AS c_adpayment FROM ad_events)
SELECT 'carrier' AS dimension, ispname AS value,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x GROUP BY ispname
UNION ALL
SELECT 'network' AS dimension, networkmannername AS value,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x GROUP BY networkmannername
UNION ALL
SELECT 'device_type' AS dimension, CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS value,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x GROUP BY CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END
UNION ALL
SELECT 'os' AS dimension, CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END AS value,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x GROUP BY CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END
UNION ALL
SELECT 'channel' AS dimension, CAST(adplatformproviderid AS VARCHAR) AS value,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x GROUP BY CAST(adplatformproviderid AS VARCHAR)
