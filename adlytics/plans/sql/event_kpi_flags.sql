-- Each event's contribution to the nine KPIs under the exclusive rules.
SELECT sessionid,
  CAST(CASE WHEN c_requestmode = 1 AND c_processnode >= 1 THEN 1 ELSE 0 END AS INTEGER) AS request_num_total,
  CAST(CASE WHEN c_requestmode = 1 AND c_processnode >= 2 THEN 1 ELSE 0 END AS INTEGER) AS request_num_valid,
  CAST(CASE WHEN c_requestmode = 1 AND c_processnode = 3 THEN 1 ELSE 0 END AS INTEGER) AS request_num_ad,
  CAST(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1 THEN 1 ELSE 0 END AS INTEGER) AS bid_num_participate,
  CAST(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1 THEN 1 ELSE 0 END AS INTEGER) AS bid_num_success,
  CAST(CASE WHEN c_requestmode = 2 AND c_iseffective = 1 THEN 1 ELSE 0 END AS INTEGER) AS ad_num_show,
  CAST(CASE WHEN c_requestmode = 3 AND c_iseffective = 1 THEN 1 ELSE 0 END AS INTEGER) AS ad_num_click,
  CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice / 1000.0 ELSE 0.0 END AS ad_cost,
  CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment / 1000.0 ELSE 0.0 END AS ad_payment
FROM (SELECT *, COALESCE(requestmode, 0) AS c_requestmode, COALESCE(processnode, 0) AS c_processnode, COALESCE(iseffective, 0) AS c_iseffective, COALESCE(isbilling, 0) AS c_isbilling, COALESCE(isbid, 0) AS c_isbid, COALESCE(iswin, 0) AS c_iswin, COALESCE(adorderid, 0) AS c_adorderid, COALESCE(winprice, 0.0) AS c_winprice, COALESCE(adpayment, 0.0) AS c_adpayment FROM ad_events)
