-- App KPIs with names outside the default keep list folded into 其他.
WITH app_dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
  FROM (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
x AS (
  SELECT CASE WHEN CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END IN ('川青Lite', '宁岚Pro', '青外卖') THEN CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE e.appname END ELSE '其他' END AS grp,
         e.*, COALESCE(e.requestmode, 0) AS c_requestmode, COALESCE(e.processnode, 0) AS c_processnode, COALESCE(e.iseffective, 0) AS c_iseffective, COALESCE(e.isbilling, 0) AS c_isbilling, COALESCE(e.isbid, 0) AS c_isbid, COALESCE(e.iswin, 0) AS c_iswin, COALESCE(e.adorderid, 0) AS c_adorderid, COALESCE(e.winprice, 0.0) AS c_winprice, COALESCE(e.adpayment, 0.0) AS c_adpayment
  FROM ad_events e LEFT JOIN app_dict d ON e.appid = d.appid
)
SELECT grp AS appname,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 1) AS request_num_total,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode >= 2) AS request_num_valid,
  count(*) FILTER (WHERE c_requestmode = 1 AND c_processnode = 3) AS request_num_ad,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid = 1) AS bid_num_participate,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS ad_payment
FROM x
GROUP BY grp
