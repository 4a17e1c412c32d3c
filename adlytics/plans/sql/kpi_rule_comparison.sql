-- Billed and exclusive values of the five disputed KPIs per province and city.
WITH b AS (
  SELECT provincename, cityname,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0) AS billed_bid_num_success,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_ad_num_show,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_ad_num_click,
  COALESCE(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice END), 0) / 1000.0 AS billed_ad_cost,
  COALESCE(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment END), 0) / 1000.0 AS billed_ad_payment
  FROM ad_events GROUP BY provincename, cityname
),
x AS (
  SELECT provincename, cityname,
  count(*) FILTER (WHERE c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid <> 1) AS exclusive_bid_num_success,
  count(*) FILTER (WHERE c_requestmode = 2 AND c_iseffective = 1) AS exclusive_ad_num_show,
  count(*) FILTER (WHERE c_requestmode = 3 AND c_iseffective = 1) AS exclusive_ad_num_click,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_winprice ELSE 0.0 END), 0) / 1000.0 AS exclusive_ad_cost,
  COALESCE(sum(CASE WHEN c_iseffective = 1 AND c_isbilling = 1 AND c_isbid <> 1 AND c_iswin = 1 AND c_adorderid = 1 THEN c_adpayment ELSE 0.0 END), 0) / 1000.0 AS exclusive_ad_payment
  FROM (SELECT *, COALESCE(requestmode, 0) AS c_requestmode, COALESCE(processnode, 0) AS c_processnode, COALESCE(iseffective, 0) AS c_iseffective, COALESCE(isbilling, 0) AS c_isbilling, COALESCE(isbid, 0) AS c_isbid, COALESCE(iswin, 0) AS c_iswin, COALESCE(adorderid, 0) AS c_adorderid, COALESCE(winprice, 0.0) AS c_winprice, COALESCE(adpayment, 0.0) AS c_adpayment FROM ad_events) GROUP BY provincename, cityname
)
SELECT b.provincename, b.cityname, b.billed_bid_num_success, x.exclusive_bid_num_success, b.billed_ad_num_show, x.exclusive_ad_num_show, b.billed_ad_num_click, x.exclusive_ad_num_click, b.billed_ad_cost, x.exclusive_ad_cost, b.billed_ad_payment, x.exclusive_ad_payment
FROM b JOIN x ON b.provincename IS NOT DISTINCT FROM x.provincename AND b.cityname IS NOT DISTINCT FROM x.cityname
