"""Held-out accuracy of the models and tolerances of the approximate reports."""

from pyspark.sql import functions as F

from adlytics.operators import approx, audits, tags
from adlytics.plans import inputs


def test_reach_estimates_within_ten_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    log, app_dict = inputs.ad_log(spark, d), inputs.app_dict(spark, d)
    users = tags.with_primary_user_id(log).where(F.col("user_id").isNotNull())
    exact = users.groupBy("provincename").agg(F.count_distinct("user_id").alias("n"))
    est = approx.approx_user_reach_by_region(log)
    joined = est.join(exact, est["provincename"].eqNullSafe(exact["provincename"]), "full_outer").collect()
    assert joined and all(r["n"] is not None and r["reach_estimate"] is not None for r in joined)
    assert all(abs(r["reach_estimate"] - r["n"]) <= 0.1 * r["n"] for r in joined)
    by_app = {r["appname"]: r["reach_estimate"] for r in approx.approx_user_reach_by_app(log, app_dict).collect()}
    named = tags.resolve_app_name(users, app_dict).groupBy("resolved_appname").agg(F.count_distinct("user_id").alias("n"))
    exact_app = {r["resolved_appname"]: r["n"] for r in named.collect()}
    assert by_app.keys() == exact_app.keys()
    assert all(abs(by_app[a] - n) <= 0.1 * n for a, n in exact_app.items())


def test_top_keywords_are_the_most_frequent(spark, data_root):
    log = inputs.ad_log(spark, f"{data_root}/sf0.01")
    counts = {r["token"]: r["ct"] for r in audits.keyword_token_counts(log).collect()}
    top = approx.top_keywords(log, 100).collect()
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    assert len(top) == min(100, len(counts))
    for r in top:
        assert abs(r["ct_estimate"] - counts[r["token"]]) <= 0.001 * n
        assert counts[r["token"]] >= kth - 0.002 * n
    chosen = {r["token"] for r in top}
    assert all(t in chosen for t, c in counts.items() if c > kth + 0.002 * n)
