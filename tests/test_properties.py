"""Properties: components agree with a union-find, merges conserve weight,
partitioning does not change results, and plans stay on the JVM."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics.operators import components, identity, reports, tags
from adlytics.operators.components import ComponentsDidNotConverge, connected_components
from adlytics.plans import inputs


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def labels(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["id"]: r["component"] for r in connected_components(df).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_components_match_union_find(spark, pairs):
    edges = [(f"v{a:03d}", f"v{b:03d}") for a, b in pairs]
    assert labels(spark, edges) == union_find(edges)


def test_long_chain_and_hub_converge(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]
    random.Random(7).shuffle(chain)
    hub = [("h", f"leaf{i:04d}") for i in range(500)]
    edges = chain + hub + [("solo", "solo")]
    got = labels(spark, edges)
    assert got == union_find(edges)
    assert set(got.values()) == {"c0000", "h", "solo"}


def test_round_limit_raises(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(64)]
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(spark.createDataFrame(chain, "src string, dst string"), max_rounds=1).collect()
    assert components.DEFAULT_MAX_ROUNDS > 1


def test_merge_conserves_tag_weight(spark, data_root):
    d = f"{data_root}/odd"
    log, app_dict, stop = inputs.ad_log(spark, d), inputs.app_dict(spark, d), inputs.stopwords(spark, d)
    with_ids = log.where(F.size(identity.all_device_ids_column()) > 0)
    tagged = tags.event_tags(with_ids, app_dict, stop).agg(F.sum("weight")).collect()[0][0]
    merged = identity.identity_merge(log, app_dict, stop).agg(F.sum("weight")).collect()[0][0]
    assert merged == tagged


def test_repartitioning_changes_nothing(spark, data_root):
    log = inputs.ad_log(spark, f"{data_root}/odd")
    a = sorted(map(tuple, reports.kpi_region(log).collect()), key=repr)
    b = sorted(map(tuple, reports.kpi_region(log.repartition(13, "sessionid")).collect()), key=repr)
    assert a == b


def test_kpi_totals_agree_across_dimensions(spark, data_root):
    log = inputs.ad_log(spark, f"{data_root}/odd")
    totals = reports.kpi_all_dimensions(log).groupBy("dimension").agg(
        F.sum("request_num_total").alias("r"), F.sum("ad_num_click").alias("c"), F.round(F.sum("ad_cost"), 6).alias("m")
    )
    assert totals.select("r", "c", "m").distinct().count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_columns_and_stay_on_the_jvm(spark, data_root):
    log = inputs.ad_log(spark, f"{data_root}/sf0.001")
    plan = _plan(reports.kpi_region(log))
    assert "ReadSchema: struct<adorderid:int,requestmode:int,provincename:string" in plan
    assert "title" not in plan and "keywords" not in plan
    full = _plan(tags.user_profiles(log, inputs.app_dict(spark, f"{data_root}/sf0.001"), inputs.stopwords(spark, f"{data_root}/sf0.001")))
    assert "PythonUDF" not in full and "BatchEvalPython" not in full and "ArrowEvalPython" not in full
    assert "BroadcastHashJoin" in full or "BroadcastExchange" in full


def test_identified_filter_reaches_the_scan(spark, data_root):
    plan = _plan(tags.identified_events(inputs.ad_log(spark, f"{data_root}/sf0.001")))
    assert "PushedFilters: [Or(" in plan


def test_component_labels_use_binary_string_order(spark):
    # Made-up IDs mixing ASCII, accented letters, CJK and emoji.
    ids = ["IM: z", "IM: é", "ID: 😀", "MC: 北京", "IM: Z", "OD: a", "ID: ~"]
    edges = [(ids[i], ids[i + 1]) for i in range(len(ids) - 1)] + [("X: 1", "X: 2")]
    got = labels(spark, edges)
    assert got == union_find(edges)
    assert set(got.values()) == {min(ids), "X: 1"}


def test_hub_ids_match_brute_force(spark):
    from events import make_events

    rows = []
    for i in range(40):
        rows.append({"imei": f"dev{i}", "idfa": "00000000-0000-0000-0000-000000000000"})
        if i % 3 == 0:
            rows.append({"imei": f"dev{i}", "mac": f"m{i % 5}"})
    rows.append({"imei": " ", "mac": ""})
    log = make_events(spark, rows)
    got = {r["id"]: (r["neighbours"], r["events"]) for r in identity.identity_hub_ids(log, 3).collect()}
    prefixes = {"imei": "IM: ", "mac": "MC: ", "idfa": "ID: "}
    per_row = [[prefixes[c] + r[c] for c in ["imei", "mac", "idfa"] if c in r and r[c].strip()] for r in rows]
    neighbours, events = {}, {}
    for ids in per_row:
        for a in ids:
            events[a] = events.get(a, 0) + 1
            neighbours.setdefault(a, set()).update(b for b in ids if b != a)
    want = {a: (len(n), events[a]) for a, n in neighbours.items() if len(n) >= 3}
    assert got == want
    assert got["ID: 00000000-0000-0000-0000-000000000000"] == (40, 40)


def test_hub_vertices_take_the_broadcast_path(spark):
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(120)]
    hub = [("h", f"leaf{i:04d}") for i in range(500)] + [(f"leaf{i:04d}", "z") for i in range(0, 500, 50)]
    edges = chain + hub + [("c0060", "h")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(df, hot_min_degree=3, max_hot_keys=1_000_000).collect()}
    assert got == union_find(edges)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_join_split_matches_plain_join(spark, how):
    from adlytics.operators.lookup import lookup_join

    rows = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(200)] + [(None, 0), ("nope", 1)],
        "key string, n int",
    )
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 40, 2)], "lkey string, name string")
    plain = rows.join(lookup, rows["key"] == lookup["lkey"], how)
    split = lookup_join(rows, lookup, "key", "lkey", how, max_rows=5, hot_min_rows=50)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
