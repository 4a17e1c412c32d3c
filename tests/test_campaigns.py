"""Campaign jobs on small made-up tables: edges of every rule, hot keys and the laws each result keeps."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlytics.operators import campaigns, clicks, lookalike, places, viewing
from adlytics.streaming import jobs
from compare import spark_rows

START = dt.datetime(2024, 3, 31, 0, 0)  # clocks change on this day in much of Europe
IMPRESSIONS = "imp_id long, imp_time timestamp_ntz, campaign string, user_id string, price double, provincename string, click_id string"
CLICKS = "click_id long, click_time timestamp_ntz, imp_id long, campaign string"


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def shown(spark):
    """Two thirds of the impressions belong to one placeholder user; many times are equal."""
    rnd = random.Random(1)
    users = ["mac:02:00:00:00:00:00"] * 20 + [None, "", *(f"IM:{k}" for k in range(8))]
    rows = [
        (k, at(rnd.randrange(0, 3000, 10)), f"c{rnd.randrange(4)}", rnd.choice(users), rnd.choice([None, 0.0, 1.5, 20.0]), rnd.choice(["x", "", None]), "?")
        for k in range(600)
    ]
    return spark.createDataFrame(rows, IMPRESSIONS).repartition(4)


@pytest.fixture(scope="module")
def clicked(spark):
    rnd = random.Random(2)
    rows = [(k, at(rnd.randrange(0, 3500, 5)), rnd.choice([None, 9999, *range(600)]), "?") for k in range(400)]
    return spark.createDataFrame(rows, CLICKS)


def test_every_click_is_valid_or_set_aside(shown, clicked):
    judged = clicks.judged_clicks(clicked, shown)
    valid, rejected = clicks.valid_clicks(judged), clicks.rejected_clicks(judged)
    times = {r["imp_id"]: r["imp_time"] for r in shown.collect()}
    want = Counter(
        clicks.NO_ID if r["imp_id"] is None else clicks.UNKNOWN if r["imp_id"] not in times
        else clicks.TOO_EARLY if r["click_time"] < times[r["imp_id"]] else None
        for r in clicked.collect()
    )
    assert dict(rejected.groupBy("reason").count().collect()) == {k: n for k, n in want.items() if k}
    report = clicks.click_attribution(shown, valid)
    assert report.agg(F.sum("clicks")).first()[0] == want[None]
    assert report.agg(F.sum("impressions")).first()[0] == 600


def test_predecessors_equal_looking_through_all_impressions(shown, clicked):
    valid = clicks.valid_clicks(clicks.judged_clicks(clicked, shown))
    rows = {r["imp_id"]: r for r in shown.collect()}
    want = []
    for c in clicked.collect():
        own = rows.get(c["imp_id"])
        if own is None or c["click_time"] < own["imp_time"]:
            continue
        before = [
            r for r in rows.values()
            if own["user_id"] is not None and r["user_id"] == own["user_id"] and r["imp_time"] < c["click_time"] and r["imp_id"] != c["imp_id"]
        ]
        last = max(before, key=lambda r: (r["imp_time"], r["imp_id"]), default=None)
        seconds = (c["click_time"] - last["imp_time"]).total_seconds() if last else None
        want.append((c["click_id"], own["campaign"], last and last["campaign"], last and int(seconds * 1_000_000)))
    assert sorted(spark_rows(clicks.click_predecessors(shown, valid)), key=repr) == sorted(want, key=repr)


def test_a_session_ends_after_exactly_the_gap(spark):
    minutes = [0, 29, 59, 88, 118, 240, 240, 269.99, 300]
    rows = [(k, at(m), f"c{k % 2}", "u", 1000.0, None, None) for k, m in enumerate(minutes)]
    rows += [(50, at(5), "c", None, 1.0, None, None), (51, at(5), "c", "", None, None, None)]
    shown = spark.createDataFrame(rows, IMPRESSIONS)
    clicked = spark.createDataFrame([(1, at(9000), 1, None), (2, at(9000), 1, None), (3, at(9000), 5, None)], CLICKS)
    got = viewing.viewing_sessions(shown, clicks.valid_clicks(clicks.judged_clicks(clicked, shown))).orderBy("user_id", "session_start")
    assert [tuple(r) for r in got.collect()] == [
        ("", at(5), at(5), 1, 1, 0, 0.0), ("u", at(0), at(29), 2, 2, 2, 2.0), ("u", at(59), at(88), 2, 2, 0, 2.0),
        ("u", at(118), at(118), 1, 1, 0, 1.0), ("u", at(240), at(269.99), 3, 2, 1, 3.0), ("u", at(300), at(300), 1, 1, 0, 1.0),
    ]


@pytest.mark.parametrize("gap", [10, 45, 400])
def test_sessions_of_any_gap_equal_one_pass_over_sorted_times(shown, clicked, gap):
    got = viewing.viewing_sessions(shown, clicked.where("false"), gap).select("user_id", "session_start", "session_end", "impressions")
    want, times = [], {}
    for r in shown.where("user_id is not null").collect():
        times.setdefault(r["user_id"], []).append(r["imp_time"])
    for user, all_times in times.items():
        part = []
        for t in sorted(all_times):
            if part and t - part[-1] >= dt.timedelta(minutes=gap):
                want.append((user, part[0], part[-1], len(part)))
                part = []
            part.append(t)
        want.append((user, part[0], part[-1], len(part)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize(("cap", "hours"), [(1, 24), (3, 24), (3, 1), (10, 100)])
def test_frequency_ranks_equal_counting_earlier_impressions(shown, cap, hours):
    pairs = {}
    for r in shown.where("user_id is not null").collect():
        pairs.setdefault((r["campaign"], r["user_id"]), []).append((r["imp_time"], r["imp_id"], r["price"] or 0))
    want = []
    for pair, seen in pairs.items():
        seen.sort()
        ranks = [1 + sum(x[0] > t[0] - dt.timedelta(hours=hours) for x in seen[:k]) for k, t in enumerate(seen)]
        over = [x for x, rank in zip(seen, ranks) if rank > cap]
        if over:
            want.append((*pair, len(seen), len(over), max(ranks), over[0][0], pytest.approx(sum(x[2] for x in over) / 1000)))
    got = sorted(tuple(r) for r in viewing.over_frequency_cap(shown, cap, hours).collect())
    assert got == sorted(want, key=lambda r: r[:2])


def test_people_are_components_and_unknown_users_are_their_own(spark):
    components = spark.createDataFrame(
        [("IM: 1", "IM: 1"), ("MC: a:b", "IM: 1"), ("IMM: 1", "IMM: 1")], "id string, component string"
    )
    seen = ["IM:1", "IM:1", "mac:a:b", "IMmd5:1", "IM: 1", "?", None, None]
    rows = [(k, START, "c", user, None, None, None) for k, user in enumerate(seen)] + [(99, START, "d", None, None, None, None)]
    got = campaigns.campaign_reach(spark.createDataFrame(rows, IMPRESSIONS), components)
    assert sorted(spark_rows(got)) == [("c", 8, 5, 4, 3), ("d", 1, 0, 0, 0)]


def test_price_percentiles_are_prices_near_their_rank(spark):
    rnd = random.Random(3)
    rows = [
        (k, START, f"c{k % 3}", None, rnd.choice([None, float("nan"), 5.0, rnd.paretovariate(1), rnd.random() * 9]), rnd.choice(["x", "", None]), None)
        for k in range(30_000)
    ]
    got = campaigns.price_ranges(spark.createDataFrame(rows, IMPRESSIONS).repartition(9)).collect()
    assert len(got) == 12
    for r in got:
        prices = sorted(
            x[4] for x in rows
            if x[4] is not None and x[4] == x[4] and x[2] == r["campaign"] and (r["whole_campaign"] or x[5] == r["provincename"])
        )
        assert r["prices"] == len(prices) and r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = r[name]
            assert value in prices
            assert sum(p < value for p in prices) <= (q + 0.01) * len(prices)
            assert sum(p <= value for p in prices) >= (q - 0.01) * len(prices)


def test_lookalikes_keep_ties_and_ignore_the_scale_of_a_profile(spark):
    profiles = [("seed", "a", 3), ("seed", "b", 4), *((f"u{k}", t, w * (k + 1)) for k in range(5) for t, w in (("a", 3), ("b", 4))),
                ("far", "b", 1), ("none", "z", 9)]
    profiles = spark.createDataFrame(profiles, "user_id string, tag string, weight long")
    seeds = spark.createDataFrame([("c", "seed"), ("c", "unprofiled"), ("empty", "unprofiled")], "campaign string, user_id string")
    got = {(r["campaign"], r["user_id"]): r["score"] for r in lookalike.lookalike_audience(profiles, seeds, n=2).collect()}
    assert got == {("c", f"u{k}"): pytest.approx(1.0) for k in range(5)}
    got = lookalike.lookalike_audience(profiles, seeds, n=100).where("user_id like '%a%' or user_id = 'none'").collect()
    assert [(r["user_id"], round(r["score"], 9)) for r in got] == [("far", 0.8)]


@pytest.mark.parametrize("cells", [1, 40, 1 << 20])
def test_lookalike_scores_do_not_depend_on_how_many_tags_are_common(spark, cells):
    rnd = random.Random(5)
    weights = {f"u{k}": {f"t{int(rnd.paretovariate(0.7)) % 40}": rnd.randrange(1, 9) for _ in range(rnd.randrange(1, 12))} for k in range(80)}
    chosen = {(f"c{k % 4}", f"u{rnd.randrange(80)}") for k in range(20)}
    unit = {u: {t: w / sum(x * x for x in tags.values()) ** 0.5 for t, w in tags.items()} for u, tags in weights.items()}
    want = {}
    for campaign in {c for c, _ in chosen}:
        total = Counter()
        for u in (u for c, u in chosen if c == campaign):
            total.update(unit[u])
        length = sum(x * x for x in total.values()) ** 0.5
        scores = {u: sum(x * total[t] for t, x in tags.items()) / length for u, tags in unit.items() if (campaign, u) not in chosen}
        least = sorted(scores.values(), reverse=True)[4]
        want |= {(campaign, u): pytest.approx(x) for u, x in scores.items() if x > 0 and x > least - lookalike.TIE}
    profiles = spark.createDataFrame([(u, t, w) for u, tags in weights.items() for t, w in tags.items()], "user_id string, tag string, weight long")
    seeds = spark.createDataFrame(sorted(chosen), "campaign string, user_id string")
    got = lookalike.lookalike_audience(profiles, seeds, n=5, table_cells=cells).collect()
    assert {(r["campaign"], r["user_id"]): r["score"] for r in got} == want and len(got) == len(want)


def test_nearest_areas_across_the_meridian_at_the_poles_and_with_ties(spark):
    rnd = random.Random(4)
    spots = [(180.0, 0.1), (-180.0, 0.1), (179.95, -0.02), (10.0, 90.0), (-170.0, 89.95), (5.0, -89.99), (0.0, 1.0)]
    around = [(round(20 + rnd.random() / 2, 4), round(50 + rnd.random() / 2, 4)) for _ in range(150)]
    where = [(spots + around)[k % 157] for k in range(200)]
    areas = [(*p, f"area{k}") for k, p in enumerate(where)]
    points = [(-179.99, 0.0), (179.99, 0.0), (100.0, 89.99), (0.0, -89.9), (0.0, 0.99), (0.0, 1.0 + 0.1799), (0.0, 1.0 - 0.18), (50.0, 50.0)]
    points += [(round(19.8 + rnd.random(), 3), round(49.8 + rnd.random(), 3)) for _ in range(200)]
    as_point = F.struct(F.col("_1").alias("lon"), F.col("_2").alias("lat"))
    made = places.nearest_areas(
        spark.createDataFrame(points).select(as_point.alias("point")), spark.createDataFrame(areas).select(as_point.alias("place"), F.col("_3").alias("area"))
    )
    got = {}
    for r in made.collect():
        got.setdefault(tuple(r["point"]), set()).add(r["area"])
    pairs = spark.createDataFrame([(p, (x, y), a) for p in set(points) for x, y, a in areas], "p struct<lon: double, lat: double>, q struct<lon: double, lat: double>, area string")
    want, all_km = {}, {}
    for r in pairs.select("p", "area", places.distance_km("p", "q").alias("km")).collect():
        all_km.setdefault(tuple(r["p"]), []).append((r["km"], r["area"]))
    for p, near in all_km.items():
        least = min(near)[0]
        if least <= 20:
            want[p] = {area for km, area in near if km <= least + places.TIE_KM}
    assert got == want and max(map(len, got.values())) > 1


def test_a_place_enters_eight_cubes_and_meets_each_point_within_reach_once(spark):
    rnd = random.Random(5)
    spots = [(rnd.uniform(-180, 180), rnd.choice([90.0, -89.99, rnd.uniform(-90, 90)])) for _ in range(300)]
    pairs = [((x, y), (x + rnd.uniform(-0.02, 0.02), max(-90.0, min(90.0, y + rnd.uniform(-0.02, 0.02))))) for x, y in spots]
    both = spark.createDataFrame(pairs, "place struct<lon: double, lat: double>, point struct<lon: double, lat: double>")
    near = both.where(places.distance_km("point", "place") < 2)
    cubes = places._near_cubes(near, 2.0)
    assert cubes.count() == 8 * near.count()
    met = places._in_cubes(near, 2.0).join(cubes, ["x", "y", "z"]).join(near, ["point", "place"])
    assert met.count() == near.count() > 100


@pytest.mark.parametrize(("lon", "lat", "usable"), [
    ("1.5", "-2", True), ("0", "5", True), ("0", "0.0", False), ("-0", "0", False), ("181", "1", False), ("1", "90.1", False), ("1e1", "1", False),
    (" 1", "1", False), ("", "", False), (None, "1", False), ("180", "-90", True), ("NaN", "1", False), ("1,0", "1", False),
])
def test_usable_points(spark, lon, lat, usable):
    row = spark.range(1).select(places.point(F.lit(lon).cast("string"), F.lit(lat).cast("string")).alias("p")).first()
    assert (row["p"] is not None) == usable


def test_empty_tables_give_empty_reports(shown, clicked):
    none, no_clicks = shown.where("false"), clicked.where("false")
    assert clicks.click_attribution(none, clicks.valid_clicks(clicks.judged_clicks(clicked, none))).collect() == []
    assert clicks.click_predecessors(none, clicks.valid_clicks(clicks.judged_clicks(no_clicks, none))).collect() == []
    for report in (campaigns.campaign_overlap, campaigns.price_ranges, viewing.over_frequency_cap):
        assert report(none).collect() == []


def test_click_rate_stream_does_not_depend_on_order_or_restarts(spark, scratch, shown, clicked):
    """Files arrive one by one, clicks partly before their impressions, and the job restarts in between."""
    times = {r["imp_id"]: (r["campaign"], r["imp_time"]) for r in shown.collect()}
    hit = {
        c["imp_id"] for c in clicked.collect()
        if c["imp_id"] in times and dt.timedelta(0) <= c["click_time"] - times[c["imp_id"]][1] <= dt.timedelta(hours=1)
    }
    want = {}
    for key, (campaign, time) in times.items():
        total = want.setdefault((campaign, time.replace(minute=0)), [0, 0])
        total[0] += 1
        total[1] += key in hit
    imps, made = f"{scratch}/impressions", f"{scratch}/clicks"
    for part in range(2):
        shown.where(F.col("imp_id") % 2 == part).repartition(2).write.mode("append").parquet(imps)
        clicked.where((F.col("imp_id").isNull()) if part else F.col("imp_id").isNotNull()).repartition(2).write.mode("append").parquet(made)
        out = jobs.stream_click_rate(spark, imps, made, f"{scratch}/work", max_files_per_trigger=1)
    got = {(r["campaign"], r["window_start"]): [r["impressions"], r["clicked_impressions"]] for r in out.collect()}
    assert hit and got == want
