"""Small hand-worked cases for the exact rules of each job."""

import re

import pytest
from pyspark.sql import functions as F

from adlytics.functions.kpi import BILLED, EXCLUSIVE
from adlytics.functions.text import (
    is_blank,
    parse_double_or_zero,
    parse_int_or_zero,
    split_drop_trailing,
    utf16_length,
)
from adlytics.operators import audits, graph, identity, poi, reports, tags
from adlytics.sources import dictionaries, geocode, ingest
from adlytics.sources import profile_store as store_ops
from events import make_events, numbered

KPI_ROWS = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    (1, 3, 1, 1, 1, 1, 5, 2000.0, 1000.0),
    (1, 2, 1, 1, 0, 1, 1, 4000.0, 3000.0),
    (2, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    (3, 0, 1, 1, 0, 1, 0, 8000.0, 5000.0),
    (1, 4, 0, 1, 1, 1, 5, 16000.0, 9000.0),
    (2, 1, 1, 1, 0, 0, 0, 0.0, 0.0),
    (3, 1, 1, 0, 0, 0, 0, 0.0, 0.0),
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
]
KPI_COLS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]


def kpi_events(spark):
    return make_events(spark, [dict(zip(KPI_COLS, r)) for r in KPI_ROWS])


@pytest.mark.parametrize(
    "rules, expected",
    [
        (BILLED, (4, 3, 1, 1, 2, 1, 1, 14.0, 9.0)),
        (EXCLUSIVE, (4, 3, 1, 1, 1, 2, 2, 4.0, 3.0)),
    ],
)
def test_kpi_rule_sets(spark, rules, expected):
    row = reports.kpi_report(kpi_events(spark), [], rules).collect()[0]
    assert tuple(row) == expected


def test_kpi_null_inputs(spark):
    events = make_events(spark, [{"requestmode": None, "iseffective": 1, "isbilling": 1, "isbid": None, "iswin": 1,
                                  "adorderid": 1, "winprice": None, "adpayment": 2000.0}])
    billed = reports.kpi_report(events, [], BILLED).collect()[0]
    exclusive = reports.kpi_report(events, [], EXCLUSIVE).collect()[0]
    # Billed: the NULL price adds nothing, the payment counts.
    assert (billed["ad_cost"], billed["ad_payment"]) == (0.0, 2.0)
    # Exclusive: NULL isbid reads as 0, so the row is a paid win of order 1.
    assert (exclusive["ad_cost"], exclusive["ad_payment"]) == (0.0, 2.0)
    assert exclusive["bid_num_success"] == 0


def test_event_flags_sum_to_report(spark):
    ev = kpi_events(spark)
    flags = reports.event_kpi_flags(ev).agg(*[F.sum(c) for c in ["request_num_total", "ad_num_show", "ad_cost"]]).collect()[0]
    assert tuple(flags) == (4, 2, 4.0)


def test_ingest_field_counts_and_numbers(spark):
    base = ["x"] * 85

    def line(fields):
        return ",".join(fields)

    ok = list(base)
    ok[1], ok[2], ok[3] = "+7", "007", "-7"
    bad_ints = list(base)
    bad_ints[1], bad_ints[2], bad_ints[3], bad_ints[4], bad_ints[7] = " 7", "7.0", "x", "", "2147483648"
    doubles = list(base)
    doubles[9], doubles[10], doubles[40], doubles[41], doubles[44] = " 1.5 ", "1e3", "1.5d", "inf", "x"
    lines = [
        line(base[:84]),  # 84 fields: dropped
        line(ok),
        line(base + ["extra"]),  # 86 fields: kept, last ignored
        "",
        "," * 84,
        "," * 90,  # only commas: dropped however many
        line(bad_ints),
        line(doubles),
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    typed = ingest.ingest_ad_log(df).collect()
    assert len(typed) == 4
    assert (typed[0]["advertisersid"], typed[0]["adorderid"], typed[0]["adcreativeid"]) == (7, 7, -7)
    assert [typed[2][c] for c in ["advertisersid", "adorderid", "adcreativeid", "adplatformproviderid", "putinmodeltype"]] == [0] * 5
    assert [typed[3][c] for c in ["adprice", "adppprice", "bidprice", "winprice", "rate"]] == [1.5, 1000.0, 1.5, 0.0, 0.0]
    dropped = ingest.dropped_log_lines(df).collect()
    assert sorted(r["n_fields"] for r in dropped) == [1, 84, 85, 91]
    assert ingest.split_log_lines(df).count() + len(dropped) == len(lines)


def test_quoted_field_is_split(spark):
    fields = ["x"] * 85
    fields[14] = '"a,b"'
    df = spark.createDataFrame([(",".join(fields),)], "value string")
    row = ingest.ingest_ad_log(df).collect()[0]
    assert row["appname"] == '"a' and row["uuid"] == 'b"'


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("a;b;",), (";",), ("",), (None,), ("　\t ",), ("😀😀",), ("x",)], "s string"
    )
    out = df.select(
        split_drop_trailing(F.col("s"), ";").alias("tok"), is_blank(F.col("s")).alias("blank"),
        utf16_length(F.col("s")).alias("n"),
    ).collect()
    assert [r["tok"] for r in out] == [["a", "b"], [], [""], None, ["　\t "], ["😀😀"], ["x"]]
    assert [r["blank"] for r in out] == [False, False, True, True, True, False, False]
    assert out[5]["n"] == 4


def test_number_parsers(spark):
    df = spark.createDataFrame([("+7",), ("007",), (" 7",), ("7.0",), ("2147483648",), ("NaN",), ("nan",), ("0x1p3",)], "s string")
    out = df.select(parse_int_or_zero(F.col("s")).alias("i"), parse_double_or_zero(F.col("s")).alias("d")).collect()
    assert [r["i"] for r in out] == [7, 7, 0, 0, 0, 0, 0, 0]
    d = [r["d"] for r in out]
    assert d[:5] == [7.0, 7.0, 7.0, 7.0, 2147483648.0]
    assert d[5] != d[5] and d[6] == 0.0 and d[7] == 8.0


def profile_case(spark):
    events = make_events(spark, [{
        "imei": "1", "mac": "m", "adspacetype": 9, "adspacetypename": "banner", "appid": "a",
        "appname": "Logged", "adplatformproviderid": 0, "provincename": "北京市", "cityname": "北京市",
        "keywords": "ab|news|news|the|ninechars",
    }])
    app_dict = spark.createDataFrame([("a", "Reader")], "appid string, appname string")
    stop = spark.createDataFrame([("the",)], "word string")
    return events, app_dict, stop


def test_profile_golden_case(spark):
    events, app_dict, stop = profile_case(spark)
    got = {(r["user_id"], r["tag"]): r["weight"] for r in tags.user_profiles(events, app_dict, stop).collect()}
    assert got == {
        ("IM:1", "LC09"): 1, ("IM:1", "LNbanner"): 1, ("IM:1", "APPReader"): 1,
        ("IM:1", "CN0"): 1, ("IM:1", "Knews"): 2, ("IM:1", "APP北京市"): 2,
    }


@pytest.mark.parametrize("slot, tag", [(10, "LC10"), (100, "LC100"), (0, None), (-1, None), (None, None)])
def test_ad_slot_codes(spark, slot, tag):
    events = make_events(spark, [{"adspacetype": slot, "adspacetypename": " "}])
    got = [r["tag"] for r in tags.single_tagger(events, tags.ad_slot_tags).collect()]
    assert got == ([tag] if tag else [])


def test_app_name_resolution(spark):
    events = make_events(spark, [{"appid": "a", "appname": "Logged"}, {"appid": "b", "appname": "Logged"}, {"appid": None, "appname": "N"}])
    app_dict = spark.createDataFrame([("a", ""), ("c", "C")], "appid string, appname string")
    named = tags.resolve_app_name(events, app_dict).orderBy("sessionid").collect()
    assert [r["resolved_appname"] for r in named] == ["", "Logged", "N"]
    got = sorted(r["tag"] for r in tags.single_tagger(tags.resolve_app_name(events, app_dict), tags.app_tags()).collect())
    assert got == ["APPLogged", "APPN"]


def test_device_tags_and_missing_fallback(spark):
    events = make_events(spark, [{"client": 1, "networkmannername": "Wifi", "ispname": "移动"}])
    dd = spark.createDataFrame(
        [("1", "D1"), ("4", "D4"), ("WIFI", "NW"), ("NETWORKOTHER", "NO"), ("OPERATOROTHER", "OO")], "key string, code string"
    )
    got = sorted(r["tag"] for r in tags.single_tagger(tags.with_device_codes(events, dd), tags.device_tags).collect())
    assert got == ["操作系统D1", "联网方NO", "运营商OO"]
    with pytest.raises(ValueError):
        tags.with_device_codes(events, dd.where("key <> 'OPERATOROTHER'"))


def test_identity_golden_case(spark):
    rows = [
        {"imei": "1", "mac": "m", "adplatformproviderid": 1},
        {"mac": "m", "idfa": "f", "adplatformproviderid": 1},
        {"idfa": "f", "adplatformproviderid": 1},
        {"imei": "Aa", "adplatformproviderid": 1},
        {"imei": "BB", "adplatformproviderid": 1},
        {"mac": "1", "adplatformproviderid": 1},
        {"imei": " ", "adplatformproviderid": 1},
    ]
    events = make_events(spark, rows)
    app_dict = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    merged = {(r["component"], r["tag"]): r["weight"] for r in identity.identity_merge(events, app_dict, stop).collect()}
    assert merged[("ID: f", "CN1")] == 3
    for m in ["IM: 1", "MC: m", "ID: f"]:
        assert merged[("ID: f", m)] == 0
    assert merged[("IM: Aa", "CN1")] == 1 and merged[("IM: BB", "CN1")] == 1 and merged[("MC: 1", "CN1")] == 1
    assert {c for c, _ in merged} == {"ID: f", "IM: Aa", "IM: BB", "MC: 1"}


def test_poi_golden_case(spark):
    # Geocoder replies invented for the test.
    lines = [
        '{"status":"1","regeocode":{"pois":[{"businessarea":"X","type":"a;b;"},{"businessarea":[],"type":"a"}]}}',
        '{"status":1,"regeocode":{"pois":[5,{"businessarea":"X","type":"b;c|d"},{"businessarea":" ","type":[]}]}}',
        '{"status":"0","regeocode":{"pois":[{"businessarea":"Z","type":"z"}]}}',
        '{"status":1,"regeocode":{"pois":[{"businessarea":"Q"',
        '{"status":1}',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    pois = geocode.poi_explode(geocode.successful_responses(df))
    assert {tuple(r) for r in poi.poi_area_counts(pois).collect()} == {("X", 2)}
    assert {tuple(r) for r in poi.poi_type_counts(pois).collect()} == {("a", 2), ("b", 2), ("c|d", 1), ("[]", 1)}
    assert geocode.unparsable_lines(df).count() == 1
    assert geocode.geocode_load(df).count() == 3


def test_device_id_coverage_of_an_empty_log(spark):
    rows = audits.device_id_coverage(make_events(spark, [{}]).limit(0)).collect()
    assert len(rows) == 15 and {tuple(r)[1:] for r in rows} == {(0, 0, 0)}


def test_property_graph_case(spark):
    v = spark.createDataFrame([(11, "Ines", "postdoc"), (14, "Teo", "staff"), (20, "Mara", "postdoc"), (31, None, "Postdoc"), (40, "Ola", None)],
                              "vid bigint, name string, role string")
    e = spark.createDataFrame([(40, 11, "pi"), (31, 20, None), (20, 20, "pi"), (11, 14, "pi"), (14, 11, "coauthor"), (14, 11, "coauthor")], "src bigint, dst bigint, label string")
    assert graph.property_graph_counts(v, e).collect()[0].asDict() == {"postdoc_vertices": 2, "descending_edges": 4}
    e2 = e.unionByName(spark.createDataFrame([(52, 11, "pi")], e.schema))
    built = {r["vid"]: (r["name"], r["role"]) for r in graph.graph_build(v, e2).collect()}
    assert built[52] == ("John Doe", "Missing") and len(built) == 6
    assert graph.graph_edge_count(e2).collect()[0]["ct"] == 5


def test_profile_store_upsert_case(spark):
    schema = "user_id string, tags array<struct<tag:string,weight:bigint>>"
    store = spark.createDataFrame([("u1", [("a", 1), ("b", 2)]), ("u2", [("a", 1), ("a", 2)]), ("u4", None)], schema)
    incoming = spark.createDataFrame([("u1", "c", 5), ("u3", "a", 1)], "user_id string, tag string, weight bigint")
    once = store_ops.profile_store_upsert(store, incoming)
    got = {r["user_id"]: dict(r["tags"]) for r in once.collect()}
    assert got == {"u1": {"c": 5}, "u2": {"a": 3}, "u3": {"a": 1}, "u4": {}}
    twice = {r["user_id"]: dict(r["tags"]) for r in store_ops.profile_store_upsert(once, incoming).collect()}
    assert twice == got
    status = {r["user_id"]: r["status"] for r in store_ops.profile_store_diff(store, incoming).collect()}
    assert status == {"u1": "replaced", "u2": "kept", "u3": "added", "u4": "kept"}


def test_dictionary_last_line_wins(spark):
    lines = numbered(spark, ["1\tOld\tp\tc\tA1\tu\t5", "2\tNew\tp\tc\tA1\tu\t5", "3\tFour\tp\tA2", "", "4\t\tp\tc\tA3\r"])
    got = {r["appid"]: r["appname"] for r in dictionaries.app_dict_load(lines).collect()}
    assert got == {"A1": "New", "A3\r": ""}
    conflicts = dictionaries.app_dict_conflicts(lines).collect()
    assert [tuple(r) for r in conflicts] == [("A1", 2, 2, "New")]
    sw = dictionaries.stopwords_load(numbered(spark, ["the\tx", "The", "the", "", "news "])).collect()
    assert sorted(r["word"] for r in sw) == ["", "The", "news ", "the"]


def test_raw_text_to_parquet_and_json_again_and_again(spark, scratch):
    from adlytics.plans.ingest import ingest_ad_log_to_parquet
    from adlytics.sources.snapshots import read_latest

    fields = ["1"] * 85
    fields[0] = "s1"
    lines = [",".join(fields), ",".join(fields[:84]), ",".join(fields) + ",extra\r"]
    with pytest.raises(FileNotFoundError):
        read_latest(spark, f"{scratch}/typed")
    for rerun, count in ((0, 2), (1, 4)):
        src = f"{scratch}/raw{rerun}"
        spark.createDataFrame([(v,) for v in lines * (rerun + 1)], "value string").coalesce(1).write.text(src)
        typed = ingest_ad_log_to_parquet(spark, src, f"{scratch}/typed", json_path=f"{scratch}/json")
        assert typed.count() == count
        back = read_latest(spark, f"{scratch}/json", "json", typed.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, typed.collect()))
        assert read_latest(spark, f"{scratch}/typed").count() == count


def test_region_exports_are_replaced_by_a_rerun(spark, data_root, scratch):
    from adlytics.plans import reports
    from adlytics.sources.snapshots import read_latest

    for dataset in ("sf0.001", "odd"):
        text = reports.region_count_text_export(spark, f"{data_root}/{dataset}", f"{scratch}/text")
        rows = reports.region_count_partitioned_export(spark, f"{data_root}/{dataset}", f"{scratch}/folders")
        assert read_latest(spark, f"{scratch}/text", "text").count() == text.count()
        again = read_latest(spark, f"{scratch}/folders", "json", reports.REGION_COUNT_SCHEMA)
        assert sorted(map(repr, again.select(rows.columns).collect())) == sorted(map(repr, rows.collect()))


def test_upsert_reads_the_log_once(spark, data_root):
    from adlytics.plans import inputs, profiles

    folder = f"{data_root}/sf0.001"
    plan = store_ops.profile_store_upsert(inputs.profile_store(spark, folder), profiles.user_profiles(spark, folder))
    files = plan._jdf.queryExecution().executedPlan().toString()
    assert files.count("keywords") > 0 and len(re.findall(r"FileScan parquet \[.*keywords", files)) == 1


def test_poi_fields_keep_key_order_and_digits(spark):
    made_up = '{"status": "1", "regeocode": {"location": "1.50,-2", "pois": [7, "{}", null, {"type": 1e3, "businessarea": {"b": 1.50, "a": [-0, "x 1.0, 2"]}}, '
    made_up += '{"businessarea": "3.10 \\"4\\"", "type": []}, {"type": null}]}}'
    rows = geocode.poi_explode(spark.createDataFrame([(made_up,)], "value string"), with_location=True)
    assert sorted(map(tuple, rows.collect()), key=repr) == [
        ('3.10 "4"', "[]", "1.50,-2"), ('{"b":1.50,"a":[-0,"x 1.0, 2"]}', "1e3", "1.50,-2"), (None, None, "1.50,-2"),
    ]


def test_a_response_that_repeats_a_key_is_set_aside(spark):
    lines = spark.createDataFrame([('{"status":1,"status":0}',), ('{"status":1}',)], "value string")
    assert [r["value"] for r in geocode.geocode_load(lines).collect()] == ['{"status":1}']
    assert [r["value"] for r in geocode.unparsable_lines(lines).collect()] == ['{"status":1,"status":0}']


def test_raw_dictionary_files_keep_line_order(spark, scratch):
    from adlytics.sources.tables import read_numbered_lines

    folder = f"{scratch}/dict"
    lines = [f"{i}\tname{i}\tp\tc\tA{i % 3}\tu\t5" for i in range(300)]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(folder)
    got = {r["appid"]: r["appname"] for r in dictionaries.app_dict_load(read_numbered_lines(spark, folder)).collect()}
    assert got == {"A0": "name297", "A1": "name298", "A2": "name299"}


def test_log_scan_exposes_sql_view(spark, data_root):
    from adlytics.sources.tables import log_scan, table_path

    df = log_scan(spark, table_path(f"{data_root}/sf0.001", "ad_events"), view="ad")
    n = spark.sql("SELECT count(*) AS n FROM ad WHERE requestmode = 1").collect()[0]["n"]
    assert n == df.where("requestmode = 1").count()


def test_partitioned_export_round_trip(spark, scratch):
    from adlytics.sources import sinks

    counts = spark.createDataFrame(
        [(3, "007", "a/b"), (2, " ", "x"), (1, "", "y"), (4, None, "z"), (5, "北京", "北京")],
        "ct bigint, provincename string, cityname string",
    )
    sinks.sink_json_partitioned(counts, f"{scratch}/out", ["provincename", "cityname"])
    back = spark.read.schema("ct bigint, provincename string, cityname string").json(f"{scratch}/out")
    got = sorted((r["ct"], r["provincename"], r["cityname"]) for r in back.collect())
    assert got == [(1, None, "y"), (2, " ", "x"), (3, "007", "a/b"), (4, None, "z"), (5, "北京", "北京")]


def test_single_file_report_keeps_province_order(spark, data_root, scratch):
    import glob
    import json

    from adlytics.plans.reports import region_count_report

    out = f"{scratch}/report"
    region_count_report(spark, f"{data_root}/sf0.001", out_dir=out).collect()
    rows = region_count_report(spark, f"{data_root}/odd", out_dir=out).collect()
    from adlytics.sources.snapshots import latest_snapshot

    newest = latest_snapshot(spark, out)
    assert newest[0] == 1
    files = glob.glob(f"{newest[1]}/part-*.json")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        written = [json.loads(line).get("provincename") for line in fh]
    assert written == [r["provincename"] for r in rows]
    assert written == sorted(written, key=lambda p: (p is not None, p or ""))


def test_app_tags_follow_the_published_lookup(spark, data_root, scratch):
    from compare import diff, spark_rows

    from adlytics.plans import inputs
    from adlytics.plans.stores import app_dict_publish, app_tags_from_store

    d = f"{data_root}/odd"
    root = f"{scratch}/lookup"
    published = app_dict_publish(spark, d, lookup_root=root)
    again = app_dict_publish(spark, d, lookup_root=root)
    assert diff(spark_rows(again), spark_rows(published)) == ""
    got = app_tags_from_store(spark, d, lookup_root=root)
    want = tags.single_tagger(tags.resolve_app_name(inputs.ad_log(spark, d), again), tags.app_tags())
    assert diff(spark_rows(got), spark_rows(want)) == ""
    assert diff(spark_rows(got), spark_rows(app_tags_from_store(spark, d))) != ""
