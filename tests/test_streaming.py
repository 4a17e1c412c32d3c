"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

import os

from pyspark.sql import functions as F

from adlytics.operators import identity, poi, reports, tags
from adlytics.plans import inputs
from adlytics.sources import geocode
from adlytics.streaming import jobs
from compare import diff, spark_rows


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in separate folders; return the folders."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64("sessionid" if "sessionid" in df.columns else "value")) % parts)
    out = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def stage(spark, sources: list[str], target: str) -> None:
    """Move staged part files into the streamed folder, one file per source."""
    os.makedirs(target, exist_ok=True)
    for i, src in enumerate(sources):
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.replace(f"{src}/{name}", f"{target}/batch{os.path.basename(src)}-{i}.parquet")


def test_region_kpis_stream_with_restart(spark, data_root, scratch):
    d = f"{data_root}/odd"
    log = inputs.ad_log(spark, d)
    parts = split_into_files(log, f"{scratch}/staged", 4)
    live = f"{scratch}/live"
    stage(spark, parts[:2], live)
    work = f"{scratch}/work"
    jobs.stream_kpi_region_billed(spark, live, work_dir=work, max_files_per_trigger=1)
    stage(spark, parts[2:], live)
    got = jobs.stream_kpi_region_billed(spark, live, work_dir=work, max_files_per_trigger=1)
    assert diff(spark_rows(got), spark_rows(reports.kpi_region(log))) == ""
    # Running again with nothing new changes nothing.
    again = jobs.stream_kpi_region_billed(spark, live, work_dir=work, max_files_per_trigger=1)
    assert diff(spark_rows(again), spark_rows(got)) == ""


def test_profiles_and_components_stream(spark, data_root, scratch):
    d = f"{data_root}/odd"
    log = inputs.ad_log(spark, d)
    live = f"{scratch}/live"
    stage(spark, split_into_files(log, f"{scratch}/staged", 3), live)
    app_dict, stop = inputs.app_dict(spark, d), inputs.stopwords(spark, d)
    got = jobs.stream_user_profiles(spark, live, app_dict, stop, work_dir=f"{scratch}/p", max_files_per_trigger=1)
    assert diff(spark_rows(got), spark_rows(tags.user_profiles(log, app_dict, stop))) == ""
    comps = jobs.stream_identity_components(spark, live, work_dir=f"{scratch}/c", max_files_per_trigger=1)
    assert diff(spark_rows(comps), spark_rows(identity.identity_components(log))) == ""


def test_poi_stream_counts_bad_lines(spark, data_root, scratch):
    d = f"{data_root}/odd"
    lines = inputs.geocode_lines(spark, d)
    live = f"{scratch}/live"
    stage(spark, split_into_files(lines, f"{scratch}/staged", 3), live)
    counts, bad = jobs.stream_poi_type_counts(spark, live, work_dir=f"{scratch}/w", max_files_per_trigger=1)
    want = poi.poi_type_counts(geocode.poi_explode(geocode.successful_responses(lines)))
    assert diff(spark_rows(counts), spark_rows(want)) == ""
    assert bad.collect()[0]["lines"] == geocode.unparsable_lines(lines).count()


def test_hourly_stream_drops_only_late_rows(spark, scratch):
    from events import make_events

    early = make_events(spark, [{"requestdate": "2024-01-01 10:15:00", "requestmode": 1, "processnode": 1}] * 2)
    later = make_events(spark, [{"requestdate": "2024-01-03 12:00:00", "requestmode": 1, "processnode": 1}])
    late = make_events(spark, [
        {"requestdate": "2024-01-01 10:30:00", "requestmode": 1, "processnode": 1},  # beyond the limit
        {"requestdate": "2024-01-03 11:10:00", "requestmode": 1, "processnode": 1},  # within it
        {"requestdate": "2024/01/03 11:10:00", "requestmode": 1, "processnode": 1},  # no valid time
    ])
    live = f"{scratch}/live"
    for i, df in enumerate([early, later, late]):
        df.coalesce(1).write.parquet(f"{scratch}/staged/part{i}")
        stage(spark, [f"{scratch}/staged/part{i}"], live)
        got = jobs.stream_hourly_kpi_late(spark, live, work_dir=f"{scratch}/w", lateness="1 hour")
    rows = {r["window_start"].strftime("%m-%d %H"): r["request_num_total"] for r in got.collect()}
    assert rows == {"01-01 10": 2, "01-03 11": 1, "01-03 12": 1}
