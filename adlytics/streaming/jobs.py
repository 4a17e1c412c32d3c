"""Structured Streaming jobs that keep reports, profiles and identities current.

Each job reads its source as a file stream, processes everything available
in micro-batches (``availableNow``) and returns the result table read back
as a batch DataFrame.  State lives in the checkpoint and result folders, so
running the job again on the same folders after new files arrive picks up
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.functions.kpi import BILLED, COUNT_METRICS, METRICS, MONEY_METRICS, kpi_aggregates
from adlytics.functions.times import hour_start, micros_of
from adlytics.operators import identity, poi, tags
from adlytics.operators.components import connected_components
from adlytics.sources import geocode, tables
from adlytics.operators.lookup import sized_broadcast
from adlytics.sources.snapshots import new_run_dir
from adlytics.streaming.common import KeyedResultTable, parquet_stream, run_until_caught_up

_KPI_FIELDS = [T.StructField(m, T.LongType()) for m in COUNT_METRICS] + [
    T.StructField(m, T.DoubleType()) for m in MONEY_METRICS
]


def _folders(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or new_run_dir(spark, job)
    return f"{base}/checkpoint", f"{base}/result"


def stream_kpi_region_billed(
    spark: SparkSession,
    events_path: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Billed KPIs per province and city, kept current as log files arrive.

    A stateful streaming aggregation holds the running totals (one row per
    region); each micro-batch replaces the changed regions in the result
    table.
    """
    checkpoint, result = _folders(spark, "stream_kpi_region_billed", work_dir)
    keys = ["provincename", "cityname"]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys] + _KPI_FIELDS)
    table = KeyedResultTable(spark, result, keys, schema)
    events = parquet_stream(spark, events_path, max_files_per_trigger)
    totals = events.groupBy(*keys).agg(*kpi_aggregates(BILLED))
    run_until_caught_up(totals, checkpoint, lambda df, n: table.replace_rows(df, n))
    return table.current()


def stream_hourly_kpi_late(
    spark: SparkSession,
    events_path: str,
    work_dir: str | None = None,
    lateness: str = "3 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Billed KPIs per request hour, accepting events up to ``lateness`` late.

    Request time is ``requestdate`` when it is a valid ``yyyy-MM-dd
    HH:mm:ss`` text; rows without one are skipped.  The watermark trails the
    latest request time seen by ``lateness``: an hour's totals stay open
    until the watermark passes its end, and events for hours already closed
    are dropped by Spark rather than reopening them.
    """
    checkpoint, result = _folders(spark, "stream_hourly_kpi_late", work_dir)
    schema = T.StructType(
        [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType())]
        + _KPI_FIELDS
    )
    table = KeyedResultTable(spark, result, ["window_start"], schema)
    events = parquet_stream(spark, events_path, max_files_per_trigger)
    well_formed = F.col("requestdate").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    timed = events.withColumn(
        "request_time", F.when(well_formed, F.try_to_timestamp("requestdate", F.lit("yyyy-MM-dd HH:mm:ss")))
    ).where(F.col("request_time").isNotNull())
    hourly = (
        timed.withWatermark("request_time", lateness)
        .groupBy(F.window("request_time", "1 hour"))
        .agg(*kpi_aggregates(BILLED))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *METRICS,
        )
    )
    run_until_caught_up(hourly, checkpoint, lambda df, n: table.replace_rows(df, n))
    return table.current()


def stream_user_profiles(
    spark: SparkSession,
    events_path: str,
    app_dict: DataFrame,
    stopwords: DataFrame,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Tag profiles accumulated from a stream of log events.

    Each micro-batch tags its events against the static dictionaries, sums
    its own ``(user_id, tag)`` weights, and adds them to the stored profile
    table.  The store itself is the running state, so no second copy of
    every profile is kept in the streaming state store.  Returns the store
    in long form ``(user_id, tag, weight)``.
    """
    checkpoint, result = _folders(spark, "stream_user_profiles", work_dir)
    schema = T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("tag", T.StringType()),
            T.StructField("weight", T.LongType()),
        ]
    )
    table = KeyedResultTable(spark, result, ["user_id", "tag"], schema)
    events = parquet_stream(spark, events_path, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        increments = tags.user_profiles(batch, app_dict, stopwords)
        table.add_rows(increments, ["weight"], batch_id)

    run_until_caught_up(events, checkpoint, merge, output_mode="append")
    return table.current()


def stream_poi_type_counts(
    spark: SparkSession,
    lines_path: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Running POI category token counts over a stream of geocoder lines.

    Unparsable lines never stop the stream: they are counted as a side
    output.  Returns ``(counts (type, ct), unparsable (lines))``.
    """
    checkpoint, result = _folders(spark, "stream_poi_type_counts", work_dir)
    schema = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("ct", T.LongType()),
        ]
    )
    table = KeyedResultTable(spark, result, ["kind", "type"], schema)
    lines = parquet_stream(spark, lines_path, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = geocode.parse_responses(batch).persist()
        try:
            tokens = poi.poi_type_counts(geocode.poi_explode(parsed.where("ok"))).select(
                F.lit("token").alias("kind"), "type", "ct"
            )
            bad = parsed.where(~F.col("parsed")).agg(F.count(F.lit(1)).alias("ct")).select(
                F.lit("unparsable").alias("kind"), F.lit(None).cast("string").alias("type"), "ct"
            )
            table.add_rows(tokens.unionByName(bad), ["ct"], batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(lines, checkpoint, merge, output_mode="append")
    current = table.current()
    counts = current.where(F.col("kind") == "token").select("type", "ct")
    unparsable = current.where(F.col("kind") == "unparsable").select(F.col("ct").alias("lines"))
    return counts, unparsable


def stream_identity_components(
    spark: SparkSession,
    events_path: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Identity components maintained incrementally as log events arrive.

    The label table ``(id, component)`` is persisted between micro-batches.
    Each batch solves only a small graph: its own links plus, for every ID
    it touches, a link to that ID's current label.  Because a label is the
    smallest ID of its component, solving this graph gives every touched
    component its new label.  The resulting old-to-new label map is then
    applied to the whole table in one join.  Components the batch does not
    touch, however large, are never re-solved.
    """
    checkpoint, result = _folders(spark, "stream_identity_components", work_dir)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("component", T.StringType())])
    table = KeyedResultTable(spark, result, ["id"], schema)
    events = parquet_stream(spark, events_path, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.already_written(batch_id):
            return
        labels = table.previous(batch_id)
        new_edges = identity.identity_edges(batch).persist()
        touched_ids = (
            new_edges.select(F.col("src").alias("id"))
            .unionByName(new_edges.select(F.col("dst").alias("id")))
            .distinct()
        )
        current = touched_ids.join(labels, "id", "left").select(
            "id", F.coalesce(F.col("component"), F.col("id")).alias("old")
        )
        small = new_edges.unionByName(current.select(F.col("id").alias("src"), F.col("old").alias("dst")))
        solved = connected_components(small)
        label_map = sized_broadcast(
            current.select("old").distinct().join(solved, F.col("old") == solved["id"]).select(
                "old", F.col("component").alias("new")
            )
        )
        relabelled = labels.join(label_map, labels["component"] == label_map["old"], "left").select(
            "id", F.coalesce(F.col("new"), F.col("component")).alias("component")
        )
        added = solved.join(labels, "id", "left_anti")
        table.write(relabelled.unionByName(added), batch_id)
        new_edges.unpersist()

    run_until_caught_up(events, checkpoint, merge, output_mode="append")
    return table.current()


def stream_click_rate(
    spark: SparkSession,
    impressions_path: str,
    clicks_path: str,
    work_dir: str | None = None,
    click_within_minutes: int = 60,
    lateness: str = "30 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly click rates per campaign from two streams: impressions and clicks.

    An impression is clicked if a click comes from its own time to
    ``click_within_minutes`` later.  The streams are joined with state on both
    sides, so either may run ahead.  State is kept until the watermark, which
    trails the latest time seen by ``lateness``, shows that no partner can
    come any more; rows later than that are dropped.  Each micro-batch adds
    its counts to the result tables.
    """
    base = work_dir or new_run_dir(spark, "stream_click_rate")
    keys = ["campaign", "window_start"]

    def counts(name: str) -> KeyedResultTable:
        return KeyedResultTable(spark, f"{base}/{name}", keys, T.StructType.fromDDL("campaign string, window_start timestamp_ntz, n bigint"))

    def adds_to(table: KeyedResultTable):
        return lambda batch, n: table.add_rows(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), ["n"], n)

    shown = parquet_stream(spark, impressions_path, max_files_per_trigger).select(
        "imp_id", "campaign", hour_start(F.col("imp_time")).alias("window_start"), _instant("imp_time").alias("shown_at")
    )
    clicks = parquet_stream(spark, clicks_path, max_files_per_trigger).where("imp_id is not null").select(
        F.col("imp_id").alias("clicked_id"), _instant("click_time").alias("clicked_at")
    )
    in_time = F.col("clicked_at").between(
        F.col("shown_at"), F.col("shown_at") + F.make_dt_interval(mins=F.lit(click_within_minutes))
    )
    clicked = (
        shown.withWatermark("shown_at", lateness)
        .join(clicks.withWatermark("clicked_at", lateness), (F.col("imp_id") == F.col("clicked_id")) & in_time)
        .select("imp_id", "shown_at", *keys)
        .dropDuplicates(["imp_id", "shown_at"])
    )
    all_shown, all_clicked = counts("impressions"), counts("clicked")
    run_until_caught_up(shown, f"{base}/checkpoint_impressions", adds_to(all_shown), output_mode="append")
    run_until_caught_up(clicked, f"{base}/checkpoint_clicks", adds_to(all_clicked), output_mode="append")
    hours = all_shown.current().withColumnRenamed("n", "impressions")
    rate = hours.join(all_clicked.current(), keys, "left").withColumn("clicked_impressions", F.coalesce("n", F.lit(0).cast("bigint")))
    return rate.select(*keys, "impressions", "clicked_impressions", (F.col("clicked_impressions") / F.col("impressions")).alias("ctr"))


def _instant(time: str):
    """A time without zone as the instant it would be in UTC: watermarks need instants."""
    return F.timestamp_micros(micros_of(F.col(time)))


def log_events_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.AD_EVENTS)


def geocode_lines_path(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.GEOCODE_RESPONSES)
