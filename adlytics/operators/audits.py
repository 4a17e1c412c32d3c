"""Data-quality audits and small analyses over the log and the profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.text import is_whitespace_only, not_blank, split_drop_trailing
from adlytics.operators.lookup import lookup_join
from adlytics.schema import AD_LOG_COLUMNS, ID_COLUMN_NAMES


def unmatched_app_ids(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """``(appid, events, logged_names)`` for log app IDs the dictionary lacks."""
    # Count per (app, name) first, then per app: one partially aggregated
    # shuffle instead of duplicating rows for a distinct count.  The
    # dictionary then meets one row per app.
    per_name = log.where(F.col("appid").isNotNull()).groupBy("appid", "appname").agg(F.count(F.lit(1)).alias("n"))
    per_app = per_name.groupBy("appid").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("appname").alias("logged_names"),
    )
    ids = app_dict.select(F.col("appid").alias("_dict_appid"))
    return lookup_join(per_app, ids, "appid", "_dict_appid", "left_anti")


def duplicate_session_audit(log: DataFrame) -> DataFrame:
    """``(sessionid, rows, distinct_rows, exact_repeats)`` for shared session IDs.

    Rows are compared on all 85 columns with NULL equal to NULL by grouping
    on every column; the repeats of one row collapse in the map-side partial
    aggregate, and a session with many distinct rows is spread over tasks
    until the second, per-session aggregate.
    """
    per_row = log.groupBy(*AD_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("sessionid")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            "sessionid",
            "rows",
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        )
    )


def device_id_coverage(log: DataFrame) -> DataFrame:
    """``(column_name, non_blank_rows, distinct_values, whitespace_only_rows)`` per ID column.

    The 15 columns are unpivoted right after the scan and aggregated
    together, so the log is read once.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in ID_COLUMN_NAMES]
    )
    # Count each (column, value) first, so a placeholder ID repeated on a
    # third of the rows collapses map-side; the per-column totals then come
    # from one row per distinct value.
    per_value = log.select(F.inline(pairs)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    usable = not_blank(F.col("v"))
    found = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(usable, F.col("n"))), F.lit(0)).cast("bigint").alias("non_blank_rows"),
        F.count_if(usable).alias("distinct_values"),
        F.coalesce(F.sum(F.when(is_whitespace_only(F.col("v")), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("whitespace_only_rows"),
    )
    # An empty log still has its 15 ID columns.
    names = log.sparkSession.createDataFrame([(c,) for c in ID_COLUMN_NAMES], "column_name string")
    return names.join(found, "column_name", "left").fillna(0)


def keyword_tokens(log: DataFrame) -> DataFrame:
    """Per event, its keyword tokens: ``|``-split, trailing empty tokens dropped."""
    kw = F.col("keywords")
    return log.where(not_blank(kw)).select(split_drop_trailing(kw, "|").alias("tokens"))


def keyword_token_counts(log: DataFrame) -> DataFrame:
    """``(token, ct, rows)``: occurrences of each token and rows containing it.

    One explode carries both an occurrence marker for every token and a
    row marker for each distinct token of the row, so one scan and one
    aggregation give both counts.
    """
    toks = keyword_tokens(log)
    shape = "array<struct<token:string,o:int,r:int>>"
    every = F.col("tokens")
    distinct = F.array_distinct("tokens")
    entries = F.concat(
        F.arrays_zip(every, F.array_repeat(F.lit(1), F.size(every)), F.array_repeat(F.lit(0), F.size(every))).cast(shape),
        F.arrays_zip(distinct, F.array_repeat(F.lit(0), F.size(distinct)), F.array_repeat(F.lit(1), F.size(distinct))).cast(shape),
    )
    return (
        toks.select(F.inline(entries))
        .groupBy("token")
        .agg(F.sum("o").cast("bigint").alias("ct"), F.sum("r").cast("bigint").alias("rows"))
    )


def tag_audience_sizes(profiles: DataFrame) -> DataFrame:
    """``(tag, users, total_weight)`` over profiles with one row per user and tag."""
    return profiles.groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("bigint").alias("total_weight")
    )


def user_top_tags(profiles: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, tag, weight)``: each user's ``k`` heaviest tags.

    Ranked by weight descending, then tag ascending.  Spark applies the
    ``rank <= k`` limit inside each map task before the shuffle, so a user
    with a very large profile ships at most ``k`` rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("weight").desc(), F.col("tag").asc())
    return (
        profiles.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "tag", "weight")
    )
