"""The keyed profile store and the published app-name lookup.

Both are key-value tables that later runs update by key: a user's whole tag
list, or an app's name, is replaced while every other key survives.  They
are kept as versioned Parquet snapshots (see
:mod:`adlytics.sources.snapshots`); an update reads the newest snapshot,
merges with joins, and writes the next one.  Re-applying the same update
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot

STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("tags", T.MapType(T.StringType(), T.LongType()), True),
    ]
)
LOOKUP_SCHEMA = T.StructType(
    [T.StructField("appid", T.StringType(), True), T.StructField("appname", T.StringType(), True)]
)


def _tag_entries(store: DataFrame) -> DataFrame:
    """``(user_id, tag, weight)`` for every element of every stored list or map."""
    dtype = store.schema["tags"].dataType
    if isinstance(dtype, T.MapType):
        return store.select("user_id", F.explode("tags").alias("tag", "weight"))
    return store.select("user_id", F.inline("tags")).select("user_id", "tag", "weight")


def profile_store_scan(store: DataFrame) -> DataFrame:
    """Stored profiles in long form: one row per user and distinct tag.

    Accepts a store whose ``tags`` are a list of ``(tag, weight)`` structs or
    a map.  NULL or empty lists, NULL elements and NULL tags give no rows; a
    NULL weight adds nothing.
    """
    entries = _tag_entries(store).where(F.col("tag").isNotNull())
    if isinstance(store.schema["tags"].dataType, T.MapType):
        # Map keys are already unique per user: no regrouping, no shuffle.
        return entries.select(
            "user_id", "tag", F.coalesce(F.col("weight"), F.lit(0)).cast("bigint").alias("weight")
        )
    return entries.groupBy("user_id", "tag").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight")
    )


def _as_map(long_rows: DataFrame) -> DataFrame:
    """Long rows ``(user_id, tag, weight)`` to ``(user_id, tags map)``, tags sorted."""
    return long_rows.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "weight")))).alias("tags")
    )


def profile_store_upsert(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """The store after replacing each incoming user's whole tag list.

    ``incoming`` is long form ``(user_id, tag, weight)`` with one row per
    user and tag.  An incoming user's map holds exactly its incoming tags;
    every other stored user keeps its tags, summed per distinct tag (a NULL
    list becomes an empty map).  One full outer join merges the two, so each
    side is computed once.
    """
    if isinstance(store.schema["tags"].dataType, T.MapType):
        # A store written by this module already holds one summed weight per tag.
        stored = store.select("user_id", F.col("tags").alias("stored"))
    else:
        entries = store.select("user_id", F.explode_outer("tags").alias("entry")).groupBy("user_id", "entry.tag").agg(
            F.coalesce(F.sum("entry.weight"), F.lit(0)).cast("bigint").alias("weight")
        )
        # collect_list skips NULLs, so a user without tags keeps an empty map.
        entry = F.when(F.col("tag").isNotNull(), F.struct("tag", "weight"))
        stored = entries.groupBy("user_id").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("stored"))
    empty = F.create_map().cast("map<string,bigint>")
    return stored.join(_as_map(incoming), "user_id", "full_outer").select(
        "user_id", F.coalesce("tags", "stored", empty).alias("tags")
    )


def profile_store_diff(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """How an upsert of ``incoming`` treats each user: added, replaced or kept."""
    stored = store.select("user_id").distinct().withColumn("stored", F.lit(True))
    new = incoming.select("user_id").distinct().withColumn("incoming", F.lit(True))
    both = stored.join(new, "user_id", "full_outer")
    status = (
        F.when(F.col("stored") & F.col("incoming"), "replaced")
        .when(F.col("incoming"), "added")
        .otherwise("kept")
    )
    return both.select("user_id", status.alias("status"))


def app_dict_publish(published: DataFrame, app_dict: DataFrame) -> DataFrame:
    """The app-name lookup after publishing a dictionary into it.

    A dictionary ID takes its dictionary name (even an empty one); any other
    published ID keeps its name.
    """
    kept = published.select("appid", "appname").join(app_dict.select("appid"), "appid", "left_anti")
    return kept.unionByName(app_dict.select("appid", "appname"))


class SnapshotTable:
    """A key-value table kept as versioned snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def current(self, initial: DataFrame | None = None) -> DataFrame:
        """The newest snapshot; ``initial`` (or an empty table) when none exists."""
        snap = latest_snapshot(self.spark, self.root)
        if snap is not None:
            return read_snapshot(self.spark, snap[1])
        if initial is not None:
            return initial
        return self.spark.createDataFrame([], self.schema)

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot and return it read back."""
        _, path = write_snapshot(df, self.root)
        return read_snapshot(self.spark, path)
