"""Building blocks for the streaming jobs: sources, keyed result tables, runs.

A streaming job writes its result table as snapshots keyed by micro-batch:
batch ``n`` reads the newest snapshot written for an earlier batch, merges
its own rows in, and writes snapshot ``n + 1``.  When a query restarts from
its checkpoint, Spark replays any batch whose commit was not recorded with
the same input, and the replay rebuilds the same snapshot from the same
predecessor, so no event is counted twice.  A snapshot that already
exists for the batch is left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.sources.snapshots import latest_snapshot, list_snapshots, read_snapshot, write_snapshot


def parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder of files, or one file).

    The schema is taken from the files present when the job starts; a
    stream must not infer its schema as files arrive.  A single file is
    streamed as its folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class KeyedResultTable:
    """A result table under ``root`` whose rows are replaced by key each batch."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.schema = schema

    def previous(self, batch_id: int) -> DataFrame:
        snap = latest_snapshot(self.spark, self.root, max_version=batch_id)
        if snap is None:
            return self.spark.createDataFrame([], self.schema)
        return read_snapshot(self.spark, snap[1])

    def already_written(self, batch_id: int) -> bool:
        return any(v == batch_id + 1 for v, _ in list_snapshots(self.spark, self.root))

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_snapshot(df.select(*self.schema.fieldNames()), self.root, version=batch_id + 1)

    def replace_rows(self, updates: DataFrame, batch_id: int) -> None:
        """Snapshot ``batch_id + 1``: the previous rows with ``updates`` replacing theirs by key."""
        if self.already_written(batch_id):
            return
        # The batch is read twice (anti join and union); keep it for the
        # duration of this write instead of recomputing the micro-batch.
        updates = updates.persist()
        try:
            prev = self.previous(batch_id)
            kept = prev.join(updates, _null_safe_on(prev, updates, self.keys), "left_anti")
            self.write(kept.unionByName(updates.select(*prev.columns)), batch_id)
        finally:
            updates.unpersist()

    def add_rows(self, increments: DataFrame, value_cols: Sequence[str], batch_id: int) -> None:
        """Snapshot ``batch_id + 1``: the previous rows plus ``increments``, summed by key."""
        if self.already_written(batch_id):
            return
        prev = self.previous(batch_id)
        both = prev.unionByName(increments.select(*prev.columns))
        summed = both.groupBy(*self.keys).agg(
            *[F.sum(c).cast(self.schema[c].dataType).alias(c) for c in value_cols]
        )
        self.write(summed, batch_id)

    def current(self) -> DataFrame:
        snap = latest_snapshot(self.spark, self.root)
        if snap is None:
            return self.spark.createDataFrame([], self.schema)
        return read_snapshot(self.spark, snap[1])


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
