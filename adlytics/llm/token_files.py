"""Token ids of a corpus, written as packed shards in document order and read back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.encoding import shared_encoder
from adlytics.llm.frames import arrow_schema, id_and_text, record_batch
from adlytics.llm.packed_ids import Shard, pack

SHARD_SCHEMA = "part int, shard int, n_ids long, doc_ids array<long>, data binary"
_BEFORE = (Window.unboundedPreceding, -1)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_ids: int = 1 << 20
) -> None:
    """Encode every whole text and write its ids and ``end_id`` under ``path``.

    Documents are dealt out by ranges of ``doc_id`` and sorted, so the shards,
    ordered by ``(part, shard)``, hold the corpus in ascending order.  A shard
    is closed once it holds ``shard_ids`` ids; a document is never split.
    A null text leaves the end id alone, a null ``doc_id`` comes first and
    repeated rows are all written.  Shards are rows of a Parquet table: Spark
    then commits whole tasks only, and any store it can write to will do.
    """
    schema = arrow_schema(docs.sparkSession, SHARD_SCHEMA)
    end = np.array([end_id], dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        keys, held, n = [], [], 0

        def close() -> pa.RecordBatch:
            columns = {"part": [part], "shard": [shard], "n_ids": [n], "doc_ids": [keys], "data": [pack(held)]}
            return record_batch(columns, schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids = encoder.encode(rows.column(1).to_pylist())
                for key, found in zip(rows.column(0).to_pylist(), ids, strict=True):
                    keys.append(key)
                    held.append(np.concatenate([found, end]))
                    n += len(found) + 1
                    if n >= shard_ids:
                        yield close()
                        keys, held, n, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    (
        id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, SHARD_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards under ``path``.

    ``(doc_id, start, n_tokens, ids_crc32)``: where its ids begin in the whole
    corpus, how many there are, and the checksum of their 32-bit little-endian
    form.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Sums over parts first: no window ever sees more than one part's shards or one row per part.
    sizes = shards.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    in_order = Window.orderBy("part").rowsBetween(*_BEFORE)
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(*_BEFORE)
    parts = parts.select("part", F.coalesce(F.sum("n_part").over(in_order), F.lit(0)).alias("of_part"))
    bases = sizes.join(parts, "part").select(
        "part", "shard", (F.col("of_part") + F.coalesce(F.sum("n_ids").over(in_part), F.lit(0))).alias("base")
    )
    out = "part int, shard int, doc_id long, local long, n_tokens long, ids_crc32 long"
    schema = arrow_schema(spark, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, _, keys, data = (c[row] for c in batch.columns)
                found = Shard(data.as_buffer())
                ends = np.cumsum(found.lengths)
                starts, ids = ends - found.lengths, memoryview(found.ids()).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                n = len(sums)
                columns = {
                    "part": [part.as_py()] * n, "shard": [shard.as_py()] * n, "doc_id": keys.as_py(),
                    "local": starts, "n_tokens": found.lengths, "ids_crc32": sums,
                }
                yield record_batch(columns, schema)

    return shards.mapInArrow(run, out).join(bases, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32"
    )
