"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns the documents it
keeps, with their columns; the last returns the packed sequences.  ``folder``
holds the tables beside the documents: toxicity labels and benchmark items.

Rows without a ``doc_id`` are judged by their text like all others and keep
their null.  Rows that share a ``doc_id`` are one document: if one of them is
rejected, all go, and only one is left after the near-duplicate stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.contamination import find_passages
from adlytics.llm.encoding import tokenizer_path
from adlytics.llm.frames import saved
from adlytics.llm.near_text import near_duplicates
from adlytics.llm.packing import pack_sequences
from adlytics.llm.queries import END_ID
from adlytics.llm.secrets import mask_secrets
from adlytics.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, lambda texts: score_toxicity(texts, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = _without(docs, lambda texts: near_duplicates(texts).where("doc_id != component_id"))
    repeated = saved(_keyed(docs).groupBy("doc_id").count().where("count > 1").select("doc_id"), "corpus_repeated_ids")
    if repeated.isEmpty():
        return kept
    rows = _keyed(kept).join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _keyed(kept).join(repeated, "doc_id", "left_anti").unionByName(rows).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda texts: find_passages(texts, items).where("n_hit > 0"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    hidden = mask_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences of 1,024 tokens."""
    return pack_sequences(docs, tokenizer_path("byte_bpe_50k.json"), END_ID, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without those that ``rejected`` returns, given ``(doc_id, text)`` of all."""
    rows = _keyed(docs)
    gone = rejected(rows.select("doc_id", "text")).select("doc_id").distinct()
    return rows.join(gone, "doc_id", "left_anti").select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, row)``; rows without an id get one from their text, above all usual ids."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return docs.select(F.coalesce("doc_id", from_text).alias("doc_id"), "text", F.struct("*").alias("row"))
