"""Ready-made jobs over a folder of Parquet tables: each takes the session and the folder."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm import (
    contamination, filter_audit, language, long_repeats, near_text, near_vectors, packing, ranked_search, repeats,
    secrets, token_counts, token_files, toxicity,
)
from adlytics.llm.encoding import tokenizer_path
from adlytics.sources.snapshots import new_run_dir

#: The id that ends every document in token files and sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as packed shards and describe what is read back."""
    path = f"{new_run_dir(spark, 'token_files')}/shards"
    token_files.write_token_files(
        _table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID
    )
    return token_files.read_token_files(spark, path)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out to measure the model."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out to measure the model."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    found = language.predict_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, alike in 80 % of their four-word shingles, and keep one of each."""
    found = near_text.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.93 or more, and keep one of each."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"), 0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def cleaned_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens before and after secrets are masked and repeated lines removed."""
    return token_counts.count_cleaned_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove what repeats 50 bytes or more of an earlier document, and describe what is kept."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), length=50).drop("spans")


def _fold(n: int) -> Column:
    """A fixed split of the documents into ``n`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 1,024 tokens."""
    docs = _table(spark, folder, "documents")
    return packing.pack_sequences(docs, tokenizer_path("byte_bpe_50k.json"), END_ID, 1024)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the secrets of every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document that lie in ten-word windows of benchmark items."""
    found = contamination.find_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def long_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 35 words or more that stands anywhere else too, and describe what is kept."""
    return long_repeats.remove_long_repeats(_table(spark, folder, "documents"), window=35)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def reference_sql(name: str) -> str:
    """DuckDB SQL that states in plain terms what the job ``name`` returns, for checks on small data."""
    return resources.files("adlytics.llm").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
