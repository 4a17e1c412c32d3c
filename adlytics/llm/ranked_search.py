"""Ranked lexical search of short texts in all documents, by presence masks.

Each task takes its documents in blocks.  For one query text, a document's
mask has a bit for every query term that it holds.  Documents are grouped by
mask, and the highest score that a mask allows is the sum of its terms' best
contributions.  Masks are looked at from the highest such bound down, until
none that is left can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from adlytics.llm.contamination import folded_words
from adlytics.llm.frames import arrow_schema, id_and_text, map_arrow, record_batch, saved

_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "item int, doc_id long, score long"
#: Documents scored together, and how many are scored before the bounds are compared again.
_BLOCK, _STEP = 8192, 64
#: Orders documents without an id after all others.
_NO_ID = np.iinfo(np.int64).max


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, block_chars: int = 5_000_000) -> DataFrame:
    """The ``top`` documents for each row of ``items`` (``item_id``, ``text``), best first.

    One row for each: ``(item_id, rank, doc_id, score)``.

    Terms are runs of digits, ASCII letters (in lower case) and other
    characters beyond ASCII.  Rare terms weigh more, and a term's repeats in a
    long document count less.  Documents with score 0 are left out, and equal
    scores are in order of ``doc_id``, null last.  Null texts have no terms.
    Repeated documents and items each count as rows of their own.

    The query terms of one block of items (about ``block_chars`` characters)
    go to every task.  More items take one pass for each block.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars) or 1
    found = [
        _rank_block(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), top)
        for k in range(blocks)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _rank_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = [(r["item_id"], Counter(folded_words(r["text"]))) for r in items.collect()]
    number = {term: k for k, term in enumerate({t for _, terms in rows for t in terms}, 1)}
    vocabulary = spark.sparkContext.broadcast(number)
    postings = saved(map_arrow(id_and_text(docs), lambda b: _postings(b, vocabulary.value), _POSTINGS), "ranked_search")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [0] + [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(k, 0) + 1))) for k in number.values()]
    queries = [
        (np.array([number[t] for t in terms], np.int64), np.array([weight[number[t]] * n for t, n in terms.items()], np.int64))
        for _, terms in rows
    ]
    shared = spark.sparkContext.broadcast(queries)
    target = arrow_schema(spark, _FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                block = PostingBlock(batch.slice(at, _BLOCK), n_docs, n_terms)
                best = [block.search(*query, *so_far, top) for query, so_far in zip(shared.value, best, strict=True)]
        ids = np.concatenate([np.empty(0, np.int64), *(b[0] for b in best)])
        yield record_batch(
            {
                "item": np.repeat(np.arange(len(best)), [len(b[0]) for b in best]),
                "doc_id": pa.array(ids, mask=ids == _NO_ID),
                "score": np.concatenate([np.empty(0, np.int64), *(b[1] for b in best)]),
            },
            target,
        )

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = postings.where("n > 0").mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    schema = StructType([StructField("item", IntegerType()), items.schema["item_id"]])
    names = spark.createDataFrame([(k, key) for k, (key, _) in enumerate(rows)], schema)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _postings(batch: pa.RecordBatch, number: dict[bytes, int]) -> dict:
    """Each document's length in terms, and how often it holds which of the numbered terms."""
    out: dict = {"doc_id": batch.column(0), "n": [], "terms": [], "counts": []}
    for text in batch.column(1).to_pylist():
        words = folded_words(text)
        held = Counter(filter(None, map(number.get, words)))
        out["n"].append(len(words))
        out["terms"].append(np.fromiter(held.keys(), np.int32, len(held)))
        out["counts"].append(np.fromiter(held.values(), np.int32, len(held)))
    return out


class PostingBlock:
    """Some documents, with the places and contributions of every term that they hold."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int):
        ids, n, terms, counts = batch.columns
        self.ids = ids.fill_null(_NO_ID).to_numpy()
        length = 100 - 25 + (25 * n.to_numpy() * n_docs) // n_terms
        place = np.repeat(np.arange(len(self.ids)), terms.value_lengths().to_numpy())
        times = counts.flatten().to_numpy().astype(np.int64)
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self._place = place[order]
        self._part = ((1_000_000_000 * times) // (1000 * times + 12 * length[place]))[order]
        known, heads = np.unique(term[order], return_index=True)
        self._runs = dict(zip(known.tolist(), zip(heads.tolist(), [*heads[1:].tolist(), len(term)], strict=True), strict=True))
        self._best = dict(zip(known.tolist(), np.maximum.reduceat(self._part, heads).tolist(), strict=True)) if len(known) else {}

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents, given those found before (``ids`` and ``scores``)."""
        here = [(*self._runs[t], w, self._best[t] * w) for t, w in zip(terms.tolist(), weights.tolist(), strict=True) if t in self._runs and w]
        if not here:
            return ids, scores
        masks = np.zeros((len(self.ids), -(-len(here) // 64)), np.uint64)
        for bit, (a, b, _, _) in enumerate(here):
            masks[self._place[a:b], bit // 64] |= np.uint64(1 << bit % 64)
        whole = masks[:, 0] if masks.shape[1] == 1 else masks.view(f"V{masks.shape[1] * 8}")[:, 0]
        _, first, group = np.unique(whole, return_index=True, return_inverse=True)
        bounds = np.zeros(len(first), np.int64)
        for bit, (*_, most) in enumerate(here):
            bounds += ((masks[first, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)).astype(np.int64) * most
        # Documents by their mask's bound, highest first; those of one mask stay together.
        bound = bounds[group]
        able = np.flatnonzero(bound >= (scores[-1] if len(scores) == top else 1))
        able = able[np.lexsort((group[able], -bound[able]))]
        at, step = 0, _STEP
        while at < len(able) and (len(scores) < top or bound[able[at]] >= scores[-1]):
            some = np.sort(able[at : at + step])
            made = np.zeros(len(some), np.int64)
            for a, b, weight, _ in here:
                places = self._place[a:b]
                k = np.minimum(np.searchsorted(places, some), len(places) - 1)
                made += np.where(places[k] == some, self._part[a:b][k], 0) * weight
            some, made = some[made > 0], made[made > 0]
            ids, scores = np.append(ids, self.ids[some]), np.append(scores, made)
            order = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[order], scores[order]
            at, step = at + step, 2 * step
        return ids, scores
