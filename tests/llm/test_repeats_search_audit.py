"""Long repeats, ranked search and the filter audit against plain versions of their rules.

All texts are made up for the tests.
"""

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from adlytics.llm import queries
from adlytics.llm.filter_audit import audit_filters
from adlytics.llm.long_repeats import remove_long_repeats, window_symbols
from adlytics.llm.ranked_search import rank_documents
from adlytics.llm.shingles import range_hashes
from adlytics.llm.word_names import window_names, word_names
from compare import diff, spark_rows

WORDS = [a + b for a in "amber copper lantern meadow quiet river stone violet".split() for b in ("", "s", "ed", "ing")]
DOCS = "doc_id long, text string, source string, row string, rank int"


def prose(seed, n, words=WORDS):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) for _ in range(n))


def odd_texts():
    """Copies, near copies, shared passages, runs, periodic and very long texts, and texts of exactly one window."""
    shared = prose(1, 12)
    return [
        prose(2, 60), prose(2, 60), prose(2, 60).replace(" ", " \t\n"), None, "", " \n ", "one", prose(3, 12), prose(3, 12),
        prose(4, 9) + " " + shared + " " + prose(5, 30), shared, prose(6, 5) + " " + shared, prose(7, 80) + " " + shared[:-1],
        "ha " * 13, "ha " * 12, "Ha " * 40, "buy now " * 40, "now buy " * 9, prose(8, 20_000, WORDS[:6]), "x" * (300_000 + 7),
        "x" * (300_000 + 7) + " " + prose(9, 30), prose(10, 11), " ".join(["漢字"] * 30), *[prose(11, 15) + f" n{k} " + prose(12, 15) for k in range(40)],
    ]


def without_repeats(texts, window):
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if times[tuple(w[i : i + window])] > 1:
                gone |= {*range(i, i + window)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        yield len(w), len(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("window", [1, 5, 12])
def test_long_repeats_equal_plain_counting(spark, window):
    texts = odd_texts()
    ids = [None, None, 3, 3, *range(4, len(texts))]  # rows without an id, and rows that share one
    docs = spark.createDataFrame([(k, t, "s", "r", 1) for k, t in zip(ids, texts)], DOCS).repartition(5)
    got = spark_rows(remove_long_repeats(docs, window))
    assert diff(got, [(k, *x) for k, x in zip(ids, without_repeats(texts, window))]) == ""


def test_window_symbols_do_not_depend_on_the_neighbourhood():
    inner = word_names(prose(20, 35).encode())
    found = set()
    for seed in range(50):
        before, after = (word_names(prose(100 + 2 * seed + k, seed + 1).encode()) for k in range(2))
        whole = np.concatenate([before, inner, after])
        name, place = window_symbols(whole, np.arange(len(whole) - 34), 35)
        found.add((int(name[len(before)]), int(place[len(before)]) - len(before)))
    assert len(found) == 1


def test_hashes_of_ranges_do_not_depend_on_their_place():
    part = np.frombuffer(prose(22, 40_000).encode(), np.uint8)
    data = np.concatenate([part, part[:7], part])
    starts = np.sort(np.random.default_rng(1).integers(0, len(part) - 1, 500))
    for length in (1, 50, 140_000):
        ends = np.minimum(starts + length, len(part))
        hashes = range_hashes(data, starts, ends)
        assert (hashes == range_hashes(data, starts + len(part) + 7, ends + len(part) + 7)).all()
        assert len({*hashes.tolist()}) == len({part[a:b].tobytes() for a, b in zip(starts, ends)})


def test_names_of_windows_tell_different_words_apart():
    words = prose(21, 3000, WORDS[:4]).split()
    names = window_names(word_names(" ".join(words).encode()), 7)
    assert len({*names.tolist()}) == len({tuple(words[i : i + 7]) for i in range(len(words) - 6)})


@pytest.fixture(scope="module")
def tables(spark):
    """``documents``, ``benchmark`` and ``labels`` with ties, blanks and capitals; also as views for DuckDB."""
    rnd = random.Random(30)
    texts = [t for t in odd_texts() if t is None or len(t) < 10_000]
    texts += [prose(k, rnd.randrange(1, 90)) for k in range(300)] + ["Amber! STONE 42 été # $"] * 25
    docs = [(k, t, [None, "", "web", "books"][k % 4], "x", 0) for k, t in enumerate(texts)]
    items = [(k, prose(40 + k, 1 + 3 * k), "x") for k in range(12)] + [
        (90, None, "x"), (91, "", "x"), (92, "unheard words", "x"), (93, "été 42 AMBER amber", "x"), (94, " ".join(f"w{k}" for k in range(90)) + " stone river", "x"),
    ]
    labels = [(k, rnd.choice([0, 1, None]), rnd.choice([0, 1]), "x") for k in range(0, len(docs), 2)] + [(99_999, 1, 1, "x")]
    frames = {
        "documents": spark.createDataFrame(docs, DOCS).repartition(3),
        "benchmark": spark.createDataFrame(items, "item_id long, text string, doc_id string"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"),
    }
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toArrow())
    return frames, con


def test_ranked_documents_equal_scoring_every_pair(tables):
    frames, con = tables
    want = con.sql(queries.reference_sql("ranked_documents")).fetchall()
    assert diff(spark_rows(rank_documents(frames["documents"], frames["benchmark"])), want) == ""
    blocks = rank_documents(frames["documents"], frames["benchmark"], block_chars=300)
    assert diff(spark_rows(blocks), want) == ""


def test_audit_equals_running_every_order(tables):
    frames, con = tables
    want = con.sql(queries.reference_sql("filter_interactions")).fetchall()
    assert diff(spark_rows(audit_filters(frames["documents"], frames["labels"])), want) == ""


def test_audit_of_repeated_rows_and_rows_without_id(spark):
    text = prose(50, 60) + " #"
    docs = spark.createDataFrame([(1, text, "a", "", 0), (1, text, "b", "", 0), (None, text, "b", "", 0), (None, "", "c", "", 0)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [r for r in audit_filters(docs, labels).collect() if r["filter_order"] == "EABCD" and r["step"] == 1]
    assert sorted((r["part"], r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in rows) == [
        ("a", 1, 0, 0, 0), ("b", 0, 2, 1, 1), ("c", 1, 0, 0, 0)
    ]


def test_empty_tables(spark, tables):
    frames, _ = tables
    empty = frames["documents"].where("false")
    assert remove_long_repeats(empty).collect() == []
    assert rank_documents(empty, frames["benchmark"]).collect() == []
    assert rank_documents(frames["documents"], frames["benchmark"].where("false")).collect() == []
    assert audit_filters(empty, frames["labels"].where("false")).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_jobs_match_reference_sql_on_the_tables(spark, data_root, dataset):
    con = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{dataset}/{name}.parquet')")
    for name in ("ranked_documents", "filter_interactions"):
        got = spark_rows(getattr(queries, name)(spark, f"{data_root}/{dataset}"))
        assert diff(got, con.sql(queries.reference_sql(name)).fetchall()) == ""
