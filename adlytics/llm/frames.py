"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.sources.snapshots import new_run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    What is read more than once comes from these files, so nothing upstream
    runs again, not even after an executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What a Python worker keeps between tasks: one model or encoder at a time.
_KEPT: dict = {}


def kept(key, make: Callable):
    """What ``make`` returns for ``key``, made once per Python worker; what was kept for another key goes."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def forget_kept() -> None:
    """Free what earlier operators kept in this Python worker."""
    _KEPT.clear()


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns the operators read, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def map_arrow(
    df: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str, rows: int = 512
) -> DataFrame:
    """``df`` with ``step`` applied to slices of at most ``rows`` rows.

    ``step`` returns the columns of its output by name, in the order of ``schema``.
    """
    spark = df.sparkSession
    target = arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield record_batch(step(batch.slice(at, rows)), target)

    return df.mapInArrow(run, schema)


def record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    made = [columns[f.name] for f in schema]
    made = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for c, f in zip(made, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(made, schema=schema)


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
