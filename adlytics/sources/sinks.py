"""Writers for reports and logs: Parquet, JSON lines, text lines and JDBC.

Files are written in parallel by default.  ``single_file`` funnels the
output through one task and is meant only for small, bounded results such
as a report with one row per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def sink_json(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """JSON lines.  With ``single_file`` the rows keep their order in one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def sink_json_partitioned(
    df: DataFrame, path: str, by: list[str], mode: str = "errorifexists"
) -> None:
    """JSON lines in one directory per value of each ``by`` column, nested in order."""
    df.write.mode(mode).partitionBy(*by).json(path)


def sink_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines from a single string column."""
    if len(df.columns) != 1:
        raise ValueError("sink_text needs exactly one string column")
    df.write.mode(mode).text(path)


def region_count_lines(counts: DataFrame) -> DataFrame:
    """``(ct, provincename, cityname)`` rows as ``(count,province,city)`` text."""
    return counts.select(
        F.concat(
            F.lit("("),
            F.col("ct").cast("string"),
            F.lit(","),
            F.coalesce(F.col("provincename"), F.lit("null")),
            F.lit(","),
            F.coalesce(F.col("cityname"), F.lit("null")),
            F.lit(")"),
        ).alias("value")
    )


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Write to a database table through Spark's JDBC writer.

    ``mode='overwrite'`` replaces the table; ``mode='append'`` inserts the rows
    again on every run.  Rows are sent in batches of ``batch_size``.
    """
    props = dict(properties or {})
    df.write.mode(mode).option("batchsize", str(batch_size)).jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
