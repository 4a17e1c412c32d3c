"""Raw log ingest jobs and lookup-file loading jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import audits
from adlytics.operators.tags import resolve_app_name
from adlytics.plans import inputs
from adlytics.sources import dictionaries, ingest, tables
from adlytics.sources.snapshots import new_run_dir, read_latest, write_snapshot


def ad_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with at least 85 comma-separated fields: ``(value, fields)``."""
    return ingest.split_log_lines(inputs.log_lines(spark, data_dir))


def ingest_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 85-column ad log built from the raw lines."""
    return ingest.ingest_ad_log(inputs.log_lines(spark, data_dir))


def ingest_ad_log_to_parquet(
    spark: SparkSession, lines_path: str, out_path: str, json_path: str | None = None
) -> DataFrame:
    """Ingest a folder of raw text log files into a Parquet table and return it.

    With ``json_path`` the typed log is also exported as JSON lines, read
    from the written Parquet table so the text is parsed only once.  Each run
    writes a new version under either path; ``snapshots.read_latest`` reads
    the newest, so a rerun replaces the table for its readers.
    """
    write_snapshot(ingest.ingest_ad_log(spark.read.text(lines_path)), out_path)
    typed = read_latest(spark, out_path)
    if json_path:
        write_snapshot(typed, json_path, fmt="json")
    return typed


def ingest_dropped_lines(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Rejected raw lines with their field counts, written to a quarantine folder.

    Returns the quarantined rows read back.
    """
    dropped = ingest.dropped_log_lines(inputs.log_lines(spark, data_dir))
    path = quarantine_dir or new_run_dir(spark, "ingest_quarantine")
    dropped.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column, kept lines whose field ingest turns into 0."""
    return ingest.parse_failures(inputs.log_lines(spark, data_dir))


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """App dictionary, one name per app ID, the last line winning."""
    return inputs.app_dict(spark, data_dir)


def device_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device code dictionary, one code per key, the last line winning."""
    return inputs.device_dict(spark, data_dir)


def stopwords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words."""
    return inputs.stopwords(spark, data_dir)


def app_dict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App IDs on several usable dictionary lines, with the winning name."""
    return dictionaries.app_dict_conflicts(tables.load_table(spark, data_dir, tables.APP_DICT_LINES))


def app_name_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sessionid, appid, appname)`` with the app name resolved by the dictionary."""
    named = resolve_app_name(inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir))
    return named.select("sessionid", "appid", named["resolved_appname"].alias("appname"))


def unmatched_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log app IDs the dictionary lacks, with event and name counts."""
    return audits.unmatched_app_ids(inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir))
