"""KPI and region report jobs over a data folder.

Each function takes the session and the folder holding the tables and
returns the report as a DataFrame; jobs with delivery steps also write
their output (JSON lines, text, partitioned folders, database tables).
File outputs go to a fresh run folder under the shared checkpoint folder
unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.kpi import BILLED, EXCLUSIVE
from adlytics.operators import reports as R
from adlytics.plans import inputs
from adlytics.sources import sinks
from adlytics.sources.snapshots import new_run_dir, read_latest, write_snapshot

# App names kept by the folded app report by default; all others fold into 其他.
DEFAULT_KEEP_APPS = ["川青Lite", "宁岚Pro", "青外卖"]

REGION_COUNT_SCHEMA = "ct bigint, provincename string, cityname string"


def event_kpi_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's contribution to the nine KPIs (exclusive rules)."""
    return R.event_kpi_flags(inputs.ad_log(spark, data_dir), EXCLUSIVE)


def region_count_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "region_counts",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Events per province and city, sorted by province.

    Writes the sorted rows as one JSON-lines file (the report has one row
    per region, so a single writer task is bounded) as the newest version
    under ``out_dir``, which replaces the previous one for readers, and,
    when a database URL is given, replaces the database table.  Returns the
    written file read back in province order.
    """
    counts = R.region_counts(inputs.ad_log(spark, data_dir))
    root = out_dir or new_run_dir(spark, "region_count_report")
    _, path = write_snapshot(counts.coalesce(1), root, fmt="json")
    written = spark.read.schema(REGION_COUNT_SCHEMA).json(path)
    if jdbc_url:
        sinks.sink_jdbc(written, jdbc_url, jdbc_table, "overwrite", jdbc_properties)
    return written.orderBy(F.col("provincename").asc_nulls_first())


def kpi_region_billed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per province and city, billed rules."""
    return R.kpi_region(inputs.ad_log(spark, data_dir), BILLED)


def kpi_region_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per province and city, exclusive rules."""
    return R.kpi_region(inputs.ad_log(spark, data_dir), EXCLUSIVE)


def kpi_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per carrier name (exclusive rules)."""
    return R.kpi_carrier(inputs.ad_log(spark, data_dir))


def kpi_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per network name, 'WIFI' and 'Wifi' kept apart (exclusive rules)."""
    return R.kpi_network(inputs.ad_log(spark, data_dir))


def kpi_device_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per decoded device type: phone, tablet, other (exclusive rules)."""
    return R.kpi_device_type(inputs.ad_log(spark, data_dir))


def kpi_os_report(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "kpi_os",
    jdbc_properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Nine KPIs per operating system; appended to a database table when a URL is given."""
    report = R.kpi_os(inputs.ad_log(spark, data_dir))
    if jdbc_url:
        sinks.sink_jdbc(report, jdbc_url, jdbc_table, "append", jdbc_properties, batch_size)
    return report


def kpi_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per resolved app name."""
    return R.kpi_app(inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir))


def kpi_app_folded(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """App KPIs with names outside ``keep`` folded into 其他."""
    keep = DEFAULT_KEEP_APPS if keep is None else keep
    return R.kpi_app(inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), keep=keep)


def kpi_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine KPIs per ad channel (exclusive rules)."""
    return R.kpi_channel(inputs.ad_log(spark, data_dir))


def kpi_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier, network, device type, OS and channel KPIs in one pass over the log."""
    return R.kpi_all_dimensions(inputs.ad_log(spark, data_dir))


def kpi_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and exclusive values of the five disputed KPIs per province and city."""
    return R.kpi_rule_comparison(inputs.ad_log(spark, data_dir))


def kpi_daily_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed KPIs per request day and province."""
    return R.kpi_daily_region(inputs.ad_log(spark, data_dir))


def region_count_partitioned_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Region counts written as JSON in province/city folders, read back.

    Each run writes a new version under ``out_dir``, which replaces the
    previous one for readers.  An empty or NULL name is stored in Spark's
    default partition and reads back as NULL; names are read back as
    strings so leading zeros survive.
    """
    counts = R.region_counts(inputs.ad_log(spark, data_dir))
    root = out_dir or new_run_dir(spark, "region_count_partitioned_export")
    _, path = write_snapshot(counts, root, fmt="json", partition_by=["provincename", "cityname"])
    return spark.read.schema(REGION_COUNT_SCHEMA).json(path).select("ct", "provincename", "cityname")


def region_count_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Region counts written as ``(count,province,city)`` text lines, read back.

    As with the other exports, a rerun into ``out_dir`` replaces the newest version.
    """
    counts = R.region_counts(inputs.ad_log(spark, data_dir))
    root = out_dir or new_run_dir(spark, "region_count_text_export")
    write_snapshot(sinks.region_count_lines(counts), root, fmt="text")
    return read_latest(spark, root, "text")


def region_count_jdbc_overwrite(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str,
    jdbc_table: str = "region_counts",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace a database table with the region counts and read it back."""
    counts = R.region_counts(inputs.ad_log(spark, data_dir))
    sinks.sink_jdbc(counts, jdbc_url, jdbc_table, "overwrite", jdbc_properties)
    return sinks.read_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties)


def kpi_os_jdbc_append(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str,
    jdbc_table: str = "kpi_os",
    jdbc_properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Append the per-OS KPI rows under their metric names and read the table back."""
    report = R.kpi_os(inputs.ad_log(spark, data_dir))
    sinks.sink_jdbc(report, jdbc_url, jdbc_table, "append", jdbc_properties, batch_size)
    return sinks.read_jdbc(spark, jdbc_url, jdbc_table, jdbc_properties)
