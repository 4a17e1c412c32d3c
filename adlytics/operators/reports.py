"""KPI and count reports over the ad log.

Every report is one ``groupBy().agg()`` over the log: Spark computes a
partial aggregate in each scan task and shuffles only one row per key and
task, so a hot key (one app holding a tenth of the log) costs no more than
any other.  Only the KPI input columns and the keys are read from Parquet.
No rows are filtered first: a group with no qualifying event appears with
zeros, and the empty string and NULL are keys of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.kpi import (
    BILLED,
    DISPUTED_METRICS,
    EXCLUSIVE,
    KPI_INPUT_COLUMNS,
    kpi_aggregates,
    kpi_row_flags,
)
from adlytics.operators.tags import resolve_app_name


def kpi_report(log: DataFrame, keys: list[Column | str], rules: str = EXCLUSIVE) -> DataFrame:
    """The keys and the nine KPIs under ``rules`` (``billed`` or ``exclusive``)."""
    return log.groupBy(*keys).agg(*kpi_aggregates(rules))


def event_kpi_flags(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    """Each event's own contribution to the nine KPIs, with its session ID."""
    return log.select("sessionid", *kpi_row_flags(rules))


def device_type_name(c: Column | None = None) -> Column:
    """Decoded device type: 1 phone, 2 tablet, anything else (NULL too) other."""
    c = F.col("devicetype") if c is None else c
    return F.when(c == 1, "手机").when(c == 2, "平板").otherwise("其他")


def os_name(c: Column | None = None) -> Column:
    """Decoded operating system: 1 Android, 2 ios, 3 wp, anything else other."""
    c = F.col("client") if c is None else c
    return F.when(c == 1, "Android").when(c == 2, "ios").when(c == 3, "wp").otherwise("其他")


def region_counts(log: DataFrame) -> DataFrame:
    """Events per province and city, sorted by province: ``(ct, provincename, cityname)``."""
    return (
        log.groupBy("provincename", "cityname")
        .agg(F.count(F.lit(1)).alias("ct"))
        .select("ct", "provincename", "cityname")
        .orderBy(F.col("provincename").asc_nulls_first())
    )


def kpi_region(log: DataFrame, rules: str = BILLED) -> DataFrame:
    return kpi_report(log, ["provincename", "cityname"], rules)


def kpi_carrier(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    return kpi_report(log, ["ispname"], rules)


def kpi_network(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    return kpi_report(log, ["networkmannername"], rules)


def kpi_device_type(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    return kpi_report(log, [device_type_name().alias("devicetype_name")], rules)


def kpi_os(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    return kpi_report(log, [os_name().alias("os_name")], rules)


def kpi_channel(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    return kpi_report(log, ["adplatformproviderid"], rules)


def kpi_app(
    log: DataFrame, app_dict: DataFrame, keep: list[str] | None = None, rules: str = EXCLUSIVE
) -> DataFrame:
    """KPIs per resolved app name; IDs sharing a name merge.

    With ``keep``, names outside the list (NULL included) fold into ``其他``.
    Events are summed by app ID and logged name first, so the dictionary
    meets one row per app instead of every event.
    """
    per_app = kpi_report(log, ["appid", "appname"], rules)
    named = resolve_app_name(per_app, app_dict)
    name = F.col("resolved_appname")
    if keep is not None:
        name = F.when(name.isin(list(keep)), name).otherwise(F.lit("其他"))
    metrics = [F.sum(m).alias(m) for m in per_app.columns[2:]]
    return named.groupBy(name.alias("appname")).agg(*metrics)


def kpi_all_dimensions(log: DataFrame, rules: str = EXCLUSIVE) -> DataFrame:
    """Carrier, network, device type, OS and channel reports in one pass.

    Each event is expanded into one ``(dimension, value)`` row per dimension
    right after the scan and aggregated once, so the log is read a single
    time and each dimension's metrics sum to the same totals.
    """
    dims = F.array(
        F.struct(F.lit("carrier").alias("dimension"), F.col("ispname").alias("value")),
        F.struct(F.lit("network").alias("dimension"), F.col("networkmannername").alias("value")),
        F.struct(F.lit("device_type").alias("dimension"), device_type_name().alias("value")),
        F.struct(F.lit("os").alias("dimension"), os_name().alias("value")),
        F.struct(
            F.lit("channel").alias("dimension"),
            F.col("adplatformproviderid").cast("string").alias("value"),
        ),
    )
    expanded = log.select(F.inline(dims), *KPI_INPUT_COLUMNS)
    return expanded.groupBy("dimension", "value").agg(*kpi_aggregates(rules))


def kpi_rule_comparison(log: DataFrame) -> DataFrame:
    """Billed and exclusive values of the five disputed KPIs per province and city."""
    billed = kpi_aggregates(BILLED, prefix="billed_", only=DISPUTED_METRICS)
    exclusive = kpi_aggregates(EXCLUSIVE, prefix="exclusive_", only=DISPUTED_METRICS)
    out = log.groupBy("provincename", "cityname").agg(*billed, *exclusive)
    cols = ["provincename", "cityname"]
    for m in DISPUTED_METRICS:
        cols += [f"billed_{m}", f"exclusive_{m}"]
    return out.select(*cols)


def request_day(c: Column | None = None) -> Column:
    """The date of a ``yyyy-MM-dd HH:mm:ss`` text, NULL for any other text."""
    c = F.col("requestdate") if c is None else c
    well_formed = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(well_formed, F.to_date(parsed))


def kpi_daily_region(log: DataFrame, rules: str = BILLED) -> DataFrame:
    """KPIs per request day and province."""
    return kpi_report(log, [request_day().alias("day"), "provincename"], rules)
