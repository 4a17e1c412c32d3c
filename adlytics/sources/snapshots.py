"""Shared working folders and versioned table snapshots.

Jobs that keep state between runs (the profile store, the published app
lookup, streaming result tables) write every new state as a fresh snapshot
folder ``<root>/v=<version>-<attempt>`` and readers take the highest version
that carries Spark's ``_SUCCESS`` marker.  Nothing is ever overwritten in
place, so a job can read the current snapshot while it writes the next one,
a failed attempt leaves only an unmarked folder behind, and a retried
attempt simply writes another folder.  Removing old snapshots is a retention
decision left to the operator.

All locations live under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to machine-local temporary
space.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)-[0-9a-z]+$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session.

    When ``spark.checkpoint.dir`` is not set, a folder under the session's
    warehouse directory (where Spark keeps managed tables, shared on a
    cluster) is used instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = f"{warehouse.rstrip('/')}/_adlytics_checkpoints"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/adlytics/{job}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Completed snapshots under ``root`` as ``(version, path)``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if not m:
            continue
        full = f"{root.rstrip('/')}/{name}"
        marker_fs, marker = _fs(spark, f"{full}/_SUCCESS")
        if marker_fs.exists(marker):
            found.append((int(m.group(1)), full))
    found.sort()
    return found


def latest_snapshot(
    spark: SparkSession, root: str, max_version: int | None = None
) -> tuple[int, str] | None:
    """The newest completed snapshot, optionally no newer than ``max_version``."""
    snaps = [s for s in list_snapshots(spark, root) if max_version is None or s[0] <= max_version]
    return snaps[-1] if snaps else None


def write_snapshot(
    df: DataFrame,
    root: str,
    version: int | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> tuple[int, str]:
    """Write ``df`` as a new snapshot and return ``(version, path)``.

    Without an explicit version the next one after the newest completed
    snapshot is used.  The folder name carries a random attempt suffix, so a
    retry never collides with (or removes) an earlier attempt.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_snapshot(spark, root)
        version = 0 if current is None else current[0] + 1
    path = f"{root.rstrip('/')}/v={version:010d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return version, path


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest complete output under ``root``, as written by :func:`write_snapshot`.

    A job that runs again writes a new version beside the old one, and
    readers who come through here see it replaced.
    """
    found = latest_snapshot(spark, root)
    if found is None:
        raise FileNotFoundError(f"no complete output under {root}")
    return read_snapshot(spark, found[1], fmt, schema)
