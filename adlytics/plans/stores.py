"""Jobs that update the keyed stores: user profiles and published app names.

The stores are snapshot tables under a root folder (see
:class:`adlytics.sources.profile_store.SnapshotTable`).  When a root has no
snapshot yet, the store is created from the given initial table: the
data folder's ``profile_store`` and ``published_apps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators import tags
from adlytics.plans import inputs
from adlytics.sources import profile_store as store_ops
from adlytics.sources.snapshots import new_run_dir


def profile_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored profile in long form ``(user_id, tag, weight)``."""
    return store_ops.profile_store_scan(inputs.profile_store(spark, data_dir))


def _incoming_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.user_profiles(
        inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), inputs.stopwords(spark, data_dir)
    )


def profile_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How an upsert of this run's profiles treats each user."""
    return store_ops.profile_store_diff(
        inputs.profile_store(spark, data_dir), _incoming_profiles(spark, data_dir)
    )


def profile_store_upsert(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert this run's profiles and return the new store snapshot ``(user_id, tags)``."""
    store = store_ops.SnapshotTable(
        spark, store_root or new_run_dir(spark, "profile_store"), store_ops.STORE_SCHEMA
    )
    current = store.current(initial=inputs.profile_store(spark, data_dir))
    updated = store_ops.profile_store_upsert(current, _incoming_profiles(spark, data_dir))
    return store.commit(updated)


def app_dict_publish(spark: SparkSession, data_dir: str, lookup_root: str | None = None) -> DataFrame:
    """Publish the app dictionary into the shared lookup; return the new lookup."""
    lookup = store_ops.SnapshotTable(
        spark, lookup_root or new_run_dir(spark, "published_apps"), store_ops.LOOKUP_SCHEMA
    )
    current = lookup.current(initial=inputs.published_apps(spark, data_dir))
    return lookup.commit(store_ops.app_dict_publish(current, inputs.app_dict(spark, data_dir)))


def app_tags_from_store(spark: SparkSession, data_dir: str, lookup_root: str | None = None) -> DataFrame:
    """App tags per event with names from the published lookup table.

    With ``lookup_root`` the newest published snapshot there is used (as
    written by :func:`app_dict_publish`); otherwise the data folder's table.
    """
    published = inputs.published_apps(spark, data_dir)
    if lookup_root:
        published = store_ops.SnapshotTable(spark, lookup_root, store_ops.LOOKUP_SCHEMA).current(published)
    named = tags.resolve_app_name(inputs.ad_log(spark, data_dir), published)
    return tags.single_tagger(named, tags.app_tags())


def user_profile_job(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None = None,
    lookup_root: str | None = None,
) -> DataFrame:
    """Load the lookups, publish app names, upsert profiles, read the store back.

    Returns the store after the run in long form ``(user_id, tag, weight)``.
    The device dictionary is loaded and checked for its fallback keys, but
    device tags are not part of the stored profile.
    """
    run = new_run_dir(spark, "user_profile_job")
    app_dict = inputs.app_dict(spark, data_dir)
    device_dict = inputs.device_dict(spark, data_dir)
    tags.device_fallback_codes(device_dict)
    stopwords = inputs.stopwords(spark, data_dir)

    lookup = store_ops.SnapshotTable(spark, lookup_root or f"{run}/published_apps", store_ops.LOOKUP_SCHEMA)
    lookup.commit(store_ops.app_dict_publish(lookup.current(inputs.published_apps(spark, data_dir)), app_dict))

    profiles = tags.user_profiles(inputs.ad_log(spark, data_dir), app_dict, stopwords)
    store = store_ops.SnapshotTable(spark, store_root or f"{run}/profile_store", store_ops.STORE_SCHEMA)
    current = store.current(initial=inputs.profile_store(spark, data_dir))
    written = store.commit(store_ops.profile_store_upsert(current, profiles))
    return store_ops.profile_store_scan(written).select(
        "user_id", "tag", F.col("weight").cast("bigint").alias("weight")
    )
