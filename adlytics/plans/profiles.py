"""Tagging, profile and identity jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlytics.operators import audits, identity, tags
from adlytics.plans import inputs


def _tagged_by_one(spark: SparkSession, data_dir: str, tagger, stop: bool = False, app: bool = False,
                   device: bool = False) -> DataFrame:
    log = inputs.ad_log(spark, data_dir)
    if app:
        log = tags.resolve_app_name(log, inputs.app_dict(spark, data_dir))
    if device:
        log = tags.with_device_codes(log, inputs.device_dict(spark, data_dir))
    sw = inputs.stopwords(spark, data_dir) if stop else None
    return tags.single_tagger(log, tagger, sw)


def tags_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot code and name tags per event."""
    return _tagged_by_one(spark, data_dir, tags.ad_slot_tags)


def tags_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tags per event from the dictionary-resolved app name."""
    return _tagged_by_one(spark, data_dir, tags.app_tags(), app=True)


def tags_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel tag per event."""
    return _tagged_by_one(spark, data_dir, tags.channel_tags)


def tags_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS, network and carrier code tags per event from the device dictionary."""
    return _tagged_by_one(spark, data_dir, tags.device_tags, device=True)


def tags_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags per event: tokens of 3 to 8 UTF-16 units that are not stop words."""
    return _tagged_by_one(spark, data_dir, tags.keyword_tags, stop=True)


def tags_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags per event."""
    return _tagged_by_one(spark, data_dir, tags.area_tags())


def event_tags(spark: SparkSession, data_dir: str, with_device: bool = False) -> DataFrame:
    """All tags of each event; device tags only when ``with_device``."""
    return tags.event_tags(
        inputs.ad_log(spark, data_dir),
        inputs.app_dict(spark, data_dir),
        inputs.stopwords(spark, data_dir),
        inputs.device_dict(spark, data_dir) if with_device else None,
    )


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events carrying at least one non-empty device ID."""
    return tags.identified_events(inputs.ad_log(spark, data_dir))


def primary_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sessionid, user_id)`` for identified events: the first non-blank ID with its prefix."""
    return tags.with_primary_user_id(inputs.ad_log(spark, data_dir)).select("sessionid", "user_id")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted tag profile per primary user ID."""
    return tags.user_profiles(
        inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), inputs.stopwords(spark, data_dir)
    )


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and total weight per tag."""
    return audits.tag_audience_sizes(user_profiles(spark, data_dir))


def user_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` heaviest tags, ranked."""
    return audits.user_top_tags(user_profiles(spark, data_dir), k)


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(sessionid, ids)``: every non-blank device ID of each event, short prefixes."""
    return identity.all_user_ids(inputs.ad_log(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-graph edges: each event's first ID to each of its IDs."""
    return identity.identity_edges(inputs.ad_log(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-graph vertices with tag payloads and zero-weight markers."""
    return identity.identity_vertices(
        inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), inputs.stopwords(spark, data_dir)
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, component)`` over the identity graph of the log."""
    return identity.identity_components(inputs.ad_log(spark, data_dir))


def identity_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged profiles ``(component, tag, weight)`` across linked device IDs."""
    return identity.identity_merge(
        inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), inputs.stopwords(spark, data_dir)
    )


def profile_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Whole merged profiles of the ``n`` smallest component labels."""
    log, app_dict, stop = inputs.ad_log(spark, data_dir), inputs.app_dict(spark, data_dir), inputs.stopwords(spark, data_dir)
    return identity.profile_preview(log, app_dict, stop, identity.identity_components(log), n)


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member IDs and events per identity component."""
    log = inputs.ad_log(spark, data_dir)
    return identity.component_sizes(log, identity.identity_components(log))


def identity_hub_ids(spark: SparkSession, data_dir: str, min_neighbours: int = 50) -> DataFrame:
    """Device IDs that co-occur with at least ``min_neighbours`` other IDs."""
    return identity.identity_hub_ids(inputs.ad_log(spark, data_dir), min_neighbours)


def keyword_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and rows of every keyword token, before any filter."""
    return audits.keyword_token_counts(inputs.ad_log(spark, data_dir))


def duplicate_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session IDs held by several rows, with exact repeats counted."""
    return audits.duplicate_session_audit(inputs.ad_log(spark, data_dir))


def device_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable and distinct values per device-ID column."""
    return audits.device_id_coverage(inputs.ad_log(spark, data_dir))
