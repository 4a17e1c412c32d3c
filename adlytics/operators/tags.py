"""Audience tags per event and weighted tag profiles per user.

A tagger is a function returning a ``Column`` of
``array<struct<prefix string, value string, kw boolean>>`` for the current
row; the tag is ``prefix + value``, an entry whose value is NULL gives no
tag, and ``kw`` marks keyword candidates.  :func:`event_tags` concatenates
the taggers' arrays and explodes once, then drops empty entries, keyword
tokens of the wrong length and stop words, so the log is scanned a single
time however many taggers run.  The taggers use no lambda functions, so
the whole pipeline compiles into Spark's whole-stage generated code.
Custom taggers with the same shape can be passed in.

Every emitted tag has weight 1.  Prefix and value are joined with no
separator and values are never trimmed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.functions.ids import has_any_device_id, primary_user_id
from adlytics.functions.text import not_blank, split_drop_trailing, utf16_length
from adlytics.operators.lookup import lookup_join, sized_broadcast

Tagger = Callable[[], Column]

ENTRY_TYPE = "struct<prefix:string,value:string,kw:boolean>"
ENTRIES_TYPE = f"array<{ENTRY_TYPE}>"

# Prefixes of the tags, as emitted.
AD_SLOT_CODE_PREFIX = "LC"
AD_SLOT_NAME_PREFIX = "LN"
APP_PREFIX = "APP"
CHANNEL_PREFIX = "CN"
KEYWORD_PREFIX = "K"
OS_PREFIX = "操作系统"
NETWORK_PREFIX = "联网方"
CARRIER_PREFIX = "运营商"
# Fallback keys of the device dictionary for unknown OS, network and carrier.
OS_FALLBACK_KEY = "4"
NETWORK_FALLBACK_KEY = "NETWORKOTHER"
CARRIER_FALLBACK_KEY = "OPERATOROTHER"

KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8


def _entry(prefix: str, value: Column) -> Column:
    return F.struct(F.lit(prefix).alias("prefix"), value.alias("value"), F.lit(False).alias("kw"))


def _entries(*entries: Column) -> Column:
    return F.array(*entries).cast(ENTRIES_TYPE)


def ad_slot_tags() -> Column:
    """``LC`` + slot type (1-9 zero-padded to two digits) and ``LN`` + slot name.

    A slot type of 0, below 0 or NULL gives no ``LC`` tag; a blank name gives
    no ``LN`` tag.
    """
    t = F.col("adspacetype")
    code = F.when((t >= 1) & (t <= 9), F.concat(F.lit("0"), t.cast("string"))).when(
        t >= 10, t.cast("string")
    )
    name = F.when(not_blank(F.col("adspacetypename")), F.col("adspacetypename"))
    return _entries(_entry(AD_SLOT_CODE_PREFIX, code), _entry(AD_SLOT_NAME_PREFIX, name))


def app_tags(name_col: str = "resolved_appname") -> Tagger:
    """``APP`` + the resolved app name, when it is not blank."""

    def tagger() -> Column:
        name = F.col(name_col)
        return _entries(_entry(APP_PREFIX, F.when(not_blank(name), name)))

    return tagger


def channel_tags() -> Column:
    """``CN`` + the channel number, 0 included; NULL gives nothing."""
    return _entries(_entry(CHANNEL_PREFIX, F.col("adplatformproviderid").cast("string")))


def keyword_tags() -> Column:
    """``K`` + each ``|``-separated keyword token, as keyword candidates.

    Trailing empty tokens are dropped; repeats are kept.  The length rule
    (3 to 8 UTF-16 units) and the stop words are applied after the explode.
    """
    kw = F.col("keywords")
    tokens = F.when(not_blank(kw), split_drop_trailing(kw, "|"))
    n = F.size(tokens)
    zipped = F.arrays_zip(
        F.array_repeat(F.lit(KEYWORD_PREFIX), n), tokens, F.array_repeat(F.lit(True), n)
    )
    return F.coalesce(zipped.cast(ENTRIES_TYPE), F.array().cast(ENTRIES_TYPE))


def area_tags(province_prefix: str = APP_PREFIX, city_prefix: str = APP_PREFIX) -> Tagger:
    """Prefix + province and prefix + city, each when not blank.

    Both prefixes default to ``APP``, the same as app tags, so an app, a
    province and a city of one name share a tag.
    """

    def tagger() -> Column:
        p, c = F.col("provincename"), F.col("cityname")
        return _entries(
            _entry(province_prefix, F.when(not_blank(p), p)),
            _entry(city_prefix, F.when(not_blank(c), c)),
        )

    return tagger


def device_tags() -> Column:
    """OS, network and carrier code tags; needs the codes joined by :func:`with_device_codes`."""
    return _entries(
        _entry(OS_PREFIX, F.col("_os_code")),
        _entry(NETWORK_PREFIX, F.col("_network_code")),
        _entry(CARRIER_PREFIX, F.col("_carrier_code")),
    )


def resolve_app_name(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Add ``resolved_appname``: the dictionary name whenever the app ID is in
    the dictionary (even an empty name), else the logged name.

    The dictionary has one row per app ID, so the left join never multiplies
    events.  It is broadcast only when a bounded count proves it small; a
    larger dictionary is joined with hot app IDs split out (see
    :func:`adlytics.operators.lookup.lookup_join`).
    """
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))
    joined = lookup_join(log, d, "appid", "_dict_appid", "left")
    resolved = F.when(F.col("_dict_appid").isNotNull(), F.col("_dict_appname")).otherwise(
        F.col("appname")
    )
    return joined.withColumn("resolved_appname", resolved).drop("_dict_appid", "_dict_appname")


def device_fallback_codes(device_dict: DataFrame) -> dict[str, str]:
    keys = [OS_FALLBACK_KEY, NETWORK_FALLBACK_KEY, CARRIER_FALLBACK_KEY]
    rows = device_dict.where(F.col("key").isin(keys)).select("key", "code").collect()
    found = {r["key"]: r["code"] for r in rows}
    missing = [k for k in keys if k not in found]
    if missing:
        raise ValueError(f"device dictionary lacks fallback keys {missing}")
    return found


def with_device_codes(log: DataFrame, device_dict: DataFrame) -> DataFrame:
    """Add the device codes of ``client``, ``networkmannername`` and ``ispname``.

    Fails before any output when a fallback key is missing.  Only the three
    fallback codes reach the driver; the lookups are joins.
    """
    fallback = device_fallback_codes(device_dict)
    d = sized_broadcast(device_dict.select("key", "code"))
    out = log
    for name, source, fb in [
        ("_os_code", F.col("client").cast("string"), OS_FALLBACK_KEY),
        ("_network_code", F.col("networkmannername"), NETWORK_FALLBACK_KEY),
        ("_carrier_code", F.col("ispname"), CARRIER_FALLBACK_KEY),
    ]:
        k = d.select(F.col("key").alias(f"{name}_key"), F.col("code").alias(f"{name}_val"))
        out = out.join(k, source == F.col(f"{name}_key"), "left")
        out = out.withColumn(name, F.coalesce(F.col(f"{name}_val"), F.lit(fallback[fb]))).drop(
            f"{name}_key", f"{name}_val"
        )
    return out


def default_taggers(device: bool = False) -> list[Tagger]:
    taggers: list[Tagger] = [ad_slot_tags, app_tags(), channel_tags, keyword_tags, area_tags()]
    if device:
        taggers.append(device_tags)
    return taggers


def tag_rows(
    events: DataFrame,
    key_cols: Sequence[str],
    taggers: Sequence[Tagger],
    stopwords: DataFrame | None,
) -> DataFrame:
    """Apply ``taggers`` to prepared events: ``(*key_cols, tag, weight)``, repeats kept."""
    arrays = [t() for t in taggers]
    entries = events.select(*key_cols, F.inline(F.concat(*arrays))).where(F.col("value").isNotNull())
    length = utf16_length(F.col("value"))
    entries = entries.where(
        ~F.col("kw") | ((length >= KEYWORD_MIN_LENGTH) & (length <= KEYWORD_MAX_LENGTH))
    )
    if stopwords is not None:
        sw = stopwords.select(F.col("word").alias("_stopword")).distinct()
        entries = entries.withColumn("_word", F.when(F.col("kw"), F.col("value")))
        entries = lookup_join(entries, sw, "_word", "_stopword", "left_anti")
    return entries.select(
        *key_cols,
        F.concat(F.col("prefix"), F.col("value")).alias("tag"),
        F.lit(1).cast("bigint").alias("weight"),
    )


def event_tags(
    log: DataFrame,
    app_dict: DataFrame,
    stopwords: DataFrame,
    device_dict: DataFrame | None = None,
    key_cols: Sequence[str] = ("sessionid",),
    extra_taggers: Sequence[Tagger] = (),
) -> DataFrame:
    """All tags of each event: ad slot, app, channel, keywords and area.

    Device tags are added only when ``device_dict`` is given.  Output
    ``(*key_cols, tag, weight)``, one row per emitted tag.
    """
    events = resolve_app_name(log, app_dict)
    if device_dict is not None:
        events = with_device_codes(events, device_dict)
    taggers = default_taggers(device=device_dict is not None) + list(extra_taggers)
    return tag_rows(events, list(key_cols), taggers, stopwords)


def single_tagger(
    log: DataFrame,
    tagger: Tagger,
    stopwords: DataFrame | None = None,
    key_cols: Sequence[str] = ("sessionid",),
) -> DataFrame:
    """Rows of one tagger over already prepared events."""
    return tag_rows(log, list(key_cols), [tagger], stopwords)


def identified_events(log: DataFrame) -> DataFrame:
    """Events carrying at least one non-empty device ID."""
    return log.where(has_any_device_id())


def with_primary_user_id(log: DataFrame) -> DataFrame:
    """Identified events with ``user_id``, the first non-blank ID with its prefix."""
    return identified_events(log).withColumn("user_id", primary_user_id())


def user_profiles(
    log: DataFrame,
    app_dict: DataFrame,
    stopwords: DataFrame,
    device_dict: DataFrame | None = None,
) -> DataFrame:
    """Weighted tag profile per primary user ID: ``(user_id, tag, weight)``.

    Events whose IDs are all whitespace have no user and are dropped.  The
    sum runs on ``(user_id, tag)``, so a heavy user is spread over many
    reducers and partially summed before the shuffle.
    """
    users = with_primary_user_id(log).where(F.col("user_id").isNotNull())
    tags = event_tags(users, app_dict, stopwords, device_dict, key_cols=["user_id"])
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
