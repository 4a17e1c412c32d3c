"""Users whose tag profiles resemble those of the users who clicked a campaign."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.operators.lookup import sized_broadcast
from adlytics.sources.snapshots import ensure_checkpoint_dir

#: Scores closer than this are ties.
TIE = 1e-9
#: Numbers in the table of common tags by campaigns that every task holds (32 MB).
TABLE_CELLS = 1 << 22
#: Numbers that a task works on at a time, few enough for a processor's cache.
_STEP_CELLS = 1 << 18


def campaign_seeds(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """``(campaign, user_id)``: users with a clicked impression of the campaign."""
    clicked = clicks.where("imp_id is not null").select("imp_id").distinct()
    return impressions.where("user_id is not null").join(clicked, "imp_id", "left_semi").select("campaign", "user_id").distinct()


def lookalike_audience(profiles: DataFrame, seeds: DataFrame, n: int = 100, table_cells: int = TABLE_CELLS) -> DataFrame:
    """For each campaign, the ``n`` users (and ties) most like its seeds: ``(campaign, user_id, score)``.

    ``score`` is the cosine between the user's tag weights and the sum of the
    seeds' weights, each seed scaled to length 1.  Seeds are left out.

    A user's tags lie in one row, so a task scores a user for all campaigns at
    once and passes on only users who can be among the best.  The tags most
    seeds have are in a table of bounded size that goes to every task.  What
    rarer tags add comes from a join by tag.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    own = seeds.where("campaign is not null").groupBy("user_id").agg(F.collect_set("campaign").alias("own"))
    square = F.col("weight").cast("double") * F.col("weight")
    users = (
        profiles.groupBy("user_id").agg(F.collect_list(F.struct("tag", "weight")).alias("t"), F.sqrt(F.sum(square)).alias("length"))
        .where("length > 0").join(own, "user_id", "left")
        .select("user_id", "own", "length", F.col("t.tag").alias("tags"), F.col("t.weight").alias("weights")).checkpoint()
    )
    index = _campaign_index(users)
    campaigns = sorted(r["campaign"] for r in index.select("campaign").distinct().collect())
    held = index.where("tag is not null").groupBy("tag").agg(F.sum("seeds").alias("seeds"))
    common = held.orderBy(F.desc("seeds"), "tag").limit(table_cells // max(1, len(campaigns))).select("tag").checkpoint()
    rare = index.join(F.broadcast(common), "tag", "left_anti").where("tag is not null")
    none = F.lit(None).cast("array<struct<campaign: string, score: double>>")
    users = users.withColumn("rest", none) if rare.isEmpty() else users.join(_rare_scores(users, rare), "user_id", "left")
    table = _table(index.join(F.broadcast(common), "tag"), campaigns)
    scores = users.mapInArrow(_best(profiles.sparkSession.sparkContext.broadcast(table), n), "campaign string, user_id string, score double").checkpoint()
    best = Window.partitionBy("campaign").orderBy(F.desc("score"))
    last = scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).groupBy("campaign").agg(
        F.when(F.count("*") == n, F.min("score")).otherwise(0.0).alias("least")
    )
    return scores.join(sized_broadcast(last), "campaign").where(F.col("score") > F.col("least") - TIE).select("campaign", "user_id", "score")


def _campaign_index(users: DataFrame) -> DataFrame:
    """``(campaign, tag, share, seeds)``: the campaigns' vectors, scaled to length 1, and how many seeds have the tag."""
    tags = users.where("own is not null").select("own", "length", F.explode(F.arrays_zip("tags", "weights")).alias("t"))
    parts = tags.select(F.explode("own").alias("campaign"), "t.tags", (F.col("t.weights") / F.col("length")).alias("part"))
    sums = parts.groupBy("campaign", F.col("tags").alias("tag")).agg(F.sum("part").alias("part"), F.count("*").alias("seeds"))
    length = F.sqrt(F.sum(F.col("part") * F.col("part")).over(Window.partitionBy("campaign")))
    return sums.select("campaign", "tag", (F.col("part") / length).alias("share"), "seeds").checkpoint()


def _rare_scores(users: DataFrame, rare: DataFrame) -> DataFrame:
    """``(user_id, rest)``: what the tags of the index ``rare`` add to each user's scores."""
    tags = users.select("user_id", "length", F.explode(F.arrays_zip("tags", "weights")).alias("t"))
    parts = tags.select("user_id", F.col("t.tags").alias("tag"), (F.col("t.weights") / F.col("length")).alias("part"))
    sums = parts.join(rare, "tag").groupBy("user_id", "campaign").agg(F.sum(F.col("part") * F.col("share")).alias("score"))
    return sums.groupBy("user_id").agg(F.collect_list(F.struct("campaign", "score")).alias("rest"))


def _table(index: DataFrame, campaigns: list[str]) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The tags and campaigns of a bounded index, and its shares as a table of one row per tag."""
    rows = index.groupBy("tag").agg(F.collect_list(F.struct("campaign", "share")).alias("shares")).toArrow().combine_chunks()
    names, lists = pa.array(campaigns, pa.string()), _one(rows["shares"])
    table = np.zeros((len(rows), len(campaigns)))
    table[_owners(lists), _places(lists.flatten().field("campaign"), names)] = lists.flatten().field("share").to_numpy()
    return _one(rows["tag"]), names, table


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _owners(lists: pa.ListArray) -> np.ndarray:
    """For each element of the flattened lists, the number of its list."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes)


def _places(values: pa.Array, among: pa.Array) -> np.ndarray:
    """The place of each value in ``among``, -1 if it is not there."""
    return pc.fill_null(pc.index_in(values, value_set=among, skip_nulls=True), -1).to_numpy(zero_copy_only=False)


def _scores(users: pa.RecordBatch, tags: pa.Array, campaigns: pa.Array, table: np.ndarray) -> np.ndarray:
    """Every user's score for every campaign, 0 for their own."""
    scores, step = np.zeros((len(users), len(campaigns))), max(1, _STEP_CELLS // max(1, len(campaigns)))
    owner, tag = _owners(users["tags"]), _places(users["tags"].flatten(), tags)
    weight = users["weights"].flatten().to_numpy(zero_copy_only=False) / users["length"].to_numpy()[owner]
    owner, tag, weight = (x[tag >= 0] for x in (owner, tag, weight))
    for k in range(0, len(tag), step):
        part = owner[k : k + step]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        scores[part[first]] += np.add.reduceat(table[tag[k : k + step]] * weight[k : k + step, None], first, axis=0)
    rest = users["rest"].flatten()
    scores[_owners(users["rest"]), _places(rest.field("campaign"), campaigns)] += rest.field("score").to_numpy(zero_copy_only=False)
    own = _places(users["own"].flatten(), campaigns)
    scores[_owners(users["own"])[own >= 0], own[own >= 0]] = 0
    return scores


def _best(shared: Broadcast, n: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores above 0 that may be among a campaign's ``n`` highest, judged by the users a task has seen."""

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, campaigns, table = shared.value
        if not len(campaigns):
            return
        size, top = max(1, TABLE_CELLS // len(campaigns)), np.zeros((len(campaigns), 0))
        for batch in batches:
            for users in (batch.slice(k, size) for k in range(0, len(batch), size)):
                scores = _scores(users, tags, campaigns, table).T
                top = np.concatenate([top, scores], axis=1)
                if top.shape[1] > n:
                    top = np.partition(top, -n, axis=1)[:, -n:]
                least = top.min(axis=1, keepdims=True) if top.shape[1] == n else 0.0
                campaign, user = np.nonzero((scores > 0) & (scores > least - TIE))
                columns = [campaigns.take(pa.array(campaign)), users["user_id"].take(pa.array(user)), pa.array(scores[campaign, user])]
                yield pa.RecordBatch.from_arrays(columns, ["campaign", "user_id", "score"])

    return best
