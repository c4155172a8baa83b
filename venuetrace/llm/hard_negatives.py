"""Hard negatives for contrastive training, found by coordinate pruning.

Vectors fall into buckets of similar length, and a bucket holds the sorted values of
every coordinate. A score that an anchor must reach bounds the angle between the
anchor and a partner, and so the values that the partner may have in each coordinate.
In the anchor's largest coordinates, its focus, the feasible ranges are looked up in
the sorted lists. Only vectors in all of them are scored, exactly, in whole numbers.

The first search finds the best partners of the anchor's own label. Their scores set
the limit for the second search, among the other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved

SCALE = 256
#: Products of up to 512 components below this fit a long.
LARGEST = 2**27
FOCUS = 4
#: Vectors and anchors that meet in one task.
PART = 8_000
ANCHORS = 20_000
SLACK = 1e-9


class Bucket:
    """Vectors of similar length with the sorted list of each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.longest = lengths.max(initial=0)
        self.units = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all vectors whose product with ``anchor`` can reach ``least``."""
        length = float(np.linalg.norm(anchor.astype(np.float64)))
        if least <= 0 or length == 0:
            return np.arange(len(self.vectors)) if least <= 0 else np.arange(0)
        cosine = least / (length * self.longest) - SLACK if self.longest else 2.0
        if cosine > 1:
            return np.arange(0)
        angle, unit = np.arccos(max(cosine, -1.0)), anchor / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        turn = np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(np.pi, turn + angle)) - SLACK, np.cos(np.maximum(0, turn - angle)) + SLACK
        ranges = [np.searchsorted(self.sorted[:, f], [a, b]) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        found = self.order[slice(*ranges[first]), focus[first]]
        for f, a, b in zip(focus, low, high):
            found = found[(self.units[found, f] >= a) & (self.units[found, f] <= b)]
        return found


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, share: int = 80
) -> DataFrame:
    """Finds, for anchors and their best partners, the closest rows of other labels that score a little less.

    ``vectors`` has ``vec_id, label, embedding``; the SQL condition ``anchors`` picks
    the anchors. A score is the product of two vectors of equal size, their components
    multiplied by 256 and rounded down. Equal scores are ordered by id. A negative
    scores at least ``share`` per cent of the positive, and not more than it.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part if their id, label or vector is null, or if a component is null,
    not finite or 2**19 or more in size. Of rows with one id, the smallest counts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE)) & (F.size("embedding") > 0)
    given = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.coalesce(sound, F.lit(False)))
    given = given.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    given = given.select("vec_id", "label", scaled.alias("vector")).select(
        "*", F.size("vector").alias("size"), F.floor(2 * F.log2(length + 1)).alias("bucket")
    )
    given = saved(given, "vectors")
    chosen = given.where(anchors).select("vec_id", "label", "vector", "size")

    own = _search(given, chosen.withColumn("limits", F.array().cast("array<long>")), lambda *found: _best(*found, positives))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    own = saved(own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives), "vectors")

    wanted = own.where("score >= 0")
    limits = wanted.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_set("score")).alias("limits"))
    other = _search(given, chosen.join(limits, "vec_id"), lambda *found: _below(*found, negatives, share))
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    other = other.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    other = other.select("anchor_id", "positive_score", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return wanted.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        other, ["anchor_id", "positive_score"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _search(vectors: DataFrame, anchors: DataFrame, pick: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Lets every anchor meet every bucket of its size, block by block, and keeps what ``pick`` yields."""
    part, block = ["size", "bucket"], ["size", "bucket", "part", "chunk"]
    chunks = anchors.groupBy("size").agg(F.ceil(F.count("*") / ANCHORS).alias("chunks"))
    parts = vectors.groupBy(*part).agg(F.ceil(F.count("*") / PART).alias("parts")).join(chunks, "size")
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = vectors.join(parts, part).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).withColumn("chunk", upto("chunks"))
    visits = anchors.join(parts, "size").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks"))).withColumn("part", upto("parts"))

    def meet(rows: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(visitors):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            bucket = Bucket(np.stack(rows["vector"].to_numpy()))
            for anchor, label, vector, limits in zip(*(visitors[c] for c in ("anchor_vec_id", "anchor_label", "anchor_vector", "limits"))):
                for limit, places, scores in pick(bucket, vector, labels == label, ids != anchor, limits):
                    found += [(anchor, limit, i, s) for i, s in zip(ids[places].tolist(), scores.tolist())]
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "vec_id", "score"])

    # New names keep the two sides apart, as both come from one table.
    visits = visits.select(*(F.col(c).alias(f"anchor_{c}") for c in [*block, "vec_id", "label", "vector"]), "limits")
    visits = visits.groupBy(*(f"anchor_{c}" for c in block))
    dealt = dealt.select(*block, "vec_id", "label", "vector").groupBy(*block)
    return dealt.cogroup(visits).applyInPandas(meet, "anchor_id long, positive_score long, vec_id long, score long")


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones, the first."""
    return np.argsort(-scores, kind="stable")[:count]


def _best(bucket: Bucket, anchor: np.ndarray, same: np.ndarray, others: np.ndarray, _, count: int) -> Iterator[tuple]:
    """The best partners of the anchor's label. A few of them, scored first, set the limit for the rest."""
    allowed = same & others
    start = np.flatnonzero(allowed)[: 20 * count]
    if len(start) == 0:
        return
    scores = bucket.vectors[start] @ anchor
    least = np.sort(scores)[-count] if len(scores) >= count else 0
    found = np.sort(bucket.candidates(anchor, float(least)))
    found = found[allowed[found]]
    scores = bucket.vectors[found] @ anchor
    first = _first(scores, count)
    yield 0, found[first], scores[first]


def _below(bucket: Bucket, anchor: np.ndarray, same: np.ndarray, _, limits: np.ndarray, count: int, share: int) -> Iterator[tuple]:
    """For each score of a positive, the best rows of other labels from ``share`` per cent of it up to it."""
    found = np.sort(bucket.candidates(anchor, min(limits) * share / 100))
    found = found[~same[found]]
    scores = bucket.vectors[found] @ anchor
    for limit in map(int, limits):
        fits = np.flatnonzero((scores <= limit) & (scores >= -(-limit * share // 100)))
        first = fits[_first(scores[fits], count)]
        yield limit, found[first], scores[first]
