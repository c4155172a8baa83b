"""How far the sources of each language differ in the terms that they use.

The terms of a language are dealt into blocks. In a block, every group of documents
has a segment tree over the term ids with its counts at the leaves. Trees are
hash-consed: equal subtrees of any groups are one node. Two groups are compared by
descending both trees at once. Equal pairs of nodes are merged on every level, with
the number of places where they occur, so each pair is priced once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved

#: ASCII letters, lower-cased, and every byte of other characters form terms; all else parts them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCALE = 1_000_000_000
SMOOTHING = 5
#: Distinct terms that a task counts before it passes them on.
COUNTED = 500_000
#: Leaves of all trees in a block.
LEAVES = 1 << 17


def divergence(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Compares the term shares of each source with those of the other sources of its language.

    ``documents`` has ``text, lang, source``; nulls count as ''. Terms in fewer than
    ``min_documents`` documents of a language are left out. A share is a whole number
    of billionths, smoothed, so all sums are exact. Returns ``lang, source, part,
    item, value, rank``: for part ``pair`` the summed difference from each other
    source, and for part ``term`` the ``top`` terms that the source uses more than
    its language does. Repeated rows count as often as they occur; an empty table
    gives no rows.
    """
    counted = saved(_count(documents), "terms")
    terms = counted.where(F.col("term") != "")
    kept = terms.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    kept = terms.join(kept.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n")
    kept = saved(kept, "terms")

    key = ["lang", "source"]
    sums = kept.groupBy(*key).agg(F.sum("n").alias("total"))
    groups = counted.select(*key).distinct().join(sums, key, "left").fillna(0, ["total"])
    sizes = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    sizes = sizes.join(groups.groupBy("lang").agg(F.count("*").alias("groups")), "lang")
    # Terms are dealt by hash, so a block holds about its share of them.
    sizes = sizes.withColumn("blocks", F.ceil(F.col("terms") * (F.col("groups") + 1) / LEAVES))
    blocks = groups.join(sizes, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = kept.join(sizes.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))

    found = (
        dealt.select("lang", "block", "source", F.col("term").cast("binary").alias("term"), "n")
        .groupBy("lang", "block")
        .cogroup(blocks.select("lang", "block", "source", "total", "terms").groupBy("lang", "block"))
        .applyInPandas(lambda a, b: _compare(a, b, top), "lang string, source string, part string, item binary, value long")
        .withColumn("item", F.col("item").cast("string"))
    )
    found = saved(found, "terms")
    pairs = groups.select(*key).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    summed = found.where("part = 'pair'").groupBy(*key, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(summed, [*key, "item"], "left").select(*key, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = Window.partitionBy(*key).orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    best = found.where("part = 'term'").select("*", rank).where(F.col("rank") <= top)
    return pairs.select("*", rank).unionByName(best)


def _count(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``; each group also has a row for the term ''."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in batch.itertuples(index=False):
                n, documents = uses.setdefault((lang, source), (Counter({b"": 0}), Counter()))
                words = text.translate(LETTERS).split()
                size -= len(n)
                n.update(words)
                documents.update(set(words))
                size += len(n)
                if size > COUNTED:
                    yield from _rows(uses)
                    uses, size = {}, 0
        yield from _rows(uses)

    given = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = given.mapInPandas(count, "lang string, source string, term binary, n long, documents long")
    return (
        counts.withColumn("term", F.col("term").cast("string"))
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )


def _rows(uses: dict) -> Iterable[pd.DataFrame]:
    for (lang, source), (n, documents) in uses.items():
        held = [documents[term] for term in n]
        yield pd.DataFrame({"lang": lang, "source": source, "term": list(n), "n": list(n.values()), "documents": held})


class Trees:
    """The segment trees of all rows of a matrix of counts, with shared nodes."""

    def __init__(self, counts: np.ndarray):
        # Places beyond the last term hold -1 and cost nothing.
        padded = np.full((len(counts), 1 << max(counts.shape[1] - 1, 0).bit_length()), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.counts, nodes = np.unique(padded, return_inverse=True)
        self.leaves = nodes = nodes.reshape(padded.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            both, parents = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            self.children.append((both // width, both % width))
            nodes = parents.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def distances(self, shares: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
        """The summed difference in shares between tree ``one`` and each of ``others``.

        ``shares[tree, leaf node]`` is what a count means in a tree.
        """
        which = np.arange(len(others))
        a, b, times = np.full(len(others), self.roots[one]), self.roots[others], np.ones(len(others), np.int64)
        for left, right in reversed(self.children):
            which = np.concatenate([which, which])
            a, b, times = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]]), np.concatenate([times, times])
            width = int(max(a.max(), b.max())) + 1
            keys, places = np.unique((which * width + a) * width + b, return_inverse=True)
            merged = np.zeros(len(keys), np.int64)
            np.add.at(merged, places, times)
            which, a, b, times = keys // (width * width), keys // width % width, keys % width, merged
        total = np.zeros(len(others), np.int64)
        np.add.at(total, which, times * np.abs(shares[one, a] - shares[others[which], b]))
        return total


def _compare(rows: pd.DataFrame, groups: pd.DataFrame, top: int) -> pd.DataFrame:
    """The differences of all pairs of groups in one block, and the block's foremost terms of each group."""
    lang, sources = groups["lang"].iat[0], groups["source"].to_numpy()
    number = {source: i for i, source in enumerate(sources)}
    terms, term = np.unique(rows["term"].to_numpy(dtype=object), return_inverse=True)
    counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
    np.add.at(counts, (rows["source"].map(number).to_numpy(dtype=np.int64), term), rows["n"].to_numpy())
    counts[-1] = counts.sum(axis=0)  # the language as a whole

    trees = Trees(counts)
    totals = [*map(int, groups["total"]), int(groups["total"].sum())]
    smoothed = trees.counts.astype(object) + SMOOTHING  # whole numbers of any size
    shares = np.array([SCALE * smoothed // (n + SMOOTHING * int(groups["terms"].iat[0])) + 1 for n in totals]).astype(np.int64)
    shares[:, trees.counts < 0] = 0

    found = []
    for i in range(len(sources)):
        others = np.arange(i + 1, len(sources))
        if len(others):
            values = trees.distances(shares, i, others)
            found.append(pd.DataFrame({"source": sources[i], "part": "pair", "item": [s.encode() for s in sources[others]], "value": values}))
            found.append(pd.DataFrame({"source": sources[others], "part": "pair", "item": sources[i].encode(), "value": values}))
        more = (shares[i, trees.leaves[i]] - shares[-1, trees.leaves[-1]])[: len(terms)]
        ahead = np.flatnonzero((more > 0) & (counts[i] > 0))
        first = ahead[np.argsort(-more[ahead], kind="stable")[:top]]  # terms are in binary order
        found.append(pd.DataFrame({"source": sources[i], "part": "term", "item": terms[first], "value": more[first]}))
    return pd.concat(found).assign(lang=lang)[["lang", "source", "part", "item", "value"]]
