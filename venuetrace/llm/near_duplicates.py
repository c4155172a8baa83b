"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact confirmation.

1. Every text becomes the set of hashes of its word shingles. Texts with equal
   sets are one class from here on, however many copies there are.
2. Classes that agree on a whole band of MinHash values are candidates. Each is
   compared with one hub first, not with all others: a hub is the class of a
   bucket that meets most others in all its buckets, and each class takes the
   greatest hub of its buckets.
3. Two signatures are compared batch by batch. After each, a pair is pruned once
   the posterior probability that it is similar enough falls below the chosen
   miss probability. What survives is confirmed on the full sets.
4. Confirmed links merge classes into components. Buckets left with several
   components are searched whole, in blocks of bounded size: every class outside the
   largest component is compared with all others at once, and only one link for
   each pair of components is returned. So no link that could merge two groups is
   left out, and the pairs of a large group are never written down.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.llm.components import connected_components
from venuetrace.llm.scratch import saved

BANDS, ROWS = 50, 7
PERMUTATIONS = BANDS * ROWS
BATCH = 50
MEMO_WORDS = 100_000
#: Classes and shingles of one side of a block.
BLOCK_CLASSES, BLOCK_SHINGLES = 500, 500_000
#: Words of concatenated texts that are hashed at a time, so that they stay in the processor's cache.
BLOCK = 20_000

_rng = np.random.default_rng(20_240_101)
_MULTIPLIERS = _rng.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)
_ODD = _rng.integers(0, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """The distinct hashes of the runs of ``size`` words in a text, A-Z lower-cased.

    Words are split at ASCII white space. A text with fewer words is one run; a
    text with none has no runs.
    """
    split = text.encode().lower().split() if text else []
    if not split:
        return np.empty(0, np.uint64)
    if len(words) > MEMO_WORDS:
        words.clear()
    hashes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    run = min(size, len(split))
    end = len(split) - run + 1
    total = np.full(end, run, np.uint64)
    for i in range(run):
        total += mix(hashes[i : i + end] * _ODD[i % 64] + np.uint64(i))
    return np.unique(mix(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    joined = np.concatenate(sets)
    folded = (joined ^ (joined >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((PERMUTATIONS, len(sets)), np.uint32)
    scratch = np.empty_like(folded)
    for i in range(PERMUTATIONS):
        np.bitwise_xor(folded, _MASKS[i], out=scratch)
        np.multiply(scratch, _MULTIPLIERS[i], out=scratch)
        out[i] = np.minimum.reduceat(scratch, starts)
    return out.T


def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """For each number of compared values, how many must match for a pair to stay in the race.

    With m of n values matching and a uniform prior, the similarity is distributed
    as Beta(m + 1, n - m + 1), and P(similarity >= s) = P(Binomial(n + 1, s) <= m).
    """
    needed = {}
    for n in range(BATCH, PERMUTATIONS + 1, BATCH):
        below = 0.0
        for m in range(n + 1):
            below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if below >= miss:
                needed[n] = m
                break
    return needed


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """Per document: ``doc_id``, the size and fingerprint of its shingle set, its bands and one byte of each MinHash value."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            ids, sets = batch["doc_id"].tolist(), []
            for i, text in enumerate(batch["text"]):
                sets.append((ids[i], shingle_hashes(text, size, words)))
                if sum(len(s) for _, s in sets[-64:]) > BLOCK or len(sets) == 64 or i == len(ids) - 1:
                    yield _rows(sets)
                    sets = []

    schema = "doc_id long, n_shingles long, class long, check long, bands array<long>, signature binary"
    return documents.select("doc_id", "text").mapInPandas(work, schema)


def _rows(sets: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame({"doc_id": pd.array([i for i, _ in sets], "Int64"), "n_shingles": [len(s) for _, s in sets]})
    full = [k for k, (_, s) in enumerate(sets) if len(s)]
    columns = {c: [None] * len(sets) for c in ("class", "check", "bands", "signature")}
    if full:
        values = signatures([sets[k][1] for k in full])
        order = np.arange(BANDS, dtype=np.uint64)
        keys = np.tile(order, (len(full), 1))
        for r in range(ROWS):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, r::ROWS])
        short = values.astype(np.uint8)  # the lowest byte: the highest is nearly always 0 for large sets
        for row, k in enumerate(full):
            found = sets[k][1]
            columns["class"][k] = int(found.sum().astype(np.int64))
            columns["check"][k] = int(mix(found ^ np.uint64(len(found))).sum().astype(np.int64))
            columns["bands"][k] = keys[row].astype(np.int64)
            columns["signature"][k] = short[row].tobytes()
    return out.assign(**{c: pd.Series(v, dtype=object) for c, v in columns.items()})


def near_duplicates(documents: DataFrame, size: int = 5, similarity: float = 0.8, miss: float = 1e-7) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``similarity`` or more, directly or by a chain.

    Returns per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id of the group and ``kept`` marks its
    document. Null, empty and blank texts are linked with nothing. A null
    ``doc_id`` forms no group id: such a row is compared like any other, and
    kept only where no document of its group has an id. Similarity is compared in
    whole percent.
    """
    percent = round(100 * similarity)
    sketches = saved(sketch(documents, size), "near-duplicates")
    classes = saved(
        sketches.where("class IS NOT NULL")
        .groupBy("class", "check", "n_shingles")
        .agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.xxhash64("class", "check")),
        "near-duplicates",
    )
    links = _links(documents, classes, size, percent, miss)
    groups = classes.select("node", "class", "check", "first_doc").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = groups.join(ids, "component").select("class", "check", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "class", "check")
        .join(found, ["class", "check"], "left")
        .withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
    )


def _links(documents: DataFrame, classes: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """``node, component`` of all classes that a confirmed link joins to another."""
    buckets = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    live = saved(buckets.join(shared, "bucket"), "near-duplicates")
    nodes = live.groupBy("node").agg(F.sum("members").alias("meets"))
    wanted = classes.join(nodes, "node").select("node", "class", "signature", "first_doc", "meets")
    known = saved(_sets(documents, wanted, size), "near-duplicates")
    needed = least_matches(percent / 100, miss)

    live = live.join(nodes, "node")
    hubs = live.groupBy("bucket").agg(F.max(F.struct("meets", "node", "n_shingles")).alias("hub"))
    near = F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * percent
    pairs = live.join(hubs, "bucket").where(near & (F.col("node") != F.col("hub.node"))).groupBy("node").agg(F.max("hub").alias("hub"))
    pairs = saved(pairs.select(F.col("node").alias("src"), F.col("hub.node").alias("dst")), "near-duplicates")
    to_hubs = saved(_confirm(_plausible(pairs, known, needed), known, percent), "near-duplicates")

    live = live.join(connected_components(to_hubs), "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = saved(_within_buckets(live.select("bucket", "node", "n_shingles", "component"), known, percent, needed), "near-duplicates")
    return connected_components(to_hubs.unionByName(rest))


def _within_buckets(live: DataFrame, known: DataFrame, percent: int, needed: dict[int, int]) -> DataFrame:
    """Links between the components that a bucket still holds, one at least for each two that have any."""

    def work(block: pd.DataFrame) -> pd.DataFrame:
        nodes, components, parts = (block[c].to_numpy() for c in ("node", "component", "part"))
        marks = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(-1, PERMUTATIONS)
        lengths = block["shingles"].map(len).to_numpy()
        _, shingles = np.unique(np.concatenate(block["shingles"].to_numpy()), return_inverse=True)
        holders = np.repeat(np.arange(len(block)), lengths)[np.argsort(shingles, kind="stable")]
        ends = np.cumsum(np.bincount(shingles))
        found, counts = [], np.unique(components, return_counts=True)
        largest = counts[0][counts[1].argmax()]
        stops = np.cumsum(lengths)
        for at in np.flatnonzero(components != largest):
            others = np.flatnonzero((components != components[at]) & ((parts != parts[at]) | (block["i"].iat[0] == block["j"].iat[0])))
            others = others[_survivors(marks[others], marks[at], needed)]
            if not len(others):
                continue
            own = shingles[stops[at] - lengths[at] : stops[at]]
            common = np.bincount(np.concatenate([holders[(ends[s - 1] if s else 0) : ends[s]] for s in own]), minlength=len(block))[others]
            linked = others[common * 100 >= (lengths[at] + lengths[others] - common) * percent]
            _, first = np.unique(components[linked], return_index=True)
            found += [(nodes[at], nodes[b]) for b in linked[first]]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    sizes = live.groupBy("bucket").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"),
    )
    members = live.join(sizes.where("low != high"), "bucket").withColumn("part", F.pmod(F.xxhash64("node", "bucket"), F.col("parts")))
    pairs = F.expr("transform(sequence(0L, parts - 1), k -> named_struct('i', least(k, part), 'j', greatest(k, part)))")
    return (
        members.select("bucket", "node", "component", "part", F.explode(pairs).alias("block"))
        .select("bucket", "node", "component", "part", "block.*")
        .join(known, "node")
        .groupBy("bucket", "i", "j")
        .applyInPandas(work, "src long, dst long")
    )


def _sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The signatures and full shingle sets of the classes that share a bucket with another.

    A class is found by its first document; where rows repeat an id with other
    texts, only those that make up the class count.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                sets = [shingle_hashes(t, size, words).astype(np.int64) for t in part["text"]]
                out = pd.DataFrame({"node": part["node"], "signature": part["signature"], "shingles": sets})
                yield out[[int(s.sum()) == c for s, c in zip(sets, part["class"])]]

    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    same = F.col("doc_id").eqNullSafe(F.col("first_doc"))
    schema = "node long, signature binary, shingles array<long>"
    found = texts.join(wanted, same).select("node", "class", "signature", "text").mapInPandas(work, schema)
    return found.dropDuplicates(["node"])


def _survivors(a: np.ndarray, b: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Rows of signatures that stay similar enough batch after batch; ``b`` has as many rows or is a single one."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for n, least in needed.items():
        batch = slice(n - BATCH, n)
        matches += (a[alive, batch] == (b[batch] if b.ndim == 1 else b[alive, batch])).sum(axis=1)
        stay = matches >= least
        alive, matches = alive[stay], matches[stay]
    return alive


def _plausible(pairs: DataFrame, known: DataFrame, needed: dict[int, int]) -> DataFrame:
    """Drops pairs once a batch of their signatures makes the similarity too unlikely."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, PERMUTATIONS) for c in ("a", "b"))
            yield batch.iloc[_survivors(a, b, needed)][["src", "dst"]]

    a = known.select(F.col("node").alias("src"), F.col("signature").alias("a"))
    b = known.select(F.col("node").alias("dst"), F.col("signature").alias("b"))
    return pairs.join(a, "src").join(b, "dst").mapInPandas(work, "src long, dst long")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keeps the pairs whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return pairs.join(a, "src").join(b, "dst").where(common * 100 >= (F.size("a") + F.size("b") - common) * percent).select("src", "dst")


def keep_one_of_each_group(documents: DataFrame, **parameters) -> DataFrame:
    """Drops every document that has a near duplicate with a smaller id; all columns stay as they are."""
    found = near_duplicates(documents, **parameters).where("NOT kept AND doc_id IS NOT NULL")
    return documents.join(found.select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
