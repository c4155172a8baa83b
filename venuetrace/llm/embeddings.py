"""Near-duplicate vectors: a subspace pigeonhole join with exact confirmation.

A cosine of at least c between unit vectors means a squared distance of at most
2 - 2c. A fixed rotation spreads that distance over all coordinates, which are cut
into low-dimensional blocks. In one block at least, the squared distance is within
its proportional share of the budget. So each block is range-joined on its own:
vectors fall into cells along the block's first coordinate, cells as wide as the
range, and every vector also visits the next cell if it lies within reach. The
cosine of each candidate is then computed exactly, in the first block that finds it.

Equal vectors are one vector with a weight. Links are counted inside the tasks and
never written out pair by pair; large cells are dealt to several tasks in parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.llm.components import connected_components
from venuetrace.llm.scratch import saved

BLOCKS = 4
#: Vectors of one side of a task.
PART = 8_000
ROWS = 1_000
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """The same random rotation for every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links vectors of the same label, and the same length, with a cosine of ``cosine`` or more.

    ``vectors`` has ``vec_id, embedding, label``. Returns per row ``vec_id, n_links,
    component_id, kept``: how many others it is linked with, the smallest id that
    links reach, and whether that is its own. Vectors that are null, empty, zero or
    hold a null or non-finite number, and those without a label, are linked with
    nothing. Rows with a null id count as links of others but name no component.
    """
    given = vectors.select("vec_id", "label", "embedding")
    sound = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists("embedding", lambda x: x != 0)
    given = given.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")))
    distinct = saved(
        given.where("node IS NOT NULL")
        .groupBy("node", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )
    found = saved(_search(distinct, cosine), "vectors")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    groups = (
        distinct.select("node", "copies", "first_id")
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(ids, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        given.select("vec_id", "node")
        .join(groups, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def _search(distinct: DataFrame, cosine: float) -> DataFrame:
    """``node, links, root`` for each part of a cell in which a vector has links; a root is a vector that it is joined to."""

    def cells(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                turned = _turned(same["embedding"], size)
                starts, share = _layout(size, cosine)
                reach = share**0.5 + SLACK
                for block, first in enumerate(starts[:-1]):
                    place = turned[:, first] / (2 * reach)
                    home = np.floor(place).astype(np.int64)
                    row = same[["node", "label", "copies", "embedding"]].assign(size=size, block=block)
                    yield row.assign(cell=home, visitor=False)
                    visits = place - home >= 0.5 - SLACK
                    yield row[visits].assign(cell=home[visits] + 1, visitor=True)

    schema = "node long, label int, copies long, embedding array<float>, size int, block int, cell long, visitor boolean"
    kinds = dict(distinct.dtypes)
    schema = schema.replace("label int", f"label {kinds['label']}").replace("array<float>", kinds["embedding"])
    placed = saved(distinct.mapInPandas(cells, schema), "vectors")
    cell = ["label", "size", "block", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / PART).alias("parts"))
    parts = F.expr("transform(sequence(0L, parts - 1), k -> named_struct('i', least(k, part), 'j', greatest(k, part)))")
    dealt = placed.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn("task", F.explode(parts))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        size, block = int(rows["size"].iat[0]), int(rows["block"].iat[0])
        turned = _turned(rows["embedding"], size)
        nodes, copies, parts, visits = (rows[c].to_numpy() for c in ("node", "copies", "part", "visitor"))
        within = rows["i"].iat[0] == rows["j"].iat[0]
        starts, share = _layout(size, cosine)
        count, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        own = turned[:, starts[block] : starts[block + 1]]
        norms = (own**2).sum(axis=1)
        for at in range(0, len(rows), ROWS):
            part = slice(at, at + ROWS)
            gap = norms[part, None] + norms[None, at:] - 2 * own[part] @ own[at:].T
            a, b = np.nonzero(gap <= share + SLACK)
            a, b = a + at, b + at
            pick = (a < b) & ~(visits[a] & visits[b]) & (within | (parts[a] != parts[b]))
            a, b = a[pick], b[pick]
            for k in range(0, len(a), 100_000):
                _count(turned, starts, block, share, cosine, a[k : k + 100_000], b[k : k + 100_000], copies, count, root)
        linked = np.flatnonzero(count)
        return pd.DataFrame({"node": nodes[linked], "links": count[linked], "root": nodes[root[linked]]})

    columns = ["node", "copies", "embedding", "visitor", "part", *cell]
    return dealt.select(*columns, "task.*").groupBy(*cell, "i", "j").applyInPandas(links, "node long, links long, root long")


def _layout(size: int, cosine: float) -> tuple[list[int], float]:
    """Where the blocks of coordinates begin and end, and each one's share of the squared distance."""
    blocks = min(BLOCKS, size)
    return [size * k // blocks for k in range(blocks + 1)], (2 - 2 * cosine) / blocks + SLACK


def _turned(embeddings: pd.Series, size: int) -> np.ndarray:
    """Unit vectors in double precision, rotated."""
    matrix = np.stack(embeddings.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ rotation(size)


def _count(turned, starts, block, share, cosine, a, b, copies, count, root) -> None:
    """Adds the links among candidate pairs that no earlier block finds to ``count``, and joins their roots."""
    apart, product = (turned[a] - turned[b]) ** 2, np.einsum("ij,ij->i", turned[a], turned[b])
    new = product >= cosine - 1e-12
    for earlier in range(block + 1):
        inside = apart[:, starts[earlier] : starts[earlier + 1]].sum(axis=1) <= share
        new &= inside if earlier == block else ~inside
    a, b = a[new], b[new]
    np.add.at(count, a, copies[b])
    np.add.at(count, b, copies[a])
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root[:] = root[root]
