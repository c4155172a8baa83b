"""Gap-free numbering of rows within a key, in a given order.

``number_rows`` is ``row_number() OVER (PARTITION BY key ORDER BY order)``: one
shuffle on the key, and every row of a key in one task. It suits keys whose
row count is bounded by the rules (a person's exposures are at most the number
of recent cases).

``number_rows_in_blocks`` gives the same numbers when one key may hold a large
share of all rows (a visitor seen everywhere in the visit log): a task never gets
more of a key than the rows of one block of the order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.config import NUMBERING_BLOCK


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def number_rows(
    df: DataFrame, key: str | Sequence[str], order: str | Sequence[str], out: str
) -> DataFrame:
    """Adds column ``out`` numbering the rows of each ``key`` 1..n by ``order``."""
    w = Window.partitionBy(*_names(key)).orderBy(*_names(order))
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def number_rows_in_blocks(
    df: DataFrame, key: str | Sequence[str], order: str, out: str, *, block: int = NUMBERING_BLOCK, wanted: DataFrame | None = None
) -> DataFrame:
    """``number_rows`` by an integer column, with the rows of a key spread over tasks.

    Rows are numbered within their key and their block of ``block`` successive
    values of ``order``; the rows that the key has in earlier blocks are added.
    Ties take consecutive numbers in some order, as with ``row_number``, and rows
    without an ``order`` value come first. Key and block form one struct, because
    nulls inside structs are equal in a join.

    With ``wanted``, the result is joined to it by ``key``. It meets the few rows that
    count a key's blocks, so the rows of ``df`` are still moved only once.
    """
    keys = _names(key)
    tagged = df.withColumn("_part", F.struct(*keys, F.floor(F.col(order) / block).alias("_block")))
    earlier = (
        Window.partitionBy(*(F.col("_part")[k] for k in keys))
        .orderBy(F.col("_part")["_block"])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    if wanted is not None:
        before = before.select("*", *(F.col("_part")[k].alias(k) for k in keys)).join(wanted, keys).drop(*keys)
    placed = number_rows(tagged, "_part", order, "_place")
    return (
        placed.join(before, "_part")
        .withColumn(out, (F.col("_place") + F.col("_before")).cast("long"))
        .drop("_part", "_place", "_before")
    )
