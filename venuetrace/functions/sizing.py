"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows.

    Counts only up to ``rows + 1`` rows, so the check costs little even on a
    large input, and the answer is a proven bound for a broadcast.
    """
    return df.limit(rows + 1).count() <= rows
