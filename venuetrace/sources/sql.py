"""Ad-hoc Spark SQL over stored tables, with request values bound as parameters.

The text names tables as ``visits`` or ``{visits}`` and values as ``:name``. Values
are bound by Spark, never pasted into the text, so a quote in a venue name or ID
cannot change the query. The table names are known only to a session made for the
query, so questions asked at the same time don't share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from venuetrace.sources.tables import read_table

#: Settings that change what a query returns, taken over from the caller's session.
RESULT_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.caseSensitive")


def query_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Runs ``sql`` over DataFrames: ``{name}`` is ``tables[name]``, and ``:key`` is ``args[key]``.

    Other braces in the text must be doubled.
    """
    return spark.sql(sql, args=dict(args or {}), **dict(tables))


def query_folder(
    spark: SparkSession, root: str, sql: str, names: Sequence[str], args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Runs ``sql`` over the tables ``names`` stored under ``root``, with ``:key`` bound to ``args[key]``."""
    own = spark.newSession()
    for setting in RESULT_SETTINGS:
        own.conf.set(setting, spark.conf.get(setting))
    for name in names:
        read_table(own, root, name).createOrReplaceTempView(name)
        sql = sql.replace("{" + name + "}", name)
    return own.sql(sql, args=dict(args or {}))
