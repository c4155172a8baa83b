"""Exports with separate date and time text columns, the layout of the original store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from venuetrace.functions.times import date_text, time_text


def export_visits_text(visits: DataFrame) -> DataFrame:
    """Visit log with ``date`` (yyyy-MM-dd) and ``time`` (HH:mm:ss) text columns."""
    return visits.select(
        "seq",
        "person_id",
        date_text("event_ts").alias("date"),
        time_text("event_ts").alias("time"),
        "location",
        "status",
    )


def export_cases_text(cases: DataFrame) -> DataFrame:
    """Stored cases with ``date`` and ``time`` text columns."""
    return cases.select(
        "seq",
        "location",
        date_text("case_ts").alias("date"),
        time_text("case_ts").alias("time"),
    )


def write_export(df: DataFrame, path: str) -> None:
    """Writes an export as Parquet files into a new folder."""
    df.write.mode("errorifexists").parquet(path)
