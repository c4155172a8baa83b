"""Import of tables saved by the original application: text columns, no request numbers.

There the order of the rows is the order of the log. Each table comes as Parquet
files whose names sort in that order, and a row's position, from 1, becomes its
``seq``. Rows that can't be read keep their position in the quarantine. An import is
one batch of each table, so that repeating it, also after a stop, stores nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.functions.times import local_timestamp, valid_date_time
from venuetrace.operators.ingest import REASON_BAD_TIME, REASON_MISSING_LOCATION, REASON_MISSING_PERSON
from venuetrace.sources.store import append_cases, append_people, append_visits, write_batch


def with_positions(saved: DataFrame) -> DataFrame:
    """Adds ``seq``, the position of each row over all files of a Parquet table in the order of their names.

    ``saved`` must be as read from the files. Only the row counts of the files are summed in
    one place and sent to all tasks; the rows stay where they are.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    sizes = saved.select(file.alias("file"), row.alias("row")).groupBy("file").agg((F.max("row") + 1).alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    rows = saved.select("*", file.alias("file"), row.alias("row")).join(F.broadcast(starts), "file")
    return rows.withColumn("seq", F.col("start") + F.col("row") + 1).drop("file", "row", "start")


def import_visits(saved: DataFrame, visits_path: str, quarantine_path: str, batch_id: str) -> None:
    """Imports a visit log with the columns NRIC, Date, Time, Location and Status."""
    reason = (
        F.when(F.col("NRIC").isNull(), REASON_MISSING_PERSON)
        .when(F.col("Location").isNull(), REASON_MISSING_LOCATION)
        .when(~valid_date_time("Date", "Time"), REASON_BAD_TIME)
    )
    readable = _set_unreadable_aside(saved, reason, "old visits", quarantine_path, batch_id)
    rows = readable.select(
        "seq",
        F.col("NRIC").alias("person_id"),
        F.col("Location").alias("location"),
        local_timestamp("Date", "Time").alias("event_ts"),
        F.col("Status").alias("status"),
    )
    append_visits(rows, visits_path, batch_id)


def import_people(saved: DataFrame, people_path: str, quarantine_path: str, batch_id: str) -> None:
    """Imports a registry with the columns NRIC and Name; a name may be missing."""
    reason = F.when(F.col("NRIC").isNull(), REASON_MISSING_PERSON)
    readable = _set_unreadable_aside(saved, reason, "old registry", quarantine_path, batch_id)
    append_people(readable.select("seq", F.col("NRIC").alias("person_id"), F.col("Name").alias("name")), people_path, batch_id)


def import_cases(saved: DataFrame, cases_path: str, quarantine_path: str, batch_id: str) -> None:
    """Imports a case log with the columns Location, Date and Time."""
    reason = F.when(F.col("Location").isNull(), REASON_MISSING_LOCATION).when(
        ~valid_date_time("Date", "Time"), REASON_BAD_TIME
    )
    readable = _set_unreadable_aside(saved, reason, "old cases", quarantine_path, batch_id)
    rows = readable.select("seq", F.col("Location").alias("location"), local_timestamp("Date", "Time").alias("case_ts"))
    append_cases(rows, cases_path, batch_id)


def _set_unreadable_aside(saved: DataFrame, reason: Column, source: str, path: str, batch_id: str) -> DataFrame:
    """Quarantines the rows that have a reason, under a batch of their own per source, and returns the others."""
    judged = with_positions(saved).withColumn("reason", reason)
    unreadable = judged.where(F.col("reason").isNotNull())
    write_batch(unreadable.select(F.lit(source).alias("source"), "seq", "reason"), path, f"{batch_id} {source}")
    return judged.where(F.col("reason").isNull())
