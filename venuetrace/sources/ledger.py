"""A ledger of what streams write, to see which batches had to be written again.

Each write of a batch leaves two entries: one as it begins, with the rows that an
earlier write of the same batch left behind, and one when it has ended, with the rows
it stored. A stream that stops in between writes the batch again, and the next entry
then tells how far the stopped write had come.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetrace.sources.store import BATCH_COLUMN
from venuetrace.sources.tables import path_exists

ENTRY = "write_seq long, stream string, batch_id long, found long, row_count long, written_utc timestamp_ntz"


def stored_rows(spark: SparkSession, table: str, name: str) -> int:
    """Rows of batch ``name`` in the table; only that batch's files are looked at."""
    folder = f"{table.rstrip('/')}/{BATCH_COLUMN}={name}"
    if not path_exists(spark, folder):
        return 0
    # A stopped write can leave a folder without any file.
    found = spark.read.schema("seq long").option("recursiveFileLookup", "true").parquet(folder)
    return found.count()


def note_write(spark: SparkSession, ledger: str, stream: str, batch: int, write: int, **counts: int) -> None:
    entry = spark.range(1).select(
        F.lit(write).cast("long").alias("write_seq"),
        F.lit(stream).alias("stream"),
        F.lit(batch).cast("long").alias("batch_id"),
        F.lit(counts.get("found")).cast("long").alias("found"),
        F.lit(counts.get("row_count")).cast("long").alias("row_count"),
        F.timestamp_micros(F.lit(write)).cast("timestamp_ntz").alias("written_utc"),
    )
    entry.write.mode("append").parquet(ledger)


def next_write() -> int:
    """A number that grows from write to write: microseconds since 1970."""
    return time.time_ns() // 1000


def read_writes(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger with one row per write: ``write_seq, stream, batch_id, row_count, written_utc``."""
    entries = spark.read.schema(ENTRY).parquet(ledger)
    writes = entries.groupBy("write_seq", "stream", "batch_id").agg(
        F.max("found").alias("found"), F.max("row_count").alias("row_count"), F.min("written_utc").alias("written_utc")
    )
    left = F.lead("found").over(Window.partitionBy("stream", "batch_id").orderBy("write_seq"))
    return writes.withColumn("row_count", F.coalesce(left, "row_count", F.lit(0))).drop("found")


def repaired_batches(writes: DataFrame) -> DataFrame:
    """Per batch of a stream: how often it was replayed, the rows that this replaced, and the rows it has now.

    Repeated copies of a ledger row change nothing. Only the latest write of a batch is
    looked for, so a stream with very many batches or replays needs no sorting.
    """
    distinct = writes.groupBy("stream", "batch_id", "write_seq").agg(F.max("row_count").alias("row_count"))
    last = F.max_by("row_count", "write_seq")
    return distinct.groupBy("stream", "batch_id").agg(
        (F.count("*") - 1).alias("replays"), (F.sum("row_count") - last).alias("replaced_rows"), last.alias("stored_rows")
    )
