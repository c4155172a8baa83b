"""How many people are inside each venue, kept current as check-ins and check-outs arrive.

A person is inside a venue when their latest event there on the day is a check-in. The
stream's state holds one small row per venue and person of the day, so a busy venue is
spread over all tasks. Each micro-batch turns into changes of the venues' counts, which
are added to the table of counts that the batch before left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from venuetrace.config import CHECK_IN
from venuetrace.functions.times import ntz_literal, to_datetime
from venuetrace.sources.store import BATCH_COLUMN, read_store, write_batch

VENUE_CROWD = StructType(
    [
        StructField("location", StringType(), True),
        StructField("people_inside", LongType(), True),
        StructField("last_event_ts", TimestampNTZType(), True),
    ]
)
_STORED_CROWD = StructType(VENUE_CROWD.fields + [StructField(BATCH_COLUMN, StringType(), True)])
_LATEST_EVENT = "event_ts timestamp_ntz, seq long, status string"


def crowd_changes(visits: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Per venue and person with new events: by how much the people inside change, and the person's last event.

    Only events of the date of ``as_of``, up to that instant, count. Rows without a venue or a person are left out.
    """
    today = (F.col("event_ts") >= ntz_literal(to_datetime(as_of).date())) & (F.col("event_ts") <= ntz_literal(as_of))
    events = visits.where(today & F.col("location").isNotNull() & F.col("person_id").isNotNull())
    return events.groupBy("location", "person_id").applyInPandasWithState(
        _follow_person, VENUE_CROWD, _LATEST_EVENT, "append", GroupStateTimeout.NoTimeout
    )


def _follow_person(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = state.get if state.exists else None
    events = [] if before is None else [before]
    for rows in batches:
        events += zip(rows["event_ts"].dt.to_pydatetime(), rows["seq"].tolist(), rows["status"].fillna(""))
    latest = max(events)
    state.update(latest)
    change = int(latest[2] == CHECK_IN) - int(before is not None and before[2] == CHECK_IN)
    yield pd.DataFrame({"location": [key[0]], "people_inside": [change], "last_event_ts": [latest[0]]})


def store_crowd(changes: DataFrame, path: str, epoch: int) -> None:
    """Adds the changes of micro-batch ``epoch`` to the counts of the one before and stores them as its own batch."""
    spark = changes.sparkSession
    if epoch:
        changes = changes.unionByName(_counts_after(spark, path, epoch - 1))
    counts = changes.groupBy("location").agg(
        F.sum("people_inside").alias("people_inside"), F.max("last_event_ts").alias("last_event_ts")
    )
    write_batch(counts, path, _batch(epoch))


def read_crowd(spark: SparkSession, path: str) -> DataFrame:
    """The current counts. Those of earlier micro-batches stay beside them and can be deleted."""
    last = read_store(spark, path, _STORED_CROWD).agg(F.max(BATCH_COLUMN)).first()[0]
    return _stored_counts(spark, path, last)


def _batch(epoch: int) -> str:
    return f"counts-{epoch:012d}"


def _counts_after(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    return _stored_counts(spark, path, _batch(epoch))


def _stored_counts(spark: SparkSession, path: str, batch_id: str | None) -> DataFrame:
    return read_store(spark, path, _STORED_CROWD).where(F.col(BATCH_COLUMN) == F.lit(batch_id)).select(*VENUE_CROWD.names)
