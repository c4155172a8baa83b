"""Streaming jobs: each takes a streaming DataFrame and output paths, and
returns the started ``StreamingQuery``.

Every micro-batch is written under a name made of the stream's own id, which its
checkpoint keeps, and the number of the batch. After a crash the same batch is
written again in its place, and two streams never share a name, so several can
feed one table.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuetrace.operators import storing
from venuetrace.operators.identity import verify_officers
from venuetrace.operators.logins import login_exposure_alerts
from venuetrace.sources.store import REJECTED_STORE, read_people, read_store, read_visits, write_batch
from venuetrace.sources.tables import path_exists
from venuetrace.streaming.crowd import crowd_changes, store_crowd


def _start(stream: DataFrame, store: Callable[[DataFrame, str], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Starts a stream that hands each micro-batch to ``store`` with the name to write it under."""

    def handle(batch: DataFrame, epoch: int) -> None:
        metadata = batch.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
        batch = batch.persist()
        store(batch, f"stream-{json.loads(metadata)['id']}-{epoch}")
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _without_replays(batch: DataFrame, name: str, tables: dict[str, Callable[[SparkSession, str], DataFrame]]) -> DataFrame:
    """The requests of a micro-batch whose seq no other batch of the same stream has stored.

    ``tables`` maps the paths that the stream writes to their readers. Only the seqs that lie
    between the smallest and the largest of the micro-batch are read, so the stream needs no state.
    """
    spark = batch.sparkSession
    lowest, highest = batch.agg(F.min("seq"), F.max("seq")).first()
    same_stream = F.col("batch_id").startswith(name[: name.rindex("-") + 1]) & (F.col("batch_id") != name)
    for path, read in tables.items():
        if lowest is not None and path_exists(spark, path):
            stored = read(spark, path).where(same_stream & F.col("seq").between(lowest, highest)).select("seq")
            replayed = stored.join(batch.select("seq"), "seq", "left_semi")
            batch = batch.join(replayed, "seq", "left_anti")
    return batch


def stream_visit_requests(
    requests: DataFrame,
    visits_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests single check-in and check-out requests into the visit log.

    A replayed copy of a request (same seq), in the same or a later micro-batch,
    is written once, however late it comes: each micro-batch is compared with
    the rows that the stream has stored.
    """
    tables = {visits_path: read_visits, quarantine_path: lambda spark, path: read_store(spark, path, REJECTED_STORE)}

    def store(batch: DataFrame, name: str) -> None:
        storing.store_visit_requests(_without_replays(batch, name, tables), visits_path, quarantine_path, name)

    return _start(requests, store, checkpoint, available_now)


def stream_group_requests(
    groups: DataFrame,
    visits_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests family requests, one visit row per person, into the visit log."""

    store = lambda batch, name: storing.store_group_requests(batch, visits_path, quarantine_path, name)
    return _start(groups, store, checkpoint, available_now)


def stream_declarations(
    declarations: DataFrame,
    cases_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests case declarations into the cases table; repeated declarations stay."""

    store = lambda batch, name: storing.store_declarations(batch, cases_path, quarantine_path, name)
    return _start(declarations, store, checkpoint, available_now)


def stream_registrations(
    registrations: DataFrame,
    people_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends registrations to the people registry, each seq once."""

    def store(batch: DataFrame, name: str) -> None:
        storing.store_registrations(_without_replays(batch, name, {people_path: read_people}), people_path, name)

    return _start(registrations, store, checkpoint, available_now)


def stream_officer_audit(
    attempts: DataFrame,
    load_officers: Callable[[], DataFrame],
    audit_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Audits officer log-in attempts against the roster as it stands per batch."""

    store = lambda batch, name: write_batch(verify_officers(batch, load_officers()), audit_path, name)
    return _start(attempts, store, checkpoint, available_now)


def stream_login_alerts(
    logins: DataFrame,
    load_tables: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
    alerts_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Runs the exposure check for every successful login as it arrives.

    ``load_tables`` returns (registrations, visits, cases) and is called for
    every micro-batch, so each batch sees the rows added before it runs and a
    back-dated case shows at the next login.
    """

    store = lambda batch, name: write_batch(login_exposure_alerts(batch, *load_tables()), alerts_path, name)
    return _start(logins, store, checkpoint, available_now)


def stream_venue_crowd(
    visits: DataFrame,
    as_of: str | dt.datetime,
    crowd_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the number of people inside each venue on the day of ``as_of``.

    Late rows still count, and replayed rows change nothing. Each checkpoint needs a table of its own.
    """

    store = lambda batch, name: store_crowd(batch, crowd_path, int(name.rsplit("-", 1)[1]))
    return _start(crowd_changes(visits, as_of), store, checkpoint, available_now)
