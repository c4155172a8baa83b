"""Requests written to the stored tables: accepted rows to their table, the others to quarantine.

Batch jobs and streams both store through these functions. Writing a batch again
under its identifier changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.operators import ingest
from venuetrace.sources.store import append_cases, append_people, append_visits, write_batch


def store_visit_requests(requests: DataFrame, visits_path: str, quarantine_path: str, batch_id: str) -> None:
    verdicts = ingest.visit_request_verdicts(requests)
    append_visits(ingest.accepted_visits(verdicts), visits_path, batch_id)
    _quarantine(verdicts, "visit_requests", quarantine_path, batch_id)


def store_group_requests(
    groups: DataFrame, visits_path: str, quarantine_path: str, batch_id: str, receipts_path: str | None = None
) -> None:
    """Also writes one receipt per accepted request if ``receipts_path`` is given."""
    append_visits(ingest.ingest_group_requests(groups), visits_path, batch_id)
    _quarantine(ingest.group_request_verdicts(groups), "group_requests", quarantine_path, batch_id)
    if receipts_path:
        write_batch(ingest.group_receipts(groups), receipts_path, batch_id)


def store_declarations(declarations: DataFrame, cases_path: str, quarantine_path: str, batch_id: str) -> None:
    append_cases(ingest.ingest_declarations(declarations), cases_path, batch_id)
    _quarantine(ingest.declaration_verdicts(declarations), "declarations", quarantine_path, batch_id)


def store_registrations(registrations: DataFrame, people_path: str, batch_id: str) -> None:
    append_people(ingest.ingest_registrations(registrations), people_path, batch_id)


def _quarantine(verdicts: DataFrame, source: str, path: str, batch_id: str) -> None:
    rejected = verdicts.where(F.col("reason").isNotNull())
    write_batch(rejected.select(F.lit(source).alias("source"), "seq", "reason").distinct(), path, batch_id)
