"""Jobs that write stored tables: idempotent appends, merges and streams.

Each job takes the folder of input tables and, optionally, the folder to write
into; by default it writes into a fresh folder under the session's shared
checkpoint folder. It returns the written table as readers see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.operators import exposure_store, ingest, registry
from venuetrace.schemas import LOGIN_ALERTS, OFFICER_AUDIT, VISITS
from venuetrace.sources.store import (
    append_visits,
    read_cases,
    read_people,
    read_store,
    read_visits,
)
from venuetrace.sources.tables import read_table, read_table_stream
from venuetrace.sources.workspace import new_run_folder
from venuetrace.streaming import jobs as streams
from venuetrace.streaming.crowd import read_crowd
from venuetrace.plans.exposure import EXPOSURES_SQL
from venuetrace.plans.ingest import (
    INGEST_DECLARATIONS_SQL,
    INGEST_GROUP_REQUESTS_SQL,
    INGEST_REGISTRATIONS_SQL,
    INGEST_VISIT_REQUESTS_SQL,
)
from venuetrace.plans.people import FIRST_REGISTRATION_SQL, VERIFY_OFFICERS_SQL
from venuetrace.plans.summaries import LOGIN_EXPOSURE_ALERTS_SQL


def append_visits_idempotent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Seeds a visit log store with the visits table, then appends the accepted
    single requests as their own batch. Running it again on the same folder
    replaces the same two batches and leaves the table unchanged."""
    out = out or new_run_folder(spark, "visit_log")
    append_visits(read_table(spark, root, "visits"), out, "visits")
    accepted = ingest.ingest_visit_requests(read_table(spark, root, "visit_requests"))
    for _ in range(2):
        append_visits(accepted, out, "visit_requests")
    return read_visits(spark, out).select(*VISITS.names)


def upsert_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the registrations table, in two batches and the first one again, into a registry of first names per ID."""
    out = out or new_run_folder(spark, "registry")
    registrations = read_table(spark, root, "registrations")
    middle = registrations.agg(F.percentile_approx("seq", 0.5)).first()[0] or 0
    batches = {"early": registrations.where(F.col("seq") <= middle), "late": registrations.where(F.col("seq") > middle)}
    for name in ("early", "late", "early"):
        registry.merge_registrations(batches[name], out, name)
    return registry.registry_view(spark, out)


def maintain_exposures(
    spark: SparkSession, root: str, out: str | None = None, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Builds the exposure store from the visits and cases tables, then merges
    the accepted visit requests and declarations as one more batch."""
    out = out or new_run_folder(spark, "exposure_store")
    exposure_store.merge_batch(
        spark, out, "stored",
        read_table(spark, root, "visits"), read_table(spark, root, "cases"), as_of, days,
    )
    exposure_store.merge_batch(
        spark, out, "requests",
        ingest.ingest_visit_requests(read_table(spark, root, "visit_requests")),
        ingest.ingest_declarations(read_table(spark, root, "declarations")),
        as_of, days,
    )
    return exposure_store.read_exposures(spark, out)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_visit_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams the visit requests into a visit log store; returns the rows it added."""
    out = out or new_run_folder(spark, "stream_visit_requests")
    _run(
        streams.stream_visit_requests(
            read_table_stream(spark, root, "visit_requests"),
            f"{out}/visits", f"{out}/rejected", f"{out}/checkpoint",
        )
    )
    return read_visits(spark, f"{out}/visits").select(*VISITS.names)


def stream_group_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams family requests into a visit log store; returns the rows it added."""
    out = out or new_run_folder(spark, "stream_group_requests")
    _run(
        streams.stream_group_requests(
            read_table_stream(spark, root, "group_requests"),
            f"{out}/visits", f"{out}/rejected", f"{out}/checkpoint",
        )
    )
    return read_visits(spark, f"{out}/visits").select(
        "seq", "member_pos", "person_id", "location", "event_ts", "status"
    )


def stream_declarations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams declarations into a cases store; returns the cases it added."""
    out = out or new_run_folder(spark, "stream_declarations")
    _run(
        streams.stream_declarations(
            read_table_stream(spark, root, "declarations"),
            f"{out}/cases", f"{out}/rejected", f"{out}/checkpoint",
        )
    )
    return read_cases(spark, f"{out}/cases").select("seq", "location", "case_ts")


def stream_registrations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams registrations into a people store; returns the rows it added."""
    out = out or new_run_folder(spark, "stream_registrations")
    _run(
        streams.stream_registrations(
            read_table_stream(spark, root, "registrations"), f"{out}/people", f"{out}/checkpoint"
        )
    )
    return read_people(spark, f"{out}/people").select("seq", "person_id", "name")


def stream_officer_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams officer log-in attempts through the audit; returns the audit rows."""
    out = out or new_run_folder(spark, "stream_officer_audit")
    _run(
        streams.stream_officer_audit(
            read_table_stream(spark, root, "officer_attempts"),
            lambda: read_table(spark, root, "officers"),
            f"{out}/audit", f"{out}/checkpoint",
        )
    )
    return read_store(spark, f"{out}/audit", OFFICER_AUDIT).select(*OFFICER_AUDIT.names)


def stream_login_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streams logins through the exposure check; returns the alerts written."""
    out = out or new_run_folder(spark, "stream_login_alerts")

    def tables():
        return tuple(read_table(spark, root, n) for n in ("registrations", "visits", "cases"))

    _run(
        streams.stream_login_alerts(
            read_table_stream(spark, root, "logins"), tables, f"{out}/alerts", f"{out}/checkpoint"
        )
    )
    return read_store(spark, f"{out}/alerts", LOGIN_ALERTS).select(*LOGIN_ALERTS.names)


def stream_venue_crowd(spark: SparkSession, root: str, out: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streams the visits into the counts of people inside each venue; returns the current counts."""
    out = out or new_run_folder(spark, "stream_venue_crowd")
    _run(streams.stream_venue_crowd(read_table_stream(spark, root, "visits"), as_of, f"{out}/crowd", f"{out}/checkpoint"))
    return read_crowd(spark, f"{out}/crowd")


# DuckDB SQL over the same tables: each stored or streamed table equals a batch answer.
APPEND_VISITS_IDEMPOTENT_SQL = f"""
SELECT seq, person_id, location, event_ts, status FROM visits
UNION ALL
SELECT * FROM ({INGEST_VISIT_REQUESTS_SQL})
"""

UPSERT_REGISTRY_SQL = FIRST_REGISTRATION_SQL

MAINTAIN_EXPOSURES_SQL = f"""
WITH visits AS ({APPEND_VISITS_IDEMPOTENT_SQL}),
cases AS (SELECT seq, location, case_ts FROM cases UNION ALL SELECT * FROM ({INGEST_DECLARATIONS_SQL}))
SELECT * FROM ({EXPOSURES_SQL})
"""

STREAM_VISIT_REQUESTS_SQL = INGEST_VISIT_REQUESTS_SQL
STREAM_GROUP_REQUESTS_SQL = INGEST_GROUP_REQUESTS_SQL
STREAM_DECLARATIONS_SQL = INGEST_DECLARATIONS_SQL
STREAM_REGISTRATIONS_SQL = INGEST_REGISTRATIONS_SQL
STREAM_OFFICER_AUDIT_SQL = VERIFY_OFFICERS_SQL
STREAM_LOGIN_ALERTS_SQL = LOGIN_EXPOSURE_ALERTS_SQL

STREAM_VENUE_CROWD_SQL = f"""
WITH latest AS (
  SELECT location, person_id, max(event_ts) AS last_ts, arg_max(status, (event_ts, seq)) AS status
  FROM visits WHERE event_ts BETWEEN date_trunc('day', TIMESTAMP '{DEFAULT_AS_OF}') AND TIMESTAMP '{DEFAULT_AS_OF}'
  GROUP BY location, person_id)
SELECT location, count(*) FILTER (status = 'Check-in') AS people_inside, max(last_ts) AS last_event_ts
FROM latest GROUP BY location
"""
