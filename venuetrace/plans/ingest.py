"""Ingest jobs over the request tables in a folder (batch form).

Jobs that store rows write them as one batch below ``out``, by default a fresh folder
under the session's shared checkpoint folder. Streams given the same folders feed
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.operators import exports as export_ops
from venuetrace.operators import ingest as ops
from venuetrace.operators import storing
from venuetrace.operators.receipts import receipts as receipts_op
from venuetrace.schemas import CASES, VISITS
from venuetrace.sources.store import BATCH_COLUMN, batch_name, read_cases, read_people, read_visits
from venuetrace.sources.tables import read_table
from venuetrace.sources.workspace import new_run_folder


def stamp_local_time(spark: SparkSession, root: str) -> DataFrame:
    out = ops.stamp_local_time(read_table(spark, root, "visit_requests"))
    return out.select("seq", "date_text", "time_text", "stamped")


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_event_times(read_table(spark, root, "visit_requests"))


def ingest_visit_requests(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """Stores the visit requests under ``out`` as one batch and returns the visit rows as stored.

    A batch without a name is named by its rows (see ``batch_name``), here and below.
    """
    out = out or new_run_folder(spark, "stored")
    requests = read_table(spark, root, "visit_requests")
    batch = batch or batch_name(requests, "visit_requests")
    storing.store_visit_requests(requests, f"{out}/visits", f"{out}/rejected", batch)
    return _stored(read_visits(spark, f"{out}/visits"), batch).select(*VISITS.names)


def expand_groups(spark: SparkSession, root: str) -> DataFrame:
    return ops.expand_groups(read_table(spark, root, "group_requests"))


def ingest_group_requests(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """Stores the family requests and their receipts under ``out`` and returns the visit rows as stored."""
    out = out or new_run_folder(spark, "stored")
    groups = read_table(spark, root, "group_requests")
    batch = batch or batch_name(groups, "group_requests")
    storing.store_group_requests(groups, f"{out}/visits", f"{out}/rejected", batch, f"{out}/group_receipts")
    rows = _stored(read_visits(spark, f"{out}/visits"), batch)
    return rows.select("seq", "member_pos", "person_id", "location", "event_ts", "status")


def group_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_receipts(read_table(spark, root, "group_requests"))


def ingest_declarations(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """Stores the declarations under ``out`` and returns the cases as stored."""
    out = out or new_run_folder(spark, "stored")
    declarations = read_table(spark, root, "declarations")
    batch = batch or batch_name(declarations, "declarations")
    storing.store_declarations(declarations, f"{out}/cases", f"{out}/rejected", batch)
    return _stored(read_cases(spark, f"{out}/cases"), batch).select(*CASES.names)


def ingest_registrations(spark: SparkSession, root: str, out: str | None = None, batch: str | None = None) -> DataFrame:
    """Stores the registrations under ``out`` and returns them as stored."""
    out = out or new_run_folder(spark, "stored")
    registrations = read_table(spark, root, "registrations")
    batch = batch or batch_name(registrations, "registrations")
    storing.store_registrations(registrations, f"{out}/people", batch)
    return _stored(read_people(spark, f"{out}/people"), batch).select("seq", "person_id", "name")


def _stored(table: DataFrame, batch_id: str) -> DataFrame:
    return table.where(F.col(BATCH_COLUMN) == batch_id)


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.rejected_requests(
        read_table(spark, root, "visit_requests"),
        read_table(spark, root, "group_requests"),
        read_table(spark, root, "declarations"),
    )


def union_logs(spark: SparkSession, root: str) -> DataFrame:
    singles = ops.ingest_visit_requests(read_table(spark, root, "visit_requests"))
    groups = ops.ingest_group_requests(read_table(spark, root, "group_requests"))
    return ops.union_logs(read_table(spark, root, "visits"), singles, groups)


def receipts(spark: SparkSession, root: str) -> DataFrame:
    names = ["registrations", "visit_requests", "declarations", "logins", "officer_attempts", "officers"]
    return receipts_op(*(read_table(spark, root, n) for n in names))


def export_visits_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the text-column export of the visit log and returns it as written."""
    out = out or new_run_folder(spark, "export_visits_text")
    export_ops.write_export(export_ops.export_visits_text(read_table(spark, root, "visits")), out)
    return spark.read.parquet(out)


def export_cases_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the text-column export of the cases and returns it as written."""
    out = out or new_run_folder(spark, "export_cases_text")
    export_ops.write_export(export_ops.export_cases_text(read_table(spark, root, "cases")), out)
    return spark.read.parquet(out)


# DuckDB SQL over the same tables.
_DATE_OK = "regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({d}, '%Y-%m-%d') IS NOT NULL"
_TIME_OK = "regexp_full_match({t}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
VALID_TEXT_SQL = "coalesce((" + _DATE_OK.format(d="date_text") + ") AND " + _TIME_OK.format(t="time_text") + ", false)"
NOW_SQL = "date_trunc('second', received_utc + INTERVAL 8 HOUR)"

STAMP_LOCAL_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM visit_requests)
SELECT seq,
  CASE WHEN date_text IS NULL AND time_text IS NULL THEN strftime({NOW_SQL}, '%Y-%m-%d') ELSE date_text END AS date_text,
  CASE WHEN date_text IS NULL AND time_text IS NULL THEN strftime({NOW_SQL}, '%H:%M:%S') ELSE time_text END AS time_text,
  date_text IS NULL AND time_text IS NULL AS stamped
FROM r
"""

_VISIT_PARSED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM visit_requests),
s AS (
  SELECT seq, rpc, person_id, name, location,
    CASE WHEN date_text IS NULL AND time_text IS NULL THEN strftime({NOW_SQL}, '%Y-%m-%d') ELSE date_text END AS date_text,
    CASE WHEN date_text IS NULL AND time_text IS NULL THEN strftime({NOW_SQL}, '%H:%M:%S') ELSE time_text END AS time_text
  FROM r),
p AS (SELECT *, {VALID_TEXT_SQL} AS valid FROM s)
SELECT *, CASE WHEN valid THEN CAST(date_text || ' ' || time_text AS TIMESTAMP) END AS event_ts,
  CASE WHEN person_id IS NULL THEN 'missing person_id'
       WHEN location IS NULL THEN 'missing location'
       WHEN rpc IS NULL OR rpc NOT IN ('CheckIn', 'CheckOut') THEN 'unknown request kind'
       WHEN NOT valid THEN 'invalid date or time text' END AS reason
FROM p
"""

PARSE_EVENT_TIMES_SQL = f"SELECT seq, event_ts, valid FROM ({_VISIT_PARSED_SQL})"

INGEST_VISIT_REQUESTS_SQL = f"""
SELECT seq, person_id, location, event_ts,
       CASE rpc WHEN 'CheckIn' THEN 'Check-in' ELSE 'Check-out' END AS status
FROM ({_VISIT_PARSED_SQL}) WHERE reason IS NULL
"""

_GROUP_PARSED_SQL = f"""
SELECT *,
  CASE WHEN date_text IS NULL AND time_text IS NULL THEN {NOW_SQL}
       WHEN {VALID_TEXT_SQL} THEN CAST(date_text || ' ' || time_text AS TIMESTAMP) END AS event_ts,
  CASE WHEN location IS NULL THEN 'missing location'
       WHEN rpc IS NULL OR rpc NOT IN ('CheckInFamily', 'CheckOutFamily') THEN 'unknown request kind'
       WHEN NOT ((date_text IS NULL AND time_text IS NULL) OR {VALID_TEXT_SQL}) THEN 'invalid date or time text'
  END AS reason
FROM group_requests
"""

EXPAND_GROUPS_SQL = """
SELECT seq, 0 AS member_pos, leader.person_id AS person_id, leader.name AS name,
       rpc, location, date_text, time_text, received_utc
FROM group_requests
UNION ALL
SELECT seq, CAST(member_pos AS INTEGER), struct_extract(members[member_pos], 'person_id'),
       struct_extract(members[member_pos], 'name'), rpc, location, date_text, time_text, received_utc
FROM (SELECT *, unnest(generate_series(1, len(members))) AS member_pos FROM group_requests)
"""

INGEST_GROUP_REQUESTS_SQL = f"""
WITH acc AS (SELECT * FROM ({_GROUP_PARSED_SQL}) WHERE reason IS NULL),
rows AS (
  SELECT seq, 0 AS member_pos, leader.person_id AS person_id, location, event_ts, rpc FROM acc
  UNION ALL
  SELECT seq, CAST(member_pos AS INTEGER), struct_extract(members[member_pos], 'person_id'), location, event_ts, rpc
  FROM (SELECT *, unnest(generate_series(1, len(members))) AS member_pos FROM acc))
SELECT seq, member_pos, person_id, location, event_ts,
       CASE rpc WHEN 'CheckInFamily' THEN 'Check-in' ELSE 'Check-out' END AS status
FROM rows WHERE person_id IS NOT NULL
"""

GROUP_RECEIPTS_SQL = f"""
SELECT seq,
  CAST(leader.person_id IS NOT NULL AS BIGINT)
    + coalesce(len(list_filter(members, lambda m: m.person_id IS NOT NULL)), 0) AS rows_written,
  CASE WHEN coalesce(len(members), 0) > 0 THEN struct_extract(members[len(members)], 'person_id')
       ELSE leader.person_id END AS last_person_id,
  CASE WHEN coalesce(len(members), 0) > 0 THEN struct_extract(members[len(members)], 'name')
       ELSE leader.name END AS last_name
FROM ({_GROUP_PARSED_SQL}) WHERE reason IS NULL
"""

_DECLARATION_PARSED_SQL = f"""
SELECT *, CASE WHEN {VALID_TEXT_SQL} THEN CAST(date_text || ' ' || time_text AS TIMESTAMP) END AS case_ts,
  CASE WHEN NOT {VALID_TEXT_SQL} THEN 'invalid date or time text' END AS reason
FROM declarations
"""

INGEST_DECLARATIONS_SQL = f"SELECT seq, location, case_ts FROM ({_DECLARATION_PARSED_SQL}) WHERE reason IS NULL"

INGEST_REGISTRATIONS_SQL = "SELECT DISTINCT seq, person_id, name FROM registrations"

REJECTED_REQUESTS_SQL = f"""
SELECT DISTINCT 'visit_requests' AS source, seq, reason FROM ({_VISIT_PARSED_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'group_requests', seq, reason FROM ({_GROUP_PARSED_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'declarations', seq, reason FROM ({_DECLARATION_PARSED_SQL}) WHERE reason IS NOT NULL
"""

UNION_LOGS_SQL = f"""
SELECT seq, person_id, location, event_ts, status FROM visits
UNION ALL
SELECT * FROM ({INGEST_VISIT_REQUESTS_SQL})
UNION ALL
SELECT seq, person_id, location, event_ts, status FROM ({INGEST_GROUP_REQUESTS_SQL})
"""

EXPORT_VISITS_TEXT_SQL = """
SELECT seq, person_id, strftime(event_ts, '%Y-%m-%d') AS date, strftime(event_ts, '%H:%M:%S') AS time,
       location, status
FROM visits
"""

EXPORT_CASES_TEXT_SQL = """
SELECT seq, location, strftime(case_ts, '%Y-%m-%d') AS date, strftime(case_ts, '%H:%M:%S') AS time
FROM cases
"""
