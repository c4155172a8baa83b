"""Turning raw requests into stored rows.

Requests carry a date and a time as typed text. A request that asked for the
current time has both texts null and takes its receipt time converted to local
time. Only the canonical ``yyyy-MM-dd`` and ``HH:mm:ss`` texts naming a real
instant are accepted; any other text is quarantined with a reason instead of
being stored and silently missing every later exposure check.

A family request becomes one visit row for the leader (position 0) and one per
member (positions 1..N in array order), all sharing the request's ``seq``,
venue, time and status. Members need not be registered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.config import (
    CHECK_IN,
    CHECK_OUT,
    LOCAL_OFFSET_HOURS,
    RPC_CHECK_IN,
    RPC_CHECK_OUT,
    RPC_FAMILY_CHECK_IN,
    RPC_FAMILY_CHECK_OUT,
)
from venuetrace.functions.times import date_text, local_from_utc, local_timestamp, time_text, valid_date_time

VISIT_LOG_COLUMNS = ["seq", "person_id", "location", "event_ts", "status"]
GROUP_ROW_COLUMNS = ["seq", "member_pos", "person_id", "location", "event_ts", "status"]

# Labels of quarantined requests.
REASON_MISSING_PERSON = "missing person_id"
REASON_MISSING_LOCATION = "missing location"
REASON_UNKNOWN_RPC = "unknown request kind"
REASON_BAD_TIME = "invalid date or time text"


def _asks_for_now() -> Column:
    return F.col("date_text").isNull() & F.col("time_text").isNull()


def stamp_local_time(requests: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Fills in local date and time text for requests that asked for "now".

    One row per distinct seq. Other texts, malformed or half-null ones included,
    are copied unchanged. Columns: the input's, with ``stamped`` added.
    """
    now = local_from_utc("received_utc", offset_hours)
    now_asked = _asks_for_now()
    return requests.dropDuplicates(["seq"]).withColumns(
        {
            "stamped": now_asked,
            "date_text": F.when(now_asked, date_text(now)).otherwise(F.col("date_text")),
            "time_text": F.when(now_asked, time_text(now)).otherwise(F.col("time_text")),
        }
    )


def with_event_time(stamped: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``event_ts`` from date and time text."""
    return stamped.withColumn("valid", valid_date_time("date_text", "time_text")).withColumn(
        "event_ts", local_timestamp("date_text", "time_text")
    )


def parse_event_times(requests: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per distinct seq: the local timestamp of the typed (or stamped) texts, or invalid."""
    parsed = with_event_time(stamp_local_time(requests, offset_hours))
    return parsed.select("seq", "event_ts", "valid")


def _status_of(rpc_in: str) -> Column:
    return F.when(F.col("rpc") == F.lit(rpc_in), F.lit(CHECK_IN)).otherwise(F.lit(CHECK_OUT))


def visit_request_verdicts(requests: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per distinct single request: its parsed time and a reject reason (null when accepted)."""
    parsed = with_event_time(stamp_local_time(requests, offset_hours))
    reason = (
        F.when(F.col("person_id").isNull(), F.lit(REASON_MISSING_PERSON))
        .when(F.col("location").isNull(), F.lit(REASON_MISSING_LOCATION))
        .when(~F.col("rpc").isin(RPC_CHECK_IN, RPC_CHECK_OUT) | F.col("rpc").isNull(), F.lit(REASON_UNKNOWN_RPC))
        .when(~F.col("valid"), F.lit(REASON_BAD_TIME))
    )
    return parsed.withColumn("reason", reason)


def accepted_visits(verdicts: DataFrame) -> DataFrame:
    """Visit log rows of the accepted requests among ``visit_request_verdicts``."""
    return verdicts.where(F.col("reason").isNull()).select(
        "seq", "person_id", "location", "event_ts", _status_of(RPC_CHECK_IN).alias("status")
    )


def ingest_visit_requests(requests: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Accepted single check-ins and check-outs as visit log rows, one per seq."""
    return accepted_visits(visit_request_verdicts(requests, offset_hours))


def group_request_verdicts(groups: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per family request: its parsed time and a reject reason (null when accepted)."""
    now = local_from_utc("received_utc", offset_hours)
    now_asked = _asks_for_now()
    parsed = groups.withColumn(
        "event_ts",
        F.when(now_asked, now).otherwise(local_timestamp("date_text", "time_text")),
    )
    valid = now_asked | valid_date_time("date_text", "time_text")
    reason = (
        F.when(F.col("location").isNull(), F.lit(REASON_MISSING_LOCATION))
        .when(
            ~F.col("rpc").isin(RPC_FAMILY_CHECK_IN, RPC_FAMILY_CHECK_OUT) | F.col("rpc").isNull(),
            F.lit(REASON_UNKNOWN_RPC),
        )
        .when(~valid, F.lit(REASON_BAD_TIME))
    )
    return parsed.withColumn("reason", reason)


def _people_in_group() -> Column:
    members = F.coalesce(F.col("members"), F.array().cast("array<struct<person_id:string,name:string>>"))
    return F.concat(F.array(F.col("leader")), members)


def expand_groups(groups: DataFrame) -> DataFrame:
    """One row per family request and position: leader 0, members 1..N.

    Done before any validation; null IDs and names are kept.
    """
    exploded = groups.select(
        "seq", "rpc", "location", "date_text", "time_text", "received_utc",
        F.posexplode(_people_in_group()).alias("member_pos", "who"),
    )
    return exploded.select(
        "seq",
        F.col("member_pos").cast("int").alias("member_pos"),
        F.col("who.person_id").alias("person_id"),
        F.col("who.name").alias("name"),
        "rpc",
        "location",
        "date_text",
        "time_text",
        "received_utc",
    )


def ingest_group_requests(groups: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Visit rows of accepted family requests; positions with a null ID are skipped."""
    accepted = group_request_verdicts(groups, offset_hours).where(F.col("reason").isNull())
    exploded = accepted.select(
        "seq", "location", "event_ts", _status_of(RPC_FAMILY_CHECK_IN).alias("status"),
        F.posexplode(_people_in_group()).alias("member_pos", "who"),
    )
    return exploded.where(F.col("who.person_id").isNotNull()).select(
        "seq",
        F.col("member_pos").cast("int").alias("member_pos"),
        F.col("who.person_id").alias("person_id"),
        "location",
        "event_ts",
        "status",
    )


def group_receipts(groups: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """One acknowledgement per accepted family request.

    ``rows_written`` counts the leader and members with an ID; the last person
    is the last members element, or the leader when there are no members.
    """
    accepted = group_request_verdicts(groups, offset_hours).where(F.col("reason").isNull())
    members = F.coalesce(F.col("members"), F.array().cast("array<struct<person_id:string,name:string>>"))
    with_id = F.size(F.filter(members, lambda m: m["person_id"].isNotNull()))
    last = F.when(F.size(members) > 0, F.try_element_at(members, F.lit(-1))).otherwise(F.col("leader"))
    return accepted.select(
        "seq",
        (F.col("leader.person_id").isNotNull().cast("long") + with_id).alias("rows_written"),
        last["person_id"].alias("last_person_id"),
        last["name"].alias("last_name"),
    )


def declaration_verdicts(declarations: DataFrame) -> DataFrame:
    """Per declaration: the case instant and a reject reason; there is no default time."""
    valid = valid_date_time("date_text", "time_text")
    return declarations.withColumn("case_ts", local_timestamp("date_text", "time_text")).withColumn(
        "reason", F.when(~valid, F.lit(REASON_BAD_TIME))
    )


def ingest_declarations(declarations: DataFrame) -> DataFrame:
    """Accepted declarations as stored cases; a case declared twice is kept twice."""
    return declaration_verdicts(declarations).where(F.col("reason").isNull()).select(
        "seq", "location", "case_ts"
    )


def ingest_registrations(registrations: DataFrame) -> DataFrame:
    """Registry rows, one per distinct seq, repeated registrations of an ID kept."""
    return registrations.dropDuplicates(["seq"]).select("seq", "person_id", "name")


def rejected_requests(
    visit_requests: DataFrame,
    group_requests: DataFrame,
    declarations: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Quarantine list: one row per rejected (source, seq) with a reason."""
    parts = [
        (visit_request_verdicts(visit_requests, offset_hours), "visit_requests"),
        (group_request_verdicts(group_requests, offset_hours), "group_requests"),
        (declaration_verdicts(declarations), "declarations"),
    ]
    frames = [
        df.where(F.col("reason").isNotNull()).select(F.lit(source).alias("source"), "seq", "reason")
        for df, source in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["source", "seq"])


def union_logs(visits: DataFrame, *new_rows: DataFrame) -> DataFrame:
    """Bag union by column name of the stored log and newly ingested rows."""
    out = visits.select(*VISIT_LOG_COLUMNS)
    for rows in new_rows:
        out = out.unionByName(rows.select(*VISIT_LOG_COLUMNS))
    return out
