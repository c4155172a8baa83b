"""Explicit schemas of stored tables and incoming request tables.

Every reader passes these to ``spark.read.schema(...)`` so no job depends on
schema inference, and streaming readers get the same types as batch readers.
All timestamps are ``TIMESTAMP_NTZ``: local wall time for visit and case times,
UTC wall time for columns ending in ``_utc``.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PERSON = _struct(("person_id", StringType()), ("name", StringType()))

REGISTRATIONS = _struct(
    ("seq", LongType()),
    ("person_id", StringType()),
    ("name", StringType()),
    ("received_utc", TimestampNTZType()),
)

VISITS = _struct(
    ("seq", LongType()),
    ("person_id", StringType()),
    ("location", StringType()),
    ("event_ts", TimestampNTZType()),
    ("status", StringType()),
)

CASES = _struct(
    ("seq", LongType()),
    ("location", StringType()),
    ("case_ts", TimestampNTZType()),
)

VISIT_REQUESTS = _struct(
    ("seq", LongType()),
    ("rpc", StringType()),
    ("person_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("date_text", StringType()),
    ("time_text", StringType()),
    ("received_utc", TimestampNTZType()),
)

GROUP_REQUESTS = _struct(
    ("seq", LongType()),
    ("rpc", StringType()),
    ("location", StringType()),
    ("date_text", StringType()),
    ("time_text", StringType()),
    ("received_utc", TimestampNTZType()),
    ("leader", PERSON),
    ("members", ArrayType(PERSON, True)),
)

DECLARATIONS = _struct(
    ("seq", LongType()),
    ("location", StringType()),
    ("date_text", StringType()),
    ("time_text", StringType()),
    ("received_utc", TimestampNTZType()),
)

LOGINS = _struct(
    ("seq", LongType()),
    ("person_id", StringType()),
    ("login_utc", TimestampNTZType()),
)

OFFICERS = _struct(("officer_id", StringType()), ("credential", StringType()))

OFFICER_ATTEMPTS = _struct(
    ("seq", LongType()),
    ("officer_id", StringType()),
    ("credential", StringType()),
    ("attempt_utc", TimestampNTZType()),
)

VISIT_RECEIPTS = _struct(("seq", LongType()), ("received_utc", TimestampNTZType()))

BATCH_WRITES = _struct(
    ("write_seq", LongType()),
    ("stream", StringType()),
    ("batch_id", LongType()),
    ("row_count", LongType()),
    ("written_utc", TimestampNTZType()),
)

TABLES = {
    "registrations": REGISTRATIONS,
    "visits": VISITS,
    "cases": CASES,
    "visit_requests": VISIT_REQUESTS,
    "group_requests": GROUP_REQUESTS,
    "declarations": DECLARATIONS,
    "logins": LOGINS,
    "officers": OFFICERS,
    "officer_attempts": OFFICER_ATTEMPTS,
    "visit_receipts": VISIT_RECEIPTS,
    "batch_writes": BATCH_WRITES,
}

# Output schemas shared by several jobs.
EXPOSURES = _struct(
    ("person_id", StringType()),
    ("exposure_no", LongType()),
    ("case_seq", LongType()),
    ("location", StringType()),
    ("case_ts", TimestampNTZType()),
    ("check_in_ts", TimestampNTZType()),
    ("check_out_ts", TimestampNTZType()),
)

OFFICER_AUDIT = _struct(
    ("seq", LongType()),
    ("officer_id", StringType()),
    ("attempt_utc", TimestampNTZType()),
    ("accepted", BooleanType()),
)

LOGIN_ALERTS = _struct(("login_seq", LongType()), *((f.name, f.dataType) for f in EXPOSURES.fields))
