"""Exposure jobs over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.config import CHECK_IN, DEFAULT_AS_OF, LOOKBACK_DAYS, MONITOR_DAYS
from venuetrace.operators import exposure as ops
from venuetrace.sources.tables import read_table


def recent_cases(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    return ops.recent_cases(read_table(spark, root, "cases"), as_of, days)


def venue_day_events(
    spark: SparkSession,
    root: str,
    location: str = "Grand Harbour Mall",
    date: str = "2024-03-20",
    status: str = CHECK_IN,
) -> DataFrame:
    return ops.venue_day_events(read_table(spark, root, "visits"), location, date, status)


def candidate_stays(spark: SparkSession, root: str) -> DataFrame:
    return ops.candidate_stays(read_table(spark, root, "visits"))


def stays_covering_cases(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    return ops.stays_covering_cases(visits, cases, as_of, days)


def first_matching_stay(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    return ops.first_matching_stay(visits, cases, as_of, days)


def exposures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    return ops.exposures(visits, cases, as_of, days)


def exposures_for_requested(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Exposure check for every distinct ID that asked to log in."""
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    requested = read_table(spark, root, "logins")
    return ops.exposures(visits, cases, as_of, days, people=requested)


def exposure_status(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Exposure verdict for every registered ID."""
    visits, cases = read_table(spark, root, "visits"), read_table(spark, root, "cases")
    people = read_table(spark, root, "registrations")
    found = ops.exposures(visits, cases, as_of, days, people=people)
    return ops.exposure_status(people, found, monitor_days)


# DuckDB SQL over the same tables, written as an independent formulation: it
# enumerates entry-exit pairs and keeps the first by log order, where the jobs
# aggregate per person and case.
RECENT_CASES_SQL = """
SELECT seq, location, case_ts FROM cases
WHERE case_ts >= TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 14 DAY
"""

VENUE_DAY_EVENTS_SQL = """
SELECT seq, person_id, location, event_ts, status FROM visits
WHERE location = 'Grand Harbour Mall' AND CAST(event_ts AS DATE) = DATE '2024-03-20'
  AND status = 'Check-in'
"""

CANDIDATE_STAYS_SQL = """
WITH v AS (SELECT DISTINCT seq, person_id, location, event_ts, status FROM visits)
SELECT i.person_id, i.location, CAST(i.event_ts AS DATE) AS event_date,
       i.seq AS in_seq, i.event_ts AS check_in_ts, o.seq AS out_seq, o.event_ts AS check_out_ts
FROM v i JOIN v o
  ON i.person_id = o.person_id AND i.location = o.location
 AND CAST(i.event_ts AS DATE) = CAST(o.event_ts AS DATE)
WHERE i.status = 'Check-in' AND o.status = 'Check-out'
"""

STAYS_COVERING_CASES_SQL = f"""
WITH s AS ({CANDIDATE_STAYS_SQL}),
c AS ({RECENT_CASES_SQL})
SELECT s.*, c.seq AS case_seq, c.case_ts
FROM s JOIN c ON s.location = c.location AND s.event_date = CAST(c.case_ts AS DATE)
WHERE s.check_in_ts <= c.case_ts AND c.case_ts <= s.check_out_ts
"""

FIRST_MATCHING_STAY_SQL = f"""
WITH m AS ({STAYS_COVERING_CASES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, case_seq ORDER BY in_seq, out_seq) AS pick
  FROM m)
SELECT person_id, case_seq, location, case_ts, in_seq, check_in_ts, out_seq, check_out_ts
FROM ranked WHERE pick = 1
"""

EXPOSURES_SQL = f"""
WITH f AS ({FIRST_MATCHING_STAY_SQL})
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY case_seq) AS exposure_no,
       case_seq, location, case_ts, check_in_ts, check_out_ts
FROM f
"""

EXPOSURES_FOR_REQUESTED_SQL = f"""
SELECT e.* FROM ({EXPOSURES_SQL}) e
WHERE e.person_id IN (SELECT person_id FROM logins)
"""

EXPOSURE_STATUS_SQL = f"""
WITH e AS ({EXPOSURES_SQL}),
p AS (SELECT DISTINCT person_id FROM registrations),
agg AS (SELECT person_id, count(*) AS n, max(CAST(case_ts AS DATE)) AS latest FROM e GROUP BY person_id)
SELECT p.person_id, coalesce(agg.n, 0) AS exposure_count, coalesce(agg.n, 0) > 0 AS exposed,
       agg.latest AS latest_exposure_date, CAST(agg.latest + INTERVAL 14 DAY AS DATE) AS monitor_until
FROM p LEFT JOIN agg USING (person_id)
"""
