"""Registry, log-in, officer and history jobs over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.operators import history as hist
from venuetrace.operators import identity as ident
from venuetrace.operators import reports
from venuetrace.sources.tables import read_table


def first_registration(spark: SparkSession, root: str) -> DataFrame:
    return ident.first_registration(read_table(spark, root, "registrations"))


def resolve_logins(spark: SparkSession, root: str) -> DataFrame:
    return ident.resolve_logins(read_table(spark, root, "logins"), read_table(spark, root, "registrations"))


def repeat_registrations(spark: SparkSession, root: str) -> DataFrame:
    return ident.repeat_registrations(read_table(spark, root, "registrations"))


def unregistered_visitors(spark: SparkSession, root: str) -> DataFrame:
    return ident.unregistered_visitors(read_table(spark, root, "visits"), read_table(spark, root, "registrations"))


def people_without_history(spark: SparkSession, root: str) -> DataFrame:
    return ident.people_without_history(read_table(spark, root, "registrations"), read_table(spark, root, "visits"))


def verify_officers(spark: SparkSession, root: str) -> DataFrame:
    return ident.verify_officers(read_table(spark, root, "officer_attempts"), read_table(spark, root, "officers"))


def officer_failed_attempts(spark: SparkSession, root: str) -> DataFrame:
    return ident.officer_failed_attempts(
        read_table(spark, root, "officer_attempts"), read_table(spark, root, "officers")
    )


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """History of every registered ID."""
    return hist.location_history(read_table(spark, root, "visits"), read_table(spark, root, "registrations"))


def numbered_history(spark: SparkSession, root: str) -> DataFrame:
    return hist.numbered_history(read_table(spark, root, "visits"))


def login_history(spark: SparkSession, root: str) -> DataFrame:
    return hist.login_history(
        read_table(spark, root, "logins"),
        read_table(spark, root, "registrations"),
        read_table(spark, root, "visits"),
    )


def history_report(spark: SparkSession, root: str) -> DataFrame:
    """History text of every registered ID."""
    people = read_table(spark, root, "registrations")
    visits = read_table(spark, root, "visits")
    numbered = hist.numbered_history(visits, wanted=people.select("person_id").distinct())
    return reports.history_report(people, numbered, hist.location_history(visits, people))


# DuckDB SQL over the same tables.
FIRST_REGISTRATION_SQL = """
SELECT person_id, min(seq) AS first_seq, arg_min_null(name, seq) AS name, count(DISTINCT seq) AS registrations
FROM registrations GROUP BY person_id
"""

RESOLVE_LOGINS_SQL = f"""
SELECT l.seq, l.person_id, f.person_id IS NOT NULL AS registered, f.name
FROM logins l LEFT JOIN ({FIRST_REGISTRATION_SQL}) f ON l.person_id = f.person_id
"""

REPEAT_REGISTRATIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, person_id, name FROM registrations)
SELECT person_id, count(*) AS registrations, count(DISTINCT name) AS distinct_names,
       arg_min_null(name, seq) AS first_name, arg_max_null(name, seq) AS last_name
FROM r GROUP BY person_id HAVING count(*) >= 2
"""

UNREGISTERED_VISITORS_SQL = """
SELECT person_id, count(*) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM visits WHERE person_id NOT IN (SELECT person_id FROM registrations)
GROUP BY person_id
"""

PEOPLE_WITHOUT_HISTORY_SQL = """
SELECT DISTINCT person_id FROM registrations
WHERE person_id NOT IN (SELECT person_id FROM visits)
"""

VERIFY_OFFICERS_SQL = """
SELECT a.seq, a.officer_id, a.attempt_utc,
       EXISTS (SELECT 1 FROM officers o WHERE o.officer_id = a.officer_id AND o.credential = a.credential) AS accepted
FROM officer_attempts a
"""

OFFICER_FAILED_ATTEMPTS_SQL = f"""
WITH v AS ({VERIFY_OFFICERS_SQL})
SELECT officer_id, officer_id IN (SELECT officer_id FROM officers) AS known,
       count(*) AS attempts, count(*) FILTER (WHERE NOT accepted) AS failures,
       min(attempt_utc) FILTER (WHERE NOT accepted) AS first_failure_utc,
       max(attempt_utc) FILTER (WHERE NOT accepted) AS last_failure_utc
FROM v GROUP BY officer_id
"""

LOCATION_HISTORY_SQL = """
SELECT seq, person_id, location, event_ts, status FROM visits
WHERE person_id IN (SELECT person_id FROM registrations)
"""

NUMBERED_HISTORY_SQL = """
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY seq) AS line_no,
       seq, location, event_ts, status
FROM visits
"""

LOGIN_HISTORY_SQL = f"""
SELECT l.seq AS login_seq, h.person_id, h.line_no, h.seq, h.location, h.event_ts, h.status
FROM logins l JOIN ({NUMBERED_HISTORY_SQL}) h ON l.person_id = h.person_id
WHERE l.person_id IN (SELECT person_id FROM registrations)
"""

HISTORY_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT person_id FROM registrations),
h AS (SELECT * FROM ({NUMBERED_HISTORY_SQL}) WHERE person_id IN (SELECT person_id FROM p))
SELECT person_id, 1 AS line_no, 'Events logged under this ID, first logged first' AS text FROM h WHERE line_no = 1
UNION ALL
SELECT person_id, line_no + 1,
       format('{{}}) {{}} {{}} {{}} {{}}', line_no, strftime(event_ts, '%Y-%m-%d'), strftime(event_ts, '%H:%M:%S'),
              location, status)
FROM h
UNION ALL
SELECT person_id, 1, 'There is no location history under this ID.'
FROM p WHERE person_id NOT IN (SELECT person_id FROM h)
"""
