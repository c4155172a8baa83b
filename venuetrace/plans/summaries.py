"""Population summaries, log-in checks and data-quality jobs over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS, MONITOR_DAYS
from venuetrace.operators import exposure as expo
from venuetrace.operators import ingest, logins, quality, reports, summaries
from venuetrace.plans.exposure import EXPOSURES_SQL, FIRST_MATCHING_STAY_SQL, RECENT_CASES_SQL
from venuetrace.sources.tables import read_table


def _visits_cases(spark, root):
    return read_table(spark, root, "visits"), read_table(spark, root, "cases")


def exposed_people_per_case(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    return summaries.exposed_people_per_case(*_visits_cases(spark, root), as_of, days)


def exposures_per_venue_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    return summaries.exposures_per_venue_day(*_visits_cases(spark, root), as_of, days)


def monitoring_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    visits, cases = _visits_cases(spark, root)
    return summaries.monitoring_list(visits, cases, read_table(spark, root, "registrations"), as_of, days)


def exposure_trend(
    spark: SparkSession, root: str, first_date="2024-01-15", last_date="2024-03-31"
) -> DataFrame:
    return summaries.exposure_trend(spark, *_visits_cases(spark, root), first_date, last_date)


def exposure_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Exposure check text for every registered ID."""
    visits, cases = _visits_cases(spark, root)
    people = read_table(spark, root, "registrations")
    found = expo.exposures(visits, cases, as_of, days, people=people)
    return reports.exposure_report(people, found, MONITOR_DAYS)


def new_exposures_from_declarations(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Who becomes exposed once the pending declarations are accepted."""
    new_cases = ingest.ingest_declarations(read_table(spark, root, "declarations"))
    pairs = summaries.exposure_pairs(read_table(spark, root, "visits"), new_cases, as_of, days)
    return pairs.select("person_id", "case_seq", "location", "case_ts", "check_in_ts", "check_out_ts")


def _login_alerts(spark, root):
    names = ["logins", "registrations", "visits", "cases"]
    return logins.login_exposure_alerts(*(read_table(spark, root, n) for n in names))


def login_exposure_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _login_alerts(spark, root)


def login_exposure_status(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_exposure_status(
        read_table(spark, root, "logins"), read_table(spark, root, "registrations"), _login_alerts(spark, root)
    )


def login_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_exposure_report(
        read_table(spark, root, "logins"), read_table(spark, root, "registrations"), _login_alerts(spark, root)
    )


def unpaired_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.unpaired_events(read_table(spark, root, "visits"))


def unmatched_case_venues(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    visits, cases = _visits_cases(spark, root)
    return quality.unmatched_case_venues(cases, visits, as_of, days)


def venue_text_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.venue_text_variants(*_visits_cases(spark, root))


# DuckDB SQL over the same tables.
EXPOSED_PEOPLE_PER_CASE_SQL = f"""
WITH e AS ({EXPOSURES_SQL})
SELECT c.seq AS case_seq, c.location, c.case_ts, count(DISTINCT e.person_id) AS exposed_people
FROM ({RECENT_CASES_SQL}) c LEFT JOIN e ON e.case_seq = c.seq
GROUP BY c.seq, c.location, c.case_ts
"""

EXPOSURES_PER_VENUE_DAY_SQL = f"""
WITH e AS ({EXPOSURES_SQL}),
c AS (SELECT location, CAST(case_ts AS DATE) AS case_date, count(*) AS cases
      FROM ({RECENT_CASES_SQL}) GROUP BY ALL),
x AS (SELECT location, CAST(case_ts AS DATE) AS case_date, count(DISTINCT person_id) AS exposed_people,
             count(*) AS exposures FROM e GROUP BY ALL)
SELECT c.location, c.case_date, c.cases, coalesce(x.exposed_people, 0) AS exposed_people,
       coalesce(x.exposures, 0) AS exposures
FROM c LEFT JOIN x USING (location, case_date)
"""

MONITORING_LIST_SQL = f"""
WITH e AS ({EXPOSURES_SQL}),
s AS (SELECT person_id, count(*) AS exposure_count, max(CAST(case_ts AS DATE)) AS latest_exposure_date
      FROM e GROUP BY person_id),
f AS (SELECT person_id, arg_min_null(name, seq) AS name FROM registrations GROUP BY person_id)
SELECT s.person_id, f.name, s.exposure_count, s.latest_exposure_date,
       CAST(s.latest_exposure_date + INTERVAL 14 DAY AS DATE) AS monitor_until
FROM s LEFT JOIN f USING (person_id)
WHERE CAST(s.latest_exposure_date + INTERVAL 14 DAY AS DATE) >= DATE '2024-03-25'
"""

EXPOSURE_REPORT_SQL = f"""
WITH e AS ({EXPOSURES_SQL}),
p AS (SELECT DISTINCT person_id FROM registrations),
pe AS (SELECT e.* FROM e WHERE person_id IN (SELECT person_id FROM p)),
s AS (SELECT person_id, count(*) AS n, max(CAST(case_ts AS DATE)) AS latest FROM pe GROUP BY person_id)
SELECT person_id, 1 AS line_no, 'Stays that overlap a declared case' AS text FROM s
UNION ALL SELECT person_id, 2, 'number, venue, date, entry, exit' FROM s
UNION ALL
SELECT person_id, exposure_no + 2,
       format('{{}}) {{}} {{}} {{}} {{}}', exposure_no, location, strftime(case_ts, '%Y-%m-%d'),
              strftime(check_in_ts, '%H:%M:%S'), strftime(check_out_ts, '%H:%M:%S'))
FROM pe
UNION ALL
SELECT person_id, n + 3,
       format('Please monitor your health for 14 days from the latest exposure date, {{}} (until {{}}).',
              strftime(latest, '%Y-%m-%d'), strftime(latest + INTERVAL 14 DAY, '%Y-%m-%d'))
FROM s
UNION ALL
SELECT person_id, 1, 'There is no exposure to report.' FROM p WHERE person_id NOT IN (SELECT person_id FROM s)
"""

NEW_EXPOSURES_FROM_DECLARATIONS_SQL = f"""
WITH cases AS (
  SELECT seq, location, CAST(date_text || ' ' || time_text AS TIMESTAMP) AS case_ts
  FROM declarations
  WHERE coalesce(regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL
        AND regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false))
SELECT person_id, case_seq, location, case_ts, check_in_ts, check_out_ts FROM ({FIRST_MATCHING_STAY_SQL})
"""

_LOGIN_ALERTS_BODY = """
WITH ok AS (
  SELECT seq AS login_seq, person_id, date_trunc('second', login_utc + INTERVAL 8 HOUR) AS as_of
  FROM logins WHERE person_id IN (SELECT person_id FROM registrations)),
pairs AS (
  SELECT i.person_id, c.seq AS case_seq, c.location, c.case_ts,
         i.seq AS in_seq, i.event_ts AS check_in_ts, o.seq AS out_seq, o.event_ts AS check_out_ts,
         row_number() OVER (PARTITION BY i.person_id, c.seq ORDER BY i.seq, o.seq) AS pick
  FROM cases c
  JOIN visits i ON i.status = 'Check-in' AND i.location = c.location
   AND CAST(i.event_ts AS DATE) = CAST(c.case_ts AS DATE) AND i.event_ts <= c.case_ts
  JOIN visits o ON o.status = 'Check-out' AND o.location = c.location AND o.person_id = i.person_id
   AND CAST(o.event_ts AS DATE) = CAST(c.case_ts AS DATE) AND o.event_ts >= c.case_ts
  WHERE i.person_id IN (SELECT person_id FROM ok)),
alerts AS (
  SELECT ok.login_seq, ok.person_id,
         row_number() OVER (PARTITION BY ok.login_seq ORDER BY p.case_seq) AS exposure_no,
         p.case_seq, p.location, p.case_ts, p.check_in_ts, p.check_out_ts
  FROM ok JOIN pairs p ON p.person_id = ok.person_id AND p.pick = 1
  WHERE p.case_ts >= ok.as_of - INTERVAL 14 DAY)
"""

LOGIN_EXPOSURE_ALERTS_SQL = _LOGIN_ALERTS_BODY + "SELECT * FROM alerts"

LOGIN_EXPOSURE_STATUS_SQL = _LOGIN_ALERTS_BODY + """
SELECT ok.login_seq, ok.person_id, count(a.case_seq) AS exposure_count, count(a.case_seq) > 0 AS exposed,
       CAST(max(CAST(a.case_ts AS DATE)) + INTERVAL 14 DAY AS DATE) AS monitor_until
FROM ok LEFT JOIN alerts a USING (login_seq)
GROUP BY ok.login_seq, ok.person_id
"""

UNPAIRED_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT person_id, location, CAST(event_ts AS DATE) AS event_date, status, seq FROM visits)
SELECT person_id, location, event_date,
       count(*) FILTER (WHERE status = 'Check-in') AS entries,
       count(*) FILTER (WHERE status = 'Check-out') AS exits
FROM d GROUP BY ALL
HAVING count(*) FILTER (WHERE status = 'Check-in') = 0 OR count(*) FILTER (WHERE status = 'Check-out') = 0
"""

UNMATCHED_CASE_VENUES_SQL = f"""
WITH t AS (SELECT DISTINCT location FROM visits),
n AS (SELECT lower(trim(location, ' ')) AS normalized, count(*) AS near_matches FROM t GROUP BY ALL)
SELECT c.seq AS case_seq, c.location, c.case_ts, n.near_matches
FROM ({RECENT_CASES_SQL}) c JOIN n ON lower(trim(c.location, ' ')) = n.normalized
WHERE c.location NOT IN (SELECT location FROM t)
"""

VENUE_TEXT_VARIANTS_SQL = """
WITH t AS (
  SELECT location, sum(rows) AS rows FROM (
    SELECT location, count(*) AS rows FROM visits GROUP BY location
    UNION ALL SELECT DISTINCT location, 0 FROM cases) GROUP BY location),
r AS (SELECT *, lower(trim(location, ' ')) AS normalized,
             row_number() OVER (PARTITION BY lower(trim(location, ' ')) ORDER BY rows DESC, location) AS pick
      FROM t)
SELECT normalized, count(*) AS variants, CAST(sum(rows) AS BIGINT) AS visit_rows,
       max(location) FILTER (WHERE pick = 1) AS canonical
FROM r GROUP BY normalized HAVING count(*) >= 2
"""

LOGIN_EXPOSURE_REPORT_SQL = _LOGIN_ALERTS_BODY + """,
s AS (SELECT login_seq, person_id, count(*) AS n, max(CAST(case_ts AS DATE)) AS latest FROM alerts GROUP BY ALL)
SELECT login_seq, person_id, 1 AS line_no, 'Stays that overlap a declared case' AS text FROM s
UNION ALL SELECT login_seq, person_id, 2, 'number, venue, date, entry, exit' FROM s
UNION ALL
SELECT login_seq, person_id, exposure_no + 2,
       format('{}) {} {} {} {}', exposure_no, location, strftime(case_ts, '%Y-%m-%d'),
              strftime(check_in_ts, '%H:%M:%S'), strftime(check_out_ts, '%H:%M:%S'))
FROM alerts
UNION ALL
SELECT login_seq, person_id, n + 3,
       format('Please monitor your health for 14 days from the latest exposure date, {} (until {}).',
              strftime(latest, '%Y-%m-%d'), strftime(latest + INTERVAL 14 DAY, '%Y-%m-%d'))
FROM s
UNION ALL
SELECT login_seq, person_id, 1, 'There is no exposure to report.' FROM ok
WHERE login_seq NOT IN (SELECT login_seq FROM s)
"""

# The series by brute force: every date joined to every exposure whose case is
# recent at that date's noon, with exposure decided by the existence of a
# qualifying entry and exit rather than by picking evidence.
EXPOSURE_TREND_SQL = """
WITH ev AS (
  SELECT DISTINCT i.person_id, c.seq AS case_seq, c.case_ts
  FROM cases c
  JOIN visits i ON i.status = 'Check-in' AND i.location = c.location
   AND CAST(i.event_ts AS DATE) = CAST(c.case_ts AS DATE) AND i.event_ts <= c.case_ts
  WHERE EXISTS (
    SELECT 1 FROM visits o
    WHERE o.person_id = i.person_id AND o.location = c.location AND o.status = 'Check-out'
      AND CAST(o.event_ts AS DATE) = CAST(c.case_ts AS DATE) AND o.event_ts >= c.case_ts)),
dates AS (
  SELECT CAST(d AS DATE) AS as_of_date
  FROM range(TIMESTAMP '2024-01-15', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)),
per AS (
  SELECT dt.as_of_date, ev.person_id, max(CAST(ev.case_ts AS DATE)) AS latest
  FROM dates dt JOIN ev ON ev.case_ts >= CAST(dt.as_of_date AS TIMESTAMP) + INTERVAL 12 HOUR - INTERVAL 14 DAY
  GROUP BY ALL)
SELECT dt.as_of_date, count(per.person_id) AS exposed_people,
       count(per.person_id) FILTER (WHERE per.latest + INTERVAL 14 DAY >= dt.as_of_date) AS monitoring_people
FROM dates dt LEFT JOIN per USING (as_of_date)
GROUP BY dt.as_of_date
"""
