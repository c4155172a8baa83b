"""Jobs that follow the exposure check, over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.operators import followup, outbreaks, spread, stays
from venuetrace.operators.ingest import ingest_declarations
from venuetrace.operators.nightly import nightly_run
from venuetrace.plans.exposure import EXPOSURES_SQL, FIRST_MATCHING_STAY_SQL, STAYS_COVERING_CASES_SQL
from venuetrace.plans.ingest import INGEST_DECLARATIONS_SQL, UNION_LOGS_SQL
from venuetrace.plans.summaries import LOGIN_EXPOSURE_ALERTS_SQL
from venuetrace.sources import ledger
from venuetrace.sources.store import append_cases, append_visits
from venuetrace.sources.tables import read_table, read_tables
from venuetrace.sources.workspace import new_run_folder


def venue_peak_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """How many people were inside each venue at its busiest moment of every date."""
    return stays.venue_peak_occupancy(read_table(spark, root, "visits"))


def misjudged_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Where the exposure rule and people's actual stays disagree."""
    return stays.misjudged_exposures(*read_tables(spark, root, "visits", "cases"))


def onward_contacts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """How far recent cases may have spread, by the number of meetings."""
    return spread.onward_contacts(*read_tables(spark, root, "visits", "cases"), as_of, days)


def exposed_families(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Families that can be told of an exposure by one call."""
    return followup.exposed_families(*read_tables(spark, root, "visits", "cases"), as_of, days)


def possible_exposures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """People to ask whether they met a case, as their entry or exit is missing."""
    return followup.possible_exposures(*read_tables(spark, root, "visits", "cases"), as_of, days)


def ids_in_two_places(spark: SparkSession, root: str) -> DataFrame:
    """IDs that several people seem to use."""
    return stays.ids_in_two_places(read_table(spark, root, "visits"))


def case_clusters(spark: SparkSession, root: str, days: int = outbreaks.LINK_DAYS) -> DataFrame:
    """Cases grouped by outbreak."""
    return outbreaks.case_clusters(*read_tables(spark, root, "visits", "cases"), days)


def late_logged_exposures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Exposures that the person's latest login could not yet show."""
    tables = read_tables(spark, root, "visits", "visit_receipts", "cases", "logins", "registrations")
    return followup.late_logged_exposures(*tables, as_of, days)


def alert_changes_after_declarations(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that pending declarations add to those that logins showed."""
    tables = read_tables(spark, root, "logins", "registrations", "visits", "cases")
    return followup.alert_changes(*tables, ingest_declarations(read_table(spark, root, "declarations")))


def venue_case_load(spark: SparkSession, root: str) -> DataFrame:
    """Venues ranked by the people exposed there in each week."""
    return followup.venue_case_load(*read_tables(spark, root, "visits", "cases"))


def repaired_batches(spark: SparkSession, root: str) -> DataFrame:
    """Which stored batches were replayed, and how many rows that replaced."""
    return ledger.repaired_batches(read_table(spark, root, "batch_writes"))


def nightly_tracing_run(
    spark: SparkSession, root: str, out: str | None = None, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """The end-of-day run over copies of the stored visits and cases; running it again on ``out`` changes nothing."""
    out = out or new_run_folder(spark, "nightly")
    append_visits(read_table(spark, root, "visits"), f"{out}/visits", "stored")
    append_cases(read_table(spark, root, "cases"), f"{out}/cases", "stored")
    requests = read_tables(spark, root, "visit_requests", "group_requests", "declarations", "registrations")
    return nightly_run(spark, out, "nightly", *requests, as_of, days)


# DuckDB SQL over the same tables, by plain comparison of rows.
ACTUAL_STAYS_SQL = """
SELECT DISTINCT i.person_id, i.location, i.event_ts AS entry_ts, o.event_ts AS exit_ts
FROM visits i JOIN visits o ON i.person_id = o.person_id AND i.location = o.location
WHERE i.status = 'Check-in' AND o.status = 'Check-out' AND o.event_ts >= i.event_ts
  AND CAST(o.event_ts AS DATE) <= CAST(i.event_ts AS DATE) + 1
  AND NOT EXISTS (SELECT 1 FROM visits b WHERE b.person_id = i.person_id AND b.location = i.location
                  AND b.event_ts > i.event_ts AND b.event_ts < o.event_ts)
"""

VENUE_PEAK_OCCUPANCY_SQL = f"""
WITH s AS ({ACTUAL_STAYS_SQL}),
d AS (SELECT *, unnest(list_distinct([CAST(entry_ts AS DATE), CAST(exit_ts AS DATE)])) AS event_date FROM s),
m AS (SELECT DISTINCT location, event_date, greatest(entry_ts, CAST(event_date AS TIMESTAMP)) AS at FROM d),
n AS (SELECT m.location, m.event_date, m.at, count(DISTINCT d.person_id) AS inside
      FROM m JOIN d ON m.location = d.location AND m.event_date = d.event_date AND m.at BETWEEN d.entry_ts AND d.exit_ts
      GROUP BY ALL),
p AS (SELECT location, event_date, count(DISTINCT person_id) AS people FROM d GROUP BY ALL)
SELECT p.location, p.event_date, p.people, n.inside AS peak_people, n.at AS peak_ts
FROM p JOIN n USING (location, event_date)
QUALIFY row_number() OVER (PARTITION BY p.location, p.event_date ORDER BY n.inside DESC, n.at) = 1
"""

ALL_EVIDENCE_SQL = FIRST_MATCHING_STAY_SQL.replace("WHERE case_ts >= TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 14 DAY", "")

MISJUDGED_EXPOSURES_SQL = f"""
WITH s AS ({ACTUAL_STAYS_SQL}),
held AS (SELECT DISTINCT s.person_id, c.seq AS case_seq FROM s JOIN cases c
         ON s.location = c.location AND c.case_ts BETWEEN s.entry_ts AND s.exit_ts),
ruled AS (SELECT person_id, case_seq FROM ({ALL_EVIDENCE_SQL})),
v AS (SELECT *, 'rule_only' AS verdict FROM (FROM ruled EXCEPT FROM held)
      UNION ALL SELECT *, 'stay_only' FROM (FROM held EXCEPT FROM ruled))
SELECT v.person_id, v.case_seq, c.location, c.case_ts, v.verdict FROM v JOIN cases c ON c.seq = v.case_seq
"""

IDS_IN_TWO_PLACES_SQL = f"""
WITH s AS ({ACTUAL_STAYS_SQL}),
t AS (SELECT person_id, entry_ts AS since FROM s UNION SELECT person_id, exit_ts FROM s),
p AS (SELECT person_id, since, lead(since) OVER (PARTITION BY person_id ORDER BY since) AS until FROM t),
n AS (SELECT p.person_id, p.since, p.until, count(DISTINCT s.location) AS venues FROM p JOIN s
      ON s.person_id = p.person_id AND s.entry_ts <= p.since AND s.exit_ts >= p.until GROUP BY ALL HAVING venues > 1)
SELECT person_id, CAST(sum(epoch_us(until) - epoch_us(since)) AS BIGINT) / 1e6 AS overlap_seconds, max(venues) AS most_venues, min(since) AS first_ts
FROM n GROUP BY person_id
"""

POSSIBLE_EXPOSURES_SQL = f"""
WITH e AS (SELECT DISTINCT v.person_id, v.location AS venue, v.event_ts, v.status, c.seq AS case_seq, c.location, c.case_ts
           FROM visits v JOIN cases c ON CAST(v.event_ts AS DATE) = CAST(c.case_ts AS DATE)
           WHERE c.case_ts >= TIMESTAMP '2024-03-25 12:00:00' - INTERVAL 14 DAY),
b AS (SELECT *, 'Check-out' AS missing FROM e WHERE event_ts <= case_ts
      QUALIFY event_ts = max(event_ts) OVER (PARTITION BY person_id, case_seq)),
a AS (SELECT *, 'Check-in' AS missing FROM e WHERE event_ts >= case_ts
      QUALIFY event_ts = min(event_ts) OVER (PARTITION BY person_id, case_seq)),
f AS (SELECT * FROM b WHERE status = 'Check-in' UNION ALL SELECT * FROM a WHERE status = 'Check-out')
SELECT person_id, case_seq, location, case_ts, missing, event_ts FROM f
WHERE venue = location AND (person_id, case_seq) NOT IN (SELECT (person_id, case_seq) FROM ({EXPOSURES_SQL}))
"""

CASE_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (SELECT person_id, case_seq, case_ts FROM ({ALL_EVIDENCE_SQL})),
l AS (SELECT DISTINCT x.case_seq AS a, y.case_seq AS b FROM e x JOIN e y USING (person_id)
      WHERE x.case_ts BETWEEN y.case_ts - INTERVAL 14 DAY AND y.case_ts + INTERVAL 14 DAY),
r AS (SELECT seq AS case_seq, seq AS other FROM cases UNION SELECT r.case_seq, l.b FROM r JOIN l ON l.a = r.other),
k AS (SELECT case_seq, min(other) AS cluster_id, count(*) AS cluster_cases FROM r GROUP BY case_seq),
p AS (SELECT k.cluster_id, count(DISTINCT e.person_id) AS people FROM k LEFT JOIN e USING (case_seq) GROUP BY ALL)
SELECT k.case_seq, c.location, c.case_ts, k.cluster_id, k.cluster_cases, p.people AS cluster_people
FROM k JOIN cases c ON c.seq = k.case_seq JOIN p USING (cluster_id)
"""

ONWARD_CONTACTS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT * FROM (
    SELECT person_id, location, CAST(event_ts AS DATE) AS d,
           min(event_ts) FILTER (WHERE status = 'Check-in') AS a, max(event_ts) FILTER (WHERE status = 'Check-out') AS b
    FROM visits WHERE event_ts >= TIMESTAMP '2024-03-11' GROUP BY ALL) WHERE a <= b),
m AS (SELECT x.person_id AS src, y.person_id AS dst, greatest(x.a, y.a) AS f, least(x.b, y.b) AS t
      FROM p x JOIN p y ON x.location = y.location AND x.d = y.d AND x.person_id <> y.person_id
      WHERE greatest(x.a, y.a) <= least(x.b, y.b)),
r AS (
  SELECT person_id, 0 AS steps, min(case_ts) AS since FROM ({EXPOSURES_SQL}) GROUP BY ALL
  UNION
  SELECT m.dst, r.steps + 1, min(greatest(r.since, m.f)) FROM r JOIN m ON m.src = r.person_id AND r.since <= m.t
  WHERE r.steps < 12 GROUP BY ALL)
SELECT person_id, min(steps) AS steps, min(since) AS reached_ts FROM r GROUP BY ALL
"""

EXPOSED_FAMILIES_SQL = f"""
WITH g AS (SELECT seq, list_sort(list(DISTINCT person_id)) AS person_ids FROM visits GROUP BY seq HAVING count(DISTINCT person_id) > 1),
f AS (SELECT person_ids, min(seq) AS group_seq FROM g GROUP BY person_ids),
e AS ({EXPOSURES_SQL})
SELECT f.group_seq, c.seq AS case_seq, f.person_ids, c.location, c.case_ts
FROM f JOIN (SELECT case_seq, list(person_id) AS people FROM e GROUP BY case_seq) x ON list_has_all(x.people, f.person_ids)
JOIN cases c ON c.seq = x.case_seq
"""

LATE_LOGGED_EXPOSURES_SQL = f"""
WITH l AS (SELECT person_id, max(login_utc) AS last_login_utc FROM logins
           WHERE person_id IN (SELECT person_id FROM registrations) GROUP BY ALL),
e AS (SELECT f.*, l.last_login_utc, i.received_utc AS i, o.received_utc AS o FROM ({FIRST_MATCHING_STAY_SQL}) f JOIN l USING (person_id)
      LEFT JOIN visit_receipts i ON i.seq = f.in_seq LEFT JOIN visit_receipts o ON o.seq = f.out_seq)
SELECT person_id, case_seq, location, case_ts, check_in_ts, check_out_ts, last_login_utc, greatest(i, o) AS logged_utc
FROM e WHERE i > last_login_utc OR o > last_login_utc
"""

_WITH_DECLARATIONS_SQL = f"""
WITH cases AS (SELECT seq, location, case_ts FROM cases UNION ALL SELECT * FROM ({INGEST_DECLARATIONS_SQL}))
SELECT * FROM ({LOGIN_EXPOSURE_ALERTS_SQL})
"""

ALERT_CHANGES_AFTER_DECLARATIONS_SQL = f"""
SELECT a.* FROM ({_WITH_DECLARATIONS_SQL}) a
ANTI JOIN ({LOGIN_EXPOSURE_ALERTS_SQL}) b ON a.login_seq = b.login_seq AND a.case_seq = b.case_seq
"""

VENUE_CASE_LOAD_SQL = f"""
WITH c AS (SELECT seq, location, CAST(date_trunc('week', case_ts) AS DATE) AS week_start FROM cases),
n AS (SELECT c.location, c.week_start, count(DISTINCT c.seq) AS cases, count(DISTINCT e.person_id) AS exposed_people
      FROM c LEFT JOIN ({ALL_EVIDENCE_SQL}) e ON e.case_seq = c.seq GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY exposed_people DESC, cases DESC) AS venue_rank FROM n
"""

REPAIRED_BATCHES_SQL = """
WITH w AS (SELECT DISTINCT write_seq, stream, batch_id, row_count FROM batch_writes),
n AS (SELECT *, row_number() OVER (PARTITION BY stream, batch_id ORDER BY write_seq DESC) AS back FROM w)
SELECT stream, batch_id, count(*) FILTER (WHERE back > 1) AS replays,
       coalesce(sum(row_count) FILTER (WHERE back > 1), 0) AS replaced_rows, max(row_count) FILTER (WHERE back = 1) AS stored_rows
FROM n GROUP BY stream, batch_id
"""

NIGHTLY_TRACING_RUN_SQL = f"""
WITH old AS (SELECT person_id, case_seq FROM ({EXPOSURES_SQL})),
now AS (
  WITH visits AS ({UNION_LOGS_SQL}),
  cases AS (SELECT seq, location, case_ts FROM cases UNION ALL SELECT * FROM ({INGEST_DECLARATIONS_SQL}))
  SELECT * FROM ({EXPOSURES_SQL})),
r AS (SELECT person_id, arg_min(coalesce(name, chr(0)), seq) AS name FROM registrations GROUP BY ALL)
SELECT n.person_id, nullif(any_value(r.name), chr(0)) AS name, count(*) AS exposure_count,
       count(*) FILTER (WHERE o.case_seq IS NULL) AS new_exposures,
       max(CAST(n.case_ts AS DATE)) AS latest_exposure_date,
       CAST(max(CAST(n.case_ts AS DATE)) + INTERVAL 14 DAY AS DATE) AS monitor_until
FROM now n LEFT JOIN old o USING (person_id, case_seq) LEFT JOIN r ON r.person_id = n.person_id GROUP BY n.person_id
"""
