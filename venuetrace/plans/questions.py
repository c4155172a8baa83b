"""A caller's SQL question over the stored tables, with bound values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from venuetrace.sources.sql import query_folder

#: Who was at ``:location`` from ``:start`` on and before ``:end``, with the name of their first registration.
VENUE_VISITORS = """
SELECT v.person_id, r.name, v.events, v.first_event_ts, v.last_event_ts
FROM (
    SELECT person_id, count(DISTINCT seq) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM visits
    WHERE location = :location AND event_ts >= CAST(:start AS TIMESTAMP_NTZ) AND event_ts < CAST(:end AS TIMESTAMP_NTZ)
    GROUP BY person_id
) v
LEFT JOIN (SELECT person_id, min_by(name, seq) AS name FROM registrations GROUP BY person_id) r USING (person_id)
"""

VENUE_VISITORS_SQL = """
SELECT v.person_id, any_value(r.name) AS name, count(DISTINCT v.seq) AS events,
       min(v.event_ts) AS first_event_ts, max(v.event_ts) AS last_event_ts
FROM visits v
LEFT JOIN (SELECT DISTINCT person_id, first_value(name) OVER (PARTITION BY person_id ORDER BY seq) AS name FROM registrations) r
    ON r.person_id = v.person_id
WHERE v.location = 'Grand Harbour Mall' AND v.event_ts >= '2024-03-11 12:00:00' AND v.event_ts < '2024-03-25 12:00:00'
GROUP BY v.person_id
"""


def venue_visitors_by_sql(
    spark: SparkSession, root: str, sql: str = VENUE_VISITORS, values: Mapping[str, Any] | None = None
) -> DataFrame:
    """Runs ``sql`` over ``registrations``, ``visits`` and ``cases`` with ``:name`` bound to ``values``.

    Values are only data: quotes or SQL in them never change the question. By
    default it asks who was at the busiest venue in the two weeks before 25 March;
    its ``start`` and ``end`` are local times, as text or without a zone.
    """
    values = dict(values or {})
    if sql == VENUE_VISITORS:
        asked = {"location": "Grand Harbour Mall", "start": "2024-03-11 12:00:00", "end": "2024-03-25 12:00:00"} | values
        # As text, a time doesn't depend on the time zone of the process that asks.
        values = asked | {name: str(asked[name]) for name in ("start", "end")}
    return query_folder(spark, root, sql, ("registrations", "visits", "cases"), values)
