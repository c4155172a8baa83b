"""Exposure tracing: who was at a venue on the day of a recent case, and when.

The rule: a person is exposed to a recent case when, at exactly the case's venue
and on the case's calendar date, they logged **some** entry at or before the
case instant and **some** exit at or after it. Entries and exits are never
paired into visits, so a case in the gap between two same-day visits counts,
while a lone entry or an overnight stay does not. The evidence shown for an
exposure is the first-logged (smallest ``seq``) qualifying entry and the
first-logged qualifying exit. Exposures are numbered per person in declaration
order of the cases, and a case declared twice is reported twice.

Plan: the visit log is scanned once, from the first day that can hold a recent
case, and joined to the recent cases on venue and date. Spark broadcasts the cases
if they are small, and otherwise splits the partitions of busy venue-days when it
sees their size. Per person and case, two aggregates (``min`` and ``min_by`` on the
log order) pick the evidence; they combine before the shuffle, so only one partial
row per person and case leaves each task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.config import (
    CHECK_IN,
    CHECK_OUT,
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    MONITOR_DAYS,
)
from venuetrace.functions.numbering import number_rows
from venuetrace.functions.times import lookback_cutoff, ntz_literal, to_datetime

EXPOSURE_COLUMNS = [
    "person_id",
    "exposure_no",
    "case_seq",
    "location",
    "case_ts",
    "check_in_ts",
    "check_out_ts",
]

EVIDENCE_COLUMNS = [
    "person_id",
    "case_seq",
    "location",
    "case_ts",
    "in_seq",
    "check_in_ts",
    "out_seq",
    "check_out_ts",
]

STAY_COLUMNS = [
    "person_id",
    "location",
    "event_date",
    "in_seq",
    "check_in_ts",
    "out_seq",
    "check_out_ts",
]


def recent_cases(cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cases at or after ``as_of - days``, future ones included, duplicates kept."""
    return cases.where(F.col("case_ts") >= ntz_literal(lookback_cutoff(as_of, days)))


def visits_from(visits: DataFrame, first_day: _dt.date) -> DataFrame:
    """Visit rows on or after ``first_day``; an early entry that day still counts."""
    return visits.where(F.col("event_ts") >= ntz_literal(first_day))


def venue_day_events(
    visits: DataFrame, location: str, date, status: str = CHECK_IN
) -> DataFrame:
    """All entries (or exits) logged at one venue, matched exactly, on one date."""
    day = to_datetime(date).date()
    return visits.where(
        (F.col("location") == F.lit(location))
        & (F.col("event_ts") >= ntz_literal(day))
        & (F.col("event_ts") < ntz_literal(day + _dt.timedelta(days=1)))
        & (F.col("status") == F.lit(status))
    )


def restrict_to_people(df: DataFrame, people: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``person_id`` exactly equals one in ``people``."""
    return df.join(people.select("person_id").distinct(), "person_id", "left_semi")


def _case_keys(cases: DataFrame) -> DataFrame:
    return cases.select(
        F.col("seq").alias("case_seq"),
        "location",
        "case_ts",
        F.to_date("case_ts").alias("event_date"),
    )


def _dated(visits: DataFrame) -> DataFrame:
    return visits.select(
        "seq",
        "person_id",
        "location",
        "event_ts",
        "status",
        F.to_date("event_ts").alias("event_date"),
    )


def exposure_evidence(visits: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per person and case the person was exposed to, with evidence.

    No recency filter is applied here: pass the cases that count. Columns:
    person_id, case_seq, location, case_ts, in_seq, check_in_ts, out_seq,
    check_out_ts. Repeated log rows change nothing.
    """
    is_entry = (F.col("status") == F.lit(CHECK_IN)) & (F.col("event_ts") <= F.col("case_ts"))
    is_exit = (F.col("status") == F.lit(CHECK_OUT)) & (F.col("event_ts") >= F.col("case_ts"))
    joined = _dated(visits).join(_case_keys(cases), ["location", "event_date"]).where(is_entry | is_exit)
    entry_seq = F.when(is_entry, F.col("seq"))
    exit_seq = F.when(is_exit, F.col("seq"))
    picked = joined.groupBy("person_id", "case_seq", "location", "case_ts").agg(
        F.min(entry_seq).alias("in_seq"),
        F.min_by("event_ts", entry_seq).alias("check_in_ts"),
        F.min(exit_seq).alias("out_seq"),
        F.min_by("event_ts", exit_seq).alias("check_out_ts"),
    )
    return picked.where(F.col("in_seq").isNotNull() & F.col("out_seq").isNotNull()).select(
        *EVIDENCE_COLUMNS
    )


def number_exposures(evidence: DataFrame, key: str = "person_id", out: str = "exposure_no") -> DataFrame:
    """Numbers each person's exposures 1..n in declaration (case seq) order."""
    return number_rows(evidence, key, "case_seq", out)


def exposures(
    visits: DataFrame,
    cases: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    people: DataFrame | None = None,
) -> DataFrame:
    """Every exposure of every person (or of ``people``) to a recent case.

    Columns: person_id, exposure_no, case_seq, location, case_ts, check_in_ts,
    check_out_ts. Restricting to ``people`` happens before the join, and gives
    exactly those people's rows of the full answer.
    """
    cutoff = lookback_cutoff(as_of, days)
    log = visits_from(visits, cutoff.date())
    if people is not None:
        log = restrict_to_people(log, people)
    evidence = exposure_evidence(log, recent_cases(cases, as_of, days))
    return number_exposures(evidence).select(*EXPOSURE_COLUMNS)


def first_matching_stay(
    visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per person and recent case, the first-logged qualifying entry and exit."""
    cutoff = lookback_cutoff(as_of, days)
    return exposure_evidence(visits_from(visits, cutoff.date()), recent_cases(cases, as_of, days))


def _pairs(events: DataFrame, group: list[str], entry: Column, exit_: Column) -> DataFrame:
    """Each distinct event that is an ``entry`` with each that is an ``exit_``, within ``group``.

    The events are read once, and groups are as small as one person's day at one venue.
    """
    event = F.struct("seq", "event_ts")
    met = events.groupBy(*group).agg(
        F.collect_set(F.when(entry, event)).alias("entries"), F.collect_set(F.when(exit_, event)).alias("exits")
    )
    pairs = met.withColumn("entry", F.explode("entries")).withColumn("exit", F.explode("exits"))
    return pairs.select(
        *group,
        F.col("entry.seq").alias("in_seq"),
        F.col("entry.event_ts").alias("check_in_ts"),
        F.col("exit.seq").alias("out_seq"),
        F.col("exit.event_ts").alias("check_out_ts"),
    )


def candidate_stays(visits: DataFrame) -> DataFrame:
    """Every entry paired with every exit of the same person, venue and date.

    Pairs are formed in either time order from distinct log rows; lone events
    and overnight stays give no pair, nor do rows without a person, venue or time.
    """
    group = ["person_id", "location", "event_date"]
    log = _dated(visits).dropna(subset=group)
    return _pairs(log, group, F.col("status") == F.lit(CHECK_IN), F.col("status") == F.lit(CHECK_OUT)).select(*STAY_COLUMNS)


def stays_covering_cases(
    visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Entry and exit pairs whose closed interval holds a recent case.

    The log is read once. The entries at or before a case and the exits at or after
    it meet per person and case, where they are few, so pairs that cover no case
    are never built. Repeated log rows give one pair.
    """
    cutoff = lookback_cutoff(as_of, days)
    log = _dated(visits_from(visits, cutoff.date()))
    before = (F.col("status") == F.lit(CHECK_IN)) & (F.col("event_ts") <= F.col("case_ts"))
    after = (F.col("status") == F.lit(CHECK_OUT)) & (F.col("event_ts") >= F.col("case_ts"))
    joined = log.join(_case_keys(recent_cases(cases, as_of, days)), ["location", "event_date"]).where(before | after)
    group = ["person_id", "location", "event_date", "case_seq", "case_ts"]
    return _pairs(joined, group, before, after).select(*STAY_COLUMNS, "case_seq", "case_ts")


def exposure_summary(exposure_rows: DataFrame, key: str = "person_id", monitor_days: int = MONITOR_DAYS) -> DataFrame:
    """Per key: exposure count, latest exposure date and end of monitoring."""
    latest = F.max(F.to_date("case_ts"))
    return exposure_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("exposure_count"),
        latest.alias("latest_exposure_date"),
        F.date_add(latest, monitor_days).alias("monitor_until"),
    )


def exposure_status(
    people: DataFrame, exposure_rows: DataFrame, monitor_days: int = MONITOR_DAYS
) -> DataFrame:
    """Per requested person, exposed or not: count, flag, latest date, monitoring end."""
    ids = people.select("person_id").distinct()
    summary = exposure_summary(exposure_rows, "person_id", monitor_days)
    count = F.coalesce(F.col("exposure_count"), F.lit(0)).cast("long")
    return ids.join(summary, "person_id", "left").select(
        "person_id",
        count.alias("exposure_count"),
        (count > 0).alias("exposed"),
        "latest_exposure_date",
        "monitor_until",
    )
