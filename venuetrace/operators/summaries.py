"""Population-level summaries of exposure, for follow-up and monitoring."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS, MONITOR_DAYS
from venuetrace.functions.times import lookback_cutoff, ntz_literal, to_datetime
from venuetrace.operators.exposure import (
    exposure_evidence,
    exposure_summary,
    recent_cases,
    visits_from,
)
from venuetrace.operators.identity import first_registration


def exposure_pairs(visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Exposure evidence for recent cases, without per-person numbering."""
    cutoff = lookback_cutoff(as_of, days)
    return exposure_evidence(visits_from(visits, cutoff.date()), recent_cases(cases, as_of, days))


def exposed_people_per_case(
    visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per recent case (duplicates included): distinct people exposed to it."""
    pairs = exposure_pairs(visits, cases, as_of, days)
    per_case = pairs.groupBy("case_seq").agg(F.count(F.lit(1)).alias("exposed_people"))
    rc = recent_cases(cases, as_of, days).select(F.col("seq").alias("case_seq"), "location", "case_ts")
    return rc.join(per_case, "case_seq", "left").select(
        "case_seq", "location", "case_ts",
        F.coalesce(F.col("exposed_people"), F.lit(0)).cast("long").alias("exposed_people"),
    )


def exposures_per_venue_day(
    visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Per venue and date with recent cases: cases, distinct people exposed, exposures."""
    pairs = exposure_pairs(visits, cases, as_of, days).withColumn("case_date", F.to_date("case_ts"))
    exposed = pairs.groupBy("location", "case_date").agg(
        F.count_distinct("person_id").alias("exposed_people"),
        F.count(F.lit(1)).alias("exposures"),
    )
    declared = (
        recent_cases(cases, as_of, days)
        .groupBy("location", F.to_date("case_ts").alias("case_date"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    return declared.join(exposed, ["location", "case_date"], "left").select(
        "location",
        "case_date",
        "cases",
        F.coalesce(F.col("exposed_people"), F.lit(0)).cast("long").alias("exposed_people"),
        F.coalesce(F.col("exposures"), F.lit(0)).cast("long").alias("exposures"),
    )


def monitoring_list(
    visits: DataFrame,
    cases: DataFrame,
    registrations: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Everyone who must still monitor their health on the as-of date, with a name."""
    pairs = exposure_pairs(visits, cases, as_of, days)
    summary = exposure_summary(pairs, "person_id", monitor_days).where(
        F.col("monitor_until") >= F.lit(to_datetime(as_of).date())
    )
    names = first_registration(registrations).select("person_id", "name")
    return summary.join(names, "person_id", "left").select(
        "person_id", "name", "exposure_count", "latest_exposure_date", "monitor_until"
    )


def exposure_trend(
    spark: SparkSession,
    visits: DataFrame,
    cases: DataFrame,
    first_date="2024-01-15",
    last_date="2024-03-31",
    days: int = LOOKBACK_DAYS,
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Per date d in the range: people exposed, and people monitoring, as of d at noon.

    Whether a person is exposed to a case does not depend on the as-of instant;
    only recency does. So the exposure pairs are found once, for every case
    recent on the first date, and each person is reduced to the instant M of
    their latest exposure case. A person counts as exposed on every date d with
    ``d 12:00 - days <= M``, that is up to the date of ``M + days - 12h``, and
    as monitoring while also ``date(M) + monitor_days >= d``. Counting people
    per last date and summing from the end gives every day of the series
    without joining people to dates.
    """
    first = to_datetime(first_date).date()
    last = to_datetime(last_date).date()
    noon = _dt.time(12, 0, 0)
    earliest = lookback_cutoff(_dt.datetime.combine(first, noon), days)
    pairs = exposure_evidence(
        visits_from(visits, earliest.date()),
        cases.where(F.col("case_ts") >= ntz_literal(earliest)),
    )
    latest = pairs.groupBy("person_id").agg(F.max("case_ts").alias("m"))
    exposed_until = F.to_date(
        F.col("m") + F.make_dt_interval(F.lit(days), F.lit(-12))
    )
    monitor_until = F.least(exposed_until, F.date_add(F.to_date("m"), monitor_days))
    dates = spark.createDataFrame(
        [(first + _dt.timedelta(days=i),) for i in range((last - first).days + 1)],
        "as_of_date date",
    )

    def suffix_counts(until, name):
        clipped = F.least(until, F.lit(last))
        per_day = (
            latest.where(until >= F.lit(first))
            .groupBy(clipped.alias("as_of_date"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        w = Window.orderBy(F.col("as_of_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
        return (
            dates.join(per_day, "as_of_date", "left")
            .select("as_of_date", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias(name))
        )

    exposed = suffix_counts(exposed_until, "exposed_people")
    monitoring = suffix_counts(monitor_until, "monitoring_people")
    return exposed.join(monitoring, "as_of_date").select("as_of_date", "exposed_people", "monitoring_people")
