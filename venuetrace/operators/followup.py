"""Who to call after the exposure check: whole families, people who missed an alert, and venues to inspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.config import CHECK_IN, CHECK_OUT, DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.functions.times import lookback_cutoff
from venuetrace.operators.exposure import exposure_evidence, first_matching_stay, recent_cases, visits_from
from venuetrace.operators.identity import successful_logins
from venuetrace.operators.logins import login_exposure_alerts


def exposed_families(visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Families all of whose people are exposed to the same recent case.

    The people of one request, two at least, are a family. Requests with the same
    people are one family, named by its smallest request number.
    """
    evidence = first_matching_stay(visits, cases, as_of, days).select("person_id", "case_seq", "location", "case_ts")
    requests = visits.groupBy("seq").agg(F.sort_array(F.collect_set("person_id")).alias("person_ids"))
    families = requests.where(F.size("person_ids") > 1).groupBy("person_ids").agg(F.min("seq").alias("group_seq"))
    members = families.select("group_seq", "person_ids", F.explode("person_ids").alias("person_id"))
    case = ["group_seq", "case_seq", "person_ids", "location", "case_ts"]
    together = members.join(evidence, "person_id").groupBy(*case).agg(F.count("*").alias("exposed"))
    return together.where(F.col("exposed") == F.size("person_ids")).select(*case)


def possible_exposures(visits: DataFrame, cases: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """People whose missing entry or exit may hide an exposure to a recent case: ``missing`` says which.

    Someone who entered the case's venue before it and logged nothing more until the
    case may still have been there, and so may someone whose first event after the
    case is leaving the venue. Events at other venues on that date count as well.
    """
    log = visits_from(visits, lookback_cutoff(as_of, days).date())
    log = log.select("person_id", "location", "event_ts", "status", F.to_date("event_ts").alias("event_date"))
    case = recent_cases(cases, as_of, days).select(F.col("seq").alias("case_seq"), "location", "case_ts", F.to_date("case_ts").alias("event_date"))
    entered = F.when((F.col("status") == CHECK_IN) & (F.col("event_ts") <= F.col("case_ts")), F.col("event_ts"))
    left = F.when((F.col("status") == CHECK_OUT) & (F.col("event_ts") >= F.col("case_ts")), F.col("event_ts"))
    seen = log.join(case, ["location", "event_date"]).where(entered.isNotNull() | left.isNotNull())
    seen = seen.groupBy("person_id", "event_date", "case_seq", "location", "case_ts").agg(F.max(entered).alias("entered"), F.min(left).alias("left"))
    lone = seen.where(F.col("entered").isNull() | F.col("left").isNull())
    lone = lone.withColumn("missing", F.when(F.col("left").isNull(), CHECK_OUT).otherwise(CHECK_IN)).withColumn("shown_ts", F.coalesce("entered", "left"))
    before = (F.col("event_ts") > F.col("entered")) & (F.col("event_ts") <= F.col("case_ts"))
    after = (F.col("event_ts") < F.col("left")) & (F.col("event_ts") >= F.col("case_ts"))
    events = log.select(F.col("person_id").alias("who"), F.col("event_date").alias("date"), "event_ts")
    between = (F.col("who") == F.col("person_id")) & (F.col("date") == F.col("event_date")) & (before | after)
    alone = lone.join(events, between, "left_anti")
    return alone.select("person_id", "case_seq", "location", "case_ts", "missing", F.col("shown_ts").alias("event_ts"))


def late_logged_exposures(
    visits: DataFrame,
    receipts: DataFrame,
    cases: DataFrame,
    logins: DataFrame,
    registrations: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Exposures whose entry or exit was logged after the person's latest successful login.

    ``receipts`` tells when each stored request was received. It is joined to the
    few requests that show an exposure, not to the whole log. An event without a
    receipt doesn't count as late.
    """
    last = successful_logins(logins, registrations).groupBy("person_id").agg(F.max("login_utc").alias("last_login_utc"))
    shown = first_matching_stay(visits, cases, as_of, days).join(last, "person_id")
    events = shown.select("person_id", "case_seq", F.explode(F.array("in_seq", "out_seq")).alias("seq"))
    logged = events.join(receipts, "seq").groupBy("person_id", "case_seq").agg(F.max("received_utc").alias("logged_utc"))
    late = shown.join(logged, ["person_id", "case_seq"]).where(F.col("logged_utc") > F.col("last_login_utc"))
    return late.select(
        "person_id", "case_seq", "location", "case_ts", "check_in_ts", "check_out_ts", "last_login_utc", "logged_utc"
    )


def alert_changes(
    logins: DataFrame, registrations: DataFrame, visits: DataFrame, cases: DataFrame, new_cases: DataFrame
) -> DataFrame:
    """The login alerts that ``new_cases`` add to those of ``cases``, numbered among all alerts of the login."""
    alerts = login_exposure_alerts(logins, registrations, visits, cases.unionByName(new_cases))
    return alerts.join(new_cases.select(F.col("seq").alias("case_seq")), "case_seq", "left_semi").select(alerts.columns)


def venue_case_load(visits: DataFrame, cases: DataFrame) -> DataFrame:
    """Per venue and ISO week: cases, people exposed to any of them, and the venue's rank in that week."""
    week = ["location", "week_start"]
    monday = F.date_sub(F.next_day(F.to_date("case_ts"), "Mon"), 7).alias("week_start")
    declared = cases.groupBy("location", monday).agg(F.count("*").alias("cases"))
    exposed = exposure_evidence(visits, cases).select("location", monday, "person_id").distinct()
    load = declared.join(exposed.groupBy(*week).agg(F.count("*").alias("exposed_people")), week, "left")
    load = load.fillna(0, ["exposed_people"])
    order = Window.partitionBy("week_start").orderBy(F.desc("exposed_people"), F.desc("cases"))
    return load.select(*week, "cases", "exposed_people", F.rank().over(order).cast("long").alias("venue_rank"))
