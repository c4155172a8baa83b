"""Exposure checks run at log-in time, as of each login's own local time.

A login succeeds when its ID exactly equals a registered ID. Its as-of instant
is the receipt time in local time, cut to whole seconds, and the cases that
count are those at or after ``as_of - days``. Whether a person is exposed to a
case does not depend on the as-of instant, so the exposure evidence is found
once per person and case, and each login then keeps the cases recent at its own
instant.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.config import LOCAL_OFFSET_HOURS, LOOKBACK_DAYS, MONITOR_DAYS
from venuetrace.functions.numbering import number_rows
from venuetrace.functions.times import local_from_utc, ntz_literal
from venuetrace.operators.exposure import exposure_evidence, restrict_to_people, visits_from
from venuetrace.operators.identity import successful_logins
from venuetrace.operators.reports import exposure_lines

ALERT_COLUMNS = [
    "login_seq",
    "person_id",
    "exposure_no",
    "case_seq",
    "location",
    "case_ts",
    "check_in_ts",
    "check_out_ts",
]


def login_instants(
    logins: DataFrame, registrations: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Successful logins with their local as-of instant."""
    return successful_logins(logins, registrations).select(
        F.col("seq").alias("login_seq"),
        "person_id",
        local_from_utc("login_utc", offset_hours).alias("as_of"),
    )


def login_exposure_alerts(
    logins: DataFrame,
    registrations: DataFrame,
    visits: DataFrame,
    cases: DataFrame,
    days: int = LOOKBACK_DAYS,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """One row per successful login and case it was exposed to, numbered per login."""
    ok = login_instants(logins, registrations, offset_hours)
    earliest = ok.agg(F.min("as_of")).first()[0]
    if earliest is not None:
        first_cutoff = earliest - _dt.timedelta(days=days)
        cases = cases.where(F.col("case_ts") >= ntz_literal(first_cutoff))
        visits = visits_from(visits, first_cutoff.date())
    # Few visits meet a case, so these are moved to the people who logged in, and not the whole log.
    evidence = restrict_to_people(exposure_evidence(visits, cases), ok)
    cutoff = F.col("as_of") - F.make_dt_interval(F.lit(days))
    alerts = ok.join(evidence, "person_id").where(F.col("case_ts") >= cutoff)
    return number_rows(alerts, "login_seq", "case_seq", "exposure_no").select(*ALERT_COLUMNS)


def login_exposure_status(
    logins: DataFrame,
    registrations: DataFrame,
    alerts: DataFrame,
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """Per successful login: exposure count, flag and end of monitoring."""
    ok = successful_logins(logins, registrations).select(F.col("seq").alias("login_seq"), "person_id")
    per_login = alerts.groupBy("login_seq").agg(
        F.count(F.lit(1)).alias("exposure_count"),
        F.date_add(F.max(F.to_date("case_ts")), monitor_days).alias("monitor_until"),
    )
    count = F.coalesce(F.col("exposure_count"), F.lit(0)).cast("long")
    return ok.join(per_login, "login_seq", "left").select(
        "login_seq", "person_id", count.alias("exposure_count"), (count > 0).alias("exposed"), "monitor_until"
    )


def login_exposure_report(
    logins: DataFrame,
    registrations: DataFrame,
    alerts: DataFrame,
    monitor_days: int = MONITOR_DAYS,
) -> DataFrame:
    """The exposure report each successful login shows, as of that login."""
    ok = successful_logins(logins, registrations).select(F.col("seq").alias("login_seq"), "person_id")
    return exposure_lines(alerts, ok, ["login_seq", "person_id"], monitor_days).select(
        "login_seq", "person_id", "line_no", "text"
    )
