"""Registry lookups, log-ins and officer audits.

An ID may be registered many times; the name of its first registration (the
smallest ``seq``) is the one it is greeted with. IDs, names and credentials are
matched exactly: case, spaces and Unicode are never folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.config import BROADCAST_ROW_LIMIT
from venuetrace.functions.sizing import has_at_most


def first_registration(registrations: DataFrame) -> DataFrame:
    """Per ID: first seq, the name given then, and the number of distinct seqs."""
    return registrations.groupBy("person_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("name", "seq").alias("name"),
        F.count_distinct("seq").alias("registrations"),
    )


def registered_ids(registrations: DataFrame) -> DataFrame:
    return registrations.select("person_id").distinct()


def successful_logins(logins: DataFrame, registrations: DataFrame) -> DataFrame:
    """Logins whose ID exactly equals a registered ID."""
    return logins.join(registered_ids(registrations), "person_id", "left_semi")


def resolve_logins(logins: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per login: whether the ID is registered and its first registered name."""
    names = first_registration(registrations).select(
        "person_id", F.lit(True).alias("registered"), "name"
    )
    return logins.join(names, "person_id", "left").select(
        "seq",
        "person_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "name",
    )


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    """IDs registered under two or more seqs, with first and last names given."""
    per_seq = registrations.groupBy("person_id", "seq").agg(F.min("name").alias("name"))
    summary = per_seq.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct("name").alias("distinct_names"),
        F.min_by("name", "seq").alias("first_name"),
        F.max_by("name", "seq").alias("last_name"),
    )
    return summary.where(F.col("registrations") >= 2)


def unregistered_visitors(visits: DataFrame, registrations: DataFrame) -> DataFrame:
    """IDs in the visit log that were never registered, with their activity span."""
    per_person = visits.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return per_person.join(registered_ids(registrations), "person_id", "left_anti")


def people_without_history(people: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct IDs of ``people`` that have no visit log row at all."""
    visitors = visits.select("person_id").distinct()
    return people.select("person_id").distinct().join(visitors, "person_id", "left_anti")


def _roster(officers: DataFrame, broadcast_limit: int) -> DataFrame:
    roster = officers.select("officer_id", "credential").distinct()
    if has_at_most(roster, broadcast_limit):
        roster = F.broadcast(roster)
    return roster


def verify_officers(
    attempts: DataFrame, officers: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Per attempt: accepted when ID and credential both equal one roster row.

    The credential is used only for matching and never leaves this function.
    """
    roster = _roster(officers, broadcast_limit).withColumn("matched", F.lit(True))
    checked = attempts.join(roster, ["officer_id", "credential"], "left")
    return checked.select(
        "seq",
        "officer_id",
        "attempt_utc",
        F.coalesce(F.col("matched"), F.lit(False)).alias("accepted"),
    )


def officer_failed_attempts(
    attempts: DataFrame, officers: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Per attempted officer ID: attempts, failures and the failure time span."""
    audit = verify_officers(attempts, officers, broadcast_limit)
    failed_at = F.when(~F.col("accepted"), F.col("attempt_utc"))
    per_id = audit.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(failed_at).alias("failures"),
        F.min(failed_at).alias("first_failure_utc"),
        F.max(failed_at).alias("last_failure_utc"),
    )
    known_ids = officers.select("officer_id").distinct().withColumn("known", F.lit(True))
    if has_at_most(known_ids, broadcast_limit):
        known_ids = F.broadcast(known_ids)
    return per_id.join(known_ids, "officer_id", "left").select(
        "officer_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "attempts",
        "failures",
        "first_failure_utc",
        "last_failure_utc",
    )
