"""Which cases belong to one outbreak, because the same people were exposed to them.

Two cases are linked when someone is exposed to both and they are few enough days
apart. Links are never written for all pairs of a person's cases: neighbours in time
connect the same cases. All cases of a person's date are tied to the first of them,
and each date to the next one, so a frequent visitor has one row a date at most in
the only ordered step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.operators.exposure import exposure_evidence
from venuetrace.sources.workspace import stored_table

JOB = "outbreaks"
LINK_DAYS = 14


def case_links(exposed: DataFrame, days: int = LINK_DAYS) -> DataFrame:
    """``a, b``: links that connect the cases of each person in ``exposed`` that are at most ``days`` (1 or more) apart."""
    case = F.struct("case_ts", "case_seq")
    dated = exposed.select("person_id", F.to_date("case_ts").alias("date"), "case_ts", "case_seq")
    dates = dated.groupBy("person_id", "date").agg(F.min(case).alias("first"), F.max(case).alias("last"))
    following = dates.withColumn("next", F.lead("first").over(Window.partitionBy("person_id").orderBy("date")))
    near = F.col("next.case_ts") <= F.col("last.case_ts") + F.make_dt_interval(F.lit(days))
    over_days = following.where(near).select(F.col("last.case_seq").alias("a"), F.col("next.case_seq").alias("b"))
    within = dated.join(dates, ["person_id", "date"]).select(F.col("case_seq").alias("a"), F.col("first.case_seq").alias("b"))
    return over_days.unionByName(within).where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``case_seq, cluster_id``: the smallest case that links connect each linked case to.

    In each round a case takes the smallest known case of its neighbours, and then that
    one's own smallest, so the reach doubles. Rounds are written to the shared
    checkpoint folder and end when nothing changes.
    """
    both = stored_table(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), JOB)
    found = stored_table(both.groupBy(F.col("a").alias("case_seq")).agg(F.least("a", F.min("b")).alias("cluster_id"), F.lit(True).alias("moved")), JOB)
    while not found.where("moved").isEmpty():
        known = found.select(F.col("case_seq").alias("b"), F.col("cluster_id").alias("near"))
        nearer = both.join(known, "b").groupBy(F.col("a").alias("case_seq")).agg(F.min("near").alias("near"))
        taken = found.join(nearer, "case_seq").select("case_seq", F.col("cluster_id").alias("old"), F.least("cluster_id", "near").alias("b"))
        lowest = F.least("b", "near")
        found = stored_table(taken.join(known, "b").select("case_seq", lowest.alias("cluster_id"), (lowest < F.col("old")).alias("moved")), JOB)
    return found.select("case_seq", "cluster_id")


def case_clusters(visits: DataFrame, cases: DataFrame, days: int = LINK_DAYS) -> DataFrame:
    """Every case with its cluster, the cluster's cases and the distinct people exposed to any of them.

    All cases count, whatever their age. A case that shares nobody with another is a
    cluster of its own, and a case declared twice counts twice.
    """
    exposed = stored_table(exposure_evidence(visits, cases).select("person_id", "case_seq", "case_ts"), JOB)
    clusters = smallest_reachable(case_links(exposed, days))
    given = cases.select(F.col("seq").alias("case_seq"), "location", "case_ts").join(clusters, "case_seq", "left")
    given = given.withColumn("cluster_id", F.coalesce("cluster_id", "case_seq"))
    sizes = given.groupBy("cluster_id").agg(F.count("*").alias("cluster_cases"))
    people = exposed.join(given.select("case_seq", "cluster_id"), "case_seq").select("cluster_id", "person_id").distinct()
    people = people.groupBy("cluster_id").agg(F.count("*").alias("cluster_people"))
    counted = given.join(sizes, "cluster_id").join(people, "cluster_id", "left").fillna(0, ["cluster_people"])
    return counted.select("case_seq", "location", "case_ts", "cluster_id", "cluster_cases", "cluster_people")
