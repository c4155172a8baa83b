"""Data-quality reports on the visit log and cases.

IDs and venues are matched exactly by every exposure job. These reports show
where that exactness hides information: events that can never pair up, and
venue names written in more than one way (trailing spaces, letter case).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.config import CHECK_IN, CHECK_OUT, DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.operators.exposure import recent_cases


def normalized_venue(location: Column | str) -> Column:
    """Venue text with leading and trailing spaces removed, then lower-cased."""
    col = F.col(location) if isinstance(location, str) else location
    return F.lower(F.trim(col))


def unpaired_events(visits: DataFrame) -> DataFrame:
    """Person, venue and date groups lacking either an entry or an exit.

    The log is shuffled once, on the group; repeated rows are removed and the rest
    counted where they lie.
    """
    dated = visits.select(
        "person_id", "location", F.to_date("event_ts").alias("event_date"), "status", "seq"
    )
    group = ["person_id", "location", "event_date"]
    counts = dated.repartition(*group).distinct().groupBy(*group).agg(
        F.count(F.when(F.col("status") == F.lit(CHECK_IN), F.lit(1))).alias("entries"),
        F.count(F.when(F.col("status") == F.lit(CHECK_OUT), F.lit(1))).alias("exits"),
    )
    return counts.where((F.col("entries") == 0) | (F.col("exits") == 0))


def unmatched_case_venues(
    cases: DataFrame, visits: DataFrame, as_of=DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Recent cases whose venue text matches no logged venue exactly, but would after normalising."""
    texts = visits.select("location").distinct()
    variants = texts.groupBy(normalized_venue("location").alias("normalized")).agg(
        F.count(F.lit(1)).alias("near_matches")
    )
    rc = recent_cases(cases, as_of, days).select(F.col("seq").alias("case_seq"), "location", "case_ts")
    unmatched = rc.join(texts, "location", "left_anti")
    return unmatched.join(
        variants, normalized_venue(unmatched["location"]) == variants["normalized"]
    ).select("case_seq", "location", "case_ts", "near_matches")


def venue_text_variants(visits: DataFrame, cases: DataFrame) -> DataFrame:
    """Normalised venue names written in two or more exact ways across log and cases."""
    visit_texts = visits.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    case_texts = cases.select("location").distinct().withColumn("rows", F.lit(0).cast("long"))
    texts = (
        visit_texts.unionByName(case_texts)
        .groupBy("location")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("normalized", normalized_venue("location"))
    )
    # Most visit rows first, then the smallest text in binary order.
    rank = F.struct((-F.col("rows")).alias("neg_rows"), F.col("location"))
    grouped = texts.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("rows").cast("long").alias("visit_rows"),
        F.min_by("location", rank).alias("canonical"),
    )
    return grouped.where(F.col("variants") >= 2)
