"""A stored exposures table kept current as visit and case batches arrive.

State lives in three tables under one folder, each written in batches that can be
replayed (see ``sources.store``): the visit log and the cases, partitioned by date,
and the exposure evidence, partitioned by case date.

An exposure depends only on the visits and cases of its own venue and date. So a
merge derives again the evidence of just the venues and dates that its batch
touches, and adds it as the batch's evidence. Logs and cases only grow, so a later
derivation covers every earlier one: its first qualifying entry and exit seqs are
at most the earlier ones. Readers therefore combine the stored evidence per person
and case with ``min`` over the seqs, which yields the latest derivation.

Numbering (``exposure_no``) depends on all of a person's rows, so it is
computed when the table is read; it is a window over the stored evidence only,
never over the visit log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from venuetrace.config import DEFAULT_AS_OF, LOOKBACK_DAYS
from venuetrace.functions.times import lookback_cutoff
from venuetrace.operators.exposure import (
    EXPOSURE_COLUMNS,
    exposure_evidence,
    number_exposures,
    recent_cases,
)
from venuetrace.schemas import EXPOSURES
from venuetrace.sources.store import (
    BATCH_COLUMN,
    append_cases,
    append_visits,
    read_cases,
    read_visits,
    write_batch,
)
from venuetrace.sources.tables import path_exists


EVIDENCE_STORE = StructType(
    [
        StructField("person_id", StringType(), True),
        StructField("case_seq", LongType(), True),
        StructField("location", StringType(), True),
        StructField("case_ts", TimestampNTZType(), True),
        StructField("in_seq", LongType(), True),
        StructField("check_in_ts", TimestampNTZType(), True),
        StructField("out_seq", LongType(), True),
        StructField("check_out_ts", TimestampNTZType(), True),
        StructField("case_date", DateType(), True),
        StructField(BATCH_COLUMN, StringType(), True),
    ]
)


def _paths(root: str) -> tuple[str, str, str]:
    root = root.rstrip("/")
    return f"{root}/visits", f"{root}/cases", f"{root}/exposure_evidence"


def merge_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    visit_rows: DataFrame | None = None,
    case_rows: DataFrame | None = None,
    as_of=DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
) -> None:
    """Adds a batch of visit rows and cases, then refreshes the venues and dates it touches."""
    visits_path, cases_path, evidence_path = _paths(root)
    touched = []
    if visit_rows is not None:
        append_visits(visit_rows, visits_path, batch_id)
        touched.append(visit_rows.select("location", F.to_date("event_ts").alias("case_date")))
    if case_rows is not None:
        append_cases(case_rows, cases_path, batch_id)
        touched.append(case_rows.select("location", F.to_date("case_ts").alias("case_date")))
    if not touched:
        return
    cutoff_day = lookback_cutoff(as_of, days).date()
    places = reduce(DataFrame.unionByName, touched).where(F.col("case_date") >= F.lit(cutoff_day)).distinct()
    # The calendar days one batch touches: bounded by the span of dates, not by rows.
    affected = [r.case_date for r in places.select("case_date").distinct().collect()]
    if not affected or not path_exists(spark, cases_path) or not path_exists(spark, visits_path):
        return
    log = read_visits(spark, visits_path).where(F.col("event_date").isin(affected))
    cases = read_cases(spark, cases_path).where(F.col("case_date").isin(affected)).join(places, ["location", "case_date"], "left_semi")
    evidence = exposure_evidence(log, recent_cases(cases, as_of, days))
    write_batch(
        evidence.withColumn("case_date", F.to_date("case_ts")),
        evidence_path,
        batch_id,
        ["case_date"],
    )


def read_exposures(spark: SparkSession, root: str) -> DataFrame:
    """The stored exposures, numbered per person in case order."""
    _, _, evidence_path = _paths(root)
    if not path_exists(spark, evidence_path):
        return spark.createDataFrame([], EXPOSURES)
    stored = spark.read.schema(EVIDENCE_STORE).parquet(evidence_path)
    evidence = stored.groupBy("person_id", "case_seq", "location", "case_ts").agg(
        F.min("in_seq").alias("in_seq"),
        F.min_by("check_in_ts", "in_seq").alias("check_in_ts"),
        F.min("out_seq").alias("out_seq"),
        F.min_by("check_out_ts", "out_seq").alias("check_out_ts"),
    )
    return number_exposures(evidence).select(*EXPOSURE_COLUMNS)

