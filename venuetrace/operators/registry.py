"""A registry of first names per ID, kept current by merging registration batches.

The registry answers, per ID, the first seq, the name given then and the number of
distinct seqs. Every merged batch adds its distinct registrations, and readers
reduce them per ID. So batches may be split anywhere, overlap, arrive late or be
merged again: each seq counts once, and the smallest one names the person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.operators.storing import store_registrations
from venuetrace.sources.store import read_people

REGISTRY_COLUMNS = ["person_id", "first_seq", "name", "registrations"]


def merge_registrations(batch: DataFrame, path: str, batch_id: str) -> None:
    """Merges one batch of registrations into the registry at ``path``; merging it again changes nothing."""
    store_registrations(batch, path, batch_id)


def registry_view(spark: SparkSession, path: str) -> DataFrame:
    """The registry as readers see it: person_id, first_seq, name, registrations."""
    return (
        read_people(spark, path)
        .groupBy("person_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("name", "seq").alias("name"),
            F.count_distinct("seq").alias("registrations"),
        )
        .select(*REGISTRY_COLUMNS)
    )
