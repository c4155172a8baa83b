"""Intermediate tables written to the shared checkpoint folder.

Writing a table cuts a long lineage: if an executor is lost, later stages read
the table again instead of recomputing all that led to it, and Spark plans them
with the table's real size.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from venuetrace.sources.workspace import new_run_folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under ``spark.checkpoint.dir`` and returns it as read from there."""
    spark = df.sparkSession
    _ensure_checkpoint_folder(spark)
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _ensure_checkpoint_folder(spark: SparkSession) -> None:
    """A local session without the setting gets a temporary folder; a cluster must name a shared one."""
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return
    if spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="venuetrace-"))
