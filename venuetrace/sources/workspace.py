"""Where jobs that write tables put their output.

Jobs that keep state (streams, idempotent appends, merged registries and
exposure stores) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Every run takes a fresh sub-folder, so a run never
touches files it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(e.g. an HDFS or object-store path) before running stateful jobs"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/venuetrace/{job}/{uuid.uuid4().hex}"


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a fresh folder of ``job`` and returns it as read from there, which cuts its lineage."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
