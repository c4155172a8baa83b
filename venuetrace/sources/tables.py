"""Scans of the stored and request tables, batch and streaming.

A table named ``name`` under a root folder is the Parquet data at
``{root}/{name}.parquet`` (one file or a folder of files). Every read passes the
explicit schema from :mod:`venuetrace.schemas`, so column pruning and filter
pushdown reach the Parquet scan and no job infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_table_stream(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Reads table ``name`` under ``root`` as a file stream.

    The stream source watches ``root`` for Parquet files named after the table,
    as a single file ``{name}.parquet``, or watches the folder ``{name}.parquet``
    when the table is a folder of files. ``files_per_batch`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
