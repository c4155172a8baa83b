"""Stored tables written in batches that can be replayed.

Every write names its batch, and the batch is a partition of the table
(``batch_id=<id>``, with date partitions inside it for the log tables). Spark's own
writer replaces the partitions that a batch writes and leaves all others alone. So
a batch that is written again, after a crash in the middle of it for example, ends
up whole and in place once. Batch jobs and streams write the same tables the same
way, and plain Parquet readers, batch or streaming, read them.

Frequent small batches leave many small files in the visit log. ``merge_visit_files``
writes them as few files beside the log, from where ``read_visits`` and
``append_visits`` go on. The files before a merge are no longer read and can be deleted
by whoever keeps the storage; the library deletes none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from venuetrace.schemas import CASES, REGISTRATIONS, VISITS

BATCH_COLUMN = "batch_id"
#: Stored rows are written once and read often, so their files are packed well.
COMPRESSION = "zstd"

# Visit log store: the visit columns, the position of a person within a family
# request (null for single requests), and the partition columns.
VISIT_STORE = StructType(
    VISITS.fields
    + [
        StructField("member_pos", IntegerType(), True),
        StructField("event_date", DateType(), True),
        StructField(BATCH_COLUMN, StringType(), True),
    ]
)

CASE_STORE = StructType(
    CASES.fields
    + [StructField("case_date", DateType(), True), StructField(BATCH_COLUMN, StringType(), True)]
)

REJECTED_STORE = StructType(
    [
        StructField("source", StringType(), True),
        StructField("seq", LongType(), True),
        StructField("reason", StringType(), True),
        StructField(BATCH_COLUMN, StringType(), True),
    ]
)

PEOPLE_STORE = StructType(
    [f for f in REGISTRATIONS.fields if f.name != "received_utc"]
    + [StructField(BATCH_COLUMN, StringType(), True)]
)


def batch_name(rows: DataFrame, kind: str) -> str:
    """A name made from the rows of a batch: the same for a replay in any order, another for other rows."""
    found = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{kind}-{found[0]}-{found[1] or 0}"


def write_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as batch ``batch_id`` of the table at ``path``, replacing that batch's rows.

    With partitions (dates), rows are gathered by partition first, so a batch
    leaves few files per date, while a date that holds many rows still spreads over
    several tasks.
    """
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    if partition_by:
        rows = rows.hint("rebalance", *map(F.col, partition_by))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH_COLUMN, *partition_by).parquet(path, compression=COMPRESSION)


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_visits(rows: DataFrame, path: str, batch_id: str) -> None:
    """Appends visit rows (with or without ``member_pos``) to the visit log store.

    A batch that a merge of the log already holds isn't written again.
    """
    merged, batches = _last_merge(rows.sparkSession, path)
    if merged and not batches.where(F.col(BATCH_COLUMN) == batch_id).isEmpty():
        return
    member_pos = F.col("member_pos").cast("int") if "member_pos" in rows.columns else F.lit(None).cast("int")
    out = rows.select(
        *VISITS.names, member_pos.alias("member_pos"), F.to_date("event_ts").alias("event_date")
    )
    write_batch(out, _later_batches(path, merged), batch_id, ["event_date"])


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """The visit log: the rows of the last merge, if there was one, and all batches after it."""
    merged, _ = _last_merge(spark, path)
    if not merged:
        return read_store(spark, path, VISIT_STORE)
    rows = read_store(spark, _merged_rows(path, merged), VISIT_STORE).select(VISIT_STORE.names)
    later = _read_if_written(spark, _later_batches(path, merged), VISIT_STORE)
    return rows if later is None else rows.unionByName(later)


def merge_visit_files(spark: SparkSession, path: str) -> None:
    """Writes the visit log at ``path`` anew with few files for each date, whatever number of batches wrote it.

    Rows keep the names of their batches. The list of merged batches is written last, as
    one file, and only with it does the merge count. So a merge that was stopped can be
    repeated, and until then the log is read as before. Nothing may write to the log
    meanwhile, and a batch whose own write was stopped must be written again first.

    Within a date, rows are sorted by venue and person. Equal values side by side take
    less room, also when a later merge moves them again.
    """
    merged, _ = _last_merge(spark, path)
    if merged and _read_if_written(spark, _later_batches(path, merged), VISIT_STORE) is None:
        return
    log = read_visits(spark, path)
    rows = log.hint("rebalance", F.col("event_date")).sortWithinPartitions("event_date", "location", "person_id")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(_merged_rows(path, merged + 1), compression=COMPRESSION)
    batches = log.select(BATCH_COLUMN).distinct().withColumn("merge", F.lit(merged + 1))
    batches.coalesce(1).write.mode("append").parquet(f"{path}-merged/batches")


def _last_merge(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The number of the last whole merge of the visit log, 0 if there is none, and the batches that merges hold."""
    batches = _read_if_written(spark, f"{path}-merged/batches", "batch_id string, merge int")
    return (0, None) if batches is None else (batches.agg(F.max("merge")).first()[0] or 0, batches)


def _merged_rows(path: str, merge: int) -> str:
    return f"{path}-merged/{merge}/rows"


def _later_batches(path: str, merge: int) -> str:
    return f"{path}-merged/{merge}/later" if merge else path


def _read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_cases(rows: DataFrame, path: str, batch_id: str) -> None:
    out = rows.select(*CASES.names, F.to_date("case_ts").alias("case_date"))
    write_batch(out, path, batch_id, ["case_date"])


def read_cases(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, CASE_STORE)


def append_people(rows: DataFrame, path: str, batch_id: str) -> None:
    write_batch(rows.select("seq", "person_id", "name"), path, batch_id)


def read_people(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, PEOPLE_STORE)
