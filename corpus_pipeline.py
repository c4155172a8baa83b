"""Turns raw documents into token ids for training, in stages that each write a table.

Every stage takes the session, the documents that the stage before kept and the
folder of the tables. All but the last return the columns of ``documents``. A
stage starts from the written table, so a lost executor never costs more than the
work of one stage.

Stages with Python workers set the session's limit for the bytes of an Arrow batch:
by Spark's default, thousands of long texts are in memory at once, several times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuetrace.llm import bpe, decontamination, language, near_duplicates, queries, secrets
from venuetrace.llm.scratch import saved

BATCH_BYTES = 4 << 20


def _limit_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the corpus labels."""
    _limit_batches(spark)
    return language.keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    _limit_batches(spark)
    return near_duplicates.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return decontamination.drop_leaking(docs, queries.read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every document as token ids."""
    _limit_batches(spark)
    return bpe.encode_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret removal", without_secrets),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns ``doc_id, ids``."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
