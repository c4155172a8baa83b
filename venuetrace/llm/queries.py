"""The corpus operators applied to the tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.llm import (
    bpe,
    decontamination,
    divergence,
    embeddings,
    hard_negatives,
    html_text,
    language,
    native_bpe,
    near_duplicates,
    secrets,
    token_counts,
)
from venuetrace.sources.tables import table_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents with a similarity of 0.8 or more by their runs of four words."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), size=4)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups vectors of one label with a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read(spark, root, "embeddings"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document in a lower-casing vocabulary, and whether they exceed 2,048."""
    return token_counts.count_tokens(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with the place and similarity of the best match."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, with a quarter held out from learning to measure accuracy."""
    return language.predict_languages(read(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe.encode_and_decode(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.scan_secrets(read(spark, root, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    base = of("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def hard_negative_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector takes the next label, as label noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, root, "embeddings").withColumn("label", noisy)
    return hard_negatives.hard_negatives(vectors, "vec_id % 100 = 0")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return divergence.divergence(read(spark, root, "documents"))


def multilingual_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids in a vocabulary for many languages, and of the bytes that they decode to."""
    return native_bpe.encode_and_decode(read(spark, root, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))
