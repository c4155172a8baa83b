"""Benchmark passages in documents: SimHash of item-sized windows, Hamming search, exact confirmation.

Windows as long as an item start at every word of a document from which they can hold a
run of five words of such an item; all others have a similarity of 0. At the end of a
document the window is cut short. The 64-bit fingerprint of each window is compared with
those of all items of that length, and no window within the radius is missed. What is
found that way is confirmed by the exact similarity of the runs, weighted by their
length in characters.

A fingerprint is the sign of 64 sums over the window's distinct runs. A sweep over the
document adds each run where windows begin to hold it and takes it away where they end
to, so a window costs the same whatever its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved

RUN = 5
RADIUS = 20


def words(text: Column) -> Column:
    """Lower-case words of a text, cut at ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def runs_of_words(texts: DataFrame, weighed: bool = True) -> DataFrame:
    """A row for each run of five words in ``text``: its ``place`` from 0, ``hash`` and ``weight``, its length in characters.

    The other columns stay, and ``n_words`` counts the words of the text. The search for
    common runs needs no weights.
    """
    others = [c for c in texts.columns if c != "text"]
    split = texts.select(*others, words(F.col("text")).alias("split"))
    coded = split.select(*others, F.transform("split", lambda w: F.xxhash64(w)).alias("hashes"), F.transform("split", lambda w: F.length(w)).alias("lengths"))
    later = lambda column, i: [F.get(F.col(column), i + k) for k in range(1, RUN)]
    hashed = lambda first, i: F.xxhash64(first, *later("hashes", i)).alias("hash")
    weight = lambda i: sum(later("lengths", i), F.get("lengths", i) + RUN - 1).cast("long").alias("weight")
    run = (lambda first, i: F.struct(hashed(first, i), weight(i))) if weighed else (lambda first, i: F.struct(hashed(first, i)))
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (RUN - 1), F.lit(0)))
    placed = coded.select(*others, F.size("hashes").alias("n_words"), F.posexplode(F.transform(starts, run)).alias("place", "run"))
    return placed.select(*others, "n_words", "place", "run.*")


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Returns ``doc_id, item_id, start_word, similarity``: the best match of each item in each document that holds it.

    ``start_word`` counts from 0. Words are compared without regard to case. Items
    of fewer than five words are too common to tell a leak, so they and null texts
    match nothing. Repeated rows give one result, and rows without an id none.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    items = runs_of_words(items.withColumn("text_key", F.xxhash64("item_id", "text"))).withColumnRenamed("n_words", "length")
    items = saved(_with_previous(items), "decontamination")
    runs = saved(_with_previous(_runs_near_items(documents, items)), "decontamination")

    wanted = fingerprints(items).where("start_word = 0")
    wanted = wanted.select(F.col("text_key").alias("item_key"), "length", F.col("fingerprint").alias("item_fingerprint"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = fingerprints(runs).join(F.broadcast(wanted), "length").where(distance <= RADIUS)
    near = saved(near.select("text_key", "length", "start_word", "item_key"), "decontamination")

    distinct = items.where("previous < 0").select(F.col("text_key").alias("item_key"), "item_id", "hash", "weight")
    weights = distinct.groupBy("item_key", "item_id").agg(F.sum("weight").alias("item"))
    places = F.explode(F.sequence("start_word", F.col("start_word") + F.col("length") - RUN))
    held = near.withColumn("place", places).join(runs.hint("merge"), ["text_key", "length", "place"]).where("previous < start_word")
    held = held.join(distinct.select("item_key", "hash", F.col("weight").alias("shared")), ["item_key", "hash"], "left")
    windows = held.groupBy("doc_id", "text_key", "item_key", "start_word").agg(F.sum("weight").alias("window"), F.sum("shared").alias("common"))
    return (
        windows.join(weights, "item_key")
        .withColumn("similarity", F.expr("common / (window + item - common)"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start_word")).alias("earliest"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.earliest")).alias("start_word"), "best.similarity")
    )


def _with_previous(runs: DataFrame) -> DataFrame:
    """Adds ``previous``, the last place before where the same run stands in the text, or -1."""
    same = Window.partitionBy("text_key", "length", "hash").orderBy("place")
    return runs.withColumn("previous", F.lag("place", 1, -1).over(same))


def _runs_near_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """For each ``length`` of items, the runs of all windows of a document that can hold a run of such an item."""
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    shared = runs_of_words(texts.select("text_key", "text"), weighed=False).join(items.select("length", "hash").distinct(), "hash")
    spans = shared.groupBy("text_key", "length").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("length", "first", "last")).alias("spans"))
    sharing = texts.join(saved(spans, "decontamination"), "text_key").dropDuplicates(["text_key"])
    runs = runs_of_words(sharing).select("doc_id", "text_key", "place", "hash", "weight", F.inline("spans"))
    reach = F.col("length") - RUN
    return runs.where(F.col("place").between(F.col("first") - reach, F.col("last") + reach)).drop("first", "last")


def fingerprints(runs: DataFrame) -> DataFrame:
    """``text_key, length, start_word, fingerprint``: the SimHash of the window of ``length`` words at every word.

    Bit b is set if the distinct runs whose hash has bit b outweigh the others.
    """
    # A run that stands in a window twice counts once, at its first place there.
    begins = F.greatest(F.col("place") - F.col("length") + RUN, F.col("previous") + 1)
    turn = lambda at, change: F.struct(at.alias("start_word"), change.alias("change"))
    turns = F.inline(F.array(turn(begins, F.col("weight")), turn(F.col("place") + 1, -F.col("weight"))))
    sweep = Window.partitionBy("text_key", "length").orderBy("start_word")
    signed = lambda b: F.when(F.getbit("hash", F.lit(b)) == 1, F.col("change")).otherwise(-F.col("change"))
    bit = lambda b: F.when(F.sum(signed(b)).over(sweep) > 0, F.lit(1 << b if b < 63 else -1 << b)).otherwise(F.lit(0))
    swept = runs.select("text_key", "length", "hash", turns).select(
        "text_key", "length", "start_word", reduce(Column.bitwiseOR, map(bit, range(64))).alias("fingerprint"),
        F.lead("start_word").over(sweep).alias("next"),
    )
    return swept.where("next > start_word").drop("next")


def drop_leaking(documents: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """Drops documents that hold a benchmark passage; all columns of the others stay as they are."""
    leaks = saved(find_leaks(documents, benchmark, **parameters).select("doc_id").distinct(), "decontamination")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
