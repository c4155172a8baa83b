"""Language identification: known words first, then ever shorter character n-grams.

The model holds per-language log frequencies of words and of character n-grams.
A word that it knows is scored by its own frequencies. For an unseen word it
tries the word's n-grams from the longest length down and stops at the first
length of which it knows any.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuetrace.llm.memo import Memo
from venuetrace.llm.scratch import saved

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 4
UNKNOWN = "und"
MEMO_WORDS = 60_000


def grams(word: str, size: int) -> list[str]:
    """The character n-grams of ``word`` between its boundary marks, themselves marked by a leading tab."""
    marked = f"<{word}>"
    return ["\t" + marked[i : i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies by language of words and n-grams, and the scores they give a text."""

    def __init__(self, counts: list[tuple[str, str, int]], smoothing: float = 0.5):
        self.languages = sorted({lang for _, lang, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        totals = {False: [0.0] * len(column), True: [0.0] * len(column)}
        table: dict[str, list[float]] = {}
        for feature, lang, n in counts:
            table.setdefault(feature, [0.0] * len(column))[column[lang]] += n
            totals[feature[0] == "\t"][column[lang]] += n
        self.scores = {}
        for feature, row in table.items():
            total = totals[feature[0] == "\t"]
            logs = [math.log((n + smoothing) / (t + smoothing * len(table))) for n, t in zip(row, total)]
            top = max(logs)
            self.scores[feature] = tuple(x - top for x in logs)
        self.neutral = (0.0,) * len(self.languages)

    def word(self, word: str) -> tuple[float, ...]:
        """Log frequencies of ``word`` by language, relative to the best one; all 0 if nothing of it is known."""
        if (known := self.scores.get(word)) is not None:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            found = [s for g in grams(word, size) if (s := self.scores.get(g)) is not None]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return self.neutral

    def predict(self, text: str | None, memo: Memo) -> tuple[str, float]:
        """The likeliest language of a whole text and its posterior probability under equal priors."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        for word in memo.missing(set(words)):
            memo[word] = self.word(word)
        logs = [sum(x) for x in zip(*map(memo.__getitem__, words))]
        best = max(logs)
        return self.languages[logs.index(best)], 1 / sum(math.exp(x - best) for x in logs)


def learn_languages(
    documents: DataFrame, sample_documents: int = 20_000, features: int = 15_000
) -> LanguageModel:
    """Fits a model on the ``text`` and ``lang`` of the given rows.

    ``sample_documents`` bounds the rows it learns from (about so many, chosen by
    a hash of the text when there are more). Each language brings its own
    ``features`` most frequent words and n-grams, so a rare language isn't crowded
    out, and the model is small enough to send to every task. Rows without text or language teach nothing; without any such row the
    model knows no language and calls every text undetermined.
    """
    labelled = documents.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = documents.select("lang").where("lang IS NOT NULL").count()
    if rows > sample_documents:
        buckets = 1_000_000
        share = int(buckets * sample_documents / rows)
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(buckets)) < max(share, 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for text in texts for w in LETTERS.findall(text.lower()))
                found = Counter(words)
                for word, n in words.items():
                    for size in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, size):
                            found[gram] += n
                yield pd.DataFrame({"feature": list(found), "lang": lang, "n": list(found.values())})

    found = labelled.mapInPandas(count, "feature string, lang string, n long")
    counts = saved(found.groupBy("feature", "lang").agg(F.sum("n").alias("n")), "languages")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "feature"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= features).select("feature").distinct()
    return LanguageModel([(row.feature, row.lang, row.n) for row in counts.join(frequent, "feature").collect()])


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of each text as ``struct<lang, score>``; ``und`` with score 0 without any letter."""

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, memo = shared.value, Memo(MEMO_WORDS)
        for texts in batches:
            yield pd.DataFrame([known.predict(t, memo) for t in texts], columns=["lang", "score"])

    return predict(text)


def predict_languages(documents: DataFrame) -> DataFrame:
    """Returns ``doc_id, held_out, lang_pred, score`` for every document.

    The model learns from the documents whose id has a CRC-32 remainder other
    than 2 by 4, so the others (``held_out``) measure its accuracy. Null, empty
    and letterless texts are undetermined; repeated rows are predicted alike; a
    null ``doc_id`` is neither learned from nor held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(documents.where(~held_out))
    return (
        documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identify(F.col("text"), model).alias("found"))
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
    )


def keep_identified(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Drops documents in no language that the labelled ones teach: undetermined, or scored below ``least_score``.

    All columns stay as they are.
    """
    found = identify(F.col("text"), learn_languages(documents))
    return documents.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score))
