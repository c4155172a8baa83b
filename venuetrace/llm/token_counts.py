"""Token counts without tokens: a piece has as many tokens as symbols less merges.

Each distinct piece of text is merged once. Its symbols form a linked list and
its adjacent pairs a heap; the pair of the lowest rank is popped and merged until
no ranked pair is left. No token ids are made.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuetrace.llm.bpe import byte_letters, read_definition

#: Words whose counts a worker remembers.
MEMO_WORDS = 300_000

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")


class WordMerges:
    """Merge ranks of a lower-casing BPE tokenizer file whose words end in a marked symbol."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.splitter = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self.ranks = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            self.ranks[tuple(pair.split(" ") if isinstance(pair, str) else pair)] = rank

    def word(self, word: str, memo: dict[str, int]) -> int:
        """The number of tokens of a word with whatever follows it up to the next space."""
        if not word.isascii():
            # Letter by letter, a capital sigma has one lower-case form wherever it stands.
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        total = 0
        for piece in PIECES.findall(word.lower()):
            if piece not in memo:
                memo[piece] = self.count(piece)
            total += memo[piece]
        return total

    def tokens(self, text: str, words: dict[str, int], pieces: dict[str, int]) -> int:
        """The number of tokens of a text. Special tokens in it count one each."""
        special = any(s in text for s in self.special)
        parts = self.splitter.split(text) if special else [text]
        total = len(parts) - 1
        for memo in (words, pieces):
            if len(memo) > MEMO_WORDS:
                memo.clear()
        for part in parts:
            split = part.split(" ")
            for word in set(split).difference(words):
                words[word] = self.word(word, pieces)
            total += sum(map(words.__getitem__, split))
        return total

    def count(self, piece: str) -> int:
        """The number of tokens of one piece."""
        symbols = [self.letters[b] for b in piece.encode()]
        symbols[-1] += self.end
        size = merged = len(symbols)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            after = following[at]
            if after >= size or symbols[at] is None or ranks.get((symbols[at], symbols[after])) != rank:
                continue
            symbols[at] += symbols[after]
            symbols[after] = None
            merged -= 1
            far = following[at] = following[after]
            if far < size:
                before[far] = at
                if (r := ranks.get((symbols[at], symbols[far]))) is not None:
                    heapq.heappush(heap, (r, at))
            near = before[at]
            if near >= 0 and (r := ranks.get((symbols[near], symbols[at]))) is not None:
                heapq.heappush(heap, (r, near))
        return merged


@lru_cache(maxsize=1)
def _loaded(definition: str) -> tuple[WordMerges, dict, dict]:
    """The merges with the counts of words and pieces seen lately, kept by a worker from task to task."""
    return WordMerges(definition), {}, {}


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each whole text; 0 for null and empty ones."""
    shared = SparkSession.active().sparkContext.broadcast(read_definition(tokenizer_file))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, words, pieces = _loaded(shared.value)
        for texts in batches:
            yield pd.Series([model.tokens(text or "", words, pieces) for text in texts], dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Returns ``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``n_bytes`` is the length of the whole text in UTF-8; a null text counts as
    empty.
    """
    return documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
