"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

The ranks of a vocabulary become one literal: a table of token pairs, dealt over
buckets so that a lookup reads a few entries. A word starts as the ids of its bytes,
and a fold merges the leftmost pair of the lowest rank until none is left.

Words that are frequent in the documents are folded once each. Their ids become a
second literal of bounded size, and every other word is folded where it stands. So
texts are never shuffled and no row depends on another. Decoding looks up the bytes
of every id and joins them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved

#: Unicode white space, as Java's ``\s`` knows only that of ASCII.
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Contractions, words, numbers, symbols (each with a space before it) and white space.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^%s\p{L}\p{N}]+|[%s]+(?![^%s])|[%s]+" % ((SPACE,) * 4)
)
PAIR_BUCKETS = 1 << 14
WORD_BUCKETS = 1 << 15
#: Words whose ids are looked up instead of folded again, and the bytes such a word may have.
FREQUENT_WORDS = 200_000
FREQUENT_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with lines of a token in base64 and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def constant(value, kind: str) -> Column:
    """A constant of a nested type, which Spark's optimizer builds once."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)


class NativeBPE:
    """Column expressions that encode words and decode ids by one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.width = max(ranks.values()) + 1
        pairs: list[dict[int, int]] = [{} for _ in range(PAIR_BUCKETS)]
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    key = left * self.width + right
                    pairs[key % PAIR_BUCKETS][key] = rank
        pieces = [""] * self.width
        for token, rank in ranks.items():
            pieces[rank] = token.hex()
        self.pairs = constant(pairs, "array<map<string,bigint>>").cast("array<map<bigint,bigint>>")
        self.pieces = constant(pieces, "array<string>")
        self.single = constant([ranks[bytes([byte])] for byte in range(256)], "array<bigint>")

    def _rank(self, pairs: Column, left: Column, right: Column) -> Column:
        """The rank of a pair, which is also the id of the merged token; null if it never merges."""
        return let(left * self.width + right, lambda key: F.get(pairs, (key % PAIR_BUCKETS).cast("int"))[key])

    def fold(self, word: Column, pairs: Column, single: Column) -> Column:
        """The ids of one word. Work grows with the square of its length."""

        def merge(state: Column, token: Column) -> Column:
            def at_place(at: Column) -> Column:
                ids, ranks, rest = state["ids"], state["ranks"], F.size(state["ids"])
                around = F.array(
                    self._rank(pairs, F.get(ids, at - 2), token), self._rank(pairs, token, F.get(ids, at + 1))
                )
                return F.struct(
                    F.concat(F.slice(ids, F.lit(1), at - 1), F.array(token), F.slice(ids, at + 2, rest)).alias("ids"),
                    F.concat(F.slice(ranks, F.lit(1), at - 2), around, F.slice(ranks, at + 2, rest)).alias("ranks"),
                )

            return let(F.array_position(state["ranks"], token).cast("int"), at_place)

        def step(state: Column, _: Column) -> Column:
            return let(F.array_min(state["ranks"]), lambda token: F.when(token.isNull(), state).otherwise(merge(state, token)))

        def merged(ids: Column) -> Column:
            ranks = F.zip_with(ids, F.slice(ids, F.lit(2), F.size(ids)), lambda a, b: self._rank(pairs, a, b))
            start = F.struct(ids.alias("ids"), ranks.alias("ranks"))
            return F.aggregate(F.sequence(F.lit(4), F.size(ids)), start, step, lambda s: s["ids"])

        def symbols(digits: Column) -> Column:
            end = F.array(F.lit(-1).cast("long"))  # never merges, so every pair has a neighbour on both sides
            nibble = lambda at: F.instr(F.lit("123456789ABCDEF"), F.substring(digits, at, F.lit(1)))
            at = F.sequence(F.lit(1), F.length(digits) - 1, F.lit(2))
            return F.concat(end, F.transform(at, lambda i: F.get(single, nibble(i) * 16 + nibble(i + 1))), end)

        ids = let(let(F.hex(F.encode(word, "UTF-8")), symbols), lambda s: F.when(F.size(s) > 3, merged(s)).otherwise(s))
        return F.filter(ids, lambda i: i >= 0)

    def encode(self, words: Column, known: Column | None = None) -> Column:
        """The ids of a list of words, those in ``known`` looked up and the others folded."""

        def each(pairs: Column, single: Column, known: Column | None) -> Column:
            fold = lambda word: self.fold(word, pairs, single)
            if known is None:
                return F.flatten(F.transform(words, fold))
            return F.flatten(F.transform(words, lambda w: F.coalesce(F.get(known, _bucket(w))[w], fold(w))))

        def with_pairs(pairs: Column) -> Column:
            inner = lambda known: let(self.single, lambda single: each(pairs, single, known))
            return inner(None) if known is None else let(known, inner)

        return let(self.pairs, with_pairs)

    def frequent_words(self, texts: DataFrame) -> Column:
        """The ids of the most frequent words of the column ``text``, as a constant for ``encode``.

        All texts are counted. The constant holds at most ``FREQUENT_WORDS`` words of
        ``FREQUENT_BYTES`` bytes. It saves time and changes no result.
        """
        words = texts.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
        top = words.where(F.octet_length("word") <= FREQUENT_BYTES).orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
        top = saved(top.select("word"), "words").repartition("word")
        folded = top.select("word", _bucket(F.col("word")).alias("bucket"), self.encode(F.array("word")).alias("ids"))
        buckets: list[dict[str, list[int]]] = [{} for _ in range(WORD_BUCKETS)]
        for row in folded.toLocalIterator():
            buckets[row.bucket][row.word] = row.ids
        return constant(buckets, "array<map<string,array<bigint>>>")

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for."""
        return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(self.pieces, i)), ""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Adds ``ids``, the token ids of every whole text, to ``documents``; a null text has none."""
    model = NativeBPE(read_ranks(ranks_file))
    return documents.withColumn("ids", model.encode(words_of(F.col("text")), model.frequent_words(documents)))


def encode_and_decode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encodes every whole text and decodes it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are those of the decimal ids joined by commas and of the decoded
    bytes. A null text counts as empty. Rows are independent: repeated rows and ids stay.
    """
    model = NativeBPE(read_ranks(ranks_file))
    encoded = encode_documents(documents.select("doc_id", "text"), ranks_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(model.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
