"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into parts, and each distinct part of a block of texts is encoded
once. The symbols of all these parts lie in one linked sequence. An index maps each
adjacent pair to all its positions; ranks are applied in ascending order to all
positions of the pair at once, and only the lists of the pairs that a merge
creates are extended.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where white space forms a longer run, its pieces depend on what follows it.
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
BLOCK_CHARS = 2_000_000
#: Bytes that UTF-8 never uses: the end of a part, the end of a piece within it, and the place of a special token.
PART, PIECE, SPECIAL = b"\xff", b"\xfe", b"\xfd"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, with its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max(*vocabulary.values(), *self.special.values()) + 1
        tokens = [b""] * size
        for token, i in vocabulary.items():
            if all(c in letters for c in token):
                tokens[i] = bytes(letters[c] for c in token)
        for content, i in self.special.items():
            tokens[i] = content.encode()
        self.tokens = pa.array(tokens, pa.binary())
        self.numbers = pa.array([f"{i}," for i in range(size)], pa.binary())
        self.splitter = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

        self.single = np.full(256, -1, np.int64)
        for letter, byte in letters.items():
            if byte < 0xF8:
                self.single[byte] = vocabulary[letter]
        self.width = size + 1  # so that no pair with a -1 has the key of another pair
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.merged = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ranks = {a * self.width + b: rank for rank, (a, b, _) in enumerate(self.merged)}
        self.keys = np.array([*sorted(ranks), np.iinfo(np.int64).max])
        self.ranks = np.array([*(ranks[key] for key in sorted(ranks)), -1])
        self.byte_ranks = self.rank(np.repeat(self.single, 256), np.tile(self.single, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; -1 if it never merges."""
        keys = left * self.width + right
        at = self.keys.searchsorted(keys)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def split(self, text: str) -> bytes:
        """Cuts a text into parts that encode independently of each other, with a mark between them.

        A part is a word with the space before it and whatever follows it up to the
        next space, or a single piece where the text holds special tokens or long
        runs of white space.
        """
        if any(s in text for s in self.special):
            pieces = [p for part in self.splitter.split(text) for p in ([part] if part in self.special else PIECES.findall(part))]
        elif LONG_SPACE.search(text):
            pieces = PIECES.findall(text)
        else:
            return text.encode().replace(b" ", PART + b" ")
        return PART.join(map(str.encode, pieces))

    def pieces(self, part: str) -> bytes:
        """The pieces of a part, with a mark between them."""
        if part in self.special:
            return SPECIAL
        return part.encode() if part.removeprefix(" ").isalpha() else PIECE.join(map(str.encode, PIECES.findall(part)))

    def merge(self, parts: list[str]) -> pa.ListArray:
        """The token ids of each part."""
        codes = np.frombuffer(PART + b"".join(self.pieces(part) + PART for part in parts), np.uint8)
        symbols = self.single[codes]
        symbols[codes == SPECIAL[0]] = [self.special[part] for part in parts if part in self.special]
        following, before = np.arange(1, len(codes) + 1), np.arange(-1, len(codes) - 1)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(ranks: np.ndarray, positions: np.ndarray) -> None:
            found = (ranks >= 0).nonzero()[0]
            if not len(found):
                return
            ranks = ranks[found].astype(np.min_scalar_type(len(self.merged)))
            order = ranks.argsort(kind="stable")
            ranks, positions = ranks[order], positions[found[order]]
            starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in index:
                    heapq.heappush(active, rank)
                index[rank].append(positions[start:end])

        add(self.byte_ranks[codes[:-1].astype(np.int64) * 256 + codes[1:]], before[1:])
        while active:
            rank = heapq.heappop(active)
            left, right, token = self.merged[rank]
            lists = index.pop(rank)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            at = at[(symbols[at] == left) & (symbols[following[at]] == right)]
            if left == right:
                at = every_other(np.unique(at), following)
            after = following[at]
            far = following[after]
            symbols[at], symbols[after] = token, -2
            following[at], before[far] = far, at
            near = before[at]
            add(self.rank(symbols[np.concatenate((near, at))], symbols[np.concatenate((at, far))]), np.concatenate((near, at)))
        left = symbols >= 0
        offsets = left.cumsum()[codes == PART[0]]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), symbols[left].astype(np.int32))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """The token ids of each text."""
        parts = pc.split_pattern(pa.array(map(self.split, texts), pa.binary()), PART)
        coded = parts.flatten().dictionary_encode()
        ids = self.merge([part.decode() for part in coded.dictionary.to_pylist()]).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The UTF-8 bytes that token ids stand for; ids may end within a character."""
        return joined(self.tokens, ids)

    def listed(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The decimal ids, each with a comma after it."""
        return joined(self.numbers, ids)


def every_other(positions: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of pairs of one symbol that overlap in a run, the first, the third and so on; ``positions`` ascend."""
    if not len(positions):
        return positions
    place = np.arange(len(positions))
    begins = np.append(True, following[positions[:-1]] != positions[1:])
    return positions[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]


def joined(names: pa.Array, ids: pa.ListArray) -> pa.BinaryArray:
    """The names of the ids of each list, one after the other."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), b"")


@lru_cache(maxsize=1)
def _loaded(definition: str) -> ByteBPE:
    """The tokenizer, kept by a worker from task to task."""
    return ByteBPE(definition)


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in groups of bounded total length (or one long text alone); null becomes empty."""
    group, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if group and size + len(text) > BLOCK_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Returns ``doc_id, ids``: every document as token ids, ready for training."""
    shared = SparkSession.active().sparkContext.broadcast(read_definition(tokenizer_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(shared.value)
        for texts in batches:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(model.encode, blocks(texts))])

    return documents.select("doc_id", encode("text").alias("ids"))


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes every whole text and decodes it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are those of the decimal ids joined by commas and of the decoded
    text in UTF-8. A null text counts as empty.
    """
    shared = SparkSession.active().sparkContext.broadcast(read_definition(tokenizer_file))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _loaded(shared.value)
        for texts in batches:
            counts, listed, decoded = [], [], []
            for group in blocks(texts):
                ids = model.encode(group)
                counts += ids.value_lengths().to_pylist()
                listed += [hashlib.sha256(x.as_py()[:-1]).hexdigest() for x in model.listed(ids)]
                decoded += [hashlib.sha256(x.as_py().decode(errors="replace").encode()).hexdigest() for x in model.decode(ids)]
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")
