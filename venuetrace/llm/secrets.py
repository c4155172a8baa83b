"""Secrets in texts: keyword prefilter, anchored patterns at the hits, checksum validation.

One Aho-Corasick pass finds all keywords of a text. Patterns are tried only where
a keyword starts. Long hexadecimal runs have no keyword, but one of 32 characters
covers a character at a multiple of 32, so only those are probed. Token formats
that embed a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Prefix, 30 random characters and the CRC-32 of those in 6 base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
HEX_DIGITS = frozenset("0123456789abcdef")
HEX_RUN = 32
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "checked"),
}
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
LOWER = dict(zip(map(ord, string.ascii_uppercase), string.ascii_lowercase))


class Span(NamedTuple):
    start: int
    order: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word) - 1))
    found.make_automaton()
    return found


def checksum_holds(body: str, digits: str) -> bool:
    """True when the base-62 ``digits`` are the CRC-32 of ``body``."""
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def hex_runs(text: str) -> Iterator[tuple[int, int]]:
    """The runs of at least 32 lower-case hexadecimal digits."""
    done = 0
    for k, character in enumerate(text[HEX_RUN - 1 :: HEX_RUN]):
        at = (k + 1) * HEX_RUN - 1
        if at < done or character not in HEX_DIGITS:
            continue
        start = at
        while start > done and text[start - 1] in HEX_DIGITS:
            start -= 1
        end = at + 1
        while end < len(text) and text[end] in HEX_DIGITS:
            end += 1
        done = end
        if end - start >= HEX_RUN:
            yield start, end


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[Span]:
    """All spans of secrets in a whole text, by start and kind; none in a null or empty one.

    Spans of one kind don't overlap: the leftmost match wins, even if it then
    fails the kind's length.
    """
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters have a longer lower-case form
        lowered = text.translate(LOWER)
    spans, done = [], dict.fromkeys(KINDS, 0)
    for end, (kind, back) in keywords.iter(lowered):
        start = end - back
        if start < done[kind]:
            continue
        if kind == "assign" and (found := ASSIGN.match(text, start)):
            good = len(found[1]) >= 8
        elif kind == "access" and (found := ACCESS.match(text, start)):
            good = len(found[0]) >= 16
        elif kind == "checked" and (found := CHECKED.match(text, start)):
            good = checksum_holds(found[1], found[2])
        else:
            continue
        done[kind] = found.end()
        if good:
            spans.append(Span(start, KINDS.index(kind), found.end()))
    spans += [Span(start, KINDS.index("hex"), end) for start, end in hex_runs(text)]
    return sorted(spans)


@F.pandas_udf(SPANS)
def secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The spans of :func:`find_secrets` for each text, with code point offsets, end exclusive."""
    keywords = _automaton()
    for texts in batches:
        yield pd.Series([[{"kind": KINDS[s.order], "start": s.start, "end": s.end} for s in find_secrets(t, keywords)] for t in texts])


@F.pandas_udf(T.StringType())
def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each text with its secrets replaced by ``[secret]``; overlapping spans are replaced as one."""
    keywords = _automaton()
    for texts in batches:
        yield pd.Series([redact(t, find_secrets(t, keywords)) for t in texts], dtype=object)


def redact(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], "[secret]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Returns ``doc_id, spans`` with the secrets of every document; empty lists for clean, null and empty texts."""
    return documents.select("doc_id", secret_spans("text").alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Replaces the secrets in ``text`` and corrects ``n_chars``; every document stays, other columns as they are."""
    clean = documents.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
