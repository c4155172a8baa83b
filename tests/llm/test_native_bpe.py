"""Encoding by column expressions gives the ids of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import os

import tiktoken

from venuetrace.llm.native_bpe import encode_and_decode, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Made-up texts with the cases that cut or merge unusually.
TEXTS = [
    None, "", " ", "a", "It's the mill's; we'll've 'So'  it.", "tabs\t\tand\r\n\n  lines    wide　space\u0085next",
    "été ÉTÉ größer наука 東京都は晴れ 한국어 ไทยภาษา 👩‍👩‍👧 ½²①", "<|endoftext|> stays text", "aaaaaaaaaaaaaaaa aaa", "12345678 3.14 x=+=-=",
    "\x00\x1f\x7f�", "ungewöhnlichkeitsverhältnisse " * 300, "é" * 700, " " * 500 + "x", "the mill " * 20_000,
]


def test_ids_equal_those_of_the_library(spark):
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)] + [(3, "a", None)]
    expected = []
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        digests = (",".join(map(str, ids)).encode(), (text or "").encode())
        expected.append((i, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    assert sorted(map(tuple, encode_and_decode(frame, ranks_file).collect())) == sorted(expected)
    assert encode_and_decode(frame.limit(0), ranks_file).count() == 0
