"""The comparison of sources agrees with plain counting on small invented documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from venuetrace.llm.divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def expected(rows, min_documents, top):
    held, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in held[lang].items() if n >= min_documents]

        def shares(key):
            n = sum(uses[key][t] for t in kept)
            return {t: 1 + 10**9 * (uses[key][t] + 5) // (n + 5 * len(kept)) for t in kept}

        own, whole = shares((lang, source)), shares(lang)
        others = [(s, shares((lang, s))) for l, s in groups if l == lang and s != source]
        pairs = [(s, sum(abs(own[t] - p[t]) for t in kept)) for s, p in others]
        terms = [(t, own[t] - whole[t]) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            items.sort(key=lambda item: (-item[1], item[0].encode()))
            for rank, (item, value) in enumerate(items[: top if part == "term" else None], 1):
                out.add((lang, source, part, item, value, rank))
    return out


def test_sources_differ_as_counted(spark):
    draw = random.Random(1)
    words = ["Tea", "tea", "ÉTÉ", "été", "a1b", "mill-pond", "harbour", "zoë", "x"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (i, " ".join(draw.choices(words[: 4 + 5 * (i % 6)], k=draw.randrange(40))), draw.choice(["en", "de", None]), draw.choice(["a", "b", "ç", None]), "x")
        for i in range(300)
    ]
    rows += [(None, None, "en", "silent", None), (1, "", "fr", "alone", None), (1, "12 !", "fr", "other", None), (2, "tea " * 50_000, "en", "a", None)]
    rows += rows[:5]
    found = divergence(spark.createDataFrame(rows, SCHEMA), min_documents=8, top=6)
    assert {tuple(r) for r in found.collect()} == expected(rows, 8, 6)
    assert found.count() == len(expected(rows, 8, 6))


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
