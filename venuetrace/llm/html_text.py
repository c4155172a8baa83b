"""Main text of web pages: unique runs of blocks, by a suffix array over the pages of a host.

A page becomes a stream of text blocks. Those in menus, adverts, forms and the like
are marked by their element. The streams of a host's pages are concatenated, and
the suffix array of the block hashes shows on how many pages each run of blocks
stands. A large host is searched in parts, whose counts are added up. Every longer
repeated run is covered by runs of ``RUN`` blocks, so only those are counted.

Outside articles, runs that stand on several pages are boilerplate. Inside an article,
repetition alone proves nothing, as articles quote each other: there, a run is
boilerplate only if it stands on most pages of its host. An article that consists mostly
of such runs is kept whole, as it's a copy of others. All other blocks are kept.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuetrace.llm import urls
from venuetrace.llm.near_duplicates import mix
from venuetrace.llm.scratch import saved

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)(?:>|\Z)|<[!?][^>]*>", re.S | re.I)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
LEFT_OUT = frozenset("aside button dialog footer form head iframe menu nav select textarea".split())
MAIN = frozenset(("article", "main"))
#: Words in the class, id or role of an element that is not main text.
SIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|cookies?|"""
    r"""footer|menu|nav|navbar|navigation|newsletter|notice|promo|related|share|sidebar|social|sponsored)(?![a-z])""",
    re.I,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACE = re.compile(r"\s+")
OTHER, ARTICLE, SIDE = 0, 1, 2
PAGES_PER_PART = 2_000
BYTES_PER_PART = 64 << 20
RUN = 2
#: On how many pages of a host a run is boilerplate outside articles, and inside them, where it also needs a share of all pages.
LEAST_PAGES = 3
LEAST_ARTICLE_PAGES, LEAST_ARTICLE_SHARE = 20, 0.5


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, each with its place: article, side matter or other."""
    blocks, text, done = [], [], 0
    inside, skipped, depth = 0, None, 0

    def close() -> None:
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append((SIDE if skipped else ARTICLE if inside else OTHER, joined))
        text.clear()

    for found in MARKUP.finditer(page or ""):
        text.append(page[done : found.start()])
        done = found.end()
        if not (name := (found[3] or "").lower()):
            continue
        if name == "br":
            text.append(" ")
        ends = bool(found[2])
        if name in BLOCKS or name in LEFT_OUT:
            close()
        if skipped:
            if name == skipped:
                depth += -1 if ends else 1
            if depth == 0 or (name == "body" and skipped == "head"):
                close()
                skipped = None
        elif name in MAIN:
            inside = max(0, inside + (-1 if ends else 1))
        elif not ends and name not in VOID and (name in LEFT_OUT or (name == "header" and not inside) or (name not in ("html", "body") and SIDE_NAMES.search(found[4]))):
            close()
            skipped, depth = name, 1
    text.append((page or "")[done:])
    close()
    return blocks


def runs(tokens: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which run of ``RUN`` tokens begins at each token, and on how many distinct pages each run stands.

    Suffixes are ranked by doubling the compared length until it reaches a run, so
    suffixes that begin with the same run have the same rank and are neighbours in
    the suffix array.
    """
    rank, length = np.unique(tokens, return_inverse=True)[1], 1
    while length < RUN:
        after = np.append(rank[length:], np.full(length, -1))
        rank = np.unique(np.stack([rank, after]), axis=1, return_inverse=True)[1].ravel()
        length *= 2
    suffixes = np.lexsort((pages, rank))
    first = np.ones(len(rank), bool)
    first[1:] = (np.diff(rank[suffixes]) != 0) | (np.diff(pages[suffixes]) != 0)
    return rank, np.bincount(rank[suffixes], weights=first).astype(np.int64)


def run_hashes(tokens: np.ndarray) -> np.ndarray:
    """The hash of the run that begins at each token, the same in every part of a host."""
    padded = np.append(tokens, np.zeros(RUN, np.int64)).astype(np.uint64)
    found = np.zeros(len(tokens), np.uint64)
    for i in range(RUN):
        found = mix(found + padded[i : i + len(tokens)] + np.uint64(i + 1))
    return found.astype(np.int64)


def covered(starts: np.ndarray) -> np.ndarray:
    """Marks the tokens of all runs that begin where ``starts`` is true."""
    found = starts.copy()
    for i in range(1, RUN):
        found[i:] |= starts[:-i]
    return found


def joined(pages: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pages in one stream, with marks around each page, and the page of each token."""
    streams = [np.array([0, *tokens, 1, 2 + i], np.int64) for i, tokens in enumerate(pages)]
    return np.concatenate(streams), np.repeat(np.arange(len(streams)), list(map(len, streams)))


def main_text(places: list[int], blocks: list[str], repeated: np.ndarray, everywhere: np.ndarray) -> str:
    """The blocks that aren't side matter, ``repeated`` outside an article or ``everywhere`` inside it.

    An article that mostly stands everywhere stays whole.
    """
    article = [(len(b), e) for p, b, e in zip(places, blocks, everywhere) if p == ARTICLE]
    copied = 2 * sum(n for n, e in article if e) > sum(n for n, _ in article)
    dropped = {SIDE: lambda r, e: True, OTHER: lambda r, e: r, ARTICLE: lambda r, e: e and not copied}
    return "\n".join(b for p, b, r, e in zip(places, blocks, repeated, everywhere) if not dropped[p](r, e))


def extract_text(pages: DataFrame) -> DataFrame:
    """Returns ``page_id, url, text, n_chars`` for every page.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by line breaks. A null, empty or textless page gives an
    empty text. Pages are read twice, so that their texts are dealt out only once.
    """

    def read(batches: Iterator[pd.DataFrame], texts: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                found = list(map(page_blocks, part["html"]))
                out = part[["host", "part"]].assign(tokens=[[xxhash.xxh3_64_intdigest(t) >> 1 for _, t in b] for b in found])
                if texts:
                    out = out.assign(
                        page_id=part["page_id"],
                        url=part["url"],
                        places=[[p for p, _ in b] for b in found],
                        blocks=[[t if p != SIDE else "" for p, t in b] for b in found],
                    )
                yield out

    def count(group: pd.DataFrame) -> pd.DataFrame:
        tokens, pages = joined(group["tokens"])
        rank, counts = runs(tokens, pages)
        _, first = np.unique(rank, return_index=True)
        first = first[(tokens[first] == 0) | (tokens[first] > len(group) + 1)]
        return pd.DataFrame({"host": group["host"].iat[0], "part": group["part"].iat[0], "run": run_hashes(tokens)[first], "pages": counts[rank[first]]})

    def assemble(group: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        tokens, pages = joined(group["tokens"])
        hashes, cuts = run_hashes(tokens), np.flatnonzero(np.diff(pages)) + 1
        marks = [np.split(covered(np.isin(hashes, found)), cuts) for found in (common["run"], common["run"][common["everywhere"]])]
        texts = [main_text(p, b, r[1:], e[1:]) for p, b, r, e in zip(group["places"], group["blocks"], *marks)]
        return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": texts, "n_chars": list(map(len, texts))})

    given = pages.select("page_id", "url", "html", F.coalesce(urls.host(F.col("url")), F.lit("")).alias("host"))
    parts = F.greatest(F.ceil(F.count("*") / PAGES_PER_PART), F.ceil(F.sum(F.octet_length("html")) / BYTES_PER_PART), F.lit(1))
    sizes = saved(given.groupBy("host").agg(parts.alias("parts"), F.count("*").alias("host_pages")), "page-texts")
    sizes = F.broadcast(sizes) if sizes.count() <= 100_000 else sizes
    columns = f"page_id {dict(given.dtypes)['page_id']}, url string"
    given = (
        given.join(sizes, "host")
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("parts")))
        .select("page_id", "url", "html", "host", "part")
    )
    tokens = given.select("html", "host", "part").mapInPandas(lambda b: read(b, False), "host string, part long, tokens array<long>")
    counts = saved(tokens.groupBy("host", "part").applyInPandas(count, "host string, part long, run long, pages long"), "page-texts")
    common = counts.groupBy("host", "run").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= LEAST_PAGES).join(sizes, "host")
    everywhere = (F.col("pages") >= LEAST_ARTICLE_PAGES) & (F.col("pages") >= LEAST_ARTICLE_SHARE * F.col("host_pages"))
    common = common.select("host", "run", everywhere.alias("everywhere"))
    common = counts.select("host", "part", "run").join(common, ["host", "run"])
    blocks = given.mapInPandas(lambda b: read(b, True), f"host string, part long, tokens array<long>, {columns}, places array<int>, blocks array<string>")
    return blocks.groupBy("host", "part").cogroup(common.groupBy("host", "part")).applyInPandas(assemble, f"{columns}, text string, n_chars long")
