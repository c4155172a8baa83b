"""URL verdicts: explicit rules first, then a tree of path templates judged by labelled pages.

Everything here is a column expression, so all rows are worked on inside the JVM.

For each host, paths form a tree of segments. A segment stands in a template as it
is if its share of bad pages differs significantly from that of its siblings, or if
one further down does; all others become a wildcard, whatever their number. Templates
that are alike share one estimate. A template is rejected once its share of bad pages,
smoothed towards the share of all pages, is high enough.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuetrace.llm.scratch import saved

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _rest(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def ruled(rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits columns ``host`` and ``path``, or null."""
    fits = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        inside = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(inside & F.startswith(F.col("path"), F.lit(rule.path)), found).otherwise(fits)
    return fits


def standing_out(counts: DataFrame, branch: list[str], different: float) -> DataFrame:
    """The rows of ``counts`` whose share of ``bad`` among ``n`` pages differs from that of their whole ``branch``.

    A likelihood ratio test, which also holds for a few pages. The more siblings a
    branch has, the more some differ by chance, so the bar rises with their number.
    """
    known = counts.where("n > 0")
    whole = known.groupBy(*branch).agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.count("*").alias("siblings"))
    surprise = lambda k, all_k: F.when(k > 0, k * F.ln(k * F.col("all_n") / (F.col("n") * all_k))).otherwise(0.0)
    ratio = 2 * (surprise(F.col("bad"), F.col("all_bad")) + surprise(F.col("n") - F.col("bad"), F.col("all_n") - F.col("all_bad")))
    return known.join(whole, branch).where(ratio > different**2 + 2 * F.ln("siblings")).select(counts.columns)


def path_templates(urls: DataFrame, different: float = 2.0) -> DataFrame:
    """Returns ``host, path, n, bad, template`` for every distinct path of ``urls``, with its labelled and its bad pages.

    ``urls`` has ``host``, ``path`` and a boolean ``bad``, null for pages without a label.
    First, a path keeps its segments down to the last one that stands out from its
    siblings. From there on, level by level, paths of one template are told apart by
    segments that stand out among all of them. A template is complete once all its
    labelled pages are alike, in their labels or in the rest of their paths.
    """
    # An empty segment marks the end of a path, so pages that end at a branch are siblings of those that go on.
    segments = F.concat(F.filter(F.split("path", "/"), lambda s: s != ""), F.array(F.lit("")))
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    paths = urls.groupBy("host", "path").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    paths = saved(paths.withColumn("segments", segments), "url-templates")

    steps = "transform(sequence(1, size(segments)), k -> named_struct('level', k, 'above', xxhash64(slice(segments, 1, k - 1)), 'prefix', xxhash64(slice(segments, 1, k))))"
    prefixes = paths.select("host", "path", "n", "bad", F.inline(F.expr(steps)))
    apart = standing_out(prefixes.where("n > 0").groupBy("host", "level", "above", "prefix").agg(*counts), ["host", "level", "above"], different)
    apart = saved(apart.select("host", "level", "prefix"), "url-templates")
    kept = prefixes.join(apart, ["host", "level", "prefix"]).groupBy("host", "path").agg(F.max("level").alias("kept"))
    start = F.expr("slice(segments, 1, coalesce(kept, 0))")
    live = paths.join(kept, ["host", "path"], "left").select(
        "host", "path", "n", "bad", F.concat_ws("/", F.array(F.lit("")), start).alias("template"), F.expr("slice(segments, coalesce(kept, 0) + 1, size(segments))").alias("rest")
    )

    complete = []
    while True:
        live = saved(live, "url-templates")
        mixed = live.where("n > 0").groupBy("host", "template").agg(*counts, (F.min("rest") != F.max("rest")).alias("parts"))
        mixed = saved(mixed.where("parts AND bad > 0 AND bad < n").select("host", "template"), "url-templates")
        complete.append(live.join(mixed, ["host", "template"], "left_anti").select("host", "path", "n", "bad", "template"))
        if mixed.isEmpty():
            return reduce(DataFrame.unionByName, complete)
        live = live.join(mixed, ["host", "template"]).withColumn("segment", F.coalesce(F.get("rest", F.lit(0)), F.lit("")))
        apart = standing_out(live.groupBy("host", "template", "segment").agg(*counts), ["host", "template"], different)
        apart = apart.select("host", "template", "segment", F.lit(True).alias("apart"))
        part = F.when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        live = live.join(apart, ["host", "template", "segment"], "left").select(
            "host", "path", "n", "bad", F.concat("template", part).alias("template"), F.expr("slice(rest, 2, size(rest))").alias("rest")
        )


def template_purity(templates: DataFrame, prior_pages: float = 20.0, different: float = 2.0) -> DataFrame:
    """Per ``host, template``: the smoothed share of bad pages, after merging branches that are alike.

    ``templates`` has the labelled pages ``n`` and the bad ones ``bad`` of each path. A branch
    stands alone only if its share of bad pages lies more than ``different``
    standard errors from that of all pages of its host; the others share one
    estimate. ``prior_pages`` pages with the average share of all hosts are added to each.
    """
    counts = templates.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    usual = counts.agg(F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).first()[0] or 0.0
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    share = F.col("host_bad") / F.greatest("host_n", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    alone = (F.col("n") > 0) & (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - share) > different * error)
    branches = counts.join(hosts, "host").withColumn("branch", F.when(alone, F.col("template")).otherwise(""))
    merged = branches.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    purity = (F.col("bad") + prior_pages * usual) / (F.col("n") + prior_pages)
    merged = merged.select("host", "branch", purity.alias("bad_share"))
    return branches.select("host", "template", "branch").join(merged, ["host", "branch"]).drop("branch")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[Rule], reject: float = 0.7) -> DataFrame:
    """Returns ``page_id, host, path, rule, verdict`` for every page.

    ``labels`` has ``page_id`` and a boolean ``bad`` for some pages; a page with
    several labels is bad if any is. The longest rule that fits decides; other URLs
    are blocked if the bad share of their template reaches ``reject``. Null URLs and
    those without ``://`` have an empty host and path and are judged alike.
    """
    url = F.col("url")
    given = pages.select("page_id", F.coalesce(host(url), F.lit("")).alias("host"), F.coalesce(path(url), F.lit("")).alias("path"))
    known = labels.groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    templates = saved(path_templates(given.join(known, "page_id", "left")), "url-templates")
    judged = templates.join(template_purity(templates), ["host", "template"]).select("host", "path", "bad_share")
    return (
        given.join(judged, ["host", "path"], "left")
        .withColumn("found", ruled(rules))
        .withColumn("own", F.when(F.col("bad_share") >= reject, BLOCK).otherwise(ALLOW))
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "own").alias("verdict"))
    )
