"""URL filter: explicit host and path rules, then trust that spreads over links between hosts.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they
block are distrusted seeds. Personalised PageRank carries trust along links (a
trusted host vouches for what it links to); distrust runs against them (who
links to a blocked host is suspect). Where no rule speaks, a host is judged by
what its links bring it: it is blocked when that is more distrust than trust, and clearly
more than nearly all allowed hosts get. A rule for some of its pages says nothing about the others.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.llm.common import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text between the first ``://`` and ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL without one."""
    text = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        text, verdict = F.when(fits, r.host + r.path).otherwise(text), F.when(fits, r.verdict).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts, as ``src``, ``dst`` and their number ``weight``; ``//host/path`` is one too.

    Repeated links of one page are counted inside each map task before the shuffle.
    """
    links = F.expr(rf"regexp_extract_all(`{html}`, '(?i)href\\s*=\\s*[\"\']?((?:[a-z]+:)?//[^\"\'\\s>]+)', 1)")
    return (pages.select(url_host(F.col(url)).alias("src"), F.explode(links).alias("link"))
            .select("src", url_host(F.regexp_replace("link", "^//", "http://")).alias("dst"))
            .where("src <> '' AND dst <> '' AND src <> dst")
            .groupBy("src", "dst").agg(F.count("*").alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of ``seeds`` (``kind``, ``host``, ``mass``) over ``edges`` (``kind``, ``src``, ``dst``, ``share``).

    ``share`` sums to 1 over a source's links. Each kind has its own graph and
    ranks; all advance together, one saved table per round, until no further
    host is reached and the total change falls below ``tolerance``, which it
    does because each round shrinks it. Mass at hosts without links stays there.
    """
    ranks = saved(seeds, "host-rank")
    if edges.isEmpty():
        return ranks
    sources = edges.select("kind", "src").distinct().withColumnRenamed("src", "host").withColumn("links", F.lit(True))
    change, reached = math.inf, 0
    while reached or change >= tolerance:
        placed = ranks.join(sources, ["kind", "host"], "left")
        moved = (ranks.withColumnRenamed("host", "src").join(edges, ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass")))
        stayed = placed.where("links IS NULL").select("kind", "host", (F.col("mass") * damping).alias("mass"))
        start = seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("mass"))
        after = saved(moved.unionByName(stayed).unionByName(start).groupBy("kind", "host")
                      .agg(F.sum("mass").alias("mass")), "host-rank")
        before = ranks.select("kind", "host", (-F.col("mass")).alias("mass"))
        change, reached = (after.unionByName(before).groupBy("kind", "host").agg(F.sum("mass").alias("d"), F.count("*").alias("n"))
                           .agg(F.coalesce(F.sum(F.abs("d")), F.lit(0.0)), F.count_if(F.col("n") == 1)).first())
        ranks = after
    return ranks


def received(ranks: DataFrame, seeds: DataFrame, edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """``host``, ``trust`` and ``distrust``: what reaches each host over links, without what it keeps of its own start."""
    sources = edges.select("kind", F.col("src").alias("host")).distinct().withColumn("links", F.lit(True))
    own = (seeds.join(sources, ["kind", "host"], "left")
           .select("kind", "host", F.when(F.col("links"), F.col("mass") * (1 - damping)).otherwise(F.col("mass")).alias("own")))
    # The margin covers what rounding adds.
    gained = F.when(F.col("mass") > 1.000001 * F.coalesce("own", F.lit(0.0)), F.col("mass") - F.coalesce("own", F.lit(0.0))).otherwise(0.0)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, gained)), F.lit(0.0)).alias(kind)
    return ranks.join(own, ["kind", "host"], "left").groupBy("host").agg(of("trust"), of("distrust"))


def filter_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                rules: list[Rule] = RULES, links: DataFrame | None = None, wrongly_blocked: float = 0.01) -> DataFrame:
    """Judge the address of every page.

    ``links`` (``src``, ``dst``, ``weight``) replaces the links found in
    ``html``. Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest
    fitting rule or NULL), ``verdict``, ``trust`` and ``distrust``. Where no
    rule fits, a host is blocked when its distrust exceeds its trust by more than
    it does for all but the share ``wrongly_blocked`` of the allowed hosts. NULL or malformed addresses have an empty host and path
    and are allowed; repeated pages are judged alike; an empty table gives no rows.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
              .withColumns({"rule": rule, "ruled": verdict}))

    seeds = (judged.where("ruled IS NOT NULL AND host <> ''")
             .groupBy(F.when(F.col("ruled") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
             .agg(F.count("*").alias("n")))
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = saved(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("mass")),
                  "host-seeds")

    found = saved(links if links is not None else host_links(pages, url, html), "host-links")
    forward = found.select(F.lit("trust").alias("kind"), "src", "dst", "weight")
    back = found.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    both = forward.unionByName(back)
    out = both.groupBy("kind", "src").agg(F.sum("weight").alias("out"))
    edges = saved(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("out")).alias("share")),
                  "host-edges")

    ranks = saved(received(propagate(edges, seeds), seeds, edges), "host-trust")
    excess = F.col("distrust") - F.col("trust")
    allowed = seeds.where("kind = 'trust'").select("host").join(ranks, "host")
    threshold = max(0.0, allowed.agg(F.percentile_approx(excess, 1 - wrongly_blocked, 10_000)).first()[0] or 0.0)
    of_host = F.when(excess > threshold, "block").otherwise("allow")
    return (judged.join(ranks, "host", "left").na.fill(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", of_host).alias("verdict"), "trust", "distrust"))
