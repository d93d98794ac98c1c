"""Allow or block URLs by rules, and by link-graph trust where no rule fits.

Trust starts at hosts with allowed pages and flows along links (personalised PageRank);
distrust starts at hosts with blocked pages and flows against them, to those who link there.
A host is blocked if its distrust exceeds its trust by a margin.  A link counts between hosts,
and a host and the one directly above it (``blog.a.org`` and ``a.org``) vouch for each other
like two pages that link both ways.  Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored

#: Rounds between two stored states of the propagation, and the summed change over them at which it has settled.
STORED_ROUNDS, SETTLED = 4, 1e-6
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Judges URLs on ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _lower(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    fitting = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)`` between different hosts, counted over all pages."""
    own = url_parts(F.col("url"))[0]
    linked = pages.select(own.alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = linked.select("source", _lower(F.col("target")).alias("target")).groupBy("source", "target").count()
    hosts = pages.select(own.alias("source")).distinct()
    above = hosts.select("source", F.regexp_replace("source", r"^[^.]*\.", "").alias("target"))
    above = above.join(hosts.withColumnRenamed("source", "target"), "target", "left_semi").select("source", "target", F.lit(1).alias("count"))
    both = links.union(above).union(above.select("target", "source", "count"))
    return both.filter("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.sum("count").alias("weight"))


def _settled(before: DataFrame, now: DataFrame) -> bool:
    """Whether both states have the same hosts and nearly the same values."""
    both = before.select("kind", "host", -F.col("value"), F.lit(0)).union(now.select("kind", "host", "value", F.lit(1))).toDF("kind", "host", "value", "now")
    changes = both.groupBy("kind", "host").agg(F.abs(F.sum("value")).alias("change"), (F.min("now") == 1).alias("new"))
    change, new = changes.agg(F.coalesce(F.sum("change"), F.lit(0.0)), F.count_if("new")).first()
    return new == 0 and change <= SETTLED


def host_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int | None = None) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, trust, distrust)``, whose weights are scaled to sum to 1.

    Values move until they settle and no new host is reached, or for exactly ``rounds`` rounds.  Hosts that nothing
    reaches are missing.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight"))
    out = ways.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    steps = stored(ways.join(out, ["kind", "source"]).select("kind", "source", "target", (damping * F.col("weight") / F.col("out")).alias("share")), "link-shares")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")).filter("seed > 0")
    totals = start.groupBy("kind").agg(F.sum("seed").alias("total"))
    start = stored(start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("value")), "trust-seeds")
    rank = before = start
    for done in count(1):
        moved = steps.join(rank.withColumnRenamed("host", "source"), ["kind", "source"]).select("kind", F.col("target").alias("host"), (F.col("share") * F.col("value")).alias("value"))
        rank = moved.union(start.select("kind", "host", (1 - damping) * F.col("value"))).groupBy("kind", "host").agg(F.sum("value").alias("value"))
        if done == rounds:
            break
        if done % STORED_ROUNDS == 0:
            rank = stored(rank, "trust")
            if rounds is None and _settled(before, rank):
                break
            before = rank
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(value("trust"), value("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, margin: float = 0.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    The longest fitting rule decides; without one, ``verdict`` is ``block`` where distrust exceeds
    trust by more than ``margin``, and ``allow`` otherwise, also for hosts that no evidence reaches and
    for null or malformed URLs.  Null ``html`` has no links.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged_as = lambda verdict: F.count_if(F.col("fit.verdict") == verdict).cast("double")
    seeds = judged.filter("host != ''").groupBy("host").agg(judged_as("allow").alias("trust"), judged_as("block").alias("distrust"))
    scores = stored(host_trust(host_links(pages), seeds), "host-trust")
    blocked = F.coalesce(F.col("distrust") - F.col("trust") > margin, F.lit(False))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
