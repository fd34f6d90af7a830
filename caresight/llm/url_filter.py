"""Decide which pages to keep by their address: written rules first, then trust that flows along links.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are distrusted ones.  Personalised PageRank
carries trust along the links between hosts and distrust against them, since whoever links to a bad host is suspect.  A
host that no rule covers is blocked when it gathers more distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.storage import saved
from caresight.sources.tables import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"(?i)<a\s[^>]*?\bhref\s*=\s*[\x22\x27]?(?:https?:)?//([^/?#\x22\x27\s>]+)"


def address(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z as a-z) and path of an address; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(rules: Sequence[Rule], value) -> F.Column:
    """``value(rule)`` of the longest rule that fits columns host and path, or null."""
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))


def host_scores(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``links`` has source, target and n; ``seeds`` has host, trusted and blocked (weights).  Both walks run in one table, told apart by ``side``.
    """
    ways = links.select(F.lit("trust").alias("side"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    ways = ways.union(links.select(F.lit("distrust"), "target", "source", "n")).filter("host != to")
    out = ways.groupBy("side", "host").agg(F.sum("n").alias("all"))
    ways = saved(ways.join(out, ["side", "host"]).select("side", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-links")
    start = seeds.select(F.explode(F.array(F.struct(F.lit("trust").alias("side"), "host", F.col("trusted").cast("double").alias("seed")),
                                           F.struct(F.lit("distrust").alias("side"), "host", F.col("blocked").cast("double").alias("seed")))).alias("s")).select("s.*").filter("seed > 0")
    total = start.groupBy("side").agg(F.sum("seed").alias("total"))
    start = saved(start.join(total, "side").select("side", "host", (F.col("seed") / F.col("total")).alias("seed")), "host-seeds")
    rank = start.withColumnRenamed("seed", "rank")
    for _ in range(rounds):
        came = ways.join(rank, ["side", "host"]).select("side", F.col("to").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        rank = saved(came.union(start.select("side", "host", (1 - damping) * F.col("seed"))).groupBy("side", "host").agg(F.sum("rank").alias("rank")), "host-ranks")
    side = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("rank"))), F.lit(0.0)).alias(name)
    return rank.groupBy("host").agg(side("trust"), side("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, margin: float = 0.0) -> DataFrame:
    """Verdict on every page (columns page_id, url and html).

    Adds ``host``, ``path``, ``rule`` (the longest rule that fits, or null), ``verdict`` (allow or block), ``trust`` and ``distrust``.
    A rule fits its host and all hosts below it when the path begins with the rule's.  A host is a seed when most of
    its pages fall under allowing or under blocking rules.  Without a rule a page is blocked if its host's distrust
    exceeds its trust by more than ``margin``; hosts that no link reaches are allowed.  A null address has an empty host, a null
    page has no links, and rows with the same page_id are judged one by one.
    """
    host, path = address(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), F.when(F.contains("html", F.lit("//")), F.col("html")).alias("html"))
    judged = judged.withColumn("rule", longest_rule(rules, lambda r: r.host + r.path)).withColumn("ruled", longest_rule(rules, lambda r: r.verdict))
    targets = judged.filter("html is not null and host != ''").select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target"))
    links = targets.groupBy(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target")).agg(F.count("*").alias("n"))
    share = lambda v: F.avg(F.coalesce(F.col("ruled") == v, F.lit(False)).cast("double"))
    seeds = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    seeds = seeds.select("host", *[F.when(F.col(c) > 0.5, F.col(c)).otherwise(0.0).alias(c) for c in ("trusted", "blocked")])
    scores = host_scores(links, seeds)
    found = judged.drop("html").join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce("ruled", F.when(F.col("distrust") > F.col("trust") + margin, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page of the crawl."""
    return judge_pages(read_table(spark, sf_dir, "pages"))
