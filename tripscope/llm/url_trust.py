"""Judging urls by rules, and by trust that spreads over links between hosts.

Rules name a host, with all its subdomains, and the beginning of a path; the
longest rule that fits a url decides.  Hosts most of whose pages are allowed
by rules are trusted seeds; those with most pages blocked by rules for whole
hosts are distrusted ones.  Trust follows links from host to host (personalised PageRank).
Distrust goes the other way, from a blocked host to those that link to it: a
host has the damped average distrust of the hosts it links to, however many
others link there.  Pages that no rule fits are blocked where their host's distrust is over its
trust, and over a threshold: about a sixth of a host's links have to lead to
blocked hosts.

A null url, or one without ``://``, has an empty host and path; no link
reaches the empty host.  Null pages link to nothing.  Repeated rows are judged
each, and their links count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.lineage import cut_lineage
from tripscope.sources.tables import read_table

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``(rule, verdict, whole)`` of the longest of ``(verdict, host, path)`` that fits; null if none does.

    ``whole`` says that the rule is for all paths of its host.
    """
    fitting = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(start == "/").alias("whole")),
        )
        for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fitting)


def spread_over_links(hosts: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``host``, ``rank``: what ``hosts`` (``host``, ``seed``) have when each passes ``share`` of its rank on over ``links`` (``src``, ``dst``, ``share``).

    With shares that add up to 1 for each ``src``, this is personalised
    PageRank; with shares that do so for each ``dst``, a damped average.

    Steps go on until no host's rank moves by more than ``tolerance``.
    """
    own = (1 - damping) * F.col("seed")
    ranks = cut_lineage(hosts.select("host", "seed", own.alias("rank"), F.lit(True).alias("moved")))
    while not ranks.where("moved").isEmpty():
        given = (
            links.join(ranks.select(F.col("host").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("host"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("given"))
        )
        new = own + damping * F.coalesce("given", F.lit(0.0))
        ranks = ranks.join(given, "host", "left")
        ranks = cut_lineage(ranks.select("host", "seed", new.alias("rank"), (F.abs(new - F.col("rank")) > tolerance).alias("moved")))
    return ranks.select("host", "rank")


def _shares(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Ways from ``src`` to ``dst``, each with an equal share of all links that its linking host has."""
    degree = links.groupBy("src").agg(F.count("*").alias("degree"))
    shared = links.join(degree, "src")
    return cut_lineage(shared.select(F.col(src).alias("src"), F.col(dst).alias("dst"), (1 / F.col("degree")).alias("share")))


def judge_urls(
    pages: DataFrame,
    rules: tuple[tuple[str, str, str], ...] = RULES,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    threshold: float = 0.02,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` are
    ``(verdict, host, path)``.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))

    most = lambda fits: (F.avg(F.coalesce(fits, F.lit(False)).cast("int")) > 0.5).cast("double")
    trusted = most(F.col("_rule.verdict") == "allow")
    blocked = most((F.col("_rule.verdict") == "block") & F.col("_rule.whole"))
    known = judged.where("host != ''").groupBy("host").agg(trusted.alias("trusted"), blocked.alias("blocked"))
    found = pages.select(url_host(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("dst"))
    links = cut_lineage(found.select("src", F.translate("dst", UPPER, LOWER).alias("dst")).where("src != dst AND src != ''").distinct())
    ends = links.select(F.explode(F.array("src", "dst")).alias("host"))
    hosts = known.unionByName(ends.select("host", F.lit(0.0).alias("trusted"), F.lit(0.0).alias("blocked")))
    hosts = cut_lineage(hosts.groupBy("host").agg(F.max("trusted").alias("trusted"), F.max("blocked").alias("blocked")))

    trust = spread_over_links(hosts.withColumnRenamed("trusted", "seed"), _shares(links, "src", "dst"), damping, tolerance)
    distrust = spread_over_links(hosts.withColumnRenamed("blocked", "seed"), _shares(links, "dst", "src"), damping, tolerance)
    ranks = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host")

    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    method = F.when((distrust > trust) & (distrust > threshold), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", method).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, and the rule that says so, if any."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
