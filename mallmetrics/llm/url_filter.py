"""Allowing and blocking pages by url rules and by the company their hosts keep.

Rules decide for the urls they fit.  For all other hosts, trust flows along the
links of the host graph from hosts that rules allow, and distrust flows against
the links from hosts that rules block (a host that links to a blocked one is
suspect).  Both are personalised PageRanks, computed by joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallmetrics.llm.decontamination import LOWER, UPPER
from mallmetrics.llm.tables import corpus_table, kept_table


@dataclass(frozen=True)
class UrlRule:
    """Applies to `host` and its subdomains where the url's path starts with `path`."""
    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"),
)
DAMPING = 0.85
#: Scores have settled when a pass changes none by more than this part of it (or of the least distrust, where it is smaller).
SETTLED = 0.01
#: A host is blocked only with so much distrust, in pages of blocked hosts; less is too far from any of them.
LEAST_DISTRUST = 0.01
#: Names below a country's domain under which anyone can register; hosts there have nothing to do with each other.
SHARED_SUFFIX = r"^(ac|co|com|edu|gob|gov|mil|ne|net|nom|or|org)\.[a-z]{2}$"
#: A host is blocked if its distrust exceeds its trust by more than this part of its trust (sums of equal parts may differ by rounding).
BLOCK_ABOVE = 1e-6


def url_host(url: Column) -> Column:
    """The host after the first `://`, A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and the first `?` or `#`; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts: source, target, weight.

    A page links to the hosts of the full addresses in its html; a host and the
    domain above it (of two labels or more, and no shared suffix) link to each other."""
    own = url_host(F.col("url")).alias("source")
    address = F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?([a-z][a-z0-9+.-]*://[^\"'\s>]*)"), F.lit(1))
    linked = pages.select(own, F.explode(address).alias("url")).select("source", url_host(F.col("url")).alias("target"))
    linked = linked.groupBy("source", "target").count()
    hosts = pages.select(own).distinct().union(linked.select("target")).distinct()
    above = hosts.select("source", F.regexp_extract("source", r"^[^.]+\.(.+\..+)$", 1).alias("target"), F.lit(1).alias("count")).where((F.col("target") != "") & ~F.col("target").rlike(SHARED_SUFFIX))
    return (linked.union(above).union(above.select("target", "source", "count")).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.sum("count").alias("weight")))


def host_scores(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Trust and distrust of every host that a seed reaches: host, trust, distrust.

    Seeds are the hosts that rules allow, or block, on at least half of their pages.
    Scores are in pages of seeds, so hosts elsewhere in the table do not change them.
    They are passed on until they have settled."""
    links = kept_table(host_links(pages), "host_links")
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight"))
    shares = ways.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    ways = kept_table(ways.join(shares, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("all")).alias("share")), "host_ways")
    judged = pages.select(url_host(F.col("url")).alias("host"), fitting_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("verdict"))
    pages_of = judged.groupBy("host").agg(F.count(F.when(F.col("verdict") == "allow", 1)).alias("trust"),
                                          F.count(F.when(F.col("verdict") == "block", 1)).alias("distrust"), F.count("*").alias("pages"))
    seeds = (pages_of.select("host", "pages", F.stack(F.lit(2), F.lit("trust"), "trust", F.lit("distrust"), "distrust").alias("kind", "count"))
             .where("2 * count >= pages"))
    seeds = kept_table(seeds.select("kind", "host", F.col("count").cast("double").alias("score")), "host_seeds")
    scores, settled = seeds, False
    while not settled:
        passed = (scores.join(ways.withColumnRenamed("source", "host"), ["kind", "host"])
                  .select("kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("before")))
        start = seeds.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score"), F.lit(0.0).alias("before"))
        known = scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        scores = kept_table(passed.union(start).union(known).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host_scores")
        settled = scores.where(F.abs(F.col("score") - F.col("before")) > SETTLED * F.greatest("score", F.lit(LEAST_DISTRUST))).isEmpty()
    of_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """One row for each row of `pages`: page_id, host, path, rule, verdict, trust, distrust.

    The longest rule that fits decides; without one the host's scores do.
    Hosts that no seed reaches, or hardly any distrust, and urls without a host are allowed.  Null html
    has no links.  Equal rows get equal results.  Other columns are not read."""
    scores = kept_table(host_scores(pages, rules), "host_verdicts").withColumnRenamed("host", "scored_host")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    suspect = F.coalesce((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust") * (1 + BLOCK_ABOVE)), F.lit(False))
    return urls.join(scores, urls["host"] == scores["scored_host"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return judge_pages(corpus_table(spark, tables, "pages"))
