"""Ranks of a site's pages by the links that its visitors followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.plans.weblog import valid_requests
from logsmith.session import checkpoint_root

SITE = "www.shop.example"
FOLLOW = 0.85  # share of visitors who follow a link; the others go to any page
TURNS_PER_CHECKPOINT = 4

# What comes after the host and port of an absolute URL, up to a query or fragment.
PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?[^/:?#]+[^/?#]*(/[^?#]*)"


def followed_links(lines: DataFrame, site: str = SITE) -> DataFrame:
    """Distinct (source, url) pairs of the requests that came from a page of ``site``."""
    rows = valid_requests(lines, ["http_referer", "referrer_domain", "url"], once=False)
    path = F.regexp_extract("http_referer", PATH_PATTERN, 1)
    inside = F.col("referrer_domain") == site
    return (rows.select(F.when(inside, F.when(path != "", path).otherwise("/")).alias("source"),
                        F.when(inside, F.col("url")).alias("url"))
            .groupBy("source", "url").agg(F.count("source").alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


def page_rank(lines: DataFrame, site: str = SITE, error: float = 0.01) -> DataFrame:
    """Rank, incoming and outgoing links of every page of ``site``.

    A page's rank is the share of time a visitor spends there who keeps following links
    at random, and with a chance of 15% (always, on a page without links) goes to any
    page instead. Every page starts with one equal part. Each turn hands 85% of what a
    page received in the last turn on along its links; ranks are the sums received,
    scaled to 1. Once no page receives more than ``error`` of a starting part, all that
    is still to come is less than that share of any page's rank.
    """
    checkpoint_root(lines.sparkSession)
    links = followed_links(lines, site).checkpoint()
    ends = links.select(F.col("source").alias("page"), F.lit(0).alias("_in"), F.lit(1).alias("_out")).unionAll(
        links.select("url", F.lit(1), F.lit(0)))
    ranks = ends.groupBy("page").agg(
        F.sum("_in").alias("links_in"), F.sum("_out").alias("links_out"),
        F.lit(1.0).alias("rank"), F.lit(1.0).alias("_received")).checkpoint()
    # A page also passes its own numbers on to itself, so a turn is one join and one sum.
    ways = links.withColumn("_own", F.lit(False)).unionAll(
        ranks.select("page", "page", F.lit(True))).checkpoint()

    def turn(ranks: DataFrame) -> DataFrame:
        own = F.col("_own")
        given = F.when(own, 0.0).otherwise(F.try_divide(F.col("_received") * FOLLOW, F.col("links_out")))
        return (ranks.withColumnRenamed("page", "source").join(ways, "source")
                .groupBy(F.col("url").alias("page"))
                .agg(*[F.max(F.when(own, F.col(c))).alias(c) for c in ("links_in", "links_out")],
                     (F.max(F.when(own, F.col("rank"))) + F.sum(given)).alias("rank"),
                     F.sum(given).alias("_received")))

    while (ranks.agg(F.max("_received")).first()[0] or 0.0) > error:
        for _ in range(TURNS_PER_CHECKPOINT):
            ranks = turn(ranks)
        ranks = ranks.checkpoint()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("page", "links_in", "links_out", (F.col("rank") / F.lit(total)).alias("rank"))
