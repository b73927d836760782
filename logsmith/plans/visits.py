"""Visits: a client's requests with no more than half an hour between them.

Requests are valid log lines with a good time and an IPv4 or IPv6 client address; a
client is one address text. Instants apply the logged zone offset.

A crawler's timeline can be very long. It is cut into blocks of one hour, so a window
orders at most 3,600 distinct seconds; a second window over the client's blocks
carries the open visit from block to block.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.accesslog import instant_of
from logsmith.functions.ipv4 import ip_number
from logsmith.functions.ipv6 import is_ipv6
from logsmith.operators.asof import with_latest
from logsmith.plans.weblog import valid_requests
from logsmith.session import checkpoint_root
from logsmith.sources.lines import LINE_KEY

VISIT_GAP_SECONDS = 30 * 60
BLOCK_SECONDS = 3600


def client_requests(lines: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """``remote_addr``, ``hour``, instant ``ts`` and ``columns`` of every client request.

    Requests are stored once, so that reports which use them several times parse the
    logs a single time.
    """
    checkpoint_root(lines.sparkSession)
    parsed = valid_requests(lines, ["remote_addr", "time_local", "hour", *columns],
                            with_line_key=True).checkpoint()
    address = F.col("remote_addr")
    return (parsed.where(F.col("hour").isNotNull() & (ip_number(address).isNotNull() | is_ipv6(address)))
            .withColumn("ts", instant_of(F.col("time_local"), F.col("hour"))).drop("time_local"))


def with_visits(seconds: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Add ``visit``, the first second of the visit, to distinct (remote_addr, ts) rows."""
    client = Window.partitionBy("remote_addr").orderBy("_block")
    block = Window.partitionBy("remote_addr", "_block").orderBy("ts")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    # Visits that begin inside a block; its first second is settled between blocks.
    inside = (seconds.withColumn("_block", F.floor(F.col("ts") / BLOCK_SECONDS))
              .withColumn("_begins", F.when(F.col("ts") - F.lag("ts").over(block) > gap_seconds,
                                            F.col("ts")))
              .withColumn("_inside", F.max("_begins").over(block.rowsBetween(*so_far))))
    blocks = inside.groupBy("remote_addr", "_block").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_inside").alias("_latest"))
    before = F.lag("_last").over(client)
    opened = (blocks.withColumn("_opens", F.when(
                  before.isNull() | (F.col("_first") - before > gap_seconds), F.col("_first")))
              .withColumn("_open", F.coalesce("_opens", F.max(F.greatest("_latest", "_opens")).over(
                  client.rowsBetween(Window.unboundedPreceding, -1)))))
    return (inside.join(opened.select("remote_addr", "_block", "_open"), ["remote_addr", "_block"])
            .withColumn("visit", F.coalesce("_inside", "_open"))
            .drop("_block", "_begins", "_inside", "_open"))


def client_visits(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits per client address: a visit ends after ``gap_seconds`` without a request."""
    seconds = client_requests(lines).select("remote_addr", "ts").distinct()
    return with_visits(seconds, gap_seconds).groupBy("remote_addr").agg(
        F.count_if(F.col("visit") == F.col("ts")).alias("visits"))


def visits_by_hour(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits starting in each wall-clock hour and their mean number of requests.

    A visit counts in the hour of its first request, by the server's own clock; of
    several requests at that instant the smallest hour decides.
    """
    seconds = (client_requests(lines).groupBy("remote_addr", "ts")
               .agg(F.count(F.lit(1)).alias("_requests"),
                    F.min(F.col("hour").cast("bigint")).alias("_hour")))
    visits = with_visits(seconds, gap_seconds).groupBy("remote_addr", "visit").agg(
        F.sum("_requests").alias("_requests"),
        F.min(F.when(F.col("ts") == F.col("visit"), F.col("_hour"))).alias("_hour"))
    return visits.groupBy("_hour").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("_requests").alias("_requests")).select(
        F.lpad(F.col("_hour").cast("string"), 10, "0").alias("hour"), "visits",
        (F.col("_requests") / F.col("visits")).alias("mean_requests"))


def bounce_rate_by_url(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits entering at each URL, those with a single request, and their share.

    The entry URL is that of the visit's first request (by time, then file and offset).
    """
    requests = client_requests(lines, ("url",))
    seconds = requests.groupBy("remote_addr", "ts").agg(F.count(F.lit(1)).alias("_requests"))
    timeline = with_visits(seconds, gap_seconds)
    sizes = timeline.groupBy("remote_addr", "visit").agg(F.sum("_requests").alias("_requests"))
    # Only the requests of each visit's first second are ordered.
    first_second = Window.partitionBy("remote_addr", "ts").orderBy(*LINE_KEY)
    entries = (requests.join(sizes.withColumnRenamed("visit", "ts"), ["remote_addr", "ts"])
               .withColumn("_place", F.row_number().over(first_second)).where(F.col("_place") == 1))
    return (entries.groupBy("url")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("_requests") == 1).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("entries")))


def visitor_retention(lines: DataFrame) -> DataFrame:
    """How many of the clients first seen on a day made requests on each later day.

    Days are those of the server's own clock. ``share`` is relative to all clients first
    seen on that day.
    """
    days = (client_requests(lines)
            .select("remote_addr", F.make_date(*[F.substring("hour", *at).cast("int") for at in
                                                 ((1, 4), (5, 2), (7, 2))]).alias("day"))
            .distinct())
    first = F.min("day").over(Window.partitionBy("remote_addr"))
    counts = (days.withColumn("first_day", first).groupBy("first_day", "day")
              .agg(F.count(F.lit(1)).alias("clients")))
    cohort = F.max(F.when(F.col("day") == F.col("first_day"), F.col("clients"))).over(
        Window.partitionBy("first_day"))
    return counts.select("first_day", "day", "clients", (F.col("clients") / cohort).alias("share"))


def peak_open_visits(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """The largest number of visits open in one second of each UTC hour.

    A visit is open from its first to its last request, both included. Visits are cut at
    full hours, so every hour is swept on its own, over at most 3,600 distinct seconds.
    """
    seconds = client_requests(lines).select("remote_addr", "ts").distinct()
    visits = with_visits(seconds, gap_seconds).groupBy("remote_addr", "visit").agg(F.max("ts").alias("last"))
    first, last = F.floor(F.col("visit") / 3600), F.floor(F.col("last") / 3600)
    start = F.col("_hour") * 3600
    pieces = visits.withColumn("_hour", F.explode(F.sequence(first, last))).select(
        "_hour", F.greatest("visit", start).alias("_opens"),
        (F.least("last", start + 3599) + 1).alias("_closes"))
    changes = (pieces.select("_hour", F.inline(F.array(
                   F.struct(F.col("_opens").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("_closes").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("_hour", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("_hour").orderBy("at")
    day = F.date_from_unix_date(F.floor(F.col("_hour") / 24).cast("int"))
    number = ((F.year(day) * 100 + F.month(day)) * 100 + F.dayofmonth(day)) * 100 + F.pmod("_hour", F.lit(24))
    return (changes.withColumn("open", F.sum("change").over(so_far))
            .groupBy("_hour").agg(F.max("open").alias("peak"))
            .select(F.lpad(number.cast("string"), 10, "0").alias("utc_hour"), "peak"))


def checkouts_by_source(lines: DataFrame, page: str = "/checkout", own_site: str = "www.shop.example",
                        gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits that reach the checkout ``page``, by the outside domain that last sent the client.

    The domain may have sent the client in an earlier visit; '-' stands for none.
    """
    requests = client_requests(lines, ("url", "referrer_domain"))
    order = ["ts", *LINE_KEY]
    visits = with_visits(requests.select("remote_addr", "ts").distinct(), gap_seconds)
    # The first checkout of a visit lies in the visit's first second that has one.
    seconds = (requests.where(F.col("url") == page).select("remote_addr", "ts").distinct()
               .join(visits, ["remote_addr", "ts"]).groupBy("remote_addr", "visit").agg(F.min("ts").alias("ts")))
    one = Window.partitionBy("remote_addr", "ts").orderBy(*LINE_KEY)
    checkouts = (requests.where(F.col("url") == page).join(seconds, ["remote_addr", "ts"])
                 .withColumn("_place", F.row_number().over(one)).where("_place = 1")
                 .select("remote_addr", *order))
    sent = (requests.where(~F.col("referrer_domain").isin("-", own_site))
            .select("remote_addr", *order, F.col("referrer_domain").alias("source")))
    found = with_latest(checkouts, sent, "remote_addr", order, F.floor(F.col("ts") / BLOCK_SECONDS), "source")
    return (found.groupBy(F.coalesce("source", F.lit("-")).alias("source"))
            .agg(F.count(F.lit(1)).alias("checkouts")))


def pages_viewed_together(lines: DataFrame, min_share: float = 0.002, min_visits: int = 5,
                          gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sets of pages that many visits contain, with how much more often than by chance.

    The sets come from a frequent-pattern tree, which Spark grows in parallel. Pages that
    too few visits contain cannot be in such a set and are dropped first, so a visit's list
    of pages stays short even for a crawler.
    """
    checkpoint_root(lines.sparkSession)
    requests = client_requests(lines, ("url",)).select("remote_addr", "ts", "url").distinct()
    visits = with_visits(requests.select("remote_addr", "ts").distinct(), gap_seconds)
    pages = requests.join(visits, ["remote_addr", "ts"]).select("remote_addr", "visit", "url").distinct().checkpoint()
    total = pages.select("remote_addr", "visit").distinct().count()
    least = max(min_visits, math.ceil(round(min_share * total, 6)))
    common = (pages.groupBy("url").agg(F.count(F.lit(1)).alias("_visits"))
              .where(F.col("_visits") >= least).checkpoint())
    baskets = (pages.join(common, "url").groupBy("remote_addr", "visit")
               .agg(F.collect_list("url").alias("items")).where(F.size("items") > 1).select("items").checkpoint())
    n_baskets = baskets.count()
    if n_baskets < least:
        return lines.sparkSession.createDataFrame([], "pages string, visits bigint, lift double")
    # Half a visit less, so that rounding the share back to a number gives ``least``.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_baskets).fit(baskets).freqItemsets
    sets = found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " ").alias("pages"), F.col("freq").alias("visits"), "items")
    chance = (sets.select("pages", "visits", F.explode("items").alias("url")).join(common, "url")
              .groupBy("pages", "visits").agg(F.product(F.col("_visits") / total).alias("_chance")))
    return chance.select("pages", "visits", (F.col("visits") / total / F.col("_chance")).alias("lift"))


def frequent_page_paths(lines: DataFrame, min_share: float = 0.002, min_visits: int = 5,
                        gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sequences of two or more pages that many visits follow, other pages in between or not.

    Spark mines the sequences prefix by prefix, over all visits in parallel. Pages that too
    few visits contain are dropped first. A page asked for again and again without another
    in between is kept only as often as a frequent path can repeat it.
    """
    checkpoint_root(lines.sparkSession)
    requests = client_requests(lines, ("url",))
    visits = with_visits(requests.select("remote_addr", "ts").distinct(), gap_seconds)
    pages = (requests.join(visits, ["remote_addr", "ts"])
             .select("remote_addr", "visit", "ts", *LINE_KEY, "url").checkpoint())
    total = pages.select("remote_addr", "visit").distinct().count()
    least = max(min_visits, math.ceil(round(min_share * total, 6)))
    # How often the url is in the ``least`` visits that have it most: no path has it more often.
    views = (pages.groupBy("url", "remote_addr", "visit").agg(F.count(F.lit(1)).alias("_views"))
             .groupBy("url", "_views").agg(F.count(F.lit(1)).alias("_visits")))
    downwards = Window.partitionBy("url").orderBy(F.col("_views").desc())
    common = (views.withColumn("_reached", F.sum("_visits").over(downwards)).where(F.col("_reached") >= least)
              .groupBy("url").agg(F.max("_views").alias("_most")))
    visit = ["remote_addr", "visit"]
    in_order = Window.partitionBy(*visit).orderBy("ts", *LINE_KEY)
    of_url = Window.partitionBy(*visit, "url").orderBy("_at")
    in_a_row = Window.partitionBy(*visit, "url", "_row").orderBy("_at")
    steps = (pages.join(common, "url").withColumn("_at", F.row_number().over(in_order))
             .withColumn("_row", F.col("_at") - F.row_number().over(of_url))
             .withColumn("_again", F.row_number().over(in_a_row)).where(F.col("_again") <= F.col("_most")))
    listed = F.array_sort(F.collect_list(F.struct("_at", "url")))
    sequences = (steps.groupBy(*visit).agg(F.transform(listed, lambda s: F.array(s["url"])).alias("sequence"))
                 .where(F.size("sequence") > 1).select("sequence").checkpoint())
    n_sequences = sequences.count()
    if n_sequences < least:
        return lines.sparkSession.createDataFrame([], "path string, visits bigint")
    # Half a visit less, so that rounding the share back to a number gives ``least``.
    found = PrefixSpan(minSupport=(least - 0.5) / n_sequences, maxPatternLength=(1 << 31) - 1
                       ).findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " ").alias("path"), F.col("freq").alias("visits"))
