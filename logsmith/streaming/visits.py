"""A table of all visits, kept up to date while log lines arrive in any order.

Each batch forms visits from its own requests and merges them with the stored visits of
the same clients. A late request can so start a visit, extend one, or join two. No line is
too late, as the stored visits take the place of a time limit. A client's visits are stored
as one row, which each change replaces; of a visit only its ends and size are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsmith.functions.accesslog import instant_of
from logsmith.functions.ipv4 import ip_number
from logsmith.functions.ipv6 import is_ipv6
from logsmith.plans.visits import VISIT_GAP_SECONDS, with_visits
from logsmith.plans.weblog import valid_requests
from logsmith.session import checkpoint_root
from logsmith.sources.lines import LINE_KEY
from logsmith.streaming.tables import newest

END = "struct<ts: bigint, file: string, line_offset: bigint, url: string>"
CLIENT_SCHEMA = f"remote_addr string, visits array<struct<first: {END}, last: {END}, requests: bigint>>"


def arriving_requests(lines: DataFrame) -> DataFrame:
    """``remote_addr`` and ``at`` (instant, line key and url) of every client request, once each."""
    requests = valid_requests(lines, ["remote_addr", "time_local", "hour", "url"], with_line_key=True)
    address = F.col("remote_addr")
    return (requests.where(F.col("hour").isNotNull() & (ip_number(address).isNotNull() | is_ipv6(address)))
            .withColumn("ts", instant_of(F.col("time_local"), F.col("hour")))
            .select("remote_addr", F.struct("ts", *LINE_KEY, "url").alias("at")))


def join_visits(visits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Join visits of a client that are no more than ``gap_seconds`` apart.

    Columns are ``remote_addr``, ``first`` and ``last`` (the requests at both ends) and
    ``requests``, their number.
    """
    in_order = Window.partitionBy("remote_addr").orderBy("first", "last")
    reached = F.max("last.ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first.ts") - reached > gap_seconds), F.col("first.ts"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (visits.withColumn("_begins", begins).withColumn("_visit", F.max("_begins").over(so_far))
            .groupBy("remote_addr", "_visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
            .drop("_visit"))


def merge_into(spark: SparkSession, out_dir: str) -> Callable[[DataFrame, int], DataFrame]:
    """A function that merges a batch of requests with the visits stored at ``out_dir``."""
    def change(batch: DataFrame, batch_id: int) -> DataFrame:
        checkpoint_root(spark)
        # Stored once: running the batch's plan again would use the stream's state again.
        requests = batch.withColumn("ts", F.col("at.ts")).checkpoint()
        arrived = (requests.join(with_visits(requests.select("remote_addr", "ts").distinct()), ["remote_addr", "ts"])
                   .groupBy("remote_addr", "visit")
                   .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"))
                   .drop("visit"))
        known = (newest(spark, out_dir, ["remote_addr"], CLIENT_SCHEMA, before=batch_id)
                 .join(requests.select("remote_addr").distinct(), "remote_addr", "left_semi")
                 .select("remote_addr", F.inline("visits")))
        return join_visits(known.unionByName(arrived)).groupBy("remote_addr").agg(
            F.collect_list(F.struct("first", "last", "requests")).alias("visits"))
    return change


def visit_rows(clients: DataFrame) -> DataFrame:
    """One row per visit: client, first and last instant in UTC, requests, entry and exit page."""
    def utc(seconds):
        return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))

    return clients.select("remote_addr", F.inline("visits")).select(
        "remote_addr", utc(F.col("first.ts")).alias("first_at"), utc(F.col("last.ts")).alias("last_at"),
        "requests", F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"))
