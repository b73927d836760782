"""Incremental page views and hourly hits over log files delivered in batches.

A run receives some log lines; files and lines may repeat across runs. Page views take
each file once: a file in the store is skipped whole. Hourly hits take each line once,
so a file may also arrive in parts. New counts are merged into the stored table by key
and committed together with the record of what was counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.incremental import store as versions
from logsmith.plans import weblog
from logsmith.sources.lines import LINE_KEY

FILES_SCHEMA = "file string"
KEYS_SCHEMA = "file string, line_offset bigint"
VIEWS_SCHEMA = "url string, views bigint"
HITS_SCHEMA = "hour string, hits bigint"


def _merge(previous: DataFrame, delta: DataFrame, key: str, value: str) -> DataFrame:
    return (previous.unionByName(delta).groupBy(key)
            .agg(F.sum(value).cast("bigint").alias(value)))


def update_page_views(lines: DataFrame, store: str) -> int:
    """Add the page views of not yet processed files to the stored table; commit."""
    spark = lines.sparkSession
    seen = versions.read_latest(spark, store, "files", FILES_SCHEMA)
    fresh = lines.join(seen, "file", "left_anti")
    return versions.commit(spark, store, {
        "table": _merge(page_views_table(spark, store), weblog.page_views(fresh), "url", "views"),
        "files": seen.unionByName(fresh.select("file")).distinct()})


def upsert_hourly_hits(lines: DataFrame, store: str) -> int:
    """Add the hits of not yet counted lines to their hours; other hours stay as they are.

    Every run stores only the keys of its own new lines. Of the earlier runs' keys only
    those of files that arrive again are compared.
    """
    spark = lines.sparkSession
    counted = versions.read_all(spark, store, "keys", KEYS_SCHEMA).join(
        lines.select("file").distinct(), "file", "left_semi")
    fresh = lines.join(counted, LINE_KEY, "left_anti")
    return versions.commit(spark, store, {
        "table": _merge(hourly_hits_table(spark, store), weblog.hits_by_hour(fresh), "hour", "hits"),
        "keys": fresh.select(*LINE_KEY).distinct()})


def page_views_table(spark, store: str) -> DataFrame:
    return versions.read_latest(spark, store, "table", VIEWS_SCHEMA)


def hourly_hits_table(spark, store: str) -> DataFrame:
    return versions.read_latest(spark, store, "table", HITS_SCHEMA)
