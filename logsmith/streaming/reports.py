"""Streaming versions of the reports.

The batch plans are reused where Structured Streaming supports their operators
as they are (deduplication, counts, sums, stream-static joins). Distinct counts
become a streaming dedup of (key, value) followed by a count, because streaming
aggregates cannot count distinct values directly. No watermark is set: a line
may be redelivered and a record may arrive days late, and neither may be lost,
so dedup state holds every line key and each aggregate keeps every group.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logsmith.operators import aggregate as agg
from logsmith.plans import geo, stations, weblog, words
from logsmith.session import checkpoint_root
from logsmith.streaming import visits
from logsmith.streaming.tables import (current, start_appending, start_upserting,
                                       stream_line_table)


def unique_ips_by_url(lines: DataFrame) -> DataFrame:
    pairs = weblog.valid_requests(lines, ["url", "remote_addr"], once=False)
    return agg.group_count(pairs.dropDuplicates(["url", "remote_addr"]), ["url"], "unique_ips")


def hits_by_region(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid IPv4 requests per region; the range table is read and prepared once.

    A static side of a stream is evaluated again in every micro-batch, so the
    prepared ranges are checkpointed into the shared checkpoint folder when the
    stream starts and each batch reads them from there.
    """
    checkpoint_root(lines.sparkSession)
    prepared = geo.prepare_ip_ranges(ranges).checkpoint(eager=True)
    rows = weblog.valid_requests(lines, ["ip_num"])
    located = geo.with_region(rows, ranges, prepared=prepared)
    return agg.count_present(located, ["region"], "region", "hits")


@dataclass(frozen=True)
class StreamReport:
    """A report kept up to date by a stream: plan, key columns and result schema.

    ``change`` makes the function that turns a batch into changed rows, and ``view`` lays out
    the stored rows as the report.
    """
    plan: Callable[..., DataFrame]
    keys: tuple[str, ...]
    schema: str
    table: str = "access_lines"
    needs_ranges: bool = False
    change: Callable[..., Callable] | None = None
    view: Callable[[DataFrame], DataFrame] | None = None


STREAM_REPORTS = {
    "page_views": StreamReport(weblog.page_views, ("url",), "url string, views bigint"),
    "hits_by_hour": StreamReport(weblog.hits_by_hour, ("hour",), "hour string, hits bigint"),
    "unique_ips_by_url": StreamReport(unique_ips_by_url, ("url",),
                                      "url string, unique_ips bigint"),
    "bytes_by_url": StreamReport(weblog.bytes_by_url, ("url",), "url string, total_bytes bigint"),
    "hits_by_region": StreamReport(hits_by_region, ("region",), "region string, hits bigint",
                                   needs_ranges=True),
    "word_count": StreamReport(words.word_count, ("word",), "word string, n bigint",
                               table="text_lines"),
    "positions_by_station_hour": StreamReport(
        stations.positions_by_station_hour, ("loc", "hour"),
        "loc string, hour timestamp_ntz, records bigint", table="station_pos_lines"),
    "visits": StreamReport(visits.arriving_requests, ("remote_addr",), visits.CLIENT_SCHEMA,
                           change=visits.merge_into, view=visits.visit_rows),
}


def start_report_stream(spark: SparkSession, report: str, source: str, out_dir: str,
                        checkpoint: str, ranges: DataFrame | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = False,
                        processing_time: str | None = None):
    """Start keeping ``report`` up to date from files arriving at ``source``."""
    spec = STREAM_REPORTS[report]
    lines = stream_line_table(spark, source, max_files_per_trigger)
    plan = spec.plan(lines, ranges) if spec.needs_ranges else spec.plan(lines)
    change = spec.change(spark, out_dir) if spec.change else None
    return start_upserting(plan, out_dir, checkpoint, spec.keys, spec.schema, change,
                           available_now=available_now, processing_time=processing_time)


def report_table(spark: SparkSession, report: str, out_dir: str) -> DataFrame:
    """The current result table of a report stream."""
    spec = STREAM_REPORTS[report]
    table = current(spark, out_dir, list(spec.keys), spec.schema)
    return spec.view(table) if spec.view else table


def start_rejects_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = False):
    """Append each invalid access-log line, once, to a quarantine folder."""
    lines = stream_line_table(spark, source, max_files_per_trigger)
    return start_appending(weblog.access_log_rejects(lines), out_dir, checkpoint, available_now)


def rejects_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed to the quarantine folder (the file sink's log lists them)."""
    return spark.read.schema("file string, line_offset bigint, value string").parquet(out_dir)


__all__ = ["STREAM_REPORTS", "start_report_stream", "report_table", "start_rejects_stream",
           "rejects_table"]
