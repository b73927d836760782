"""Command line: run one report over a folder of input tables and write it out.

    python -m logsmith REPORT INPUT OUTPUT [--raw GLOB | --parsed PATH] [--master URL]

INPUT is a folder holding the input tables as Parquet files named after them
(access_lines.parquet, ip_ranges.parquet, ...). With ``--raw`` the lines are read from raw
text files instead: access logs, dwell or station records, or a text corpus, as the report
needs. With ``--parsed`` log reports read a table that ``parse_access_log`` has written, so
that many reports share one parse. Key/value reports are written as ``key<TAB>value`` lines
ascending by key; the others as Parquet. The output folder must not exist yet, except for
``ingest_access_lines``: it adds to the files it has landed before, and a rerun adds no rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from logsmith import folders
from logsmith.plans import report as kpi_report
from logsmith.session import build_session
from logsmith.sources.lines import read_text_files
from logsmith.sources.sinks import write_key_values
from logsmith.sources.tables import with_stored_lines, write_new_table, write_partitioned

# Reports whose output is one key column and one count or sum.
KEY_VALUE_REPORTS = {
    "page_views": ("url", "views"),
    "page_views_below_status": ("url", "views"),
    "unique_ips_by_url": ("url", "unique_ips"),
    "unique_ips_by_url_running": ("url", "unique_ips"),
    "hits_by_hour": ("hour", "hits"),
    "hits_by_user_agent": ("http_user_agent", "hits"),
    "bytes_by_url": ("url", "total_bytes"),
    "unique_ips_by_referrer": ("referrer_domain", "unique_ips"),
    "unique_ips_by_referrer_running": ("referrer_domain", "unique_ips"),
    "hits_by_region": ("region", "hits"),
    "word_count": ("word", "n"),
}


# Reports that need the text of the lines, not only their fields.
TEXT_REPORTS = {"ingest_access_lines", "parse_access_log", "access_log_rejects", "rejection_counts",
                "request_times_by_url", "log_delivery_audit"}


def from_lines(report: str, lines: DataFrame, folder: str) -> DataFrame:
    """A report over lines from elsewhere; an IP range table comes from ``folder``."""
    run = getattr(folders, report)
    others = [getattr(folders, table)(lines.sparkSession, folder) for table in run.tables[1:]]
    return run.from_tables(lines, *others)


def takes_lines(report: str) -> bool:
    """Whether a report reads one table of lines, with or without the IP ranges."""
    tables = getattr(getattr(folders, report), "tables", ())
    return tables[:1] != ("ip_ranges",) and tables[1:] in ((), ("ip_ranges",)) and bool(tables)


def available_reports() -> list[str]:
    return sorted(name for name, fn in vars(folders).items()
                  if inspect.isfunction(fn) and fn.__module__ == "logsmith.folders"
                  and not name.startswith("_") and name not in {
                      "table_path", "access_lines", "ip_ranges", "dwell_lines",
                      "station_pos_lines", "station_net_lines", "text_lines"})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logsmith", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=available_reports())
    parser.add_argument("input", help="folder holding the input tables")
    parser.add_argument("output", help="output folder (must not exist)")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--raw", "--raw-logs", help="read the lines from these raw text files")
    source.add_argument("--parsed", help="read access logs from this table of parse_access_log")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.raw and not takes_lines(args.report):
        parser.error(f"{args.report} cannot read raw files")
    if args.parsed and (args.report in TEXT_REPORTS or not takes_lines(args.report)
                        or getattr(folders, args.report).tables[0] != "access_lines"):
        parser.error(f"{args.report} cannot read parsed logs")

    spark = build_session(f"logsmith-{args.report}", master=args.master)
    landing = args.report == "ingest_access_lines"
    if args.raw or landing:
        lines = (read_text_files(spark, args.raw) if args.raw
                 else folders.access_lines(spark, args.input))
        df = from_lines(args.report, with_stored_lines(lines, args.output) if landing else lines, args.input)
    elif args.parsed:
        df = from_lines(args.report, spark.read.parquet(args.parsed), args.input)
    else:
        df = getattr(folders, args.report)(spark, args.input)
    if args.report == "log_kpi_report":
        kpi_report.write_log_kpi_report(df, args.output)
        return
    if args.report in KEY_VALUE_REPORTS:
        key, value = KEY_VALUE_REPORTS[args.report]
        write_key_values(df, key, value, args.output)
    elif landing:
        # A run replaces only the files it lands, so other servers' lines of the day stay.
        write_partitioned(df, args.output, "day", "file")
    else:
        write_new_table(df, args.output)


if __name__ == "__main__":
    main()
