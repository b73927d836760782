"""Command line: keep a report up to date from files arriving in a folder.

    python -m logsmith.streaming REPORT SOURCE OUTPUT CHECKPOINT
        [--ranges PATH] [--every "1 minute" | --available-now] [--max-files N]

SOURCE is a folder (or glob) receiving Parquet line-table files. OUTPUT receives
the changed rows of every micro-batch (``access_rejects`` appends rejected
lines instead); CHECKPOINT keeps progress and state, so a restarted stream
resumes without loss or double counting. ``--ranges`` names the IP range table
for ``hits_by_region``.
"""

from __future__ import annotations

import argparse

from logsmith.session import build_session
from logsmith.streaming import reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logsmith.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=sorted([*reports.STREAM_REPORTS, "access_rejects"]))
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("checkpoint")
    parser.add_argument("--ranges", help="Parquet IP range table (hits_by_region)")
    parser.add_argument("--every", default=None, help="processing-time trigger interval")
    parser.add_argument("--available-now", action="store_true",
                        help="process what has arrived, then stop")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"logsmith-stream-{args.report}", master=args.master)
    if args.report == "access_rejects":
        query = reports.start_rejects_stream(spark, args.source, args.output, args.checkpoint,
                                             args.max_files, args.available_now)
    else:
        ranges = None
        if reports.STREAM_REPORTS[args.report].needs_ranges:
            ranges = spark.read.schema(
                "begin_ip string, end_ip string, country string, area string").parquet(args.ranges)
        query = reports.start_report_stream(spark, args.report, args.source, args.output,
                                            args.checkpoint, ranges=ranges,
                                            max_files_per_trigger=args.max_files,
                                            available_now=args.available_now,
                                            processing_time=args.every)
    query.awaitTermination()


if __name__ == "__main__":
    main()
