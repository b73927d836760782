"""Command line: add not yet processed log files to a stored report table.

    python -m logsmith.incremental {page_views,hourly_hits} LINES STORE

LINES is a Parquet line table (file, folder or glob) holding the files of this
run; files already recorded in STORE are skipped. Each run commits a whole new
version of the table or, if it stops midway, leaves the store as it was.
"""

from __future__ import annotations

import argparse

from logsmith.incremental import runs
from logsmith.session import build_session
from logsmith.sources.lines import read_line_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logsmith.incremental", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", choices=["page_views", "hourly_hits"])
    parser.add_argument("lines")
    parser.add_argument("store")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"logsmith-incremental-{args.report}", master=args.master)
    lines = read_line_table(spark, args.lines)
    update = runs.update_page_views if args.report == "page_views" else runs.upsert_hourly_hits
    version = update(lines, args.store)
    print(f"committed version {version} of {args.store}")


if __name__ == "__main__":
    main()
