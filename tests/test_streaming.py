"""Streams over arriving files equal the batch reports, across batches and restarts."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsmith.incremental import store
from logsmith.plans import weblog, words
from logsmith.streaming import reports
from logsmith.streaming.tables import current, start_upserting, stream_line_table
from tests import plain
from tests.compare import rows_of

LINE = '{ip} - - [18/Sep/2013:0{h}:00:00 +0000] "GET /{page} HTTP/1.1" 200 {size} "-" "ua"'


def _file(i):
    # Made-up log lines for the test.
    rows = [(f"srv/access.log-2013091{i}", off * 80,
             LINE.format(ip=f"10.0.0.{off % 3}", h=off % 4, page=f"p{off % 2}", size=off))
            for off in range(5)]
    rows.append((f"srv/access.log-2013091{i}", 999, "garbage"))
    return rows


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, "file string, line_offset bigint, value string") \
        .coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_survives_restarts_and_redelivery(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt, rej, rej_ckpt = (f"{work}/{d}" for d in
                                         ("landing", "out", "ckpt", "rej", "rej_ckpt"))
    every = []
    for step in range(3):
        rows = _file(step)
        if step == 2:
            rows = rows + _file(0)[:2]  # lines of the first file sent again
        every += rows
        _land(spark, landing, f"batch{step}", rows)
        for name, starter in (("views", lambda: reports.start_report_stream(
                spark, "page_views", f"{landing}/*", out, ckpt, max_files_per_trigger=1,
                available_now=True)),
                ("uniq", lambda: reports.start_report_stream(
                    spark, "unique_ips_by_url", f"{landing}/*", f"{out}-u", f"{ckpt}-u",
                    available_now=True)),
                ("rejects", lambda: reports.start_rejects_stream(
                    spark, f"{landing}/*", rej, rej_ckpt, available_now=True))):
            query = starter()
            query.awaitTermination()
    batch = spark.createDataFrame(every, "file string, line_offset bigint, value string")
    assert rows_of(reports.report_table(spark, "page_views", out)) == rows_of(
        weblog.page_views(batch))
    assert rows_of(reports.report_table(spark, "unique_ips_by_url", f"{out}-u")) == rows_of(
        weblog.unique_ips_by_url(batch))
    assert rows_of(reports.rejects_table(spark, rej)) == rows_of(weblog.access_log_rejects(batch))


def test_empty_result_table_has_schema(spark):
    table = reports.report_table(spark, "hits_by_hour", tempfile.mkdtemp() + "/none")
    assert table.columns == ["hour", "hits"] and table.count() == 0


def test_station_load_stream_counts_late_and_repeated_records(spark):
    from logsmith.plans import stations

    work = tempfile.mkdtemp(prefix="stream-pos-")
    landing, out, ckpt = (f"{work}/{d}" for d in ("landing", "out", "ckpt"))
    # Made-up position records for the test: day two's file carries a late record of day one
    # and repeats a line of day one's file.
    day1 = [("bs/pos-20251029.tsv", i * 60, f"000000000{i % 2}\t1\t0\t0000000{i % 3}\t"
             f"2025-10-29 0{i % 4}:1{i}:00") for i in range(6)]
    day2 = [("bs/pos-20251030.tsv", 0, "0000000001\t1\t0\t00000002\t2025-10-29 03:59:59"),
            ("bs/pos-20251030.tsv", 60, "0000000001\t1\t0\t00000002\t2025-10-30 00:00:00"),
            day1[2]]
    every = []
    for step, rows in enumerate([day1, day2, []]):
        if rows:
            every += rows
            _land(spark, landing, f"b{step}", rows)
        query = reports.start_report_stream(spark, "positions_by_station_hour", f"{landing}/*",
                                            out, ckpt, available_now=True)
        query.awaitTermination()
    batch = spark.createDataFrame(every, "file string, line_offset bigint, value string")
    assert rows_of(reports.report_table(spark, "positions_by_station_hour", out)) == rows_of(
        stations.positions_by_station_hour(batch))


def test_word_count_stream_with_redelivered_lines(spark):
    from logsmith.plans import words

    work = tempfile.mkdtemp(prefix="stream-words-")
    landing, out, ckpt = (f"{work}/{d}" for d in ("landing", "out", "ckpt"))
    first = [("corpus/a.txt", 0, "the cat\tthe"), ("corpus/a.txt", 12, ""),
             ("corpus/a.txt", 13, "Café\x0bbar the")]
    second = [("corpus/b.txt", 0, " the  dog "), first[0]]
    every = []
    for step, rows in enumerate([first, second]):
        every += rows
        _land(spark, landing, f"w{step}", rows)
        query = reports.start_report_stream(spark, "word_count", f"{landing}/*", out, ckpt,
                                            available_now=True)
        query.awaitTermination()
    batch = spark.createDataFrame(every, "file string, line_offset bigint, value string")
    assert rows_of(reports.report_table(spark, "word_count", out)) == rows_of(
        words.word_count(batch))
    assert dict(rows_of(reports.report_table(spark, "word_count", out)).keys())["the"] == 4


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_visits_stream_joins_visits_across_batches(spark, data_dir, tables):
    work = tempfile.mkdtemp(prefix="visits-test-")
    lines = spark.read.parquet(f"{data_dir}/{tables}/access_lines.parquet")
    # Lines are dealt at random, so visits arrive in pieces and out of order; some come twice.
    for part in range(3):
        lines.where(F.pmod(F.xxhash64("file", "line_offset"), F.lit(4)).isin(part, 3)).coalesce(1).write.parquet(
            f"{work}/landing/{part}")
        reports.start_report_stream(spark, "visits", f"{work}/landing/*", f"{work}/out", f"{work}/ckpt",
                                    max_files_per_trigger=1, available_now=True).awaitTermination()

    def at(request):
        return plain.EPOCH + dt.timedelta(seconds=request["ts"])

    expected = Counter((v[0]["addr"], at(v[0]), at(v[-1]), len(v), v[0]["url"], v[-1]["url"])
                       for v in plain.visits(f"{data_dir}/{tables}"))
    assert rows_of(reports.report_table(spark, "visits", f"{work}/out")) == expected


def test_snapshots_keep_the_newest_rows(spark):
    work = tempfile.mkdtemp(prefix="snapshot-test-")
    every = []
    for step in range(5):
        rows = [(f"w{step}", 0, "a b"), (f"w{step}", 9, f"c{step}")]
        every += rows
        _land(spark, f"{work}/landing", str(step), rows)
        counts = words.word_count(stream_line_table(spark, f"{work}/landing/*", 1))
        start_upserting(counts, f"{work}/out", f"{work}/ckpt", ["word"], "word string, n bigint",
                        available_now=True, snapshot_every=2).awaitTermination()
    table = current(spark, f"{work}/out", ["word"], "word string, n bigint")
    assert rows_of(table) == Counter({("a", 5): 1, ("b", 5): 1, **{(f"c{i}", 1): 1 for i in range(5)}})
    assert store.latest_version(spark, f"{work}/out/_snapshots") >= 1


def test_new_checkpoint_on_old_results_is_refused(spark):
    work = tempfile.mkdtemp(prefix="refuse-test-")
    _land(spark, f"{work}/landing", "one", _file(0))
    for attempt in range(2):  # the same checkpoint may go on
        reports.start_report_stream(spark, "page_views", f"{work}/landing/*", f"{work}/out", f"{work}/ckpt",
                                    available_now=True).awaitTermination()
    with pytest.raises(ValueError):
        reports.start_report_stream(spark, "page_views", f"{work}/landing/*", f"{work}/out", f"{work}/new",
                                    available_now=True)
