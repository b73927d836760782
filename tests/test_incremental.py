"""Incremental runs: repeated files add nothing, uncommitted runs are invisible."""

import tempfile

from pyspark.sql import functions as F

from logsmith.incremental import runs, store
from logsmith.plans import weblog
from tests.compare import rows_of


def _lines(spark):
    # Made-up log lines for the test: three files, one late line and one copy.
    line = '1.1.1.{i} - - [18/Sep/2013:0{h}:10:00 +0000] "GET /p{p} HTTP/1.1" 200 5 "-" "ua"'
    rows = []
    for f in range(3):
        for i in range(4):
            rows.append((f"s/access.log-2013091{f}", i * 90, line.format(i=i, h=(f + i) % 3, p=i % 2)))
    rows.append(rows[0])
    rows.append(("s/access.log-20130912", 999, line.format(i=9, h=0, p=0)))
    return spark.createDataFrame(rows, "file string, line_offset bigint, value string")


def test_runs_with_repeats_equal_batch(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="inc-") + "/store"
    for files in (["s/access.log-20130910"],
                  ["s/access.log-20130910", "s/access.log-20130911"],
                  ["s/access.log-20130912"],
                  ["s/access.log-20130911"]):
        runs.update_page_views(lines.where(F.col("file").isin(files)), target)
    assert rows_of(runs.page_views_table(spark, target)) == rows_of(weblog.page_views(lines))


def test_hourly_upsert_changes_only_touched_hours(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="upsert-") + "/store"
    runs.upsert_hourly_hits(lines.where(F.col("file") == "s/access.log-20130910"), target)
    before = {r.hour: r.hits for r in runs.hourly_hits_table(spark, target).collect()}
    runs.upsert_hourly_hits(lines.where(F.col("file") == "s/access.log-20130911"), target)
    after = {r.hour: r.hits for r in runs.hourly_hits_table(spark, target).collect()}
    touched = {r.hour for r in weblog.hits_by_hour(
        lines.where(F.col("file") == "s/access.log-20130911")).collect()}
    assert all(after[h] == before[h] for h in before if h not in touched)
    runs.upsert_hourly_hits(lines, target)
    assert rows_of(runs.hourly_hits_table(spark, target)) == rows_of(weblog.hits_by_hour(lines))


def test_late_part_of_a_known_file_is_counted_once(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="parts-") + "/store"
    for part in (lines.where("line_offset < 150"), lines.where("line_offset >= 90"), lines):
        runs.upsert_hourly_hits(part, target)
    assert rows_of(runs.hourly_hits_table(spark, target)) == rows_of(weblog.hits_by_hour(lines))


def test_uncommitted_version_is_ignored(spark):
    lines = _lines(spark)
    target = tempfile.mkdtemp(prefix="inc-") + "/store"
    runs.update_page_views(lines, target)
    committed = rows_of(runs.page_views_table(spark, target))
    spark.createDataFrame([("/bogus", 99)], "url string, views bigint").write.parquet(
        f"{target}/v=7/table")
    assert rows_of(runs.page_views_table(spark, target)) == committed
    assert store.latest_version(spark, target) == 0
    # A run that wrote the next version's table but never committed it.
    spark.createDataFrame([("/bogus", 99)], "url string, views bigint").write.parquet(
        f"{target}/v=1/table")
    assert rows_of(runs.page_views_table(spark, target)) == committed
    runs.update_page_views(lines, target)
    assert store.latest_version(spark, target) == 1
    assert rows_of(runs.page_views_table(spark, target)) == committed
