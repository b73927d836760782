"""File round trips: raw text lines with offsets, and key<TAB>value outputs."""

import os
import re
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from logsmith.plans import weblog
from logsmith.sources.lines import read_text_files
from logsmith.sources.sinks import write_key_values


def test_text_files_give_byte_offsets(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # Made-up lines for the test, including a multi-byte character and an empty line.
    content = ["first line", "", "café über", "last\r"]
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(content) + "\n")
    rows = sorted((r.line_offset, r.value) for r in read_text_files(spark, folder).collect())
    expected, offset = [], 0
    for line in content:
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert rows == expected


def test_key_values_sorted_and_refuse_existing(spark, lines_df):
    line = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET {u} HTTP/1.1" 200 5 "-" "ua"'
    urls = ["/b", "/a", "/é", "/B", "/a"]
    log = lines_df([("f", i, line.format(u=u)) for i, u in enumerate(urls)])
    out = tempfile.mkdtemp(prefix="kv-") + "/out"
    write_key_values(weblog.page_views(log), "url", "views", out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines() == ["/B\t1", "/a\t2", "/b\t1", "/é\t1"]
    with pytest.raises(AnalysisException):
        write_key_values(weblog.page_views(log), "url", "views", out)


def test_landing_twice_adds_no_rows(spark, lines_df):
    from logsmith.sources.tables import write_partitioned

    rows = [("s/access.log-20251029", 0, "a"), ("s/access.log-20251029", 2, "b"),
            ("s/access.log-20251029", 0, "a"), ("s/access.log-20251030", 0, "c")]
    landed = weblog.ingest_access_lines(lines_df(rows))
    out = tempfile.mkdtemp(prefix="land-") + "/lines"
    write_partitioned(landed, out, "day", "file")
    write_partitioned(landed, out, "day", "file")
    back = spark.read.parquet(out)
    assert back.count() == 3
    assert sorted((r.file[-8:], r.line_no) for r in back.collect()) == [
        ("20251029", 1), ("20251029", 2), ("20251030", 1)]


def test_landing_keeps_other_servers_of_the_day(spark, lines_df):
    from logsmith.sources.tables import write_partitioned

    out = tempfile.mkdtemp(prefix="land-") + "/lines"
    for server in ("web1", "web2", "web2"):
        rows = [(f"{server}/access.log-20251029", 0, server)]
        write_partitioned(weblog.ingest_access_lines(lines_df(rows)), out, "day", "file")
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["web1", "web2"]


def test_text_files_survive_a_change_of_split_settings(spark, tmp_path):
    lines = [b"line %d" % i for i in range(5000)] + [b"broken \xff byte", b"after"]
    (tmp_path / "a.log").write_bytes(b"\n".join(lines) + b"\n")
    table = read_text_files(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = {r.line_offset: r.value for r in table.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    offset = 0
    for line in lines:
        assert rows.pop(offset) == line.decode("utf-8", "replace")
        offset += len(line) + 1
    assert not rows


def test_lines_of_text_files_are_not_shuffled(spark, tmp_path):
    for name, n in (("a", 3000), ("b", 10), ("c", 2000)):
        (tmp_path / f"{name}.log").write_bytes(b"".join(b"%s %d\n" % (name.encode(), i) for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_text_files(spark, str(tmp_path))
        rows = table.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name in "abc":
        text = (tmp_path / f"{name}.log").read_bytes()
        lines = sorted((r.line_offset, r.value) for r in rows if r.file.endswith(f"{name}.log"))
        assert b"".join(value.encode() + b"\n" for _, value in lines) == text
        assert all(text[at:].startswith(value.encode() + b"\n") for at, value in lines)
    plan = spark._jvm.PythonSQLUtils.explainString(table._jdf.queryExecution(), "formatted")
    assert "Exchange\nInput" in plan and not re.search(r"Exchange\nInput [^\n]*value#", plan)
