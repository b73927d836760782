"""The command line writes key<TAB>value reports and refuses existing output."""

import os

import pytest

from logsmith.__main__ import main


def read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts)


def test_cli_writes_sorted_key_values(spark, data_dir, tmp_path):
    out = str(tmp_path / "hours")
    main(["hits_by_hour", f"{data_dir}/sf0.001", out])
    lines = read_parts(out).splitlines()
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    from logsmith import folders

    expected = {r.hour: str(r.hits) for r in folders.hits_by_hour(spark, f"{data_dir}/sf0.001").collect()}
    assert dict(line.split("\t") for line in lines) == expected
    with pytest.raises(Exception):
        main(["hits_by_hour", f"{data_dir}/sf0.001", out])


def test_cli_writes_kpi_folders(data_dir, tmp_path):
    out = str(tmp_path / "kpis")
    main(["log_kpi_report", f"{data_dir}/sf0.001", out])
    folders = sorted(d for d in os.listdir(out) if d.startswith("metric="))
    assert folders == sorted(f"metric={m}" for m in (
        "page_views", "unique_ips_by_url", "hits_by_hour", "hits_by_user_agent", "bytes_by_url",
        "unique_ips_by_referrer", "hits_by_region"))
    views = read_parts(os.path.join(out, "metric=page_views")).splitlines()
    keys = [line.split("\t")[0] for line in views]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_cli_reads_raw_files_or_refuses(tmp_path, data_dir):
    (tmp_path / "logs").mkdir()
    # Made-up log line for the test.
    (tmp_path / "logs" / "access.log-20251029").write_text(
        '198.18.0.1 - - [29/Oct/2025:06:49:57 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua"\n')
    raw = ["--raw-logs", str(tmp_path / "logs")]
    for report in ("hits_by_region", "word_count", "log_kpi_report", "ingest_access_lines"):
        main([report, f"{data_dir}/sf0.001", str(tmp_path / report), *raw])
    assert len(read_parts(tmp_path / "hits_by_region").splitlines()) == 1
    assert '"GET\t1' in read_parts(tmp_path / "word_count")
    with pytest.raises(SystemExit):
        main(["active_users_by_hour", f"{data_dir}/sf0.001", str(tmp_path / "no"), *raw])


def test_cli_reads_raw_dwell_records(spark, tmp_path, data_dir):
    (tmp_path / "dwell").mkdir()
    # Made-up dwell records for the test.
    (tmp_path / "dwell" / "part-00000").write_text("1|a|00-09|5\n1|b|00-09|7.5\n2|a|09-17|x\n")
    main(["max_dwell_by_time", f"{data_dir}/sf0.001", str(tmp_path / "out"), "--raw", str(tmp_path / "dwell")])
    rows = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert rows == {("1", "00-09", 7.5), ("2", "09-17", None)}


def test_cli_reports_over_a_parsed_table(spark, tmp_path, data_dir):
    parsed = str(tmp_path / "parsed")
    main(["parse_access_log", f"{data_dir}/odd", parsed])
    for report in ("page_views", "unique_ips_by_referrer", "hits_by_region", "page_views_below_status"):
        main([report, f"{data_dir}/odd", str(tmp_path / "a" / report)])
        main([report, f"{data_dir}/odd", str(tmp_path / "b" / report), "--parsed", parsed])
        assert read_parts(tmp_path / "a" / report) == read_parts(tmp_path / "b" / report)
    with pytest.raises(SystemExit):
        main(["rejection_counts", f"{data_dir}/odd", str(tmp_path / "no"), "--parsed", parsed])


def test_landing_a_file_in_parts_keeps_all_its_lines(spark, tmp_path, lines_df):
    # Made-up lines; the last one of the first part is cut short.
    first = [("s/log-20251029", 0, "one"), ("s/log-20251029", 4, "two"), ("s/log-20251029", 8, "thr")]
    rest = [("s/log-20251029", 8, "three"), ("s/log-20251029", 14, "four")]
    for part, rows in (("a", first), ("b", rest), ("other", [("t/log-20251029", 0, "x")]), ("b", rest)):
        folder = tmp_path / part
        if not folder.exists():
            lines_df(rows).write.parquet(f"{folder}/access_lines.parquet")
        main(["ingest_access_lines", str(folder), str(tmp_path / "landed")])
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert sorted(tuple(r) for r in landed.select("file", "line_offset", "value", "line_no").collect()) == [
        ("s/log-20251029", 0, "one", 1), ("s/log-20251029", 4, "two", 2), ("s/log-20251029", 8, "three", 3),
        ("s/log-20251029", 14, "four", 4), ("t/log-20251029", 0, "x", 1)]
