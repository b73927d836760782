"""Operators checked against brute force on rows the tests build."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logsmith.operators.aggregate import prefix_sum, running_distinct
from logsmith.operators.rangejoin import locate
from logsmith.plans import visits, weblog, words


def test_prefix_sum_across_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", rnd.randint(0, 5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, amount bigint")
    got = {r.k: r.total for r in prefix_sum(df, "k", "amount", "total", partitions=13).collect()}
    running, expected = 0, {}
    for k, a in sorted(rows):
        running += a
        expected[k] = running
    assert got == expected


def test_running_distinct_brute_force(spark):
    rnd = random.Random(3)
    # Keys compare by UTF-8 bytes: 'Z' < 'a' < 'é'.
    keys = ["a", "b", "Z", "é", "ab", "a b"]
    rows = [(rnd.choice(keys), f"10.0.0.{rnd.randint(0, 20)}") for _ in range(400)]
    rows.append(("zz", "10.0.0.1"))
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: r.n for r in running_distinct(df, "k", "v", "n").collect()}
    ordered = sorted({k for k, _ in rows}, key=lambda s: s.encode("utf-8"))
    expected = {k: len({v for kk, v in rows if kk.encode() <= k.encode()}) for k in ordered}
    assert got == expected


def test_range_lookup(spark):
    ranges = spark.createDataFrame(
        [(0, 65535 * 3, "wide"), (65535 * 3 + 1, 65535 * 3 + 10, "narrow"), (10 ** 9, 10 ** 9, "one")],
        "begin_num bigint, end_num bigint, label string")
    nums = [0, 65535, 65535 * 3, 65535 * 3 + 5, 65535 * 3 + 11, 10 ** 9, None, 4294967295]
    df = spark.createDataFrame([(n,) for n in nums], "ip bigint")
    found = {r.ip: r.label for r in locate(df, "ip", ranges, ["label"]).collect()}
    expected = {0: "wide", 65535: "wide", 65535 * 3: "wide", 65535 * 3 + 5: "narrow",
                65535 * 3 + 11: None, 10 ** 9: "one", None: None, 4294967295: None}
    assert found == expected


def test_approx_distinct_within_ten_percent(spark, data_dir):
    from logsmith import folders

    folder = f"{data_dir}/sf0.01"
    exact = {r.url: r.unique_ips for r in folders.unique_ips_by_url(spark, folder).collect()}
    approx = {r.url: r.unique_ips for r in folders.approx_unique_ips_by_url(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[u] - exact[u]) <= 0.1 * exact[u] for u in exact)
    exact = {r.loc: r.users for r in folders.unique_users_by_station(spark, folder).collect()}
    approx = {r.loc: r.users for r in folders.approx_unique_users_by_station(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_heavy_hitters_against_exact_counts(spark, data_dir):
    from logsmith import folders

    lines = folders.text_lines(spark, f"{data_dir}/sf0.01")
    exact = {r.word: r.n for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in words.approx_top_words(lines).collect()}
    assert {w for w, n in exact.items() if n >= 0.002 * total} <= set(got)
    assert all(exact[w] >= 0.001 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.02 * exact[w] for w in got)


def test_client_visits_brute_force(spark, lines_df):
    # Made-up requests for the test: one client with gaps of 10, 31 and 29 minutes
    # (one written in another zone), one client with a single request.
    line = '{ip} - - [{t}] "GET / HTTP/1.1" 200 5 "-" "ua"'
    stamps = ["18/Sep/2013:06:00:00 +0000", "18/Sep/2013:06:10:00 +0000",
              "18/Sep/2013:14:41:00 +0800", "18/Sep/2013:07:10:00 +0000",
              "18/Sep/2013:07:10:00 +0000"]
    rows = [("f", i, line.format(ip="1.1.1.1", t=t)) for i, t in enumerate(stamps)]
    rows.append(("f", 99, line.format(ip="::1", t="18/Sep/2013:23:59:59 +0000")))
    got = {r.remote_addr: r.visits for r in visits.client_visits(lines_df(rows)).collect()}
    assert got == {"1.1.1.1": 2, "::1": 1}


def test_word_count_keeps_vertical_tab_and_nbsp(spark, lines_df):
    rows = [("t", 0, "a\u000bb a\u00a0b\fa"), ("t", 9, "\ta  ")]
    got = Counter({r.word: r.n for r in words.word_count(lines_df(rows)).collect()})
    assert got == Counter({"a\u000bb": 1, "a\u00a0b": 1, "a": 2})


def test_grouped_prefix_sum_with_a_hot_group(spark):
    # One file holds most lines, so it spans several range partitions.
    rows = [("hot", off) for off in range(0, 5000, 3)] + [("cold", off) for off in range(40)]
    df = spark.createDataFrame(rows, "file string, line_offset bigint")
    got = {(r.file, r.line_offset): r.n
           for r in prefix_sum(df, "line_offset", F.lit(1), "n", group=["file"],
                               partitions=11).collect()}
    expected = {}
    for name in ("hot", "cold"):
        for i, off in enumerate(sorted(o for f, o in rows if f == name)):
            expected[(name, off)] = i + 1
    assert got == expected


def test_neighbours_in_order_brute_force(spark):
    from logsmith.operators.aggregate import neighbours_in_order

    rnd = random.Random(11)
    rows = []
    for i in range(500):
        begin = rnd.randint(0, 5000)
        rows.append((begin, begin + rnd.randint(0, 40), f"t{i % 7}", None if i % 5 else "x"))
    rows += rows[:3]  # equal rows sort next to each other
    df = spark.createDataFrame(rows, "b bigint, e bigint, label string, note string")
    order = [F.col("b"), F.col("e"), F.col("label"), F.col("note").asc_nulls_first()]
    got = sorted((r.b, r.e, r.label, r.note, r._reach_before, r._start_after)
                 for r in neighbours_in_order(df, order, "e", "b", partitions=9).collect())
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3] is not None, r[3] or ""))
    expected = []
    for i, r in enumerate(ordered):
        reach = max((o[1] for o in ordered[:i]), default=None)
        after = ordered[i + 1][0] if i + 1 < len(ordered) else None
        expected.append((r[0], r[1], r[2], r[3], reach, after))
    assert got == sorted(expected)
