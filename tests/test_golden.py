"""Hand-worked cases: small inputs whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from logsmith.functions.ipv4 import ip_number, ip_text, lenient_ip_number, lenient_octets
from logsmith.plans import dwell, geo, weblog, words

# Made-up access-log lines for the test; the second row of line 0 is a redelivered copy.
LOG = [
    '1.0.0.1 - - [18/Sep/2013:06:49:57 +0000] "GET /a.html?page=3 HTTP/1.1" 200 100 '
    '"http://x.example.com/p" "UA one"',
    '1.0.0.2 - - [18/Sep/2013:06:59:59 +0000] "GET /a.html HTTP/1.1" 200 50 '
    '"http://X.example.com:8080/q" "UA one"',
    '1.0.0.1 - - [18/Sep/2013:07:00:00 +0800] "GET /a.html HTTP/1.1" 304 - "-" "UA two"',
    '2.0.0.0 - bob [18/Sep/2013:07:10:00 +0000] "POST /b HTTP/1.1" 404 2147483647 '
    '"https://y.example.org/" "UA two"',
    '2.0.0.0 - - [31/Feb/2013:07:10:00 +0000] "GET /b HTTP/1.1" 200 1 "-" "UA two"',
    '9.9.9.9 - - [18/Sep/2013:07:30:00 +0000] "GET /c HTTP/1.1" 200 - "-" "-"',
    '::1 - - [18/Sep/2013:08:00:00 +0000] "GET /c HTTP/1.1" 200 1.5 "http://x.example.com/" '
    '"UA one"',
    "garbage line",
]

RANGES = [("1.0.0.0", "1.0.0.2", "C1", "North"), ("1.255.0.0", "2.0.0.0", "C2", None)]


@pytest.fixture
def log(lines_df):
    rows = [("srv/access.log-20130918", i * 100, v) for i, v in enumerate(LOG)]
    rows.append(rows[0])
    return lines_df(rows)


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(RANGES, "begin_ip string, end_ip string, country string, area string")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_page_views(log):
    assert as_dict(weblog.page_views(log)) == {"/a.html": 3, "/b": 2, "/c": 2}


def test_unique_ips_by_url(log):
    assert as_dict(weblog.unique_ips_by_url(log)) == {"/a.html": 2, "/b": 1, "/c": 2}


def test_unique_ips_by_url_running(log):
    assert as_dict(weblog.unique_ips_by_url_running(log)) == {"/a.html": 2, "/b": 3, "/c": 5}


def test_hits_by_hour_uses_wall_clock(log):
    assert as_dict(weblog.hits_by_hour(log)) == {"2013091806": 2, "2013091807": 3, "2013091808": 1}


def test_hits_by_user_agent(log):
    assert as_dict(weblog.hits_by_user_agent(log)) == {"-": 1, "UA one": 3, "UA two": 3}


def test_bytes_by_url_past_32_bits(log):
    assert as_dict(weblog.bytes_by_url(log)) == {"/a.html": 150, "/b": 2147483648}


def test_unique_ips_by_referrer(log):
    assert as_dict(weblog.unique_ips_by_referrer(log)) == {"x.example.com": 3, "y.example.org": 1}


def test_unique_ips_by_referrer_running(log):
    got = as_dict(weblog.unique_ips_by_referrer_running(log))
    assert got == {"x.example.com": 3, "y.example.org": 4}


def test_hits_by_region(log, ranges):
    got = as_dict(geo.hits_by_region(log, ranges))
    assert got == {"C1 North": 3, "C2": 2, "unknown": 1}


def test_rejection_counts(log):
    got = as_dict(weblog.rejection_counts(log))
    assert got == {"bad_bytes": 3, "bad_ip": 1, "bad_time": 1, "invalid_line": 1}


def test_parse_keeps_fields_unchanged(log):
    row = weblog.parse_access_log(log).where("line_offset = 300").collect()[0]
    assert (row.remote_user, row.method, row.protocol, row.status) == ("bob", "POST", "HTTP/1.1", 404)
    bad = weblog.parse_access_log(log).where("line_offset = 700").collect()[0]
    assert bad.valid is False and bad.remote_addr is None


def test_absent_protocol_is_null(lines_df):
    line = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET /x" 200 5 "-" "ua"'
    row = weblog.parse_access_log(lines_df([("f", 0, line)])).collect()[0]
    assert row.valid and row.protocol is None and row.request == "/x"


def test_escaped_quote_line_is_invalid(lines_df):
    line = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET /x HTTP/1.1" 200 5 "-" "a \\"b\\" c"'
    assert weblog.parse_access_log(lines_df([("f", 0, line)])).collect()[0].valid is False


def test_url_keeps_leading_question_mark(lines_df):
    line = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET ?q=1 HTTP/1.1" 200 5 "-" "ua"'
    assert as_dict(weblog.page_views(lines_df([("f", 0, line)]))) == {"?q=1": 1}


@pytest.mark.parametrize("size,expected", [("+12", 12), ("-1", -1), (" 7", None), ("12k", None),
                                           ("99999999999999999999", None), ("0", 0)])
def test_strict_byte_counts(lines_df, size, expected):
    line = f'1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET /x HTTP/1.1" 200 {size} "-" "ua"'
    rows = weblog.enrich_access_log(lines_df([("f", 0, line)])).collect()
    if " " in size:
        assert rows == []  # a space splits the field, so the line is not valid
    else:
        assert rows[0].bytes == expected


@pytest.mark.parametrize("stamp,hour", [("29/Oct/2025:23:59:59 +0800", "2025102923"),
                                        ("29/OCT/2025:23:59:59 +0800", None),
                                        ("00/Oct/2025:01:00:00 +0000", None),
                                        ("29/Feb/2024:01:00:00 +0000", "2024022901"),
                                        ("29/Feb/2025:01:00:00 +0000", None),
                                        ("29/Oct/2025:24:00:00 +0000", None),
                                        ("2025-10-29T01:00:00 +0000", None),
                                        ("29/Oct/2025:01:00:00", None)])
def test_hour_key(lines_df, stamp, hour):
    line = f'1.2.3.4 - - [{stamp}] "GET /x HTTP/1.1" 200 5 "-" "ua"'
    assert weblog.enrich_access_log(lines_df([("f", 0, line)])).collect()[0].hour == hour


def test_hour_key_ignores_session_zone(spark, lines_df):
    line = '1.2.3.4 - - [29/Mar/2026:02:30:00 +0100] "GET /x HTTP/1.1" 200 5 "-" "ua"'
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = weblog.enrich_access_log(lines_df([("f", 0, line)])).collect()[0].hour
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2026032902"


ADDRESSES = [
    ("1.2.3.4", 16909060, "1.2.3.4"),
    ("255.255.255.255", 4294967295, "255.255.255.255"),
    ("256.1.1.1", None, "0.1.1.1"),
    ("-1.0.0.0", None, "255.0.0.0"),
    ("1.2.3", None, "1.2.3.0"),
    ("1..2.3.4", None, "1.2.3.4"),
    ("1.2.3.4.5", None, "1.2.3.4"),
    ("1.x.3.4", None, "1.0.0.0"),
    ("::1", None, "0.0.0.0"),
    ("01.2.3.4", 16909060, "1.2.3.4"),
]


def test_address_codecs(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    got = df.select(
        "a", ip_number(F.col("a")).alias("strict"),
        F.concat_ws(".", *[o.cast("string") for o in lenient_octets(F.col("a"))]).alias("lenient"),
        lenient_ip_number(F.col("a")).alias("lenient_num"),
        ip_text(ip_number(F.col("a"))).alias("back"),
    ).collect()
    by_addr = {r.a: r for r in got}
    for addr, strict, lenient in ADDRESSES:
        r = by_addr[addr]
        assert r.strict == strict, addr
        assert r.lenient == lenient, addr
        if strict is not None:
            assert r.back == ".".join(str(int(p)) for p in addr.split("."))


DWELL = ["u1|L1|00-09|10.0", "u1|L1|09-17|30.0", "u1|L1|17-24|20.0", "u1|L2|09-17|45.5",
         "u1|L2|00-09|", "u2|L1|00-09|5.0", "u2|L1|09-17|5.0", "u2|L1|17-24|5.0", "u3|L3|00-09|abc"]


@pytest.fixture
def dwell_lines(lines_df):
    return lines_df([("dwell/part-00000", i * 20, v) for i, v in enumerate(DWELL)])


def test_top_dwell_by_location(dwell_lines):
    got = sorted(tuple(r) for r in dwell.top_dwell_by_location(dwell_lines).collect())
    expected = sorted([("u1", "L1", "09-17", 30.0), ("u1", "L1", "17-24", 20.0),
                       ("u1", "L2", "09-17", 45.5), ("u1", "L2", "00-09", None),
                       ("u2", "L1", "00-09", 5.0), ("u2", "L1", "09-17", 5.0),
                       ("u3", "L3", "00-09", None)], key=str)
    assert sorted(got, key=str) == expected


def test_max_dwell_by_time(dwell_lines):
    got = {(r.imsi, r.time): r.maxtime for r in dwell.max_dwell_by_time(dwell_lines).collect()}
    assert got == {("u1", "00-09"): 10.0, ("u1", "09-17"): 45.5, ("u1", "17-24"): 20.0,
                   ("u2", "00-09"): 5.0, ("u2", "09-17"): 5.0, ("u2", "17-24"): 5.0,
                   ("u3", "00-09"): None}


def test_dwell_bags_head_is_top_two(dwell_lines):
    bags = {(r.imsi, r.loc): [tuple(x) for x in r.records]
            for r in dwell.dwell_bags_by_location(dwell_lines).collect()}
    assert bags[("u1", "L2")] == [("09-17", 45.5), ("00-09", None)]
    assert bags[("u1", "L1")] == [("09-17", 30.0), ("17-24", 20.0), ("00-09", 10.0)]


def test_word_count(lines_df):
    rows = [("t", 0, " a b\ta"), ("t", 7, ""), ("t", 8, "A a,"), ("t", 13, "x\x0by")]
    got = as_dict(words.word_count(lines_df(rows)))
    assert got == {"a": 2, "b": 1, "A": 1, "a,": 1, "x\x0by": 1}


def test_dwell_from_positions_brute_force(spark, lines_df):
    import pandas as pd

    from logsmith.sources.records import read_station_positions

    # Made-up position records for the test: two users, two days, equal times, a block change.
    raw = [("u1", "L1", "2025-10-29 08:50:00"), ("u1", "L2", "2025-10-29 09:20:00"),
           ("u1", "L2", "2025-10-29 09:20:00"), ("u1", "L1", "2025-10-29 17:30:00"),
           ("u1", "L1", "2025-10-30 01:00:00"), ("u2", "L3", "2025-10-29 23:59:59"),
           ("u1", "L3", "2025-10-29 09:25:10")]
    rows = [("bs/pos-20251029.tsv", i * 10, f"{u}\t0\t1\t{loc}\t{t}")
            for i, (u, loc, t) in enumerate(raw)]
    got = sorted(tuple(r) for r in dwell.dwell_from_positions(
        read_station_positions(lines_df(rows))).collect())
    frame = pd.DataFrame([(u, loc, pd.Timestamp(t), i) for i, (u, loc, t) in enumerate(raw)],
                         columns=["imsi", "loc", "ts", "order"]).sort_values(["imsi", "ts", "order"])
    frame["day"] = frame.ts.dt.date
    frame["next"] = frame.groupby(["imsi", "day"]).ts.shift(-1)
    frame["secs"] = (frame.next - frame.ts).dt.total_seconds().fillna(0)
    frame["time"] = frame.ts.dt.hour.map(lambda h: "00-09" if h < 9 else "09-17" if h < 17 else "17-24")
    sums = frame.groupby(["imsi", "loc", "time", "day"]).secs.sum().reset_index()
    expected = sorted((r.imsi, r.loc, r.time, float(r.secs)) for r in sums.itertuples())
    assert got == expected


def test_unnesting_bags_gives_back_the_records(spark, data_dir):
    from collections import Counter

    from logsmith import folders
    from logsmith.operators.aggregate import flatten_rows

    folder = f"{data_dir}/odd"
    bags = folders.dwell_bags_by_location(spark, folder)
    unnested = flatten_rows(bags.drop("n"), "records")
    records = folders.read_dwell(spark, folder).select("imsi", "loc", "time", "timelength")
    assert Counter(map(tuple, unnested.collect())) == Counter(map(tuple, records.collect()))


def test_dataframe_helpers_agree_with_reports(log):
    from logsmith.operators.topk import sort_by_key

    parsed = weblog.parse_access_log(log)
    enriched = geo.with_ip_number(weblog.with_referrer_domain(weblog.with_bytes(
        weblog.with_hour(weblog.with_url(weblog.valid_lines(parsed))))))
    assert weblog.sized_requests(enriched).count() == 4
    assert weblog.timed_requests(enriched).count() == 6
    assert weblog.locatable_requests(enriched).count() == 6
    assert weblog.referred_requests(enriched).count() == 4
    keys = [r.url for r in sort_by_key(weblog.page_views(log), "url").collect()]
    assert keys == ["/a.html", "/b", "/c"]
    texts = geo.with_ip_text(geo.with_ip_number(parsed.where("valid"))).select("remote_addr", "ip")
    assert {r.remote_addr: r.ip for r in texts.collect()}["1.0.0.1"] == "1.0.0.1"


def test_values_holding_lf_use_the_per_group_path(lines_df):
    # Made-up values for the test: a line table should never hold an LF, but the
    # parser must still give the pattern's answer if one does.
    good = '1.2.3.4 - - [18/Sep/2013:06:49:57 +0000] "GET /x HTTP/1.1" 200 5 "-" "a\nb"'
    rows = [("f", 0, good), ("f", 1, "no\nmatch 200")]
    parsed = {r.line_offset: r for r in weblog.parse_access_log(lines_df(rows)).collect()}
    assert parsed[0].valid and parsed[0].http_user_agent == "a\nb" and parsed[0].status == 200
    assert parsed[1].valid is False and parsed[1].status is None
    got = {r.http_user_agent: r.hits for r in weblog.hits_by_user_agent(lines_df(rows)).collect()}
    assert got == {"a\nb": 1}
    assert as_dict(weblog.bytes_by_url(lines_df(rows))) == {"/x": 5}
