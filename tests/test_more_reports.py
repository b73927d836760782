"""Reports whose results are worked out by hand or by brute force."""

import datetime as dt
import math
import random

from logsmith.functions.ipv6 import is_ipv6
from logsmith.plans import delivery, dwell, links, stations, visits, weblog, words


def _line(ip="1.1.1.1", time="18/Sep/2013:06:00:00 +0000", url="/", referer="-", tail=""):
    # Made-up requests for the tests.
    return f'{ip} - - [{time}] "GET {url} HTTP/1.1" 200 5 "{referer}" "ua"{tail}'


def test_ipv6_text_forms(spark):
    good = ["::", "::1", "2001:db8::8:800:200C:417A", "1:2:3:4:5:6:7:8", "1::8", "1:2:3:4:5:6:7::",
            "::ffff:129.144.52.38", "1:2:3:4:5:6:1.2.3.4"]
    bad = ["-", "unknown", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "12345::",
           "1:2:3:4:5:6:7:8::", "[::1]", "fe80::1%eth0", "::256.1.1.1", "1.2.3.4", ""]
    rows = spark.createDataFrame([(a,) for a in good + bad], "a string")
    got = {r.a for r in rows.where(is_ipv6(rows.a)).collect()}
    assert got == set(good)


def test_visits_against_brute_force(spark, lines_df):
    rnd = random.Random(5)
    requests, rows = [], []
    for i in range(400):
        ip = rnd.choice(["1.1.1.1", "::1", "2.2.2.2", "-", "256.1.1.1"])
        when = dt.datetime(2013, 9, 18) + dt.timedelta(minutes=rnd.choice([1, 10]) * rnd.randint(0, 300))
        zone = rnd.choice([("+0000", 0), ("-0130", -90), ("+1900", 19 * 60)])
        rows.append(("f", i, _line(ip, when.strftime("%d/%b/%Y:%H:%M:%S ") + zone[0], f"/{i % 7}")))
        if ip not in ("-", "256.1.1.1"):
            requests.append((ip, when - dt.timedelta(minutes=zone[1]), i, when.strftime("%Y%m%d%H")))
    found = []
    for ip, at, i, hour in sorted(requests):
        if not found or found[-1][0] != ip or at - found[-1][2] > dt.timedelta(minutes=30):
            found.append([ip, at, at, i, hour, 0])
        visit = found[-1]
        visit[2], visit[5] = at, visit[5] + 1
        if at == visit[1]:
            visit[4] = min(visit[4], hour)
    lines = lines_df(rows + rows[:9])
    per_client, per_hour, per_url = {}, {}, {}
    for ip, _, _, i, hour, n in found:
        per_client[ip] = per_client.get(ip, 0) + 1
        per_hour.setdefault(hour, []).append(n)
        per_url.setdefault(f"/{i % 7}", []).append(n == 1)
    assert {r.remote_addr: r.visits for r in visits.client_visits(lines).collect()} == per_client
    assert ({r.hour: (r.visits, round(r.mean_requests, 9)) for r in visits.visits_by_hour(lines).collect()}
            == {h: (len(n), round(sum(n) / len(n), 9)) for h, n in per_hour.items()})
    assert ({r.url: (r.entries, r.bounces) for r in visits.bounce_rate_by_url(lines).collect()}
            == {u: (len(b), sum(b)) for u, b in per_url.items()})


def test_retention(spark, lines_df):
    days = {"1.1.1.1": (18, 19), "2.2.2.2": (18,), "::1": (19,), "unknown": (18,)}
    rows = [("f", i, _line(ip, f"{d}/Sep/2013:23:30:00 -0800"))
            for i, (ip, d) in enumerate((ip, d) for ip, ds in days.items() for d in ds)]
    got = {(r.first_day.day, r.day.day, r.clients, r.share)
           for r in visits.visitor_retention(lines_df(rows)).collect()}
    assert got == {(18, 18, 2, 1.0), (18, 19, 1, 0.5), (19, 19, 1, 1.0)}


def test_page_rank_against_dense_iteration(spark, lines_df):
    rnd = random.Random(3)
    site = "http://www.shop.example"
    pairs = {(f"/{rnd.randint(0, 9)}", f"/{rnd.randint(0, 14)}") for _ in range(40)} | {("/", "/0")}
    rows = [("f", i, _line(url=b + "?q", referer=f"{site}:80{'' if a == '/' else a}?x=1#y"))
            for i, (a, b) in enumerate(sorted(pairs))]
    rows.append(("f", 900, _line(url="/other", referer="http://else.example/0")))
    pages = sorted({p for pair in pairs for p in pair})
    out = {p: [b for a, b in pairs if a == p] for p in pages}
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        loose = sum(rank[p] for p in pages if not out[p])
        rank = {p: (0.15 + 0.85 * loose) / len(pages)
                + 0.85 * sum(rank[q] / len(out[q]) for q in pages if p in out[q]) for p in pages}
    got = {r.page: r for r in links.page_rank(lines_df(rows)).collect()}
    assert set(got) == set(pages)
    assert all(abs(got[p].rank - rank[p]) < 0.01 * rank[p] for p in pages)
    assert all(got[p].links_out == len(out[p]) for p in pages)
    assert links.page_rank(lines_df(rows[-1:])).count() == 0


def test_request_times(spark, lines_df):
    rows = [("f", i, _line(url="/a?x", tail=f" 0.{i:03d}")) for i in range(1, 101)]
    rows += [("f", 500, _line(url="/a")), ("f", 501, _line(url="/b", tail=" 1.5s")), rows[0]]
    (row,) = weblog.request_times_by_url(lines_df(rows)).collect()
    assert (row.url, row.timed) == ("/a", 100)
    assert abs(row.p50 - 0.050) < 0.002 and abs(row.p95 - 0.095) < 0.002 and abs(row.p99 - 0.099) < 0.002


def test_delivery_audit(spark, lines_df):
    far = 3 * delivery.BLOCK_BYTES
    rows = [("a", 0, "é"), ("a", 0, "é"), ("a", 3, ""), ("a", 10, "xyz"), ("b", 5, "x"), ("c", 0, "x" * 9),
            ("c", 4, "x"), ("c", far, "x")]
    got = {tuple(r) for r in delivery.log_delivery_audit(lines_df(rows)).collect()}
    assert got == {("a", 3, 1, 14, 6, 4), ("b", 1, 0, 7, 5, 0), ("c", 3, 0, far + 2, far - 10, 10)}


def test_commuters_and_bags(spark, lines_df):
    # Made-up stays: u1 has equal night totals at B and A, u2 has no day record.
    stays = ["u1|B|00-09|2.5", "u1|A|00-09|1", "u1|A|00-09|1.5", "u1|C|09-17|3", "u1|D|09-17 |9",
             "u2|A|00-09|4", "u1|B|00-09|"]
    lines = lines_df([("f", i, s) for i, s in enumerate(stays)])
    assert [tuple(r) for r in dwell.commuter_flows(lines).collect()] == [("A", "C", 1)]
    flat = {tuple(r) for r in dwell.unnest_bags(dwell.dwell_bags_by_location(lines)).collect()}
    assert {r[2:] for r in flat if r[:2] == ("u1", "B")} == {(1, "00-09", 2.5), (2, "00-09", None)}
    assert len(flat) == len(stays)


def test_station_forecast(spark, lines_df):
    # Made-up positions: station S has 3 records at 08 over three earlier days, N is new.
    seen = [("S", "2013-09-10 08:00:00"), ("S", "2013-09-12 08:10:00"), ("S", "2013-09-12 08:20:00"),
            ("S", "2013-09-13 08:30:00"), ("N", "2013-09-13 08:30:00")]
    lines = lines_df([("f", i, f"u\ti\t1\t{s}\t{t}") for i, (s, t) in enumerate(seen)])
    got = stations.station_load_forecast(lines).collect()
    assert len(got) == 24 and {r.loc for r in got} == {"S"}
    assert [(r.records, r.forecast) for r in got if r.hour == dt.datetime(2013, 9, 13, 8)] == [(1, 1.0)]
    assert sum(r.forecast for r in got) == 1.0
    assert stations.station_load_forecast(lines.limit(0)).count() == 0


def test_station_forecast_keeps_a_stations_own_course(spark, lines_df):
    # Made-up positions: A is busy in the morning, B in the evening; both have 4 records an hour by their totals.
    seen = [(loc, f"2013-09-10 {hour}:00:{i:02}") for loc, hour in (("A", "08"), ("B", "20")) for i in range(8)]
    seen.append(("A", "2013-09-11 08:00:00"))
    lines = lines_df([("f", i, f"u\ti\t1\t{s}\t{t}") for i, (s, t) in enumerate(seen)])
    got = {(r.loc, r.hour.hour): r.forecast for r in stations.station_load_forecast(lines).collect()}
    assert len(got) == 48
    assert {k: v for k, v in got.items() if v} == {("A", 8): 7.0, ("A", 20): 1.0, ("B", 8): 1.0, ("B", 20): 7.0}


def test_word_index(spark, lines_df):
    lines = lines_df([("a", 0, "x x y"), ("b", 0, "y"), ("c", 0, " ")])
    got = {(r.word, r.file): (r.n, r.files, r.weight) for r in words.word_index(lines).collect()}
    assert got == {("x", "a"): (2, 1, 2 * math.log(2)), ("y", "a"): (1, 2, 0.0), ("y", "b"): (1, 2, 0.0)}
