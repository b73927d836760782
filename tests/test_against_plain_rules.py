"""Reports against the same rules in plain Python, over whole tables with odd rows."""

import datetime as dt
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from logsmith import folders
from logsmith.plans import visits as visits_plan
from tests import plain
from tests.compare import norm, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def requests(folder):
    return plain.requests(folder)


@pytest.fixture(scope="module")
def visits(folder):
    return plain.visits(folder)


def same(df, rows):
    assert rows_of(df) == Counter(norm(tuple(r)) for r in rows)


def counted(values):
    return [(*k, n) if isinstance(k, tuple) else (k, n) for k, n in Counter(values).items()]


def test_counts_per_key(spark, folder, requests):
    timed = [r for r in requests if r["hour"]]
    same(folders.status_class_by_hour(spark, folder),
         counted((r["hour"], f"{r['status'] // 100}xx") for r in timed))
    same(folders.hits_by_url_and_hour(spark, folder), counted((r["url"], r["hour"]) for r in timed))
    same(folders.page_views_below_status(spark, folder),
         counted(r["url"] for r in requests if r["status"] <= 399))
    same(folders.hits_by_referrer_domain(spark, folder),
         counted(r["domain"] for r in requests if r["domain"] != "-"))
    same(folders.unique_ips_by_hour(spark, folder),
         counted(hour for hour, _ in {(r["hour"], r["addr"]) for r in timed}))
    sizes = defaultdict(int)
    for r in timed:
        if r["bytes"] is not None:
            sizes[r["hour"]] += r["bytes"]
    same(folders.bytes_by_hour(spark, folder), sizes.items())


def test_top_lists(spark, folder, requests):
    clients = sorted(Counter(r["addr"] for r in requests).items(), key=lambda c: (-c[1], c[0].encode()))
    same(folders.top_clients(spark, folder), [(i, *c) for i, c in enumerate(clients[:20], 1)])
    hours = defaultdict(Counter)
    for r in requests:
        if r["hour"]:
            hours[r["hour"]][r["url"]] += 1
    same(folders.top_urls_by_hour(spark, folder), [
        (hour, i, *u) for hour, urls in hours.items()
        for i, u in enumerate(sorted(urls.items(), key=lambda u: (-u[1], u[0].encode()))[:10], 1)])


def test_station_counts(spark, folder):
    positions = plain.records(folder, "station_pos_lines", ["imsi", "imei", "status", "loc", "ts"])
    sessions = plain.records(folder, "station_net_lines", ["imsi", "imei", "loc", "ts", "url"])
    same(folders.unique_users_by_station(spark, folder), counted(
        loc for loc, imsi in {(p["loc"], p["imsi"]) for p in positions} if loc and imsi))
    both = {(r["ts"].replace(minute=0, second=0), r["imsi"]) for r in positions + sessions if r["ts"] and r["imsi"]}
    same(folders.active_users_by_hour(spark, folder), counted(hour for hour, _ in both))


def test_sessions_with_last_position(spark, folder):
    seen = defaultdict(list)
    for p in plain.records(folder, "station_pos_lines", ["imsi", "imei", "status", "loc", "ts"]):
        if p["imsi"] and p["loc"] and p["ts"]:
            seen[p["imsi"]].append((p["ts"], p["loc"]))
    expected = []
    for s in plain.records(folder, "station_net_lines", ["imsi", "imei", "loc", "ts", "url"]):
        before = [p for p in seen[s["imsi"]] if s["ts"] and p[0] <= s["ts"]]
        ts, loc = min(before, key=lambda p: (-(p[0] - dt.datetime(1970, 1, 1)).total_seconds(), p[1]),
                      default=(None, None))
        expected.append((s["file"], s["line_offset"], s["imsi"], s["loc"], s["ts"], s["url"], loc, ts))
    same(folders.sessions_with_last_position(spark, folder), expected)


def test_peak_open_visits(spark, folder, visits):
    seconds = Counter(s for v in visits for s in range(v[0]["ts"], v[-1]["ts"] + 1))
    peaks = defaultdict(int)
    for second, n in seconds.items():
        hour = (plain.EPOCH + dt.timedelta(seconds=second)).strftime("%Y%m%d%H")
        peaks[hour] = max(peaks[hour], n)
    same(folders.peak_open_visits(spark, folder), peaks.items())


def test_checkouts_by_source(spark, folder, visits):
    sources, sent = Counter(), {}
    for visit in visits:  # a client's visits follow one another
        done = False
        for r in visit:
            if r["domain"] not in ("-", "www.shop.example"):
                sent[r["addr"]] = r["domain"]
            if r["url"] == "/checkout" and not done:
                done = True
                sources[sent.get(r["addr"], "-")] += 1
    assert sources
    same(folders.checkouts_by_source(spark, folder), sources.items())


def test_pages_viewed_together(spark, folder, visits):
    least = max(5, -(-2 * len(visits) // 1000))
    baskets = [frozenset(r["url"] for r in v) for v in visits]
    single = {u: n for u, n in Counter(u for b in baskets for u in b).items() if n >= least}
    level, found = {frozenset([u]): n for u, n in single.items()}, []
    while level:  # sets grow by one page as long as enough visits contain them
        larger = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s: n for s in larger if (n := sum(s <= b for b in baskets)) >= least}
        for pages, n in level.items():
            chance = 1.0
            for u in pages:
                chance *= single[u] / len(visits)
            found.append((" ".join(sorted(pages, key=str.encode)), n, n / len(visits) / chance))
    same(folders.pages_viewed_together(spark, folder), found)


def test_frequent_page_paths(spark, folder, visits):
    least = max(5, -(-2 * len(visits) // 1000))
    urls = [[r["url"] for r in v] for v in visits]
    single = sorted(u for u, n in Counter(u for v in urls for u in set(v)).items() if n >= least)
    # For each path, the visits that follow it and where they have first done so.
    paths, found = [((), {i: 0 for i in range(len(urls))})], []
    while paths:
        path, ends = paths.pop()
        for u in single:
            longer = {i: urls[i].index(u, at) + 1 for i, at in ends.items() if u in urls[i][at:]}
            if len(longer) >= least:
                paths.append(((*path, u), longer))
                found.append((" ".join((*path, u)), len(longer)))
    assert any(" " in path for path, _ in found)
    same(folders.frequent_page_paths(spark, folder), [f for f in found if " " in f[0]])


def test_repeated_requests_in_page_paths(spark, lines_df):
    # Made-up visits: five clients ask for /a twice, /b and /a; one of them asks for /a many times more.
    rows = [("f", 1000 * c + i, f'1.1.1.{c} - - [18/Sep/2013:06:00:{i:02} +0000] "GET {url} HTTP/1.1" 200 5 "-" "ua"')
            for c in range(5) for i, url in enumerate(["/a"] * (40 if c == 0 else 2) + ["/b", "/a"])]
    found = {tuple(r) for r in visits_plan.frequent_page_paths(lines_df(rows)).collect()}
    paths = ["/a /a", "/a /b", "/b /a", "/a /a /a", "/a /a /b", "/a /b /a", "/a /a /b /a"]
    assert found == {(p, 5) for p in paths}
    assert visits_plan.frequent_page_paths(lines_df(rows[:3])).count() == 0


def test_station_load_forecast_beats_the_mean(spark, folder):
    counts = Counter((p["loc"], p["ts"].date(), p["ts"].hour) for p in plain.records(
        folder, "station_pos_lines", ["imsi", "imei", "status", "loc", "ts"]) if p["loc"] and p["ts"])
    first, latest = min(c[1] for c in counts), max(c[1] for c in counts)
    sums = Counter()
    for (loc, day, hour), n in counts.items():
        sums[loc, hour] += n * (day < latest)
    rows = folders.station_load_forecast(spark, folder).collect()
    assert len(rows) == 24 * len({loc for (loc, _), n in sums.items() if n})
    assert all(r.records == counts[r.loc, latest, r.hour.hour] for r in rows)
    means = sum((sums[r.loc, r.hour.hour] / (latest - first).days - r.records) ** 2 for r in rows)
    assert sum((r.forecast - r.records) ** 2 for r in rows) < means


def test_unusual_hours(spark, folder, requests):
    hits = Counter((r["file"].split("/")[0], r["hour"]) for r in requests if r["hour"])
    days = sorted({hour[:8] for _, hour in hits})
    expected = []
    for server in {s for s, _ in hits}:
        for clock in range(24):
            own = [hits[server, f"{d}{clock:02}"] for d in days]
            usual = statistics.median(own)
            spread = max(1, statistics.median([abs(h - usual) for h in own]))
            expected += [(server, f"{d}{clock:02}", h, float(usual), (h - usual) / spread)
                         for d, h in zip(days, own) if abs(h - usual) > 5 * spread]
    same(folders.unusual_hours(spark, folder), expected)


def test_busy_url_folders(spark, folder, requests):
    def places(url):
        return {url} | {url[:i + 1] for i, c in enumerate(url) if c == "/"}

    of_line = [places(r["url"]) for r in requests]
    every, busy, expected = Counter(p for ps in of_line for p in ps), set(), []
    for place in sorted((p for p, n in every.items() if n * 200 >= len(requests)), key=len, reverse=True):
        own = sum(place in ps and not any(len(b) > len(place) for b in ps & busy) for ps in of_line)
        if own * 200 >= len(requests):
            busy.add(place)
            expected.append((place, own, every[place]))
    same(folders.busy_url_folders(spark, folder), expected)


def test_visitor_overlap(spark, folder, requests):
    def section(url):
        parts = url.split("/")
        return "/".join(parts[:2]) + "/" if len(parts) > 2 else "/"

    hits, visitors = Counter(section(r["url"]) for r in requests), defaultdict(set)
    for r in requests:
        visitors[section(r["url"])].add(r["addr"])
    large = sorted((s for s, n in hits.items() if n * 100 >= len(requests)), key=str.encode)
    found = {(r.section_a, r.section_b): r.shared for r in folders.visitor_overlap_by_url(spark, folder).collect()}
    assert set(found) == set(combinations(large, 2)) and found
    for (a, b), shared in found.items():
        assert abs(shared - len(visitors[a] & visitors[b])) <= 0.05 * len(visitors[a] | visitors[b])


def test_unlisted_ranges(spark, folder, requests):
    kept = sorted((r.begin_num, r.end_num) for r in folders.prepare_ip_ranges(spark, folder).collect())
    gaps = [(a[1] + 1, b[0] - 1) for a, b in zip([(0, -1), *kept], [*kept, (1 << 32, 0)])]
    expected = []
    for begin, end in gaps:
        own = [r["ip"] for r in requests if r["ip"] is not None and begin <= r["ip"] <= end]
        if own:
            text = [".".join(str(x >> s & 255) for s in (24, 16, 8, 0)) for x in (begin, end)]
            expected.append((*text, len(own), len(set(own))))
    same(folders.unlisted_ranges_by_hits(spark, folder), expected)
