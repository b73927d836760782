"""Laws that hold between reports, on the odd-data folder (nulls, copies, dirty rows)."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsmith import folders
from logsmith.functions.ipv4 import ip_number, ip_text


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def total(df, column):
    return df.agg(F.sum(column)).collect()[0][0] or 0


def test_kpis_sum_to_valid_lines(spark, folder):
    valid = folders.enrich_access_log(spark, folder).count()
    assert total(folders.page_views(spark, folder), "views") == valid
    assert total(folders.hits_by_user_agent(spark, folder), "hits") == valid
    assert total(folders.hits_by_status(spark, folder), "hits") == valid
    assert total(folders.hits_by_request(spark, folder), "hits") == valid
    counts = {r.reason: r.n for r in folders.rejection_counts(spark, folder).collect()}
    lines = folders.parse_access_log(spark, folder).count()
    assert counts["invalid_line"] + valid == lines
    assert folders.access_log_rejects(spark, folder).count() == counts["invalid_line"]


def test_unique_visitors_bounded_by_views(spark, folder):
    views = {r.url: r.views for r in folders.page_views(spark, folder).collect()}
    unique = {r.url: r.unique_ips for r in folders.unique_ips_by_url(spark, folder).collect()}
    running = [(r.url, r.unique_ips)
               for r in folders.unique_ips_by_url_running(spark, folder).collect()]
    assert set(unique) == set(views)
    assert all(1 <= unique[u] <= views[u] for u in views)
    running.sort(key=lambda kv: kv[0].encode("utf-8"))
    values = [v for _, v in running]
    assert values == sorted(values)
    assert all(v >= unique[u] for u, v in running)
    everyone = folders.enrich_access_log(spark, folder).select("remote_addr").distinct().count()
    assert values[-1] == everyone


def test_region_hits_cover_every_ipv4_line(spark, folder):
    ipv4 = folders.enrich_access_log(spark, folder).where("ip_num IS NOT NULL").count()
    assert total(folders.hits_by_region(spark, folder), "hits") == ipv4
    distinct = folders.locate_addresses(spark, folder).count()
    assert total(folders.unique_ips_by_region(spark, folder), "unique_ips") == distinct


def test_prepared_ranges_are_disjoint_and_complete(spark, folder):
    kept = folders.prepare_ip_ranges(spark, folder)
    rows = sorted((r.begin_num, r.end_num) for r in kept.collect())
    assert all(b <= e for b, e in rows)
    assert all(rows[i][1] < rows[i + 1][0] for i in range(len(rows) - 1))
    rejected = folders.ip_range_rejects(spark, folder).count()
    distinct = folders.ip_ranges(spark, folder).distinct().count()
    assert kept.count() + rejected == distinct


def test_dwell_laws(spark, folder):
    top = folders.top_dwell_by_location(spark, folder)
    best = folders.max_dwell_by_time(spark, folder)
    joined = top.join(best, top.imsi.eqNullSafe(best.imsi) & top.time.eqNullSafe(best.time))
    assert joined.where(F.col("timelength") > F.col("maxtime")).count() == 0
    bags = folders.dwell_bags_by_location(spark, folder)
    assert bags.where(F.size("records") != F.col("n")).count() == 0
    assert total(bags, "n") == folders.read_dwell(spark, folder).count()


def test_station_status_counts_cover_all_records(spark, folder):
    assert (total(folders.records_by_status(spark, folder), "records")
            == folders.read_station_positions(spark, folder).count())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 32 - 1), min_size=1, max_size=20))
def test_ip_text_inverts_ip_number(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    back = df.select("n", ip_number(ip_text(F.col("n"))).alias("m")).collect()
    assert all(r.n == r.m for r in back)
