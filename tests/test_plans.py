"""Plan shapes: no Python evaluation, broadcast range join, partial top-k, pruned scans."""

import pytest
from pyspark.sql import functions as F

from logsmith import folders


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["page_views", "hits_by_region", "top_dwell_by_location",
                                  "word_count", "log_kpi_report", "client_visits",
                                  "top_urls_by_hour", "dwell_bags_by_location"])
def test_no_python_evaluation(spark, folder, name):
    plan = plan_text(getattr(folders, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_region_lookup_is_a_broadcast_hash_join(spark, folder):
    plan = plan_text(folders.hits_by_region(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan


def test_top_k_limits_before_the_shuffle(spark, folder):
    for name in ("top_dwell_by_location", "top_urls_by_hour", "top_stations_per_user"):
        df = getattr(folders, name)(spark, folder)
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString(), name


def test_scan_reads_only_needed_columns(spark, folder, tmp_path):
    wide = spark.read.parquet(f"{folder}/access_lines.parquet").withColumn("extra", F.lit("x" * 50))
    wide.write.parquet(str(tmp_path / "access_lines.parquet"))
    plan = plan_text(folders.hits_by_user_agent(spark, str(tmp_path)))
    assert "ReadSchema: struct<file:string,line_offset:bigint,value:string>" in plan
    plan = plan_text(folders.prepare_ip_ranges(spark, folder))
    assert "ReadSchema: struct<begin_ip:string,end_ip:string,country:string,area:string>" in plan


def test_dedup_is_a_hash_aggregate(spark, folder):
    plan = plan_text(folders.page_views(spark, folder))
    assert "SortAggregate" not in plan


def test_all_kpis_read_the_log_once(spark, folder):
    report = folders.log_kpi_report(spark, folder)
    report.collect()
    plan = plan_text(report).split("== Initial Plan ==")[0]
    assert plan.count("access_lines.parquet") == 1
