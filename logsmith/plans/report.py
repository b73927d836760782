"""All seven web-log KPIs in one pass over the logs.

Every request becomes one row per KPI, and these rows are added up together. Client
addresses stay apart in the first sum, for the unique-visitor KPIs and for the regions,
which are looked up once per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.plans.geo import with_region
from logsmith.plans.weblog import valid_requests
from logsmith.sources.lines import LINE_KEY, distinct_lines
from logsmith.sources.sinks import write_grouped_key_values

METRICS = ("page_views", "unique_ips_by_url", "hits_by_hour", "hits_by_user_agent",
           "bytes_by_url", "unique_ips_by_referrer", "hits_by_region")


def log_kpi_report(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows (metric, key, value) equal to each KPI report's (key, value) rows."""
    if "valid" not in lines.columns:
        # The report needs most of a line, so copies are dropped before lines are matched.
        lines = distinct_lines(lines.select(*LINE_KEY, "value"))
    log = valid_requests(lines, ["url", "hour", "bytes", "referrer_domain", "ip_num",
                                 "remote_addr", "http_user_agent"], once=False)

    def entry(metric, key, address=None, ip_num=None, value=1):
        present = key if ip_num is None else ip_num
        return F.when(present.isNotNull(), F.struct(
            F.lit(metric).alias("metric"), key.cast("string").alias("key"),
            F.lit(address).cast("string").alias("address"), F.lit(ip_num).cast("bigint").alias("ip_num"),
            F.lit(value).cast("bigint").alias("value")))

    url, address = F.col("url"), F.col("remote_addr")
    entries = log.select(F.inline(F.array_compact(F.array(
        entry("page_views", url),
        entry("hits_by_hour", F.col("hour")),
        entry("hits_by_user_agent", F.col("http_user_agent")),
        entry("bytes_by_url", F.when(F.col("bytes").isNotNull(), url), value=F.col("bytes")),
        entry("unique_ips_by_url", url, address),
        entry("unique_ips_by_referrer",
              F.when(F.col("referrer_domain") != "-", F.col("referrer_domain")), address),
        entry("hits_by_region", F.lit(None), ip_num=F.col("ip_num"))))))
    keys = ["metric", "key", "ip_num"]
    amounts = entries.groupBy(*keys, "address").agg(F.sum("value").alias("value"))
    # A row with an address stands for one visitor, however many requests it sums up.
    sums = amounts.groupBy(*keys).agg(
        F.sum(F.when(F.col("address").isNull(), F.col("value")).otherwise(1)).alias("value"))
    return (with_region(sums, ranges).groupBy("metric", F.coalesce("key", "region").alias("key"))
            .agg(F.sum("value").alias("value")))


def write_log_kpi_report(report: DataFrame, out_dir: str) -> None:
    """One ``metric=<name>`` folder of key<TAB>value lines per metric, keys ascending."""
    write_grouped_key_values(report, "metric", "key", "value", out_dir)
