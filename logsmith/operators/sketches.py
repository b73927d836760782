"""Approximate distinct counts and heavy hitters with mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^13 buckets give about 1.15% standard error, so a 10% error
# is about nine standard errors even over millions of keys; small groups stay in
# the sketch's list mode and cost a few bytes, and a full sketch is 8 KB.
HLL_LG_K = 13


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str,
                    lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ``column`` values per key, as a double.

    Each map task builds one sketch per key and only sketches cross the shuffle,
    however many distinct values a key has.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double").alias(name))


def heavy_hitters(items: DataFrame, column: str, min_share: float, name: str = "n",
                  candidate_share: float | None = None) -> DataFrame:
    """Items whose count is at least ``min_share`` of all rows, with their counts.

    Pass one finds candidates with Spark's frequent-items summary (a Misra-Gries
    style counter per task, merged; no item above ``candidate_share`` is missed).
    The summary holds at most 1/candidate_share items. Pass two counts only the
    candidates, next to the total, with a broadcast join of that bounded list.
    """
    share = candidate_share or min_share / 2
    found = items.stat.freqItems([column], support=share).collect()[0][0]
    spark = items.sparkSession
    dtype = dict(items.dtypes)[column]
    candidates = spark.createDataFrame([(c,) for c in found], f"{column} {dtype}").withColumn(
        "_candidate", F.lit(True))
    tagged = items.join(F.broadcast(candidates), column, "left")
    counted = tagged.groupBy(F.when(F.col("_candidate"), F.col(column)).alias(column)).agg(
        F.count(F.lit(1)).alias(name))
    # At most one row per candidate plus the null row: a bounded, unpartitioned window.
    total = F.sum(name).over(Window.partitionBy())
    return (counted.withColumn("_total", total)
            .where(F.col(column).isNotNull() & (F.col(name) >= F.col("_total") * min_share))
            .select(column, F.col(name).cast("double").alias(name)))
