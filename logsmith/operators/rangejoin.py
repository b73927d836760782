"""Range lookup: which of a set of disjoint [begin, end] ranges holds a number.

A plain ``between`` join is a nested loop (addresses x ranges). Instead every
range is copied into each /16 block it touches and the join is an equi-join on
the block plus the range test. Disjoint ranges add at most 65,535 copies in
total, so the bucketed table stays about as small as the range table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.ipv4 import slash16


def bucket_ranges(ranges: DataFrame, begin: str = "begin_num", end: str = "end_num",
                  shift: int = 16) -> DataFrame:
    """One row per (range, block it touches), with the block in ``bucket``.

    Blocks are 2^shift addresses wide; the lookup uses /16 blocks (shift 16).
    """
    first, last = F.shiftright(F.col(begin), shift), F.shiftright(F.col(end), shift)
    return ranges.withColumn("bucket", F.explode(F.sequence(first, last)))


def locate(df: DataFrame, ip: str, ranges: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the range holding ``df[ip]`` (null when none holds it).

    ``ranges`` must be disjoint with begin_num <= end_num. The join is the same for
    every size and for streams; Spark picks its strategy from the measured sizes.
    """
    buckets = bucket_ranges(ranges.select("begin_num", "end_num", *columns))
    side = buckets.select("bucket", F.col("begin_num").alias("_begin"),
                          F.col("end_num").alias("_end"), *columns)
    cond = ((slash16(df[ip]) == side["bucket"])
            & (df[ip] >= side["_begin"]) & (df[ip] <= side["_end"]))
    return df.join(side, cond, "left").drop("bucket", "_begin", "_end")
