"""Completeness of delivered log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.sources.lines import LINE_KEY

BLOCK_BYTES = 64 << 20


def log_delivery_audit(lines: DataFrame) -> DataFrame:
    """Per file its lines, lines sent again, bytes, and the bytes that no line covers.

    A line covers its text and one LF from its offset on. A long file is searched for
    gaps in blocks of 64 MB; what earlier blocks cover is carried over between them.
    """
    block = Window.partitionBy("file", "_block").orderBy("line_offset")
    file = Window.partitionBy("file").orderBy("_block")
    earlier = (Window.unboundedPreceding, -1)
    once = (lines.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.max(F.coalesce(F.octet_length("value"), F.lit(0))).alias("_length"))
            .select("file", "line_offset", "_rows",
                    (F.col("line_offset") + F.col("_length") + 1).alias("_end"),
                    F.floor(F.col("line_offset") / BLOCK_BYTES).alias("_block")))
    inside = once.withColumn("_covered", F.max("_end").over(block.rowsBetween(*earlier)))
    blocks = once.groupBy("file", "_block").agg(F.max("_end").alias("_last")).select(
        "file", "_block", F.max("_last").over(file.rowsBetween(*earlier)).alias("_before"))
    covered = F.greatest("_covered", "_before", F.lit(0))
    gaps = (inside.join(blocks, ["file", "_block"]).withColumn("_from", covered)
            .withColumn("_gap", F.greatest(F.col("line_offset") - F.col("_from"), F.lit(0))))
    return gaps.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("_rows") - 1).alias("copies"),
        F.max("_end").alias("bytes"), F.sum("_gap").alias("missing_bytes"),
        F.min(F.when(F.col("_gap") > 0, F.col("_from"))).alias("first_missing"))
