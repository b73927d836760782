"""Line tables: one row per line of a text file, as (file, line_offset, value).

Log shippers may send a line again. A redelivered line has the same file and
line_offset as the original, so (file, line_offset) identifies a line and every
job counts each such pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logsmith.session import fresh_work_dir

LINE_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_offset", LongType()),
    StructField("value", StringType()),
])

LINE_KEY = ["file", "line_offset"]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table with the declared line schema (nothing inferred)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw text files (a file, folder or glob) into a line table.

    The byte offset of a line is the total UTF-8 length of the lines before it
    in its file, plus one LF per line. A task reads a split of a file from first
    to last line and adds up lengths as it goes. Where a split begins in its file
    follows from the totals of the splits before it (one row per file and split,
    as many as are listed for reading), so lines are never shuffled and a very
    large file is handled by many tasks. The text is read once and stored
    compressed with its sums, so later changes to how files are split cannot
    lose a line. Invalid UTF-8 is repaired after the bytes have been counted.
    """
    from logsmith.operators.running import total_in_task

    path = fresh_work_dir(spark, "lines")
    length = (F.octet_length("value") + 1).cast("bigint")
    (spark.read.option("lineSep", "\n").text(paths)
     .select(F.col("_metadata.file_path").alias("file"),
             F.col("_metadata.file_block_start").alias("_split"),
             length.alias("_len"), total_in_task(length).alias("_end"),
             F.make_valid_utf8("value").alias("value"))
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.schema("file string, _split long, _len long, _end long, value string").parquet(path)
    splits = stored.groupBy("file", "_split").agg(F.sum("_len").alias("_total"), F.max("_end").alias("_last"))
    so_far = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = splits.select("file", "_split", (F.sum("_total").over(so_far) - F.col("_last")).alias("_shift"))
    return (stored.join(F.broadcast(shifts), ["file", "_split"])
            .select("file", (F.col("_end") - F.col("_len") + F.col("_shift")).alias("line_offset"), "value"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one row per (file, line_offset).

    Copies of a line carry identical values, and every other column is derived
    from the line, so whole-row ``distinct`` keeps exactly one row per line key.
    It plans as a hash aggregate with no aggregate buffers (``dropDuplicates``
    on the key would keep ``first()`` of each string column, which forces a
    sort-based aggregate). Callers project and filter first, so the shuffle
    carries only the columns a job needs.

    On a stream, deduplication on the line key alone keeps only that key in
    the state store (a streaming dedup keeps no aggregate buffers).
    """
    if df.isStreaming:
        return df.dropDuplicates(LINE_KEY)
    return df.distinct()
