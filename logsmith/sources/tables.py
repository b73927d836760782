"""Writing the shared and quarantine tables as Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from logsmith.session import checkpoint_root
from logsmith.sources.lines import LINE_KEY, LINE_SCHEMA


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` partitioned by columns, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun over the same input rewrite the
    same partitions with the same rows, so it adds nothing; partitions the run
    does not touch are left alone.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def write_new_table(df: DataFrame, path: str) -> None:
    """Write a table to a folder that must not exist yet (a quarantine or prepared table)."""
    df.write.mode("errorifexists").parquet(path)


def with_stored_lines(lines: DataFrame, path: str) -> DataFrame:
    """``lines`` and those that the table at ``path`` has of the same files already.

    Files arrive in parts. A line that comes again replaces the stored one, as the last line
    of a part may have been cut short. The result is stored apart, so it may be written over
    the table.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    try:
        stored = spark.read.schema(LINE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return lines
    lines = lines.select(*LINE_SCHEMA.names).checkpoint()
    earlier = (stored.select(*LINE_SCHEMA.names).join(lines.select("file").distinct(), "file", "left_semi")
               .join(lines.select(*LINE_KEY).distinct(), LINE_KEY, "left_anti"))
    return lines.unionByName(earlier).checkpoint()
