"""Text outputs in the key<TAB>value layout of the log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines, no header, ascending by key bytes.

    The sort is a range-partitioned global sort, so part files follow key order
    and no single task holds the whole output. Fails if ``path`` exists.
    """
    (df.orderBy(F.col(key).asc_nulls_first())
       .select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
               .alias("value"))
       .write.mode("errorifexists").text(path))


def write_grouped_key_values(df: DataFrame, group: str, key: str, value: str, path: str) -> None:
    """Write one key<TAB>value folder per value of ``group`` (``group=<name>``), keys ascending."""
    (df.repartitionByRange(group, key)
       .sortWithinPartitions(group, key)
       .select(group,
               F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
               .alias("value"))
       .write.mode("errorifexists").partitionBy(group).text(path))
