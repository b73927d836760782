"""A folder of committed versions of a stored table.

Each run writes a new version, ``v=<n>/table`` (complete) plus a record of the input
counted so far or in this run, and commits it last by appending the
number n to the ``_commits`` dataset; an append becomes visible only when its
write job commits. Readers and later runs use the newest committed version,
so a run that stops midway leaves the stored table as it was. The next run
writes the version after the newest committed one, replacing whatever an
unfinished run left in that folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"


def latest_version(spark: SparkSession, store: str) -> int | None:
    """Number of the newest committed version, or None when nothing is committed."""
    try:
        commits = spark.read.schema("version bigint").parquet(f"{store}/{COMMITS}")
        return commits.agg(F.max("version")).collect()[0][0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_latest(spark: SparkSession, store: str, part: str, schema: str | StructType) -> DataFrame:
    """A part of the newest committed version; empty if none."""
    version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/v={version}/{part}")


def read_all(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    """The rows of a part of all committed versions; empty if none."""
    version = latest_version(spark, store)
    if version is None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(f"{schema}, v bigint").option("basePath", store)
            .parquet(f"{store}/v=*/{part}").where(F.col("v") <= version).drop("v"))


def commit(spark: SparkSession, store: str, parts: dict[str, DataFrame]) -> int:
    """Write every part into the next version folder, then record it as committed."""
    latest = latest_version(spark, store)
    version = 0 if latest is None else latest + 1
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{store}/v={version}/{name}")
    (spark.createDataFrame([(version,)], "version bigint")
     .write.mode("append").parquet(f"{store}/{COMMITS}"))
    return version
