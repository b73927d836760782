"""Top-k per group and overall.

``row_number() <= k`` lets Catalyst insert a WindowGroupLimit on both sides of the
shuffle, so each map task forwards at most k rows per group; a group with
millions of candidates never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank: str | None = None) -> DataFrame:
    """At most k rows per group by ``order`` (ties broken by the order's later terms)."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = df.withColumn("_rank", position).where(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows overall with their 1-based position.

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a merge of k rows
    per partition, so only k rows per task cross the network.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows ascending by ``key`` (byte order for strings), as the report files list them.

    A global sort: rows are range-partitioned by key, so it stays distributed.
    """
    return df.orderBy(F.col(key).asc_nulls_first())
