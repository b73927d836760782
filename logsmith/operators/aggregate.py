"""Grouped aggregates.

Counts, sums and maxima plan a partial aggregate before the shuffle, so a hot key
(a crawler, a front page) ships one partial row per map task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.session import checkpoint_root


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(column).cast("bigint").alias(name))


def group_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Exact distinct count per key (nulls not counted)."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def group_max(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Maximum per key; nulls are ignored and an all-null group gives null."""
    return df.groupBy(*keys).agg(F.max(column).alias(name))


def count_where(df: DataFrame, keys: Sequence[str], condition, name: str) -> DataFrame:
    """Rows meeting ``condition`` per key; keys with none are absent.

    Filtering after the aggregate (on its own output) keeps Catalyst from
    pushing the condition below the projection that derives its columns, which
    would derive them a second time.
    """
    return (df.groupBy(*keys).agg(F.count_if(condition).alias(name))
            .where(F.col(name) > 0))


def count_present(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Rows whose ``column`` is not null, per key; keys with none are absent."""
    return count_where(df, keys, F.col(column).isNotNull(), name)


def sum_present(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """64-bit sum of the non-null ``column`` per key; keys with no value are absent."""
    return (df.groupBy(*keys)
            .agg(F.sum(column).cast("bigint").alias(name), F.count(column).alias("_present"))
            .where(F.col("_present") > 0).drop("_present"))


def distinct_where(df: DataFrame, keys: Sequence[str], column: str, condition,
                   name: str) -> DataFrame:
    """Distinct ``column`` values among rows meeting ``condition``; empty keys absent."""
    return (df.groupBy(*keys).agg(F.count_distinct(F.when(condition, F.col(column))).alias(name))
            .where(F.col(name) > 0))


def prefix_sum(df: DataFrame, order: str | Sequence[str], amount, name: str,
               group: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Running total of ``amount`` in ``order`` (unique within each group), per ``group``.

    Rows are range-partitioned by (group, order) and the partition number is
    stored with each row; the table is then checkpointed so that the numbering
    cannot change if a stage is recomputed. Each partition sums its own rows
    with a window; the totals of the same group's earlier partitions (one row
    per group and partition) give the offset. A group larger than a partition,
    such as one huge log file, is spread over several partitions, and no task
    holds more than one key range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    orders = [order] if isinstance(order, str) else list(order)
    groups = list(group)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_amount", amount if not isinstance(amount, str) else F.col(amount))
                .repartitionByRange(max(n, 1), *groups, *orders)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = ranged.groupBy(*groups, "_part").agg(F.sum("_amount").alias("_part_total"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_part",
        F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", *groups).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # One offset row per (group, partition) that holds rows: at most the number
    # of partitions plus the number of groups.
    return (ranged.join(offsets, [*groups, "_part"])
            .withColumn(name, (F.col("_offset") + F.sum("_amount").over(within)).cast("bigint"))
            .drop("_part", "_offset", "_amount"))


def running_distinct(df: DataFrame, key: str, value: str, name: str,
                     condition=None) -> DataFrame:
    """For each key ascending (byte order), the distinct values seen at or before it.

    A value is new at the smallest key it occurs with, so the result is a running
    sum of first occurrences. Every non-null key of a row meeting ``condition``
    appears, also keys that bring nothing new; null keys and values are ignored.
    Rows are masked rather than filtered, so Catalyst cannot push the test
    below the projection that derives the columns.
    """
    keep = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    rows = df.select(F.when(keep, F.col(key)).alias(key), F.when(keep, F.col(value)).alias(value))
    keys = (rows.groupBy(key).agg(F.count(key).alias("_rows"))
            .where(F.col("_rows") > 0).select(key))
    # Distinct pairs first: that hashes, while the minimum of a string needs sorted rows.
    firsts = (rows.distinct().groupBy(value).agg(F.min(key).alias(key), F.count(value).alias("_seen"))
              .where(F.col("_seen") > 0)
              .groupBy(key).agg(F.count(F.lit(1)).alias("_new")))
    per_key = keys.join(firsts, key, "left").fillna(0, subset=["_new"])
    return prefix_sum(per_key, key, "_new", name).select(key, name)


def group_rows(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
               sort_key: Sequence, name: str = "records") -> DataFrame:
    """Collect each group's rows into an array of structs, ordered by ``sort_key``.

    ``sort_key`` columns are prepended to each element, the array is sorted
    ascending and the helper fields are then dropped again.
    """
    keyed = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(sort_key)],
                     *[F.col(f) for f in fields])
    ordered = F.sort_array(F.collect_list(keyed))
    return df.groupBy(*keys).agg(
        F.transform(ordered, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name))


def flatten_rows(df: DataFrame, column: str) -> DataFrame:
    """Unnest an array-of-structs column into one row per element (other columns kept)."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.inline(F.col(column)))


def neighbours_in_order(df: DataFrame, order: Sequence, reach: str, start: str,
                        partitions: int | None = None) -> DataFrame:
    """Add ``_reach_before`` and ``_start_after`` for rows in a total ``order``.

    ``_reach_before`` is the largest ``reach`` over all earlier rows and
    ``_start_after`` the ``start`` of the next row (null at either end). Rows
    are range-partitioned by the order and checkpointed with their partition
    number; each partition is scanned by windows, and the maxima of earlier
    partitions and the first row of the next non-empty partition (one row per
    partition) complete the answer, so no task holds more than one range of
    the order and nothing is copied.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(max(n, 1), *order)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy(*order)
    local = ranged.select(
        "*",
        F.max(reach).over(within.rowsBetween(Window.unboundedPreceding, -1)).alias("_local_reach"),
        F.lead(start).over(within).alias("_local_next"),
        F.row_number().over(within).alias("_pos"))
    firsts = (local.where(F.col("_pos") == 1)
              .select("_part", F.col(start).alias("_first_start")))
    maxima = local.groupBy("_part").agg(F.max(reach).alias("_part_reach"))
    parts = Window.orderBy("_part")
    # One row per non-empty partition: at most ``partitions`` rows.
    edges = (maxima.join(firsts, "_part")
             .select("_part",
                     F.max("_part_reach").over(parts.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_earlier_reach"),
                     F.lead("_first_start").over(parts).alias("_next_first")))
    both = local.join(F.broadcast(edges), "_part")
    return (both.withColumn("_reach_before", F.greatest("_local_reach", "_earlier_reach"))
            .withColumn("_start_after", F.coalesce("_local_next", "_next_first"))
            .drop("_part", "_local_reach", "_local_next", "_pos", "_earlier_reach", "_next_first"))
