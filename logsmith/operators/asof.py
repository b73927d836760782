"""As-of join: what was known last when something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest(df: DataFrame, known: DataFrame, key: str, order: Sequence[str], block: Column,
                value: str) -> DataFrame:
    """Add ``value`` of the latest row of ``known`` at or before each row, with the same ``key``.

    Both tables have ``key`` and the ``order`` columns; no two rows of ``known`` with one key
    are at the same place in this order. ``block`` cuts the order into stretches, such as
    hours. Each is searched on its own, and the last row of each serves the ones after it,
    so one key with very many rows is the work of many tasks. The result is null where
    nothing came before, or where the key or the first order column is null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    known_row = F.struct(F.lit(0).alias("_kind"), F.col(value).alias("_value"))
    asked = df.select(key, *order, F.lit(1).alias("_asks"), row.alias("_row"),
                      F.lit(None).cast(known.select(known_row.alias("s")).schema["s"].dataType).alias("_known"))
    usable = F.col(key).isNotNull() & F.col(order[0]).isNotNull()
    told = known.where(usable).select(key, *order, F.lit(0).alias("_asks"),
                                      F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"),
                                      known_row.alias("_known"))
    both = asked.where(usable).unionByName(told).withColumn("_block", block)
    within = (Window.partitionBy(key, "_block").orderBy(*order, "_asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_inside", F.last("_known", ignorenulls=True).over(within))
    # One row per key and block.
    blocks = both.groupBy(key, "_block").agg(
        F.max_by("_known", F.when(F.col("_asks") == 0, F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(key, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    answered = (found.where("_asks = 1").join(carried, [key, "_block"])
                .select("_row.*", F.coalesce("_inside", "_before")["_value"].alias(value)))
    unasked = df.where(~usable).withColumn(value, F.lit(None).cast(answered.schema[value].dataType))
    return answered.unionByName(unasked)
