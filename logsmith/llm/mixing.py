"""Mix sources in given proportions by systematic sampling.

Every source gets a target number of words. Within a source each document expects the
same number of copies; those expectations are added up in order of size, shifted by
one random offset, and a document is emitted once for every whole number that its
stretch of the sum crosses. Neighbours in that order have like sizes, so the words
taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsmith.operators.aggregate import prefix_sum
from logsmith.session import checkpoint_root

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are added as whole multiples of 1 / UNIT, so that sums are exact.
UNIT = 1 << 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, its number in code-point order (null last), ``source_size`` and ``target``.

    All targets add up to ``share`` of all words and follow ``weights``, which repeat.
    A source stops at ``max_copies`` times its size; what it cannot take goes to the
    others by weight. With L words per unit of weight for the open sources, L is the
    largest value found when closing sources in the order in which they fill up.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("number") % len(weights) + 1).cast("int"))
    # From here on there is one row per source.
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("number", number).withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * float(max_copies)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    open_words = (F.sum("source_size").over(everyone) * share
                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(everyone)
    return (totals.withColumn("level", open_words / open_weight)
            .select("source", "number", "source_size",
                    F.least(F.col("most"), F.col("weight") * level).alias("target")))


def plan_mix(sizes: DataFrame, seed: int = 42, **settings) -> DataFrame:
    """``doc_id``, ``source``, ``size`` with ``source_size``, ``target`` and ``copies``.

    A source whose documents have no words has target 0 and no copies. Equal rows may
    get different numbers of copies. The same input and seed give the same result.
    """
    checkpoint_root(sizes.sparkSession)
    sizes = sizes.checkpoint()  # small rows, so that the texts are read once
    targets = source_targets(sizes, **settings).withColumnRenamed("source", "its_source")
    known = sizes.join(targets, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    expected = F.when(F.col("source_size") > 0, F.round(
        F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    id_order = F.xxhash64(F.lit(seed), "doc_id")
    summed = prefix_sum(known.withColumn("expected", expected).withColumn("id_order", id_order),
                        ["size", "id_order"], "expected", "sum", group=["number"])
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("number")), F.lit(UNIT))
    whole = F.floor((F.col("sum") + offset) / UNIT)
    copies = whole - F.floor((F.col("sum") - F.col("expected") + offset) / UNIT)
    return summed.select("doc_id", "source", "size", "source_size", "target",
                         copies.cast("int").alias("copies"))


def mix_documents(documents: DataFrame, seed: int = 42, **settings) -> DataFrame:
    """The documents with their own columns, each as many times as the mix takes it."""
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_own")
    rows = documents.select(own, "doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                    seed, **settings)
    # Rows that agree on id, source and size are told apart by a number.
    key = F.xxhash64("doc_id", F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull(), "size")
    among = Window.partitionBy("_key").orderBy("_key")
    numbered = [df.withColumn("_key", key).withColumn("_number", F.row_number().over(among))
                for df in (rows, plan)]
    return (numbered[0].select("_own", "_key", "_number")
            .join(numbered[1].select("_key", "_number", "copies"), ["_key", "_number"])
            .where("copies > 0").select("_own", F.explode(F.sequence(F.lit(1), "copies")))
            .select("_own.*"))
