"""Dwell-time reports: longest stays per user and station or day-part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsmith.functions.records import day_part
from logsmith.operators import aggregate as agg
from logsmith.operators.topk import top_k_per_group
from logsmith.sources.lines import LINE_KEY, distinct_lines
from logsmith.sources.records import DWELL_COLUMNS, dwell_fields, read_dwell

def dwell_order():
    """Longest first, missing lengths after every number, then day-part label."""
    return [F.col("timelength").desc_nulls_last(), F.col("time").asc_nulls_last()]


def top_dwell_by_location(lines: DataFrame, k: int = 2) -> DataFrame:
    """The k longest dwell records of each (imsi, loc), as whole records."""
    top = top_k_per_group(read_dwell(lines), ["imsi", "loc"], dwell_order(), k)
    return top.select(*DWELL_COLUMNS)


def max_dwell_by_time(lines: DataFrame) -> DataFrame:
    """Longest dwell of each (imsi, time); null when every length is missing."""
    return agg.group_max(read_dwell(lines), ["imsi", "time"], "timelength", "maxtime")


def dwell_bags_by_location(lines: DataFrame) -> DataFrame:
    """All (time, timelength) of each (imsi, loc), longest first, with their number."""
    sort_key = [F.col("timelength").isNull(), -F.col("timelength"),
                F.col("time").isNull(), F.col("time")]
    bags = agg.group_rows(read_dwell(lines), ["imsi", "loc"], ["time", "timelength"],
                          sort_key, name="records")
    return bags.select("imsi", "loc", "records", F.size("records").cast("bigint").alias("n"))


def total_dwell_by_location(lines: DataFrame) -> DataFrame:
    """Summed dwell time (null when none is numeric) and record count per (imsi, loc)."""
    return read_dwell(lines).groupBy("imsi", "loc").agg(
        F.sum("timelength").alias("total_timelength"),
        F.count(F.lit(1)).alias("records"),
    )


def dwell_rejects(lines: DataFrame) -> DataFrame:
    """Dwell lines with a problem and the first reason: empty, fields or timelength."""
    rows = dwell_fields(lines)
    reason = (F.when(F.col("value") == "", "empty")
              .when(F.col("_parts") != 4, "fields")
              .when(F.col("timelength").isNull(), "timelength"))
    flagged = rows.select(*LINE_KEY, "value", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return distinct_lines(flagged)


def dwell_from_positions(positions: DataFrame) -> DataFrame:
    """Dwell records derived from position records.

    A user stays at a station from one position record until the user's next
    record of the same day (records at equal times are taken in file order);
    the last record of a day has no measured stay and adds 0 seconds. Stays are
    credited to the station and day-part where they start and summed per user,
    station, day-part and day, giving records in the dwell layout
    (``timelength`` in seconds), one per day like the dwell files.

    A user-day is split into hour blocks: the next record is found by a window
    inside the block, and the last record of a block looks ahead to the first
    record of the day's next non-empty block (a window over at most 24 blocks).
    """
    recs = (positions.where(F.col("imsi").isNotNull() & F.col("loc").isNotNull()
                            & F.col("ts").isNotNull())
            .select("imsi", "loc", "ts", "file", "line_offset",
                    F.to_date("ts").alias("_day"), F.hour("ts").alias("_block")))
    in_block = Window.partitionBy("imsi", "_day", "_block").orderBy("ts", "file", "line_offset")
    blocks = recs.groupBy("imsi", "_day", "_block").agg(F.min("ts").alias("_first"))
    ahead = blocks.select(
        "imsi", "_day", "_block",
        F.lead("_first").over(Window.partitionBy("imsi", "_day").orderBy("_block"))
        .alias("_next_block"))
    stays = (recs.withColumn("_next", F.lead("ts").over(in_block))
             .join(ahead, ["imsi", "_day", "_block"])
             .withColumn("_secs", F.coalesce(
                 F.timestamp_diff("SECOND", F.col("ts"),
                                  F.coalesce(F.col("_next"), F.col("_next_block"))),
                 F.lit(0))))
    return (stays.groupBy("imsi", "loc", day_part(F.col("ts")).alias("time"), "_day")
            .agg(F.sum("_secs").cast("double").alias("timelength"))
            .select("imsi", "loc", "time", "timelength"))


def unnest_bags(bags: DataFrame) -> DataFrame:
    """Flat records from bags of them: one row per element, with its place from 1."""
    return bags.select("imsi", "loc", F.posexplode("records").alias("_place", "_record")).select(
        "imsi", "loc", (F.col("_place") + 1).alias("position"), "_record.time", "_record.timelength")


def commuter_flows(lines: DataFrame, night: str = "00-09", day: str = "09-17") -> DataFrame:
    """Users per pair of the stations where they spend most of the night and of the day.

    Stays are summed per user, day-part and station and compared to the thousandth; of
    equal sums the smallest station wins. Users need records in both parts.
    """
    records = read_dwell(lines).where(F.col("time").isin(night, day))
    totals = (records.groupBy("imsi", "time", "loc")
              .agg(F.sum("timelength").alias("_total"), F.count("timelength").alias("_n"))
              .where((F.col("_n") > 0) & F.col("imsi").isNotNull() & F.col("loc").isNotNull()))
    longest = top_k_per_group(totals, ["imsi", "time"],
                              [F.round("_total", 3).desc(), F.col("loc").asc()], 1)
    nights = longest.where(F.col("time") == night).select("imsi", F.col("loc").alias("night_loc"))
    days = longest.where(F.col("time") == day).select("imsi", F.col("loc").alias("day_loc"))
    return agg.group_count(nights.join(days, "imsi"), ["night_loc", "day_loc"], "users")
