"""Base-station reports over position and data-session records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.records import hour_start
from logsmith.operators import aggregate as agg
from logsmith.operators.asof import with_latest
from logsmith.operators.sketches import approx_distinct
from logsmith.operators.topk import top_k_per_group
from logsmith.session import checkpoint_root
from logsmith.sources.lines import LINE_KEY, distinct_lines
from logsmith.sources.records import (position_fields, read_station_positions,
                                      read_station_traffic, traffic_fields)


def _records(fields: DataFrame, columns, where=None, once=True) -> DataFrame:
    """Typed records with only ``columns``; ``once=False`` for set-valued reports.

    ``fields`` holds the per-line typed fields (empty lines are no records).
    Copies of a line are dropped on the line key after projecting, so the
    shuffle carries only the report's columns.
    """
    rows = fields.where(F.col("value") != "")
    if where is not None:
        rows = rows.where(where)
    if not once:
        return rows.select(*columns)
    return distinct_lines(rows.select(*LINE_KEY, *columns)).select(*columns)


def _positions(lines: DataFrame, columns, where=None, once=True) -> DataFrame:
    return _records(position_fields(lines), columns, where, once)


def _traffic(lines: DataFrame, columns, where=None, once=True) -> DataFrame:
    return _records(traffic_fields(lines), columns, where, once)


def positions_by_station_hour(pos_lines: DataFrame) -> DataFrame:
    """Position records per station and hour (ts truncated to the hour)."""
    rows = _positions(pos_lines, ["loc", "ts"],
                      where=F.col("loc").isNotNull() & F.col("ts").isNotNull())
    return agg.group_count(rows.select("loc", hour_start(F.col("ts")).alias("hour")),
                           ["loc", "hour"], "records")


def unique_users_by_station(pos_lines: DataFrame) -> DataFrame:
    rows = _positions(pos_lines, ["loc", "imsi"],
                      where=F.col("loc").isNotNull() & F.col("imsi").isNotNull(), once=False)
    return agg.group_distinct(rows, ["loc"], "imsi", "users")


def approx_unique_users_by_station(pos_lines: DataFrame) -> DataFrame:
    rows = _positions(pos_lines, ["loc", "imsi"],
                      where=F.col("loc").isNotNull() & F.col("imsi").isNotNull(), once=False)
    return approx_distinct(rows, ["loc"], "imsi", "users")


def stations_per_user(pos_lines: DataFrame) -> DataFrame:
    """Distinct stations (0 when none is known) and records per user."""
    rows = _positions(pos_lines, ["imsi", "loc"], where=F.col("imsi").isNotNull())
    return rows.groupBy("imsi").agg(F.count_distinct("loc").alias("stations"),
                                    F.count(F.lit(1)).alias("records"))


def top_stations_per_user(pos_lines: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k stations with the most position records; ties by loc."""
    rows = _positions(pos_lines, ["imsi", "loc"],
                      where=F.col("imsi").isNotNull() & F.col("loc").isNotNull())
    counts = agg.group_count(rows, ["imsi", "loc"], "records")
    top = top_k_per_group(counts, ["imsi"], [F.desc("records"), F.asc("loc")], k, rank="rank")
    return top.select("imsi", F.col("rank").cast("int"), "loc", "records")


def sessions_by_host(net_lines: DataFrame) -> DataFrame:
    """Data-session records and distinct users per requested host text."""
    rows = _traffic(net_lines, ["url", "imsi"], where=F.col("url").isNotNull())
    return rows.groupBy("url").agg(F.count(F.lit(1)).alias("records"),
                                   F.count_distinct("imsi").alias("users"))


def records_by_status(pos_lines: DataFrame) -> DataFrame:
    """Position records per status value; unreadable codes form the null row."""
    return agg.group_count(_positions(pos_lines, ["status"]), ["status"], "records")


def active_users_by_hour(pos_lines: DataFrame, net_lines: DataFrame) -> DataFrame:
    """Distinct users with a position or a data-session record in each hour."""
    cond = F.col("imsi").isNotNull() & F.col("ts").isNotNull()
    both = (_positions(pos_lines, ["imsi", "ts"], where=cond, once=False)
            .unionByName(_traffic(net_lines, ["imsi", "ts"], where=cond, once=False)))
    hours = both.select("imsi", hour_start(F.col("ts")).alias("hour"))
    return agg.group_distinct(hours, ["hour"], "imsi", "users")


def station_rejects(pos_lines: DataFrame, net_lines: DataFrame) -> DataFrame:
    """Position and data-session lines with a problem, with the first reason."""
    def flagged(rows, source, extra):
        reason = (F.when(F.col("value") == "", "empty")
                  .when(F.size("_parts") < 5, "fields")
                  .when(F.col("ts").isNull(), "time"))
        reason = extra(reason)
        return rows.select(F.lit(source).alias("source"), *LINE_KEY, "value",
                           reason.alias("reason"))

    pos = flagged(position_fields(pos_lines), "pos",
                  lambda r: r.when(~F.coalesce(F.col("status").between(0, 3), F.lit(False)),
                                   "status"))
    net = flagged(traffic_fields(net_lines), "net",
                  lambda r: r.when(F.col("url").isNull(), "url"))
    return distinct_lines(pos.unionByName(net).where(F.col("reason").isNotNull()))


__all__ = [
    "read_station_positions", "read_station_traffic", "positions_by_station_hour",
    "unique_users_by_station", "approx_unique_users_by_station", "stations_per_user",
    "top_stations_per_user", "sessions_by_host", "records_by_status",
    "active_users_by_hour", "station_rejects", "handovers_by_station_pair",
]


def handovers_by_station_pair(pos_lines: DataFrame) -> DataFrame:
    """Moves from one station to another between a user's consecutive records of a day.

    Records are ordered by time, then file and offset; a move is counted for
    each consecutive pair on the same day whose stations differ, per ordered
    (from_loc, to_loc) pair. A user-day is split into hour blocks: the next
    record is found by a window inside the block, and the last record of a
    block looks ahead to the first record of the day's next non-empty block.
    """
    from pyspark.sql import Window

    recs = (read_station_positions(pos_lines)
            .where(F.col("imsi").isNotNull() & F.col("loc").isNotNull() & F.col("ts").isNotNull())
            .select("imsi", "loc", "ts", "file", "line_offset",
                    F.to_date("ts").alias("_day"), F.hour("ts").alias("_block")))
    order = ["ts", "file", "line_offset"]
    in_block = Window.partitionBy("imsi", "_day", "_block").orderBy(*order)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both windows share the block partitioning and order, so one sort serves them.
    scanned = recs.select("*", F.lead("loc").over(in_block).alias("_next_in_block"),
                          F.first("loc").over(whole_block).alias("_first_loc"))
    blocks = scanned.select("imsi", "_day", "_block", "_first_loc").distinct()
    ahead = blocks.select(
        "imsi", "_day", "_block",
        F.lead("_first_loc").over(Window.partitionBy("imsi", "_day").orderBy("_block"))
        .alias("_next_block_loc"))
    moves = (scanned.join(ahead, ["imsi", "_day", "_block"])
             .select(F.col("loc").alias("from_loc"),
                     F.coalesce("_next_in_block", "_next_block_loc").alias("to_loc")))
    return agg.count_where(moves, ["from_loc", "to_loc"],
                           F.col("to_loc").isNotNull() & (F.col("to_loc") != F.col("from_loc")),
                           "handovers")


def station_load_forecast(pos_lines: DataFrame) -> DataFrame:
    """Position records per station and hour of the latest day, and what was to be expected.

    A station's usual load at an hour is its daily load times the hour's share of all
    records. The forecast moves from there towards the station's own mean at that hour, the
    more so the more records it has and the more stations differ in their daily course beyond
    chance. Hours without records count as 0. Stations without an earlier record have no rows.
    """
    checkpoint_root(pos_lines.sparkSession)
    counts = positions_by_station_hour(pos_lines).withColumn("_day", F.to_date("hour")).checkpoint()
    first, latest = counts.agg(F.min("_day"), F.max("_day")).first()
    days = max((latest - first).days, 1) if latest else 1
    day = F.lit(latest).cast("date")
    past = counts.where(F.col("_day") < day).groupBy("loc", F.hour("hour").alias("_hour")).agg(
        F.sum("records").alias("_seen")).checkpoint()
    by_hour = dict(past.groupBy("_hour").agg(F.sum("_seen")).collect())  # 24 rows at most
    shares = F.array(*[F.lit(by_hour.get(hour, 0) / max(sum(by_hour.values()), 1)) for hour in range(24)])
    hours = (past.groupBy("loc").agg(F.sum("_seen").alias("_all"))
             .select("loc", "_all", F.posexplode(shares).alias("_hour", "_share"))
             .join(past, ["loc", "_hour"], "left")
             .select("loc", "_hour", F.coalesce("_seen", F.lit(0)).alias("_seen"),
                     (F.col("_all") * F.col("_share")).alias("_usual")))
    # Chance alone makes counts vary by their expected value; the rest is the stations' own course.
    beyond = F.sum((F.col("_seen") - F.col("_usual")) ** 2 - F.col("_usual"))
    own = max(hours.agg(F.try_divide(beyond, F.sum(F.col("_usual") ** 2))).first()[0] or 0.0, 0.0)
    forecast = F.col("_usual") / days * (1 + own * F.col("_seen")) / (1 + own * F.col("_usual"))
    now = counts.where(F.col("_day") == day).select("loc", F.hour("hour").alias("_hour"), "records")
    return (hours.join(now, ["loc", "_hour"], "left")
            .select("loc", F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), "_hour",
                                                F.lit(0), F.lit(0)).alias("hour"),
                    F.coalesce("records", F.lit(0).cast("bigint")).alias("records"),
                    forecast.alias("forecast")))


def sessions_with_last_position(net_lines: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Every data session with the station and time where its user was last seen before.

    A position in the same second counts, of several the smallest station. Sessions of
    unknown users or times, and those before the user's first position, have nulls.
    """
    sessions = read_station_traffic(net_lines).select(*LINE_KEY, "imsi", "loc", "ts", "url")
    seen = (_positions(pos_lines, ["imsi", "ts", "loc"], where=F.col("loc").isNotNull(), once=False)
            .distinct().groupBy("imsi", "ts").agg(F.min("loc").alias("loc"))
            .select("imsi", "ts", F.struct("loc", "ts").alias("last")))
    found = with_latest(sessions, seen, "imsi", ["ts"], hour_start(F.col("ts")), "last")
    return found.select(*sessions.columns, F.col("last.loc").alias("last_loc"),
                        F.col("last.ts").alias("last_ts"))
