"""Typed readers for the delimited record layouts stored in line tables.

No quoting is applied and nothing is inferred: each layout declares its columns,
missing and empty fields are null and unparsable values are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmith.functions.records import decimal_of, field, int32_of, local_time_of
from logsmith.sources.lines import LINE_KEY, distinct_lines

DWELL_COLUMNS = ["imsi", "loc", "time", "timelength"]
POSITION_COLUMNS = ["imsi", "imei", "status", "loc", "ts"]
TRAFFIC_COLUMNS = ["imsi", "imei", "loc", "ts", "url"]


def dwell_fields(lines: DataFrame) -> DataFrame:
    """Per row: the pipe-split fields of a dwell line (imsi|loc|time|timelength)."""
    parts = F.split(F.col("value"), r"\|", -1)
    return lines.withColumns({
        "_parts": F.size(parts),
        "imsi": field(parts, 0),
        "loc": field(parts, 1),
        "time": field(parts, 2),
        "timelength": decimal_of(field(parts, 3)),
    })


def read_dwell(lines: DataFrame) -> DataFrame:
    """Dwell records, one per distinct non-empty line."""
    rows = dwell_fields(lines).where(F.col("value") != "")
    return distinct_lines(rows.select(*LINE_KEY, *DWELL_COLUMNS))


def _tab_fields(lines: DataFrame) -> DataFrame:
    # One trailing carriage return is not part of the record.
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    return lines.withColumn("_parts", F.split(text, "\t", -1))


def position_fields(lines: DataFrame) -> DataFrame:
    """Per row: imsi, imei, status, loc, ts of a tab-separated position line."""
    rows = _tab_fields(lines)
    p = F.col("_parts")
    return rows.withColumns({
        "imsi": field(p, 0), "imei": field(p, 1), "status": int32_of(field(p, 2)),
        "loc": field(p, 3), "ts": local_time_of(field(p, 4)),
    })


def traffic_fields(lines: DataFrame) -> DataFrame:
    """Per row: imsi, imei, loc, ts, url of a tab-separated data-session line."""
    rows = _tab_fields(lines)
    p = F.col("_parts")
    return rows.withColumns({
        "imsi": field(p, 0), "imei": field(p, 1), "loc": field(p, 2),
        "ts": local_time_of(field(p, 3)), "url": field(p, 4),
    })


def read_station_positions(lines: DataFrame) -> DataFrame:
    rows = position_fields(lines).where(F.col("value") != "")
    return distinct_lines(rows.select(*LINE_KEY, *POSITION_COLUMNS))


def read_station_traffic(lines: DataFrame) -> DataFrame:
    rows = traffic_fields(lines).where(F.col("value") != "")
    return distinct_lines(rows.select(*LINE_KEY, *TRAFFIC_COLUMNS))
