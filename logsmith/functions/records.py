"""Typed fields of delimited record lines (dwell and base-station layouts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN, Infinity and comma decimals are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd HH:mm:ss with in-range clock fields; the cast rejects dates that do not exist.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

INT32_PATTERN = r"^[+-]?[0-9]+\z"


def field(parts: Column, index: int) -> Column:
    """The index-th (0-based) split field, null when missing or empty."""
    value = F.get(parts, index)
    return F.when(value != "", value)


def decimal_of(text: Column) -> Column:
    """Double value of a decimal number text, surrounding spaces ignored; else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def int32_of(text: Column) -> Column:
    """Int value of an optional sign and ASCII digits within 32 bits; else null."""
    return F.when(text.rlike(INT32_PATTERN), text.try_cast("int"))


def local_time_of(text: Column) -> Column:
    """timestamp_ntz of an exact 'yyyy-MM-dd HH:mm:ss' naming a real date-time; else null."""
    return F.when(text.rlike(LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def hour_start(ts: Column) -> Column:
    """A timestamp_ntz cut down to the start of its hour, with no time zone involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_part(ts: Column) -> Column:
    """Day-part label of a local time: '00-09', '09-17' or '17-24'."""
    hour = F.hour(ts)
    return (
        F.when(hour < 9, F.lit("00-09"))
        .when(hour < 17, F.lit("09-17"))
        .when(hour.isNotNull(), F.lit("17-24"))
    )
