"""Fields of the combined access-log format and the keys derived from them.

The pattern spells whitespace out as an explicit class so that it means the same
thing in Java's regex engine (Spark) and in RE2: space, tab, LF, VT, FF and CR.
``\\z`` anchors at the very end of the text; ``$`` would also match in front of
a final line terminator in Java.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NS = r"[^ \t\n\x0B\f\r]"  # one non-whitespace character

# The combined log format: addr ident user [time] "method target protocol" status bytes
# "referer" "agent", optionally followed by more text (for example a request time).
_FIELDS = (
    rf'^({_NS}+) {_NS}+ ({_NS}+) \[([^\]]*)\] "({_NS}+) ({_NS}+)(?: ({_NS}+))?" '
    rf'([0-9]{{3}}) ({_NS}+) "([^"]*)" "([^"]*)"'
)
COMBINED_LOG_PATTERN = _FIELDS + r"(?: [^\n\r]*)?\z"

# A line that ends in the seconds the server took to answer, such as 0.123.
TIMED_LINE_PATTERN = _FIELDS + r" ([0-9]+\.[0-9]+)\z"
REQUEST_TIME_GROUP = 11

# Capture group of each field in COMBINED_LOG_PATTERN.
ACCESS_LOG_FIELDS = {
    "remote_addr": 1,
    "remote_user": 2,
    "time_local": 3,
    "method": 4,
    "request": 5,
    "protocol": 6,
    "status": 7,
    "body_bytes_sent": 8,
    "http_referer": 9,
    "http_user_agent": 10,
}

# English month abbreviations, in calendar order, as written in log timestamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# dd/MMM/yyyy:HH:mm:ss followed by a space and a signed four-digit zone offset.
LOG_TIME_PATTERN = (
    r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:"
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-][0-9]{4}\z"
)

# Host of an absolute URL: scheme, optional user info, then the host up to a port or path.
REFERRER_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"

SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def is_access_line(value: Column, pattern: str = COMBINED_LOG_PATTERN) -> Column:
    """True when the whole line matches the log pattern (never null for a non-null line)."""
    return value.rlike(pattern)


def access_field(value: Column, name: str, pattern: str = COMBINED_LOG_PATTERN) -> Column:
    """Text of one log field; callers guard it with :func:`is_access_line`."""
    text = F.regexp_extract(value, pattern, ACCESS_LOG_FIELDS[name])
    if name == "status":
        # '' when the line does not match; digits otherwise.
        return text.try_cast("int")
    if name == "protocol":
        # The protocol group is optional; an absent group extracts as ''.
        return F.when(text != "", text)
    return text


def matched_groups(value: Column, pattern: str = COMBINED_LOG_PATTERN) -> Column:
    """All ten groups of a line from one regex evaluation.

    Element i is group i. A line never holds an LF (it is the line separator),
    so a match is rewritten to the groups joined by LF and split again; one
    rewrite is about twice as fast as three or more separate extractions. A line
    that does not match is left as it is and splits into one element, so every
    group reads as null. A value that does hold an LF is extracted group by
    group instead (all '' when it does not match).
    """
    count = max(ACCESS_LOG_FIELDS.values())
    template = "".join(f"\n${i}" for i in range(1, count + 1))
    joined = F.split(F.regexp_replace(value, F.lit(pattern), F.lit(template)), "\n")
    one_by_one = F.array(F.lit(""), *[F.regexp_extract(value, pattern, i)
                                      for i in range(1, count + 1)])
    return F.when(F.instr(value, "\n") == 0, joined).otherwise(one_by_one)


# Fields whose group is never empty on a matching line: a non-empty extraction of
# one of them proves the line matched, so no separate pattern test is needed.
NON_EMPTY_FIELDS = ("remote_addr", "remote_user", "method", "request", "status",
                    "body_bytes_sent")


def groups_matched(groups: Column) -> Column:
    """True when :func:`matched_groups` came from a matching line."""
    return (F.size(groups) == max(ACCESS_LOG_FIELDS.values()) + 1) & (F.get(groups, 1) != "")


def group_field(groups: Column, name: str) -> Column:
    """One field from :func:`matched_groups`, typed as :func:`access_field` types it."""
    text = F.get(groups, ACCESS_LOG_FIELDS[name])
    if name == "status":
        return text.try_cast("int")
    if name == "protocol":
        return F.when(text != "", text)
    return text


def url_of(request: Column) -> Column:
    """The request target cut before its first '?', unless the '?' comes first."""
    return F.when(F.instr(request, "?") > 1, F.substring_index(request, "?", 1)).otherwise(request)


def hour_of(time_local: Column) -> Column:
    """'yyyyMMddHH' on the log's own wall clock, or null when the time is not real.

    The zone offset is deliberately not applied, so servers writing different
    offsets share keys by wall clock. The key is cut from the text and the date
    checked with integer arithmetic (day within its month's length), so no
    session time zone or daylight-saving gap can move it.
    """
    shape_ok = time_local.rlike(LOG_TIME_PATTERN)
    year = F.substring(time_local, 8, 4).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(time_local, 4, 3))
    day = F.substring(time_local, 1, 2).cast("int")
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month.cast("int"), F.lit(1))))
    real = (year >= 1) & (day >= 1) & (day <= month_days)
    key = F.concat(F.substring(time_local, 8, 4), F.lpad(month.cast("string"), 2, "0"),
                   F.substring(time_local, 1, 2), F.substring(time_local, 13, 2))
    return F.when(shape_ok, F.when(real, key))


def instant_of(time_local: Column, hour: Column) -> Column:
    """Epoch seconds of a log time whose ``hour`` key is known (null where that is null).

    The written offset is taken as it stands, also one that no time zone has.
    """
    def number(text: Column, start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("bigint")

    date = F.make_date(*[number(hour, *at).cast("int") for at in ((1, 4), (5, 2), (7, 2))])
    clock = (number(hour, 9, 2) * 3600 + number(time_local, 16, 2) * 60 + number(time_local, 19, 2))
    offset = number(time_local, 23, 2) * 3600 + number(time_local, 25, 2) * 60
    sign = F.when(F.substring(time_local, 22, 1) == "-", -1).otherwise(1)
    return F.unix_date(date).cast("bigint") * 86400 + clock - sign * offset


def bytes_of(body_bytes_sent: Column) -> Column:
    """Response size as a 64-bit integer: optional sign then ASCII digits, else null."""
    return F.when(
        body_bytes_sent.rlike(SIGNED_INTEGER_PATTERN),
        body_bytes_sent.try_cast("bigint"),
    )


def referrer_domain_of(http_referer: Column) -> Column:
    """Lower-cased host of the referring URL, without user or port; '-' when none."""
    host = F.regexp_extract(http_referer, REFERRER_HOST_PATTERN, 1)
    return F.when(host != "", F.lower(host)).otherwise(F.lit("-"))
