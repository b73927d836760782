"""IPv6 addresses in their text forms, without zone or brackets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP = "[0-9A-Fa-f]{1,4}"
_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# The last two groups may be written as a dotted IPv4 address.
DOTTED_TAIL_PATTERN = rf":{_OCTET}(\.{_OCTET}){{3}}\z"
FULL_PATTERN = rf"^{GROUP}(:{GROUP}){{7}}\z"
# '::' stands for one or more groups of zeros, so at most seven others are written.
SHORTENED_PATTERN = rf"^({GROUP}(:{GROUP})*)?::({GROUP}(:{GROUP})*)?\z"


def is_ipv6(text: Column) -> Column:
    """True for an IPv6 address; null for null."""
    plain = F.regexp_replace(text, DOTTED_TAIL_PATTERN, ":0:0")
    return plain.rlike(FULL_PATTERN) | (
        plain.rlike(SHORTENED_PATTERN) & (F.regexp_count(plain, F.lit(GROUP)) <= 7))
