"""Dotted IPv4 text to numbers and back.

Numbers are ``bigint`` in 0 .. 2^32-1: octets are unsigned, so addresses from
128.0.0.0 up get numbers from 2^31 up and sort correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three ASCII digits.
DOTTED_QUAD_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

_SHIFTS = (24, 16, 8, 0)


def _from_octets(octets: list[Column]) -> Column:
    total = F.lit(0).cast("bigint")
    for octet, shift in zip(octets, _SHIFTS):
        total = total + F.shiftleft(octet.cast("bigint"), shift)
    return total


def ip_number(text: Column) -> Column:
    """Strict parse: a*2^24+b*2^16+c*2^8+d for four octets 0..255, else null."""
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).cast("int") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    return F.when(text.rlike(DOTTED_QUAD_PATTERN) & in_range, _from_octets(octets))


def ip_text(number: Column) -> Column:
    """Canonical dotted form of an address number (no leading zeros); null for null."""
    octets = [F.shiftright(number, s).bitwiseAND(255).cast("string") for s in _SHIFTS]
    return F.when(number.isNotNull(), F.concat_ws(".", *octets))


def lenient_octets(text: Column) -> list[Column]:
    """Octets as a forgiving address codec reads them.

    Empty parts between dots are skipped and at most four parts are read. Each
    part is a 32-bit signed decimal integer kept as its low 8 bits (-1 gives 255,
    256 gives 0). From the first part that does not parse, or once parts run
    out, that octet and every later one is 0.
    """
    parts = F.filter(F.split(text, r"\.", -1), lambda p: p != "")
    octets = []
    alive = F.lit(True)
    for i in range(4):
        part = F.get(parts, i)
        value = part.try_cast("int")
        alive = alive & F.coalesce(part.rlike(r"^[+-]?[0-9]+\z") & value.isNotNull(), F.lit(False))
        octets.append(F.when(alive, value.bitwiseAND(255)).otherwise(F.lit(0)))
    return octets


def lenient_ip_number(text: Column) -> Column:
    """Address number from :func:`lenient_octets`; never null for non-null text."""
    return _from_octets(lenient_octets(text))


def slash16(number: Column) -> Column:
    """The /16 block of an address number, the bucket key of the range lookup."""
    return F.shiftright(number, 16)
