"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and form
# feed. Vertical tab and no-break space stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column) -> Column:
    """Array of the tokens of a line, in order; empty for a blank line."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
