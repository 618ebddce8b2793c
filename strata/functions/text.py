"""Tokenisation of plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Vertical tab,
# no-break space, ideographic space and every other character belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokenize(text: Column) -> Column:
    """Array of the whitespace-separated tokens of ``text``; never an empty token."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
