"""Text column helpers used by the document parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII white space, the
# separators U+001C..U+001F, NEL, no-break space and the Unicode spaces.
WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (Spark's trim strips spaces only)."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def unix_newlines(col: Column) -> Column:
    """Null text becomes empty and CRLF becomes LF."""
    return F.regexp_replace(F.coalesce(col, F.lit("")), "\r\n", "\n")


def lines(col: Column) -> Column:
    """Split a document into its lines (array, index 0 is line 1)."""
    return F.split(unix_newlines(col), "\n", -1)


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only line."""
    return F.regexp_like(col, F.lit(f"^{WS}*$"))


def normalize_name(col: Column) -> Column:
    """Lower-case; every run of characters that are not letters or digits becomes one space; trimmed."""
    spaced = F.regexp_replace(F.lower(col), "[^\\p{L}\\p{Nd}]+", " ")
    return F.regexp_replace(spaced, "^ +| +$", "")
