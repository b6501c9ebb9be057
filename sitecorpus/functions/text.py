"""String helpers shared by the extraction jobs, all as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() knows it: ASCII controls 0x09-0x0D and
# 0x1C-0x20, NEL, no-break space and the Unicode space separators.
WS_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"


def utrim(col: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, "[^0-9]", "")


def split_trimmed(col: Column, pattern: str) -> Column:
    """Split on ``pattern``, trim the parts and drop the empty ones."""
    return F.filter(F.transform(F.split(col, pattern), utrim), lambda x: x != "")


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)
