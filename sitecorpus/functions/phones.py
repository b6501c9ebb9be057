"""Swedish phone numbers: candidate pattern, validation and standard format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import digits_only, utrim

# A candidate: +46 or 0, an optional space, 1-3 digits, then 2-4 groups of
# 2-3 digits, each optionally led by white space or a hyphen.  No boundaries.
PHONE_PATTERN = "(?U)((?:\\+46|0)\\s?\\d{1,3}(?:[\\s-]?\\d{2,3}){2,4})"


def national_digits(raw: Column) -> Column:
    """Digits of a number with a leading country code 46 (not followed by 0) turned into 0."""
    d = digits_only(raw)
    return F.when(d.startswith("46") & ~d.startswith("460"), F.concat(F.lit("0"), F.substring(d, 3, 1 << 20))).otherwise(d)


def format_phone(col: Column) -> Column:
    """Standard Swedish layout of a phone number; numbers that do not fit stay as written, trimmed.

    ``07`` mobile numbers of 10 digits become ``07d-ddd dd dd``; Stockholm ``08``
    numbers of 9 or 10 digits become ``08-ddd dd d…``; any other 10 or 11 digit
    number led by ``0`` becomes ``0dd-ddd dd d…``.  The last group takes the
    remaining digits, so no digit is lost.
    """
    raw = utrim(col)
    d = national_digits(raw)
    n = F.length(d)

    def part(start, length=None):
        return F.substring(d, start, length if length is not None else 1 << 20)

    mobile = F.concat(part(1, 3), F.lit("-"), part(4, 3), F.lit(" "), part(7, 2), F.lit(" "), part(9, 2))
    stockholm = F.concat(F.lit("08-"), part(3, 3), F.lit(" "), part(6, 2), F.lit(" "), part(8))
    generic = F.concat(part(1, 3), F.lit("-"), part(4, 3), F.lit(" "), part(7, 2), F.lit(" "), part(9))
    usable = d.startswith("0") & (n >= 8) & (n <= 11)
    return (
        F.when(~usable, raw)
        .when(d.startswith("07") & (n == 10), mobile)
        .when(d.startswith("08") & n.isin(9, 10), utrim(stockholm))
        .when(n >= 10, utrim(generic))
        .otherwise(raw)
    )


def is_valid_phone(candidate: Column) -> Column:
    """8 to 11 national digits, not all zero."""
    d = national_digits(utrim(candidate))
    return (F.length(d) >= 8) & (F.length(d) <= 11) & d.rlike("[1-9]")


def phones_in_text(text: Column) -> Column:
    """Sorted distinct formatted numbers of the valid candidates in ``text``."""
    cands = F.regexp_extract_all(text, F.lit(PHONE_PATTERN), 1)
    valid = F.filter(cands, is_valid_phone)
    return F.array_sort(F.array_distinct(F.transform(valid, format_phone)))
