"""Email addresses: the address pattern, ``mailto:`` targets and XOR-obfuscated addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import utrim

# An ASCII local part, '@', a domain and a suffix of two or more letters.
EMAIL_PATTERN = "([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,})"


def mailto_target(href: Column) -> Column:
    """Text after the first ':' up to the first '?' of a ``mailto:`` href (any case), else NULL.

    The href is trimmed first; the target is neither validated nor lower-cased.
    """
    h = utrim(href)
    is_mailto = F.lower(h).startswith("mailto:")
    after = F.substring(h, F.instr(h, ":") + 1, 1 << 30)
    target = F.substring_index(after, "?", 1)
    return F.when(is_mailto & (target != ""), target)


def decode_cfemail(hexstr: Column) -> Column:
    """Decode a ``data-cfemail`` value: the first hex byte is a key XOR-ed with each later byte.

    Odd length, bad hex or fewer than two bytes give NULL.
    """
    ok = hexstr.rlike("^([0-9A-Fa-f]{2}){2,}$")
    key = F.conv(F.substring(hexstr, 1, 2), 16, 10).cast("int")
    n = (F.length(hexstr) / 2).cast("int")
    codes = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.chr(F.conv(F.substring(hexstr, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(key)),
    )
    return F.when(ok, F.array_join(codes, ""))
