"""Column expressions shared by the operators.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice timestamps as written by the shop export: ISO-like, or US month/day with minutes.
INVOICE_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, formats=INVOICE_DATE_FORMATS) -> Column:
    """First format that parses wins; junk, empty and impossible dates give null."""
    c = col_(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def normalize_customer_id(c: str | Column) -> Column:
    """Trim and drop one trailing '.0' (an id that went through a float column)."""
    return F.regexp_replace(F.trim(col_(c)), r"\.0$", "")


def percent(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """100 * part / whole rounded half-up, 0 when whole is 0 or null."""
    ratio = F.try_divide(col_(part).cast("double") * 100.0, col_(whole).cast("double"))
    return F.coalesce(F.round(ratio, scale), F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null (never an ANSI division error)."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def array_str(c: str | Column, sep: str = ", ") -> Column:
    return F.concat_ws(sep, col_(c))


def ellipsize(c: str | Column, width: int) -> Column:
    """Keep text of at most ``width`` characters, else its first ``width`` plus '...'."""
    c = col_(c)
    return F.when(F.length(c) <= width, c).otherwise(F.concat(F.substring(c, 1, width), F.lit("...")))


def snapped(c: str | Column, places: int = 9) -> Column:
    """Round away floating-point noise before floor or half-even rounding.

    Sums of doubles depend on the order of addition, so a value that is
    mathematically 55 can arrive as 54.99999999999999; snapping to ``places``
    decimals first makes whole-unit results independent of that order.
    """
    return F.round(col_(c), places)
