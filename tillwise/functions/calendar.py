"""Calendar expressions: England and Wales bank holidays by their standing rules.

Everything is a column expression over a date column, so a calendar of any
length is built and flagged inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's dayofweek: Sunday = 1, Monday = 2, ..., Saturday = 7.
_MONDAY, _TUESDAY, _SATURDAY, _SUNDAY = 2, 3, 7, 1


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of a year (the Meeus/Jones/Butcher computus)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def is_bank_holiday(date: str | Column) -> Column:
    """True on England and Wales bank holidays, weekend holidays moved to the next free weekday.

    New Year's Day, Good Friday, Easter Monday, the first and last Mondays of
    May, the last Monday of August, Christmas Day and Boxing Day.  One-off
    proclamations are not rules and are left to a holiday table.
    """
    d = F.col(date) if isinstance(date, str) else date
    dow, mon, day = F.dayofweek(d), F.month(d), F.dayofmonth(d)
    weekday = ~dow.isin(_SATURDAY, _SUNDAY)
    easter = easter_sunday(F.year(d))
    new_year = (mon == 1) & (((day == 1) & weekday) | (day.isin(2, 3) & (dow == _MONDAY)))
    good_friday = d == F.date_sub(easter, 2)
    easter_monday = d == F.date_add(easter, 1)
    early_may = (mon == 5) & (dow == _MONDAY) & (day <= 7)
    spring = (mon == 5) & (dow == _MONDAY) & (day >= 25)
    summer = (mon == 8) & (dow == _MONDAY) & (day >= 25)
    christmas = (mon == 12) & (
        (day.isin(25, 26) & weekday) | (day.isin(27, 28) & dow.isin(_MONDAY, _TUESDAY)))
    return new_year | good_friday | easter_monday | early_may | spring | summer | christmas
