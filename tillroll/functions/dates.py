"""Rebuilding the purchase date from its day, month-name and year parts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, lower case, with
# their month numbers.
MONTH_NUMBERS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

# Characters removed from both ends of a month name before it is looked up.
_BLANKS = " \t\n\r\f\v"


def month_from_name(month: Column | str) -> Column:
    """Month number of an English month name or abbreviation, in any case, trimmed; else NULL."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in MONTH_NUMBERS.items()))
    return F.try_element_at(names, F.lower(F.trim(m, F.lit(_BLANKS))))


def month_name(month: Column) -> Column:
    """English name of a month number, such as ``November``."""
    names = [name.capitalize() for name in list(MONTH_NUMBERS)[:12]]
    return F.get(F.array(*map(F.lit, names)), month - 1)


def purchase_day(day: Column | str = "Day", month: Column | str = "Month", year: Column | str = "Year") -> Column:
    """The calendar date ``day month-name year``, NULL if a part is NULL or unknown or the date does not exist."""
    d = F.col(day) if isinstance(day, str) else day
    y = F.col(year) if isinstance(year, str) else year
    m = month_from_name(month)
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(y, m, d, zero, zero, zero)
    return F.when(y.between(1, 9999), midnight.cast("date"))
