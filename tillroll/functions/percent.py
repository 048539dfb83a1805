"""Exact percentages and their text labels.

A percentage ``n / d x 100`` is rounded half away from zero to two places
without ever passing through a double or a rounded intermediate quotient:
in hundredths it is ``sign(n) x sign(d) x ((|n| x 20000 + |d|) div (2|d|))``,
where ``div`` is exact integral division.  This keeps 14.375 -> 14.38 and
12.344951 -> 12.34, which double arithmetic or a two-step decimal division
gets wrong.  A zero divisor gives NULL rather than an error, so one free item
cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import PERCENT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quotient_hundredths(numerator: Column | str, denominator: Column | str, times: int = 1) -> Column:
    """``numerator / denominator x times`` in whole hundredths, exact, half away from zero; NULL for a zero divisor."""
    n, d = _col(numerator), _col(denominator)
    # Decimal factors, so that large whole-number totals cannot overflow.
    scale, two = F.lit(200 * times).cast(f"decimal({len(str(200 * times))},0)"), F.lit(2).cast("decimal(1,0)")
    # Spark's ``div``: exact integral division, also for decimals.
    magnitude = F.call_function("div", F.abs(n) * scale + F.abs(d), F.abs(d) * two)
    sign = F.signum(n).cast("int") * F.signum(d).cast("int")
    return F.when(d != 0, magnitude * sign)


def percent_hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator x 100`` in whole hundredths (bigint), exact, half away from zero."""
    return quotient_hundredths(numerator, denominator, 100)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """The percentage as ``decimal(18,2)``; NULL for a NULL input or a zero divisor."""
    return (percent_hundredths(numerator, denominator).cast("decimal(20,0)") / 100).cast(PERCENT)


def percent_text(pct: Column | str) -> Column:
    """Plain text of a two-place percentage: two decimals, leading '-', no separators."""
    return _col(pct).cast(PERCENT).cast("string")


def percent_label(pct: Column | str, suffix: str = "%") -> Column:
    """``'45.10%'``; NULL when the percentage is NULL."""
    return F.concat(percent_text(pct), F.lit(suffix))


def percent_label_or_bare(pct: Column | str, suffix: str = "%") -> Column:
    """``'45.10%'``, or the bare suffix when the percentage is NULL (NULL read as empty text)."""
    return F.concat(F.coalesce(percent_text(pct), F.lit("")), F.lit(suffix))


def change_label(current: Column | str, previous: Column | str) -> Column:
    """Change from ``previous`` to ``current`` as ``'3.77%'``.

    The label is the bare ``'%'`` when there is no previous value, either value
    is NULL, or the previous value is 0.
    """
    cur, prev = _col(current), _col(previous)
    return percent_label_or_bare(percent(cur - prev, prev))
