"""Exact percentages, labels, month names and date rebuilding."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    canonical_text,
    change_label,
    month_from_name,
    percent,
    percent_label,
    percent_label_or_bare,
    purchase_day,
)


def _one(spark, expr, schema, values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "n, d, expected",
    [
        ("23", "160", Decimal("14.38")),  # 14.375 rounds half up, not to 14.37 as a double would
        ("-23", "160", Decimal("-14.38")),  # half away from zero
        ("12344951", "100000000", Decimal("12.34")),  # no double rounding through 12.345
        ("1", "3", Decimal("33.33")),
        ("2", "3", Decimal("66.67")),
        ("0", "5", Decimal("0.00")),
        ("5", "0", None),  # a zero divisor gives NULL, not an error
        ("123456", "1", Decimal("12345600.00")),
    ],
)
def test_percent_is_exact(spark, n, d, expected):
    value = _one(spark, percent("n", "d"), "n decimal(28,0), d decimal(28,0)", (Decimal(n), Decimal(d)))
    assert value == expected


def test_percent_of_null_is_null(spark):
    assert _one(spark, percent("n", "d"), "n decimal(28,0), d decimal(28,0)", (None, Decimal(3))) is None


def test_change_label_of_totals_near_the_limit_of_whole_numbers(spark):
    assert _one(spark, change_label("n", "d"), "n bigint, d bigint", (9 * 10**18, 6 * 10**18)) == "50.00%"


@pytest.mark.parametrize(
    "cost, price, label",
    [("1.50", "4.00", "62.50 %"), ("0", "5", "100.00 %"), ("12", "10", "-20.00 %"), ("1", "0", " %")],
)
def test_unit_margin_label_has_a_space_and_no_width_limit(spark, cost, price, label):
    pct = percent(F.col("p") - F.col("c"), "p")
    value = _one(spark, percent_label_or_bare(pct, " %"), "c decimal(18,2), p decimal(18,2)", (Decimal(cost), Decimal(price)))
    assert value == label


def test_margin_label_is_null_for_null_margin(spark):
    assert _one(spark, percent_label(percent("n", "d")), "n decimal(28,0), d decimal(28,0)", (Decimal(1), Decimal(0))) is None
    assert _one(spark, percent_label(percent("n", "d")), "n decimal(28,0), d decimal(28,0)", (Decimal(451), Decimal(1000))) == "45.10%"


@pytest.mark.parametrize(
    "cur, prev, label",
    [
        (160, 137, "16.79%"),
        (137, 160, "-14.38%"),
        (1156, 1114, "3.77%"),
        (69784, 1156, "5936.68%"),
        (15, 10, "50.00%"),
        (10, None, "%"),
        (None, 10, "%"),
        (10, 0, "%"),
    ],
)
def test_change_label(spark, cur, prev, label):
    value = _one(spark, change_label("cur", "prev"), "cur bigint, prev bigint", (cur, prev))
    assert value == label


@pytest.mark.parametrize(
    "name, number",
    [("November", 11), ("november", 11), ("Nov", 11), ("NOVEMBER", 11), ("November ", 11), (" nov", 11),
     ("May", 5), ("sept", None), ("11", None), ("", None), (None, None)],
)
def test_month_from_name(spark, name, number):
    assert _one(spark, month_from_name("m"), "m string", (name,)) == number


@pytest.mark.parametrize(
    "day, month, year, expected",
    [
        (26, "November", 2013, "2013-11-26"),
        (26, " nov", 2013, "2013-11-26"),
        (29, "February", 2016, "2016-02-29"),
        (29, "February", 2015, None),
        (31, "February", 2013, None),
        (31, "April", 2014, None),
        (0, "May", 2014, None),
        (None, "May", 2014, None),
        (1, "May", None, None),
        (1, "Mai", 2014, None),
    ],
)
def test_purchase_day(spark, day, month, year, expected):
    value = _one(spark, purchase_day("d", "m", "y"), "d int, m string, y int", (day, month, year))
    assert (str(value) if value else None) == expected


def test_canonical_text():
    assert canonical_text(" Ostrévia ") == "ostrévia"
    assert canonical_text("M") == canonical_text("m") == canonical_text(" M")
    assert canonical_text(None) is None
