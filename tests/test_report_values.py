"""Reports whose values are worked out by hand; each unit costs 1 and sells at 2 unless a row says otherwise."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import bands, sale, sales
from tillroll.operators import reports as r
from tillroll.operators.cleaning import clean_sales

ADULTS, YOUTH = "Adults (35-64)", "Youth (<25)"


def _clean(spark, rows):
    return clean_sales(sales(spark, rows))


def _values(df, *columns):
    return [tuple(row[c] for c in columns) for row in df.select(*columns).collect()]


def test_first_and_last_year_of_a_product(spark):
    rows = [sale(Product="Rope", Year=2012, Order_Quantity=3), sale(Product="Rope", Year=2012, Order_Quantity=4)]
    rows += [sale(Product="Rope", Year=2015, Order_Quantity=None), sale(Product="Tent", Year=2014), sale(Product="Mug", Year=None)]
    got = r.product_first_sale_year(_clean(spark, rows))
    columns = "Product", "First_Year", "Last_Year", "First_Year_Units", "Last_Year_Units"
    assert sorted(_values(got, *columns)) == [("Rope", 2012, 2015, 7, None), ("Tent", 2014, 2014, 1, 1)]


def test_extremes_of_a_product(spark):
    rows = [sale(Unit_Cost=1, Unit_Price=4), sale(Unit_Cost=3, Unit_Price=5), sale(Unit_Cost=2, Unit_Price=0), sale(Unit_Cost=None)]
    got = r.product_margin_extremes(_clean(spark, rows))
    assert [tuple(row) for row in got.collect()] == [
        ("Test Bottle", *map(Decimal, ("0.00", "5.00", "1.00", "3.00", "40.00", "75.00")))
    ]


def test_category_growth_skips_years_without_sales(spark):
    rows = [sale(Year=2011, Order_Quantity=8), sale(Year=2013, Order_Quantity=9), sale(Year=2012, Product_Category="Boats")]
    got = r.category_year_growth(_clean(spark, rows))
    assert [tuple(row) for row in got.collect()] == [
        ("Boats", 2012, 1, 2, "%"), ("Trail Gear", 2011, 8, 16, "%"), ("Trail Gear", 2013, 9, 18, "12.50%"),
    ]


def test_genders_side_by_side(spark):
    rows = [sale(Order_Quantity=2), sale(Order_Quantity=3), sale(Customer_Gender="F", Order_Quantity=7), sale(Customer_Gender="f")]
    rows += [sale(Customer_Gender="F", Age_Group=YOUTH, Order_Quantity=4)]
    got = {row[0]: tuple(row)[1:] for row in r.gender_age_group_matrix(_clean(spark, rows)).collect()}
    assert got == {ADULTS: (7, 7, 5, 5), YOUTH: (4, 4, None, None)}


def test_best_products_of_groups_and_years(spark):
    rows = [sale(Product=name, Order_Quantity=n) for name, n in [("A", 5), ("B", 9), ("C", 7), ("D", 1), ("D", 3)]]
    rows += [sale(Product="A", Age_Group=YOUTH, Year=2014, Unit_Price=30), sale(Product="B", Age_Group=YOUTH, Year=2014, Order_Quantity=6)]
    rows += [sale(Product="Z", Age_Group="other", Year=None, Order_Quantity=99)]
    clean = _clean(spark, rows)
    sold = _values(r.top_products_per_age_group(clean, bands(spark)), "Age_Group", "Product", "Total_Quantity")
    assert sorted(sold) == [(ADULTS, "A", 5), (ADULTS, "B", 9), (ADULTS, "C", 7), (YOUTH, "A", 1), (YOUTH, "B", 6)]
    earned = _values(r.top_products_per_year(clean, 2), "Year", "Product", "Total_Profit")
    assert sorted(earned) == [(2013, "B", 9), (2013, "C", 7), (2014, "A", 29), (2014, "B", 6)]
