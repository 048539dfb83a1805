"""Segments, target groups and profit changes on hand-made rows with hand-made results. All values are made up for the test."""

from __future__ import annotations

import math
from decimal import Decimal

from tests.builders import bands, sale, sales
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.customers import product_target_groups, segment_ranking, trait_relevance
from tillroll.operators.reports import annual_totals, profit_change_drivers

YOUTH, ADULTS, SENIORS = "Youth (<25)", "Adults (35-64)", "Seniors (64+)"


def test_every_level_adds_up_and_ties_share_a_rank(spark):
    rows = [
        sale(Order_Quantity=5, Country="A"), sale(Order_Quantity=5, Country="B"), sale(Order_Quantity=3, Country=None),
        sale(Order_Quantity=None, Country="C"), sale(Order_Quantity=4, Country="A", Customer_Gender=None, Year=2014), sale(Year=None),
    ]
    clean = clean_sales(sales(spark, rows))
    found = segment_ranking(clean).collect()
    profits = {row["Year"]: row["Annual_Profit"] for row in annual_totals(clean).collect() if row["Year"]}
    levels = {row["Segment_By"] for row in found}
    assert len(levels) == 7
    for level in levels:
        for year, profit in profits.items():
            assert sum(r["Profit"] or 0 for r in found if r["Segment_By"] == level and r["Year"] == year) == profit
    countries = {r["Country"]: (r["Profit"], r["Profit_Rank"]) for r in found if r["Segment_By"] == "Country" and r["Year"] == 2013}
    assert countries == {"A": (5, 1), "B": (5, 1), None: (3, 3), "C": (None, 4)}
    genders = [(r["Customer_Gender"], r["Units"]) for r in found if r["Segment_By"] == "Customer_Gender" and r["Year"] == 2014]
    assert genders == [(None, 4)]


def test_affinity_is_rounded_at_the_half_and_ties_are_settled(spark):
    rows = [
        # 800 units in all, 500 to adults: adults' share of P is 1/1, of all 5/8, so 160.00.
        sale(Product="P", Order_Quantity=100), sale(Product="Q", Order_Quantity=400),
        sale(Product="Q", Order_Quantity=300, Age_Group=YOUTH, Customer_Age=20),
        sale(Product="R", Order_Quantity=0), sale(Product="R", Order_Quantity=None, Age_Group=YOUTH),
        sale(Product="P", Order_Quantity=0, Age_Group=SENIORS), sale(Product=None), sale(Age_Group="adults (35-64)"),
    ]
    found = {(r["Product"], r["Age_Group"]): (r["Units"], r["Affinity"], r["Is_Target"]) for r in
             product_target_groups(clean_sales(sales(spark, rows)), bands(spark)).collect()}
    assert found == {
        ("P", ADULTS): (100, Decimal("160.00"), True), ("P", SENIORS): (0, None, False),
        ("Q", ADULTS): (400, Decimal("91.43"), False), ("Q", YOUTH): (300, Decimal("114.29"), True),
        ("R", ADULTS): (0, None, False), ("R", YOUTH): (0, None, False),
    }
    # 1 of 1 against 32 of 33, and 31 of 32: 103.125 and 99.902...; equal shares tie on units, then on the name.
    rows = [sale(Product="S"), sale(Product="T", Order_Quantity=31), sale(Product="T", Age_Group=YOUTH)]
    found = {(r["Product"], r["Age_Group"]): r["Affinity"] for r in product_target_groups(clean_sales(sales(spark, rows)), bands(spark)).collect()}
    assert found["S", ADULTS] == Decimal("103.13")
    rows = [sale(Product=p, Age_Group=a) for p in "UV" for a in (YOUTH, ADULTS)]
    found = product_target_groups(clean_sales(sales(spark, rows)), bands(spark)).where("Is_Target").collect()
    assert [(r["Age_Group"], r["Affinity"]) for r in found] == [(ADULTS, 100)] * 2


def test_effects_add_up_with_new_and_dropped_products(spark):
    rows = [
        sale(Year=2011, Product="P", Order_Quantity=3, Unit_Cost=1, Unit_Price=2),
        sale(Year=2011, Product="Old", Order_Quantity=2, Unit_Cost=1, Unit_Price=4),
        sale(Year=2013, Product="P", Order_Quantity=4, Unit_Cost=2, Unit_Price=5),
        sale(Year=2013, Product=None, Order_Quantity=1, Unit_Cost=1, Unit_Price=3),
        sale(Year=2013, Product="P", Unit_Cost=None), sale(Year=None),
        sale(Year=2014, Product="P", Order_Quantity=1, Unit_Cost=2, Unit_Price=5), sale(Year=2014, Product="Free", Order_Quantity=0),
    ]
    found = {tuple(row)[:2]: [str(v) for v in tuple(row)[2:]] for row in profit_change_drivers(clean_sales(sales(spark, rows))).collect()}
    assert found == {
        (2013, "P"): ["12", "9.00", "1.00", "12.00", "-4.00"],
        (2013, "Old"): ["0", "-6.00", "-6.00", "0.00", "0.00"],
        (2013, None): ["2", "2.00", "2.00", "0.00", "0.00"],
        (2014, "P"): ["3", "-9.00", "-9.00", "0.00", "0.00"],
        (2014, None): ["0", "-2.00", "-2.00", "0.00", "0.00"],
        (2014, "Free"): ["0", "0.00", "0.00", "0.00", "0.00"],
    }


def test_quotients_are_rounded_half_away_from_zero(spark):
    # Revenue 1 for 8 units, then 1 unit: 0.125 at the old price.
    rows = [sale(Year=2011, Order_Quantity=8, Unit_Price="0.13", Unit_Cost="0.13"), sale(Year=2012, Order_Quantity=1, Unit_Price=2, Unit_Cost=2)]
    row = profit_change_drivers(clean_sales(sales(spark, rows))).first()
    assert (row["Price_Effect"], row["Cost_Effect"], row["Volume_Effect"]) == (Decimal("1.87"), Decimal("-1.87"), 0)


def test_association_between_none_and_full(spark):
    def rows(pairs):
        return sales(spark, [sale(Customer_Gender=g, Product=p, State=None) for g, p in pairs])

    full = {r["Trait"]: r for r in trait_relevance(rows([("M", "A"), ("m ", "a"), ("F", "B"), ("F", "B")] * 5)).collect()}
    assert (full["Customer_Gender"]["Lines"], full["Customer_Gender"]["Trait_Values"]) == (20, 2)
    assert math.isclose(full["Customer_Gender"]["Association"], 1)
    assert full["Country"]["Association"] is None and "State" not in full  # one value says nothing; no value, no row
    none = {r["Trait"]: r["Association"] for r in trait_relevance(rows([(g, p) for g in "MF" for p in "AB"] * 3)).collect()}
    assert none["Customer_Gender"] == 0
    assert {r["Association"] for r in trait_relevance(rows([("M", "A")])).collect()} == {None}
