"""Repairs of raw lines on hand-made rows: spellings, gaps, ties. All values are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.builders import bands, sale, sales
from tillroll.plans.repairs import completed_sales, harmonised_sales
from tillroll.schema import RAW_COLUMNS


def _job(spark, scratch, job, rows):
    # Ages, products and the like say which row is which, for the order of the lines is not kept.
    sales(spark, rows).write.parquet(f"{scratch}/sale_records.parquet")
    bands(spark).write.parquet(f"{scratch}/age_bands.parquet")
    return job(spark, scratch, f"{scratch}/out")


def test_labels_take_the_usual_spelling_and_gaps_are_filled(spark, scratch):
    rows = [
        sale(Day=1, Country="norvale"), sale(Day=2), sale(Day=3),
        sale(Day=4, Customer_Gender="f "), sale(Day=5, Customer_Gender="F"),  # a tie: the smallest wins
        sale(Day=6, Age_Group="seniors (64+)", Customer_Age=70),  # no line has the label as the bands spell it
        sale(Day=7, Age_Group=None, Customer_Age=24), sale(Day=8, Age_Group=None, Customer_Age=None),
        sale(Day=9, Country=None, State=" NORTH"), sale(Day=10, Country=None, State=None),
        sale(Day=11, State="Border"), sale(Day=12, State="Border", Country="Elsewhere"), sale(Day=13, State="border", Country=None),
        sale(Day=14, Product="Café"), sale(Day=15, Product="Café", Product_Category=None, Sub_Category=None),
        sale(Day=16, Product="Café", Sub_Category="Cups"),
        sale(Day=17, Product=None, Sub_Category=None), sale(Day=17, Product=None, Sub_Category=None),
    ]
    found = _job(spark, scratch, harmonised_sales, rows)
    assert found.columns == [*RAW_COLUMNS, "Repaired"]
    got = {row["Day"]: row for row in found.collect()}
    assert found.count() == len(rows)
    changes = {day: {c: row[c] for c in row["Repaired"]} for day, row in got.items() if row["Repaired"]}
    assert changes == {
        1: {"Country": "Norvale"}, 4: {"Customer_Gender": "F"}, 6: {"Age_Group": "Seniors (64+)"}, 7: {"Age_Group": "Youth (<25)"},
        9: {"Country": "Norvale", "State": "North"}, 13: {"State": "Border"},
        14: {"Product": "Café"}, 15: {"Product_Category": "Trail Gear"},
    }
    assert got[15]["Sub_Category"] is None and got[13]["Country"] is None and got[17]["Sub_Category"] is None


def test_lines_are_not_shuffled_for_their_labels(spark, scratch):
    plan = _job(spark, scratch, harmonised_sales, [sale()])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4 and "hashpartitioning" not in plan


def test_dates_and_unit_values_are_filled_from_what_is_known(spark, scratch):
    rows = [
        sale(Customer_Age=1, Day=31, Month="February"), sale(Customer_Age=2, Month=None, Date=None),
        sale(Customer_Age=3, Day=5, Unit_Cost=4), sale(Customer_Age=4, Day=5, Unit_Cost=3), sale(Customer_Age=5, Day=5, Unit_Cost=3),
        sale(Customer_Age=6, Day=7, Unit_Cost=None, Unit_Price=0),  # from the fifth; a free item stays free
        sale(Customer_Age=7, Day=2, Unit_Cost=None, Unit_Price=None),  # nothing earlier is known
        sale(Customer_Age=8, Day=5, Unit_Cost=None), sale(Customer_Age=9, Product="Other", Unit_Price=None),
        sale(Customer_Age=10, Product=None, Unit_Price=None), sale(Customer_Age=11, Day=6, Unit_Cost=8), sale(Customer_Age=12, Day=6, Unit_Cost=7),
        sale(Customer_Age=13, Day=6, Unit_Cost=None),  # a tie: the smallest
        sale(Customer_Age=14, Day=None, Unit_Cost=None, Date=dt.datetime(2013, 11, 5, 23, 59)),
        sale(Customer_Age=15, Day=None, Unit_Cost=None, Date=None),
    ]
    found = _job(spark, scratch, completed_sales, rows)
    assert found.columns == [*RAW_COLUMNS, "Filled"]
    got = {row["Customer_Age"]: [(c, str(row[c])) for c in row["Filled"]] for row in found.collect()}
    assert len(got) == len(rows) and {age: filled for age, filled in got.items() if filled} == {
        1: [("Day", "26"), ("Month", "November")],
        6: [("Unit_Cost", "7.00")], 7: [("Unit_Cost", "3.00"), ("Unit_Price", "2.00")], 8: [("Unit_Cost", "3.00")],
        13: [("Unit_Cost", "7.00")], 14: [("Day", "5"), ("Unit_Cost", "3.00")],
    }


def test_empty_tables(spark, scratch):
    for job in (harmonised_sales, completed_sales):
        assert _job(spark, f"{scratch}/{job.__name__}", job, []).count() == 0
