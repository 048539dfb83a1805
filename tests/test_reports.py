"""Reports on hand-built rows: gaps, ties, one-sided groups, duplicates, the golden exports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import reports as r
from tillroll.operators.cleaning import clean_sales

from tests.builders import bands, collect, sale, sales

ADULTS, YOUTH, YA, SENIORS = "Adults (35-64)", "Youth (<25)", "Young Adults (25-34)", "Seniors (64+)"


def _clean(spark, rows):
    return clean_sales(sales(spark, rows))


def test_report_change_skips_a_gap_year(spark):
    rows = [sale(Year=y, Age_Group=ADULTS, Order_Quantity=5) for y in (2011, 2012, 2013)]
    rows += [sale(Year=2011, Age_Group=YA, Order_Quantity=10), sale(Year=2013, Age_Group=YA, Order_Quantity=15)]
    out = collect(r.annual_sales_report(_clean(spark, rows), bands(spark)))
    by_year = {row["Year"]: row for row in out}
    assert [row["Year"] for row in out] == [2011, 2012, 2013]
    assert by_year[2012]["Annual_Items_Sold_YA"] is None and by_year[2012]["Variation_YoungAdults"] == "%"
    assert by_year[2013]["Variation_YoungAdults"] == "50.00%"
    assert by_year[2013]["Variation_Adults"] == "0.00%"
    assert by_year[2011]["Variation_Seniors"] == "%"


def test_report_has_one_row_for_a_year_without_adults(spark):
    rows = [sale(Year=2011, Age_Group=ADULTS), sale(Year=2012, Age_Group=YOUTH), sale(Year=2012, Age_Group=SENIORS)]
    out = collect(r.annual_sales_report(_clean(spark, rows), bands(spark)))
    assert [row["Year"] for row in out] == [2011, 2012]
    assert out[1]["Annual_Items_Sold_A"] is None and out[1]["Annual_Items_Sold_Y"] == 1


def test_report_keeps_only_exact_male_rows_and_band_labels(spark):
    rows = [sale(Customer_Gender="m"), sale(Customer_Gender="F"), sale(Age_Group="adults"), sale(Year=None), sale()]
    out = collect(r.annual_sales_report(_clean(spark, rows), bands(spark)))
    assert [(row["Year"], row["Annual_Items_Sold_A"]) for row in out] == [(2013, 1)]


def test_golden_exports_are_reproduced_from_their_totals(spark):
    # The published yearly totals of the two exported reports, as input rows.
    units = {
        ADULTS: [1114, 1156, 69784, 102836, 68498, 100550],
        YOUTH: [538, 522, 27151, 31845, 26846, 30938],
        YA: [911, 920, 50875, 65577, 50089, 64062],
        SENIORS: [5, 8, 1325, 1397, 1292, 1344],
    }
    profit = {
        ADULTS: [835151, 865510, 1780188, 2197696, 2258972, 2658172],
        YOUTH: [370716, 359852, 623427, 485029, 781859, 574704],
        YA: [703060, 717666, 1445502, 1284772, 1880531, 1565932],
        SENIORS: [3478, 5180, 16075, 22579, 19607, 27041],
    }
    rows = []
    for group in units:
        for i, year in enumerate(range(2011, 2017)):
            # Quantity q at cost 0 and unit price p gives profit q x p; price is profit / units.
            q, p = units[group][i], Decimal(profit[group][i]) / units[group][i]
            rows.append(sale(Year=year, Age_Group=group, Order_Quantity=q, Unit_Cost="0.00",
                             Unit_Price=p.quantize(Decimal("0.01"))))
            rows.append(sale(Year=year, Age_Group=group, Customer_Gender="F", Order_Quantity=999))
    clean = _clean(spark, rows)
    sales_report = collect(r.annual_sales_report(clean, bands(spark)))
    assert [row["Variation_Adults"] for row in sales_report] == ["%", "3.77%", "5936.68%", "47.36%", "-33.39%", "46.79%"]
    assert [row["Variation_Youth"] for row in sales_report] == ["%", "-2.97%", "5101.34%", "17.29%", "-15.70%", "15.24%"]
    assert [row["Variation_YoungAdults"] for row in sales_report] == ["%", "0.99%", "5429.89%", "28.90%", "-23.62%", "27.90%"]
    assert [row["Variation_Seniors"] for row in sales_report] == ["%", "60.00%", "16462.50%", "5.43%", "-7.52%", "4.02%"]
    assert [row["Annual_Items_Sold_A"] for row in sales_report] == units[ADULTS]


def test_golden_profit_changes(spark):
    profit = {
        ADULTS: [835151, 865510, 1780188, 2197696, 2258972, 2658172],
        YOUTH: [370716, 359852, 623427, 485029, 781859, 574704],
        YA: [703060, 717666, 1445502, 1284772, 1880531, 1565932],
        SENIORS: [3478, 5180, 16075, 22579, 19607, 27041],
    }
    rows = [
        sale(Year=2011 + i, Age_Group=g, Order_Quantity=1, Unit_Cost="0.00", Unit_Price=Decimal(v))
        for g, values in profit.items()
        for i, v in enumerate(values)
    ]
    out = collect(r.annual_profit_report(_clean(spark, rows), bands(spark)))
    assert [row["Profit_Variation_Adults"] for row in out] == ["%", "3.64%", "105.68%", "23.45%", "2.79%", "17.67%"]
    assert [row["Profit_Variation_Youth"] for row in out] == ["%", "-2.93%", "73.25%", "-22.20%", "61.20%", "-26.50%"]
    assert [row["Profit_Variation_YoungAdults"] for row in out] == ["%", "2.08%", "101.42%", "-11.12%", "46.37%", "-16.73%"]
    assert [row["Profit_Variation_Seniors"] for row in out] == ["%", "48.94%", "210.33%", "40.46%", "-13.16%", "37.92%"]
    assert [row["Annual_Profit_A"] for row in out] == [Decimal(v) for v in profit[ADULTS]]


def test_ties_go_to_the_smallest_key(spark):
    rows = [
        sale(Product="B", Day=2, Unit_Cost="1.00", Unit_Price="4.00", Country="Zed"),
        sale(Product="A", Day=3, Unit_Cost="1.00", Unit_Price="4.00", Country="Ark"),
    ]
    clean = _clean(spark, rows)
    assert collect(r.top_margin_product(clean)) == [{"Product": "A", "Unit_Profit_Percentuage": Decimal("75.00")}]
    peak = collect(r.peak_day_per_year(clean))
    assert peak == [{"Purchase_Day": dt.date(2013, 11, 2), "Year": 2013, "Daily_Quantity_Sold": 1, "rank": 1}]
    assert collect(r.least_profitable_country(clean, 2013)) == [{"Country": "Ark", "Profit": Decimal(3)}]
    assert collect(r.least_profitable_country(clean, 2014)) == []


def test_null_profit_counts_lowest(spark):
    rows = [sale(Country="A"), sale(Country="B", Order_Quantity=None)]
    clean = _clean(spark, rows)
    assert collect(r.least_profitable_country_by_year(clean)) == [{"Year": 2013, "Country": "B", "Profit": None}]
    assert collect(r.most_profitable_country_by_year(clean)) == [{"Year": 2013, "Country": "A", "Profit": Decimal(1)}]


def test_one_sided_product_keeps_its_name(spark):
    rows = [sale(Product="Only M", Customer_Gender="M"), sale(Product="Both", Customer_Gender="M"),
            sale(Product="Both", Customer_Gender="F", Order_Quantity=2), sale(Product="Lower m", Customer_Gender="m")]
    out = collect(r.product_gender_comparison(_clean(spark, rows)))
    assert [row["Product"] for row in out] == ["Both", "Only M"]
    assert out[1]["Total_Quantity_Sold_F"] is None and out[1]["Total_Quantity_Sold_M"] == 1


def test_duplicates_are_summed(spark):
    out = collect(r.annual_totals(_clean(spark, [sale(), sale()])))
    assert out == [{"Year": 2013, "Annual_Profit": Decimal(2), "Annual_Items_Sold": 2}]


def test_top_n_per_group_matches_brute_force(spark):
    rows = [
        sale(Country=c, Product=p, Order_Quantity=q)
        for c, p, q in [("X", "a", 5), ("X", "b", 5), ("X", "c", 9), ("X", "d", 1), ("X", None, 5),
                        ("Y", "a", 2), ("Y", "b", None), ("Z", "q", 3)]
    ]
    out = collect(r.top_products_by_country(_clean(spark, rows)))
    got = [(row["Country"], row["rank"], row["Product"], row["Total_Quantity"]) for row in out]
    totals: dict = {}
    for c, p, q in [("X", "a", 5), ("X", "b", 5), ("X", "c", 9), ("X", "d", 1), ("X", None, 5),
                    ("Y", "a", 2), ("Y", "b", None), ("Z", "q", 3)]:
        totals.setdefault(c, {})[p] = q
    expected = []
    for c, products in totals.items():
        order = sorted(products.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0] is not None, kv[0] or ""))
        expected += [(c, i + 1, p, q) for i, (p, q) in enumerate(order[:3])]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_running_total_and_shares(spark):
    rows = [sale(Year=2011, Order_Quantity=2), sale(Year=2012), sale(Year=2012, Age_Group=YOUTH, Order_Quantity=3),
            sale(Year=None)]
    clean = _clean(spark, rows)
    cumulative = collect(r.cumulative_annual_profit(clean))
    assert [(x["Year"], x["Cumulative_Profit"]) for x in cumulative] == [(2011, Decimal(2)), (2012, Decimal(6))]
    shares = {(x["Year"], x["Age_Group"]): x["Profit_Share"] for x in collect(r.age_group_profit_share(clean))}
    assert shares == {(2011, ADULTS): Decimal("100.00"), (2012, ADULTS): Decimal("25.00"), (2012, YOUTH): Decimal("75.00")}


def test_empty_input_gives_empty_reports(spark):
    clean = _clean(spark, [])
    assert collect(r.annual_sales_report(clean, bands(spark))) == []
    assert collect(r.top_margin_product(clean)) == []
    assert r.annual_sales_report(clean, bands(spark)).columns[:3] == ["Year", "Annual_Items_Sold_A", "Variation_Adults"]
