"""Named sales reports over the clean table.

Each function takes the clean sales DataFrame (and the age-band lookup where
the four customer age groups matter) and returns a lazy DataFrame with the
report's columns, in the report's order.  None of them collects data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.percent import percent, percent_label, quotient_hundredths
from tillroll.operators.aggregates import (
    segment,
    side_by_side,
    spread,
    sums,
    top_n,
    with_change_labels,
    with_group_total,
    with_running_total,
)
from tillroll.schema import ADULTS, SENIORS, YOUNG_ADULTS, YOUTH

QTY, PROFIT, REVENUE = "Order_Quantity", "Total_Profit", "Total_Revenue"

# Cohorts of the annual reports, in column order: age-group label, suffix of
# the total column, and suffix of the change column.
REPORT_COHORTS = [
    (ADULTS, "A", "Adults"),
    (YOUTH, "Y", "Youth"),
    (YOUNG_ADULTS, "YA", "YoungAdults"),
    (SENIORS, "Seniors", "Seniors"),
]


def in_age_bands(df: DataFrame, bands: DataFrame) -> DataFrame:
    """Rows whose ``Age_Group`` is exactly one of the labels of the age-band lookup.

    The lookup is a fixed four-row table, so the planner broadcasts it and the
    semi join needs no shuffle of the sales rows.
    """
    return df.join(bands.select("Age_Group"), "Age_Group", "left_semi")


# ---------------------------------------------------------------- products


def product_sales_by_gender(clean: DataFrame, gender: str, suffix: str) -> DataFrame:
    """Units and profit per product among one gender's rows, most sold first."""
    qty, profit = f"Total_Quantity_Sold_{suffix}", f"Total_Profit_Gained_{suffix}"
    return sums(
        segment(clean, Customer_Gender=gender),
        ["Product"],
        {qty: QTY, profit: PROFIT},
        order_by=[F.desc_nulls_last(qty)],
    )


def product_gender_comparison(clean: DataFrame) -> DataFrame:
    """Female and male units and profit per product, side by side."""
    out = side_by_side(
        clean,
        ["Product"],
        "Customer_Gender",
        {"F": "F", "M": "M"},
        {"Total_Quantity_Sold_{}": QTY, "Total_Profit_Gained_{}": PROFIT},
    )
    return out.select(
        "Product", "Total_Quantity_Sold_F", "Total_Profit_Gained_F", "Total_Quantity_Sold_M", "Total_Profit_Gained_M"
    ).orderBy(F.desc_nulls_last("Total_Quantity_Sold_F"), F.desc_nulls_last("Total_Quantity_Sold_M"))


def age_group_products(clean: DataFrame, age_group: str, with_profit: bool = True) -> DataFrame:
    """Units (and profit) per product within one age group, most sold first."""
    measures = {"Total_Quantity": QTY}
    if with_profit:
        measures["Total_Profit_Age_Groups"] = PROFIT
    return sums(
        segment(clean, Age_Group=age_group), ["Product"], measures, order_by=[F.desc_nulls_last("Total_Quantity")]
    )


def senior_products(clean: DataFrame) -> DataFrame:
    """Units per product bought by senior customers, most first."""
    return sums(
        segment(clean, Age_Group=SENIORS),
        ["Product"],
        {"Total_Purchase": QTY},
        order_by=[F.desc_nulls_last("Total_Purchase")],
    )


def product_age_group_totals(clean: DataFrame) -> DataFrame:
    """Units and profit of every product within every age group."""
    return sums(
        clean,
        ["Product", "Age_Group"],
        {"Total_Quantity": QTY, "Total_Profit_Age_Groups": PROFIT},
        order_by=[F.asc_nulls_first("Age_Group"), F.desc_nulls_last("Total_Profit_Age_Groups")],
    )


def product_margin_extremes(clean: DataFrame) -> DataFrame:
    """Lowest and highest unit price, unit cost and unit margin seen for each product."""
    return clean.groupBy("Product").agg(
        F.min("Unit_Price").alias("Min_Unit_Price"),
        F.max("Unit_Price").alias("Max_Unit_Price"),
        F.min("Unit_Cost").alias("Min_Unit_Cost"),
        F.max("Unit_Cost").alias("Max_Unit_Cost"),
        F.min("Unit_Profit_Percentuage").alias("Min_Unit_Profit_Percentuage"),
        F.max("Unit_Profit_Percentuage").alias("Max_Unit_Profit_Percentuage"),
    )


def product_first_sale_year(clean: DataFrame) -> DataFrame:
    """First and last year each product sold, with its units in each of those years."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), ["Product", "Year"], {"Units": QTY})
    return yearly.groupBy("Product").agg(
        F.min("Year").alias("First_Year"),
        F.max("Year").alias("Last_Year"),
        F.min_by("Units", "Year").alias("First_Year_Units"),
        F.max_by("Units", "Year").alias("Last_Year_Units"),
    )


def sub_category_margin(clean: DataFrame) -> DataFrame:
    """Units, revenue, profit and profit margin per category and sub-category."""
    out = sums(clean, ["Product_Category", "Sub_Category"], {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT})
    return out.withColumn("Margin", percent("Profit", "Revenue")).orderBy(F.desc_nulls_last("Margin"))


# ---------------------------------------------------------------- margins


def _product_margins(clean: DataFrame, by: list[str], pick) -> DataFrame:
    """Each product's highest (``F.max``) or lowest (``F.min``) unit margin, NULL only if all are NULL.

    Aggregating per product first leaves the ranking a few hundred rows and
    computes the margin once per line.
    """
    return clean.groupBy(*by, "Product").agg(pick("Unit_Profit_Percentuage").alias("Unit_Profit_Percentuage"))


def top_margin_product(clean: DataFrame) -> DataFrame:
    """The product with the highest unit margin; a NULL margin ranks lowest, ties go to the smaller name."""
    return top_n(
        _product_margins(clean, [], F.max),
        [F.desc_nulls_last("Unit_Profit_Percentuage"), F.asc_nulls_first("Product")],
    )


def lowest_margin_product(clean: DataFrame) -> DataFrame:
    """The product with the lowest non-NULL unit margin; ties go to the smaller name."""
    margins = _product_margins(clean, [], F.min).where(F.col("Unit_Profit_Percentuage").isNotNull())
    return top_n(margins, [F.asc("Unit_Profit_Percentuage"), F.asc_nulls_first("Product")])


def top_margin_product_per_category(clean: DataFrame) -> DataFrame:
    """Per product category, the product with the highest non-NULL unit margin."""
    best = _product_margins(clean, ["Product_Category"], F.max).where(F.col("Unit_Profit_Percentuage").isNotNull())
    return top_n(
        best, [F.desc("Unit_Profit_Percentuage"), F.asc_nulls_first("Product")], per=["Product_Category"]
    ).select("Product_Category", "Product", "Unit_Profit_Percentuage")


# ---------------------------------------------------------------- age groups and segments


def age_group_totals(clean: DataFrame) -> DataFrame:
    """Units, profit and revenue per age group, most profitable first."""
    return sums(
        clean,
        ["Age_Group"],
        {"Total_Quantity": QTY, "Total_Profit_Age_Groups": PROFIT, "Total_Revenue_Age_Groups": REVENUE},
        order_by=[F.desc_nulls_last("Total_Profit_Age_Groups")],
    )


def age_group_year_margin(clean: DataFrame) -> DataFrame:
    """Per age group and year: units, profit, revenue and the profit margin label (``'45.10%'``)."""
    out = sums(
        clean,
        ["Age_Group", "Year"],
        {"Total_Quantity": QTY, "Total_Profit_Age_Groups": PROFIT, "Total_Revenue_Age_Groups": REVENUE},
    )
    label = percent_label(percent("Total_Profit_Age_Groups", "Total_Revenue_Age_Groups"))
    return out.withColumn("Total_Profit_Percentuage", label).orderBy(
        F.asc_nulls_first("Year"), F.desc_nulls_last("Total_Profit_Age_Groups")
    )


def category_age_group_totals(clean: DataFrame) -> DataFrame:
    """Units, revenue and profit of each product category within each age group."""
    return sums(
        clean,
        ["Product_Category", "Age_Group"],
        {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT},
        order_by=[F.asc_nulls_first("Age_Group"), F.desc_nulls_last("Profit")],
    )


def age_group_profit_share(clean: DataFrame) -> DataFrame:
    """Each age group's share of its year's profit, as an exact two-place percentage."""
    groups = sums(clean.where(F.col("Year").isNotNull()), ["Year", "Age_Group"], {"Profit": PROFIT})
    return (
        with_group_total(groups, ["Year"], "Profit", "Year_Profit")
        .withColumn("Profit_Share", percent("Profit", "Year_Profit"))
        .select("Year", "Age_Group", "Profit", "Year_Profit", "Profit_Share")
    )


def gender_age_group_matrix(clean: DataFrame) -> DataFrame:
    """Female and male units and profit per age group, side by side."""
    out = side_by_side(
        clean, ["Age_Group"], "Customer_Gender", {"F": "F", "M": "M"}, {"Units_{}": QTY, "Profit_{}": PROFIT}
    )
    return out.select("Age_Group", "Units_F", "Profit_F", "Units_M", "Profit_M")


def segment_annual_trend(clean: DataFrame, gender: str = "F", age_group: str = ADULTS) -> DataFrame:
    """Yearly units and profit of one gender and age-group segment (default: adult women)."""
    return sums(
        segment(clean, Customer_Gender=gender, Age_Group=age_group),
        ["Year"],
        {"Annual_Items_Sold": QTY, "Annual_Profit": PROFIT},
        order_by=[F.asc_nulls_first("Year")],
    )


def segment_annual_trends(clean: DataFrame) -> DataFrame:
    """Yearly units and profit of every gender and age-group segment at once."""
    return sums(
        clean,
        ["Customer_Gender", "Age_Group", "Year"],
        {"Annual_Items_Sold": QTY, "Annual_Profit": PROFIT},
        order_by=[F.asc_nulls_first(c) for c in ("Customer_Gender", "Age_Group", "Year")],
    )


def growth_report_by_gender(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Year-over-year units and profit change per gender and age group, long form."""
    kept = in_age_bands(clean, bands).where(
        F.col("Customer_Gender").isin("F", "M") & F.col("Year").isNotNull()
    )
    cells = sums(kept, ["Customer_Gender", "Age_Group", "Year"], {"Units": QTY, "Profit": PROFIT})
    out = with_change_labels(
        cells, ["Customer_Gender", "Age_Group"], "Year", {"Units": "Units_Variation", "Profit": "Profit_Variation"}
    )
    return out.select("Customer_Gender", "Age_Group", "Year", "Units", "Units_Variation", "Profit", "Profit_Variation")


# ---------------------------------------------------------------- annual reports


def _male_cohort_years(clean: DataFrame, bands: DataFrame) -> DataFrame:
    return in_age_bands(clean, bands).where((F.col("Customer_Gender") == "M") & F.col("Year").isNotNull())


def cohort_year_matrix(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Yearly units of the four male age groups, one column per group, one row per year."""
    kept = _male_cohort_years(clean, bands)
    out = side_by_side(
        kept,
        ["Year"],
        "Age_Group",
        {label: suffix for label, suffix, _ in REPORT_COHORTS},
        {"Annual_Items_Sold_{}": QTY},
    )
    return out.select("Year", *[f"Annual_Items_Sold_{s}" for _, s, _ in REPORT_COHORTS]).orderBy("Year")


def _annual_growth_report(
    clean: DataFrame, bands: DataFrame, measure: str, total_prefix: str, change_prefix: str
) -> DataFrame:
    """Per year, each male cohort's total and its change from the cohort's previous year with sales.

    Totals are taken per (year, cohort), the change is a lag within each
    cohort over those few aggregated rows, and only then are the cohorts
    spread into columns.  Lagging before spreading makes "previous" the
    cohort's own latest year with sales, even when it skipped a year.
    """
    cells = sums(_male_cohort_years(clean, bands), ["Year", "Age_Group"], {"total": measure})
    cells = with_change_labels(cells, ["Age_Group"], "Year", {"total": "change"})
    columns = []
    for label, suffix, name in REPORT_COHORTS:
        columns.append((label, "total", f"{total_prefix}_{suffix}"))
        columns.append((label, "change", f"{change_prefix}_{name}"))
    wide = spread(cells, ["Year"], "Age_Group", columns)
    # A cohort absent in a year has no total there, so its change is the bare '%'.
    labels = {out: F.coalesce(F.col(out), F.lit("%")) for _, src, out in columns if src == "change"}
    return wide.withColumns(labels).select("Year", *[out for _, _, out in columns]).orderBy("Year")


def annual_sales_report(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Units sold to male customers per age group and year, with the change from the previous year."""
    return _annual_growth_report(clean, bands, QTY, "Annual_Items_Sold", "Variation")


def annual_profit_report(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """Profit from male customers per age group and year, with the change from the previous year."""
    return _annual_growth_report(clean, bands, PROFIT, "Annual_Profit", "Profit_Variation")


# ---------------------------------------------------------------- time series


def annual_totals(clean: DataFrame) -> DataFrame:
    """Profit and units sold per year (the raw ``Year`` column, NULL included)."""
    return sums(
        clean, ["Year"], {"Annual_Profit": PROFIT, "Annual_Items_Sold": QTY}, order_by=[F.asc_nulls_first("Year")]
    )


def annual_totals_growth(clean: DataFrame) -> DataFrame:
    """Yearly profit and units, each with its change from the previous year."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), ["Year"], {"Annual_Profit": PROFIT, "Annual_Items_Sold": QTY})
    out = with_change_labels(
        yearly, [], "Year", {"Annual_Profit": "Profit_Variation", "Annual_Items_Sold": "Items_Variation"}
    )
    return out.select("Year", "Annual_Profit", "Profit_Variation", "Annual_Items_Sold", "Items_Variation").orderBy(
        "Year"
    )


def profit_change_drivers(clean: DataFrame) -> DataFrame:
    """Each product's yearly profit change, split into what volume, prices and costs did.

    The year before is the latest one with sales of any product. Prices and
    costs are judged at this year's volume: revenue against what the units sold
    would have brought at last year's prices, and costs likewise. Whatever is
    left is volume, so a new or dropped product's change is all volume.
    """
    kept = clean.where("Year is not null and Total_Profit is not null")
    yearly = sums(kept, ["Year", "Product"], {"Q": QTY, "R": REVENUE, "C": "Total_Cost"})
    years = yearly.select("Year").distinct().withColumns({
        "_before": F.lag("Year").over(Window.orderBy("Year")), "_next": F.lead("Year").over(Window.orderBy("Year")),
    })
    # Each row counts in its own year and as the year before of the next one, which saves a full outer join.
    sides = F.array(
        F.struct(F.when(F.col("_before").isNotNull(), F.col("Year")).alias("year"), F.lit(False).alias("old")),
        F.struct(F.col("_next").alias("year"), F.lit(True).alias("old")),
    )
    both = yearly.join(years, "Year").withColumn("s", F.explode(sides)).where("s.year is not null")
    zero = F.lit(0)
    totals = both.groupBy(F.col("s.year").alias("Year"), "Product").agg(*(
        F.sum(F.when(F.col("s.old") == old, F.col(c)).otherwise(zero)).cast("decimal(28,0)").alias(f"{c}{suffix}")
        for c in "QRC" for old, suffix in ((False, ""), (True, "0"))
    ))

    def at_old_rate(total: str) -> Column:
        # Units are cut to the digits of a bigint, so that their product with a total stays exact.
        hundredths = quotient_hundredths(F.col(total).cast("decimal(19,0)") * F.col("Q").cast("decimal(18,0)"), "Q0")
        return hundredths.cast("decimal(26,0)") / 100

    money = "decimal(28,2)"
    effects = totals.withColumns({
        "Profit": (F.col("R") - F.col("C")).cast("decimal(28,0)"),
        "Profit_Change": (F.col("R") - F.col("C") - F.col("R0") + F.col("C0")).cast(money),
        "Price_Effect": F.coalesce((F.col("R") - at_old_rate("R0")).cast(money), F.lit(0).cast(money)),
        "Cost_Effect": F.coalesce((at_old_rate("C0") - F.col("C")).cast(money), F.lit(0).cast(money)),
    })
    volume = (F.col("Profit_Change") - F.col("Price_Effect") - F.col("Cost_Effect")).cast(money)
    return effects.select(
        "Year", "Product", "Profit", "Profit_Change", volume.alias("Volume_Effect"), "Price_Effect", "Cost_Effect"
    )


def cumulative_annual_profit(clean: DataFrame) -> DataFrame:
    """Yearly profit and the running total of profit from the first year on."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), ["Year"], {"Annual_Profit": PROFIT})
    return with_running_total(yearly, [], "Year", "Annual_Profit", "Cumulative_Profit").orderBy("Year")


def monthly_sales_totals(clean: DataFrame) -> DataFrame:
    """Units, revenue and profit per calendar month of each year."""
    return sums(
        clean,
        ["Year", "Month"],
        {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT},
        order_by=[F.asc_nulls_first("Year"), F.asc_nulls_first("Month")],
    )


def daily_sales_totals(clean: DataFrame) -> DataFrame:
    """Units, revenue and profit for every purchase day with sales."""
    return sums(
        clean,
        ["Purchase_Day"],
        {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT},
        order_by=[F.asc_nulls_first("Purchase_Day")],
    )


def peak_day_per_year(clean: DataFrame) -> DataFrame:
    """For each year, the day with the most units sold (``rank`` is always 1)."""
    daily = sums(clean, ["Purchase_Day", "Year"], {"Daily_Quantity_Sold": QTY})
    best = top_n(
        daily,
        [F.desc_nulls_last("Daily_Quantity_Sold"), F.asc_nulls_first("Purchase_Day")],
        per=["Year"],
        rank_col="rank",
    )
    return best.select("Purchase_Day", "Year", "Daily_Quantity_Sold", "rank")


def peak_month_per_year(clean: DataFrame) -> DataFrame:
    """For each year, the month with the most units sold."""
    rows = clean.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    monthly = sums(rows, ["Year", "Month"], {"Monthly_Quantity_Sold": QTY})
    best = top_n(monthly, [F.desc_nulls_last("Monthly_Quantity_Sold"), F.asc("Month")], per=["Year"])
    return best.select("Year", "Month", "Monthly_Quantity_Sold")


def product_year_growth(clean: DataFrame) -> DataFrame:
    """Each product's yearly units and the change from its previous year with sales."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), ["Product", "Year"], {"Units": QTY})
    out = with_change_labels(yearly, ["Product"], "Year", {"Units": "Units_Variation"})
    return out.select("Product", "Year", "Units", "Units_Variation").orderBy(
        F.asc_nulls_first("Product"), F.asc("Year")
    )


def category_year_growth(clean: DataFrame) -> DataFrame:
    """Units and revenue per category and year, with the revenue change from the previous year."""
    yearly = sums(
        clean.where(F.col("Year").isNotNull()), ["Product_Category", "Year"], {"Units": QTY, "Revenue": REVENUE}
    )
    out = with_change_labels(yearly, ["Product_Category"], "Year", {"Revenue": "Revenue_Variation"})
    return out.select("Product_Category", "Year", "Units", "Revenue", "Revenue_Variation").orderBy(
        F.asc_nulls_first("Product_Category"), F.asc("Year")
    )


# ---------------------------------------------------------------- places


def state_sales_totals(clean: DataFrame) -> DataFrame:
    """Units, revenue and profit per country and state."""
    return sums(
        clean,
        ["Country", "State"],
        {"Units": QTY, "Revenue": REVENUE, "Profit": PROFIT},
        order_by=[F.asc_nulls_first("Country"), F.desc_nulls_last("Profit")],
    )


def country_year_margin(clean: DataFrame) -> DataFrame:
    """Per country and year: units, profit, revenue and the profit margin label."""
    out = sums(clean, ["Country", "Year"], {"Units": QTY, "Profit": PROFIT, "Revenue": REVENUE})
    return out.withColumn("Profit_Percentuage", percent_label(percent("Profit", "Revenue"))).orderBy(
        F.asc_nulls_first("Year"), F.desc_nulls_last("Profit")
    )


def country_year_profit_growth(clean: DataFrame) -> DataFrame:
    """Each country's yearly profit and its change from the country's previous year with sales."""
    yearly = sums(clean.where(F.col("Year").isNotNull()), ["Country", "Year"], {"Profit": PROFIT})
    out = with_change_labels(yearly, ["Country"], "Year", {"Profit": "Profit_Variation"})
    return out.select("Country", "Year", "Profit", "Profit_Variation").orderBy(
        F.asc_nulls_first("Country"), F.asc("Year")
    )


def _country_profit(clean: DataFrame, by: list[str]) -> DataFrame:
    return sums(clean, [*by, "Country"], {"Profit": PROFIT})


def least_profitable_country(clean: DataFrame, year: int = 2014) -> DataFrame:
    """The country with the lowest profit in ``year``; a NULL profit counts lowest, ties go to the smaller name.

    The year filter reaches the Parquet scan (and prunes partitions of a
    clean table written by year).
    """
    profit = _country_profit(clean.where(F.col("Year") == F.lit(year)), [])
    return top_n(profit, [F.asc_nulls_first("Profit"), F.asc_nulls_first("Country")]).select("Country", "Profit")


def least_profitable_country_by_year(clean: DataFrame) -> DataFrame:
    """For every year (NULL included), the least profitable country and its profit."""
    profit = _country_profit(clean, ["Year"])
    best = top_n(profit, [F.asc_nulls_first("Profit"), F.asc_nulls_first("Country")], per=["Year"])
    return best.select("Year", "Country", "Profit")


def most_profitable_country_by_year(clean: DataFrame) -> DataFrame:
    """For every year (NULL included), the most profitable country and its profit."""
    profit = _country_profit(clean, ["Year"])
    best = top_n(profit, [F.desc_nulls_last("Profit"), F.asc_nulls_first("Country")], per=["Year"])
    return best.select("Year", "Country", "Profit")


def least_profitable_country_by_segment(clean: DataFrame, bands: DataFrame) -> DataFrame:
    """For every year, gender and age group, the least profitable country."""
    kept = in_age_bands(clean, bands).where(F.col("Year").isNotNull() & F.col("Customer_Gender").isin("F", "M"))
    keys = ["Year", "Customer_Gender", "Age_Group"]
    profit = _country_profit(kept, keys)
    best = top_n(profit, [F.asc_nulls_first("Profit"), F.asc_nulls_first("Country")], per=keys)
    return best.select(*keys, "Country", "Profit")


def top_products_per_group(clean: DataFrame, group: str, measure: str, out: str, n: int) -> DataFrame:
    """The ``n`` best products of each ``group`` value by the summed ``measure``, ranked 1..n."""
    totals = sums(clean, [group, "Product"], {out: measure})
    best = top_n(totals, [F.desc_nulls_last(out), F.asc_nulls_first("Product")], per=[group], n=n, rank_col="rank")
    return best.select(group, "rank", "Product", out)


def top_products_per_age_group(clean: DataFrame, bands: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most sold products in each of the four age groups."""
    return top_products_per_group(in_age_bands(clean, bands), "Age_Group", QTY, "Total_Quantity", n)


def top_products_per_year(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most profitable products of each year."""
    return top_products_per_group(clean.where(F.col("Year").isNotNull()), "Year", PROFIT, "Total_Profit", n)


def top_products_by_country(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most sold products in each country."""
    return top_products_per_group(clean.where(F.col("Country").isNotNull()), "Country", QTY, "Total_Quantity", n)

