"""Physical plans: filters reach the scan, no Python in the hot path, one fact scan per report."""

from __future__ import annotations

from tillroll.plans import audits, cleaning, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(cleaning.product_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(Product), EqualTo(Product,Canyon Bottle 750 ml)]" in plan


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = _plan(reports.annual_totals(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Country" not in schema and "Product" not in schema and "Year" in schema


def test_annual_report_scans_the_sales_once_and_uses_no_python(spark, small_dir):
    plan = _plan(reports.annual_sales_report(spark, small_dir))
    assert plan.count("sale_records.parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.product_sales_male(spark, small_dir))
    assert "partial_sum" in plan


def test_label_profile_runs_python_only_after_aggregating(spark, small_dir):
    plan = _plan(audits.label_variants(spark, small_dir))
    python_at = plan.find("ArrowEvalPython")
    assert python_at != -1
    # Below the Python step (later in the tree string) the rows are already aggregated.
    assert "HashAggregate" in plan[python_at:]


def test_only_rows_with_a_repeated_hash_are_grouped_whole(spark, small_dir):
    plan = _plan(audits.duplicate_sale_rows(spark, small_dir))
    above, below = plan.split("ShuffledHashJoin", 1)
    assert "HashAggregate(keys=[Date#" in above and "HashAggregate(keys=[Date#" not in below
    assert "Sort" not in plan and "partial_count" in below  # copies fold before the hashes are shuffled
    # The join reads two shuffles of its own, so that the partition of a large group can be split.
    assert below.count("Exchange hashpartitioning(") == 3
