"""Streaming jobs: restarts neither lose nor repeat rows, late rows still count."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.cleaning import clean_sales
from tillroll.operators.reports import annual_totals
from tillroll.plans import streams
from tillroll.schema import CLEAN_COLUMNS
from tillroll.streaming import sales as s

from tests.builders import sale, sales
from tests.compare import same_rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _batches(spark):
    early = [sale(Year=2014, Month="March", Day=d, Order_Quantity=d) for d in range(1, 11)]
    late = [sale(Year=2011, Month="May", Day=3), sale(Year=None), sale()]  # months late, no year, a repeat
    late += [sale(Year=2014, Month="March", Day=1)]  # a copy of an earlier row
    return sales(spark, early), sales(spark, late)


def test_clean_stream_restart_adds_each_row_once(spark, scratch):
    first, second = _batches(spark)
    landing = f"{scratch}/landing"
    _land(first, landing, "part-1")
    args = (spark, f"{landing}/*", f"{scratch}/clean", f"{scratch}/ck")
    s.start_clean_sales(*args, available_now=True).awaitTermination()
    _land(second, landing, "part-2")
    s.start_clean_sales(*args, available_now=True).awaitTermination()
    s.start_clean_sales(*args, available_now=True).awaitTermination()  # nothing new
    got = spark.read.parquet(f"{scratch}/clean").select(*CLEAN_COLUMNS).collect()
    expected = clean_sales(first.union(second)).collect()
    assert len(got) == 14
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_clean_stream_keeps_years_open_instead_of_sorting(spark, scratch, monkeypatch):
    # More years in one file than stay open at a time, in mixed order.
    rows = [sale(Year=1990 + i * 7 % 30, Order_Quantity=i) for i in range(90)] + [sale(Year=None)] * 2
    raw = sales(spark, rows)
    _land(raw, scratch, "sale_records.parquet")
    seen, start = [], s.start_clean_sales

    def started(*args, **options):
        seen.append(int(spark.conf.get(streams.OPEN_WRITERS)))
        return start(*args, **options)

    before = spark.conf.get(streams.OPEN_WRITERS)
    monkeypatch.setattr(s, "start_clean_sales", started)
    got = streams.clean_sales_stream(spark, scratch, f"{scratch}/out").collect()
    assert 0 < seen[0] < 30 and spark.conf.get(streams.OPEN_WRITERS) == before
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in clean_sales(raw).collect()])


def test_annual_totals_stream_counts_late_rows_once(spark, scratch):
    first, second = _batches(spark)
    landing = f"{scratch}/landing"
    _land(first, landing, "part-1")
    args = (spark, f"{landing}/*", f"{scratch}/totals", f"{scratch}/ck")
    s.start_annual_totals(*args, available_now=True).awaitTermination()
    _land(second, landing, "part-2")
    s.start_annual_totals(*args, available_now=True).awaitTermination()
    got = spark.read.parquet(f"{scratch}/totals").collect()
    expected = annual_totals(clean_sales(first.union(second))).collect()
    assert same_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def _daily(spark, scratch, parts, **options):
    landing = f"{scratch}/landing"
    for i, part in enumerate(parts):
        _land(part, landing, f"part-{i}")
        s.start_daily_units(spark, f"{landing}/*", f"{scratch}/daily", f"{scratch}/ck", available_now=True).awaitTermination()
    rows = s.daily_units(spark.read.parquet(f"{scratch}/daily"), **options).collect()
    return {(r["Country"], r["Purchase_Day"]): (r["Units"], r["Late_Units"], r["Closed"]) for r in rows}


def test_daily_units_count_late_rows_and_survive_a_far_date(spark, scratch):
    first, second = _batches(spark)
    far = sales(spark, [sale(Year=2099, Month="May", Day=1, Order_Quantity=7)])
    got = _daily(spark, scratch, [far, first, second], lateness_days=2)
    march = {("Norvale", dt.date(2014, 3, d)): (d, 0, d < 8) for d in range(2, 11)}
    assert got == march | {
        ("Norvale", dt.date(2014, 3, 1)): (2, 1, True),
        ("Norvale", dt.date(2011, 5, 3)): (1, 1, True),
        ("Norvale", dt.date(2013, 11, 26)): (1, 1, True),
        ("Norvale", dt.date(2099, 5, 1)): (7, 0, False),
    }


def test_daily_units_equal_batch_totals(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from tillroll.functions.dates import purchase_day

    raw = spark.read.parquet(f"{small_dir}/sale_records.parquet")
    parts = [raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i) for i in range(3)]
    got = _daily(spark, scratch, parts)
    days = raw.withColumn("d", purchase_day("Day", "Month", "Year")).where("d IS NOT NULL")
    batch = days.groupBy("Country", "d").agg(F.sum("Order_Quantity").alias("Units")).collect()
    assert {key: units for key, (units, _, _) in got.items()} == {(r["Country"], r["d"]): r["Units"] for r in batch}
