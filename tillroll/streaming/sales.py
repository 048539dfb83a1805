"""Structured Streaming jobs that keep the sales tables current as data lands.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off without losing or repeating input:

* the clean table is an append-only file sink (exactly-once through the
  sink's own commit log), partitioned by ``Year``;
* the yearly totals are a streaming aggregation whose running sums live in
  the checkpointed state store; each micro-batch rewrites the small totals
  table;
* extract files are loaded by the idempotent loader of
  :mod:`tillroll.sources.ingest`, one load per micro-batch;
* daily units per country are added up by landing, and a day is marked closed
  when the sales have moved on.

None of them uses a watermark: rows that arrive months late are still cleaned,
counted and loaded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import purchase_day
from tillroll.operators.cleaning import clean_sales, line_totals
from tillroll.schema import EXTRACT_LINES_SCHEMA, RAW_SCHEMA
from tillroll.sources.ingest import load_deliveries


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a landing folder as is, a single file as a one-file glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return f"{folder}/{{{name}}}"
    return path


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def raw_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sale rows arriving as Parquet files in ``source``, read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def extract_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract lines arriving as Parquet files in ``source``, oldest files first."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def start_clean_sales(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append clean rows of newly landed raw rows to the clean table, partitioned by ``Year``.

    Tasks sort their rows by year to write them, unless the session sets
    ``spark.sql.maxConcurrentOutputFileWriters`` while the query runs.
    """
    writer = (
        clean_sales(raw_sales_stream(spark, source))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("Year")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def start_annual_totals(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a table of yearly profit and units sold up to date as raw rows land.

    The running sums per ``Year`` (NULL included) live in the checkpointed
    state store; there are only as many keys as years.  Each micro-batch
    rewrites the totals table, so replaying a batch after a crash rewrites
    the same result.
    """
    totals = (
        raw_sales_stream(spark, source)
        .select("Year", line_totals()["Total_Profit"].alias("Total_Profit"), "Order_Quantity")
        .groupBy("Year")
        .agg(F.sum("Total_Profit").alias("Annual_Profit"), F.sum("Order_Quantity").alias("Annual_Items_Sold"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One small file, but the state is still kept by many tasks.
        batch.repartition(1).write.mode("overwrite").parquet(table_dir)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, available_now, interval).start()


def start_extract_loader(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Load extract files as they land, each file's first delivery once, into ``out_dir``.

    Every micro-batch is one idempotent load: a replayed batch rewrites its own
    partitions, and files already in the ledger (loaded by any earlier batch,
    run or batch loader) are skipped.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_deliveries(batch.sparkSession, batch, out_dir)

    writer = (
        extract_lines_stream(spark, source).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load)
    )
    return _trigger(writer, available_now, interval).start()


def start_daily_units(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Units per country and purchase day of each landing, as a partition of its own.

    A replayed batch rewrites its partition. No row is dropped for being late,
    and no state is kept between batches; :func:`daily_units` adds the
    landings up. Rows without a buildable date cannot be placed on a day and
    are skipped.
    """
    rows = raw_sales_stream(spark, source).select(
        "Country", purchase_day("Day", "Month", "Year").alias("Purchase_Day"), "Order_Quantity"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        daily = batch.where("Purchase_Day is not null").groupBy("Country", "Purchase_Day").agg(F.sum("Order_Quantity").alias("Units"))
        daily.withColumn("landing", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("landing").parquet(table_dir)

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return _trigger(writer, available_now, interval).start()


def daily_units(landings: DataFrame, lateness_days: int = 3, today: str | None = None) -> DataFrame:
    """Units per country and purchase day over all landings, with what came late.

    A day is closed once a landing has sales more than ``lateness_days`` after
    it. ``Late_Units`` are those that landed after their day had closed; they
    are part of ``Units``. Days after ``today`` (default: the current date) are
    mistakes: they are listed, but close no other day.
    """
    now = F.lit(today).cast("date") if today else F.current_date()
    latest = landings.groupBy("landing").agg(F.max(F.when(F.col("Purchase_Day") <= now, F.col("Purchase_Day"))).alias("_latest"))
    earlier = Window.orderBy("landing").rowsBetween(Window.unboundedPreceding, -1)  # one row for each landing
    limits = latest.select("landing", F.max("_latest").over(earlier).alias("_before"))
    end = latest.agg(F.max("_latest").alias("_end"))
    late = F.col("Purchase_Day") < F.date_sub("_before", lateness_days)
    return (
        landings.join(limits, "landing")
        .groupBy("Country", "Purchase_Day")
        .agg(F.sum("Units").alias("Units"), F.coalesce(F.sum(F.when(late, F.col("Units"))), F.lit(0)).alias("Late_Units"))
        .join(F.broadcast(end))  # one row
        .select(
            "Country", "Purchase_Day", "Units", "Late_Units",
            F.coalesce(F.col("Purchase_Day") < F.date_sub("_end", lateness_days), F.lit(False)).alias("Closed"),
        )
    )
