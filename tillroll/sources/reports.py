"""Report files: ';'-separated text with a header, no quoting, NULL as an empty field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    # An empty quote character turns quoting off; report values never hold ';'.
    "quote": "",
    "nullValue": "",
    "emptyValue": "",
}


def write_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a report as one ';'-separated file with a header, replacing an earlier version.

    Reports are aggregates a few rows long, so one task writes them into a
    single file that a person can open.
    """
    out = df.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report` with its declared column types."""
    return (
        spark.read.schema(schema)
        .options(**REPORT_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
