"""Jobs that repair raw sale lines instead of only reporting what is wrong with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import repair
from tillroll.plans.tables import age_bands, raw_sales
from tillroll.session import job_folder
from tillroll.sources.sales import read_written, write_table


def _stored(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_written(df.sparkSession, path, df.schema)


def harmonised_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw lines with one spelling per label and missing labels filled where the rest of the line decides them.

    ``Repaired`` names the columns changed. The labels in use and their repairs
    are kept as small tables below ``out_dir``, where they can be looked at.
    """
    out = out_dir or job_folder(spark, "harmonised_sales", data_dir)
    raw, bands = raw_sales(spark, data_dir), age_bands(spark, data_dir)
    combinations = _stored(repair.label_combinations(raw), f"{out}/labels")
    spelled = _stored(repair.spellings(combinations, bands), f"{out}/spellings")
    repairs = _stored(repair.label_repairs(combinations, spelled, bands), f"{out}/label_repairs")
    return repair.with_repaired_labels(raw, repairs)


def completed_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw lines with missing dates taken from the stored date, and missing unit values from the product's last known ones.

    ``Filled`` names the columns changed. The unit values known on each day are
    kept as a table below ``out_dir``.
    """
    out = out_dir or job_folder(spark, "completed_sales", data_dir)
    raw = raw_sales(spark, data_dir)
    return repair.with_completed_values(raw, _stored(repair.known_unit_values(raw), f"{out}/unit_values"))
