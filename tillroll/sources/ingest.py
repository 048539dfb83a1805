"""Loading delivered extract files into the raw sales table, each line once.

The ledger (``loaded_files``) fixes which delivery of a file counts: the
earliest one seen. Lines of that delivery load whenever they land, so a
delivery may arrive in several parts; lines of other deliveries never do.

A load writes the parsed lines once, below ``lines/load_id=.../readable=...``,
and then enters its files in the ledger. Readers take only loads that the ledger
names, so a load that stops half-way leaves nothing visible, and its lines are
loaded again by the next run. Loads are numbered by the ledger, so the repeated
load has the unfinished one's number and replaces it. Each load also keeps the
small table of deliveries (``deliveries``) that it chose its lines by. One loader
at a time may write to a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.sources.extract import distinct_lines, parse_lines

LEDGER = "loaded_files"
LINES = "lines"
DELIVERIES = "deliveries"

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("load_id", T.StringType()),
])
LOADED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    *RAW_SCHEMA.fields,
    T.StructField("load_id", T.StringType()),
    T.StructField("readable", T.BooleanType()),
])


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, empty before the first load; any other failure to read it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_load(df: DataFrame, table: str, load_id: str, *partitions: str) -> str:
    path = f"{table}/load_id={load_id}"
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return path


def _ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return stored_or_empty(spark, f"{out_dir}/{LEDGER}", LEDGER_SCHEMA)


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loaded file with the delivery that counts."""
    return _ledger(spark, out_dir).select("file_name", "received_at").distinct()


def _committed(spark: SparkSession, out_dir: str) -> DataFrame:
    loads = _ledger(spark, out_dir).select("load_id").distinct()
    return stored_or_empty(spark, f"{out_dir}/{LINES}", LOADED_SCHEMA).join(loads, "load_id", "left_semi")


def _counted_deliveries(spark: SparkSession, lines: DataFrame, out_dir: str, load_id: str) -> DataFrame:
    """For each file among ``lines`` the delivery that counts, and whether the file is known (``_again``).

    The table has one row a file and is stored first. So its size is known when
    the lines are joined with it, and the planner broadcasts it only if it is
    small, instead of shuffling the text of all lines to find out.
    """
    known = loaded_files(spark, out_dir).withColumnRenamed("received_at", "_known")
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("_first")).join(known, "file_name", "left")
    files = files.select("file_name", F.coalesce("_known", "_first").alias("received_at"), F.col("_known").isNotNull().alias("_again"))
    return spark.read.schema(files.schema).parquet(_write_load(files, f"{out_dir}/{DELIVERIES}", load_id))


def new_lines(spark: SparkSession, lines: DataFrame, out_dir: str, load_id: str) -> DataFrame:
    """Lines of the deliveries that count and have not been loaded yet; of known files, data lines only."""
    files = _counted_deliveries(spark, lines, out_dir, load_id)
    counted = lines.join(files, ["file_name", "received_at"]).where("not _again or line_no > 1")
    again = files.where("_again").select("file_name")
    loaded = _committed(spark, out_dir).select("file_name", "line_no").join(again, "file_name", "left_semi")
    return counted.join(loaded, ["file_name", "line_no"], "left_anti").select(*lines.columns)


def load_deliveries(spark: SparkSession, lines: DataFrame, out_dir: str) -> str | None:
    """Load every new line among ``lines`` into ``out_dir``; returns the load id, or None if there is none.

    ``lines`` has the extract-line layout (``file_name``, ``line_no``,
    ``received_at``, ``line``). The batch job and the streaming loader share
    one ledger and never load a line twice.
    """
    load_id = f"{_ledger(spark, out_dir).select('load_id').distinct().count():08d}"
    fresh = distinct_lines(new_lines(spark, lines, out_dir, load_id))
    # Headers are stored too: they are all that some files have, and the ledger names those as well.
    written = _write_load(parse_lines(fresh, headers=True), f"{out_dir}/{LINES}", load_id, "readable")
    files = spark.read.schema(LOADED_SCHEMA).parquet(written).select("file_name", "received_at")
    if files.isEmpty():
        return None
    _write_load(files.distinct(), f"{out_dir}/{LEDGER}", load_id)
    return load_id


def load_ids(spark: SparkSession, out_dir: str) -> list[str]:
    """The committed loads, oldest first; one for each run that found something new."""
    return sorted(row["load_id"] for row in _ledger(spark, out_dir).select("load_id").distinct().collect())


def loaded_rows(spark: SparkSession, out_dir: str, loads: list[str] | None = None) -> DataFrame:
    """All committed raw sale rows, or those of some ``loads``, with their ``file_name`` and ``line_no``."""
    rows = _committed(spark, out_dir).where("readable")
    return (rows if loads is None else rows.where(F.col("load_id").isin(loads))).select(*RAW_COLUMNS, "file_name", "line_no")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed unreadable lines as delivered, with the first check that each fails."""
    lines = _committed(spark, out_dir).where("not readable and line_no > 1")
    return lines.select("file_name", "line_no", "received_at", "line", "reject_reason")
