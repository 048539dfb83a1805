"""Reading and persisting the sales tables.

The raw table is always read with its declared 18-column schema, never an
inferred one, and a file whose columns differ from it fails the job instead
of being silently coerced (Parquet would otherwise fill a missing column with
NULLs, and CSV would turn a misplaced column into wrong values).
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import AGE_BANDS_SCHEMA, EXTRACT_LINES_SCHEMA, RAW_SCHEMA

# Text layout of the raw sales extracts: ';'-separated with a header line.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSS]",
    "nullValue": "",
    "quote": "",  # turns quoting off: a quotation mark is part of the text
}


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not have the declared columns and types."""


def _fields(schema: T.StructType) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in schema.fields}


def check_schema(found: T.StructType, expected: T.StructType, what: str) -> None:
    """Fail unless ``found`` has exactly the columns and types of ``expected`` (nullability aside)."""
    have, want = _fields(found), _fields(expected)
    if have == want:
        return
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(
        f"{name}: {have[name].simpleString()} instead of {want[name].simpleString()}"
        for name in set(have) & set(want)
        if have[name] != want[name]
    )
    problems = []
    if missing:
        problems.append(f"missing {missing}")
    if extra:
        problems.append(f"unexpected {extra}")
    if retyped:
        problems.append(f"retyped {retyped}")
    raise SchemaMismatchError(f"{what} does not match its declared schema: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, schema: T.StructType, what: str) -> None:
    """Fail unless every file of a stored table has exactly the columns and types of ``schema``.

    Spark merges the files' schemas, which shows columns too many and other
    types. A column that one file lacks cannot be seen there: it reads as
    NULL. So the values of each column are counted per file, and the schema of
    a file without any is read by itself. This scans the table once; do it when
    a table is taken over, not for every report.
    """
    rows = spark.read.schema(schema).parquet(path)
    if rows.select("_metadata.file_path").distinct().limit(2).count() < 2:
        return
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except PySparkException as error:
        if "CANNOT_MERGE" not in (error.getCondition() or ""):
            raise
        raise SchemaMismatchError(f"{what} has files of different column types") from error
    check_schema(merged, schema, what)
    counts = [F.count(F.col(f"`{name}`")).alias(f"_{i}") for i, name in enumerate(schema.names)]
    filled = rows.withColumn("_file", F.col("_metadata.file_path")).groupBy("_file").agg(*counts)
    without = filled.where(F.least(*(F.col(f"_{i}") for i in range(len(counts)))) == 0).select("_file")
    for row in without.toLocalIterator():
        check_schema(spark.read.parquet(row["_file"]).schema, schema, f"{what}, file {row['_file']}")


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", what: str = "table", every_file: bool = False
) -> DataFrame:
    """Read a stored table with a declared schema, failing on a mismatch; ``every_file`` checks more than the first file."""
    if fmt == "parquet":
        found = spark.read.parquet(path)
        check_schema(found.schema, schema, what)
        if every_file:
            check_files(spark, path, schema, what)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # The header is validated against the schema's names, and FAILFAST
        # raises on a value that does not parse as its declared type.
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def read_sales(spark: SparkSession, path: str, fmt: str = "parquet", every_file: bool = False) -> DataFrame:
    """The raw sales table, every row and column unchanged."""
    return read_table(spark, path, RAW_SCHEMA, fmt, what="sales table", every_file=every_file)


def read_age_bands(spark: SparkSession, path: str) -> DataFrame:
    """The age-group lookup: one row per band with its inclusive age range and report suffix."""
    return read_table(spark, path, AGE_BANDS_SCHEMA, what="age band table")


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed extract files, one row per physical line."""
    return read_table(spark, path, EXTRACT_LINES_SCHEMA, what="extract line table")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Persist ``df`` as Parquet, replacing whatever an earlier run wrote there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table` with its declared columns, in order, also if it is empty.

    Partition columns come back last from a partitioned layout; the select puts
    them back in place.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)
