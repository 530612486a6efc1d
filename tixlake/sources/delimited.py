"""Delimited raw files: typed scans, text-only scans and line-numbered scans.

A raw table is a folder of pipe- or tab-separated text files. Every file starts with a
header line that is dropped (even when it is data), columns bind by position, and a
field that is empty or does not parse as its type becomes NULL; short rows are padded
with NULLs and long rows are cut. That is Spark's CSV reader in PERMISSIVE mode with a
fixed schema, so the typed scan is a plain ``spark.read.csv``.

Files are found recursively, so a table folder may hold nested sub-folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixlake.schemas import TableSpec

def _reader(spark: SparkSession, spec: TableSpec, schema: T.StructType):
    return (spark.read.schema(schema)
            .option("sep", spec.sep)
            .option("header", spec.header)
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true"))


def csv_typed_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a raw table folder with its fixed positional schema."""
    return _reader(spark, spec, spec.schema).csv(path)


def csv_text_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a raw table folder with every column as text (same framing as the typed scan)."""
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in spec.schema.fields])
    return _reader(spark, spec, schema).csv(path)


def csv_inferred_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a raw table folder taking names from the header and types from the data.

    Inference costs one extra pass over the files and yields different types (64-bit
    integers, doubles, dates) from the fixed schemas.
    """
    return (spark.read.option("sep", spec.sep).option("header", True)
            .option("inferSchema", True).option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true").csv(path))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` with its file and 1-based line number.

    Returns ``(file_path, line_no, line)``. Line numbers are computed without reading a
    file in one task: each scan task numbers its own rows, the per-(file, split) row
    counts (one small row per split) are turned into running offsets, and the offsets
    are joined back.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.input_file_name().alias("file_path"),
                   F.input_file_block_start().alias("_block"),
                   F.spark_partition_id().alias("_part"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    chunks = raw.groupBy("file_path", "_block", "_part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("file_path", "_block", "_part", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (raw.join(offsets, ["file_path", "_block", "_part"])
            .select("file_path",
                    (F.col("_off") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))


def split_fields(line: Column, spec: TableSpec) -> Column:
    """Parse one delimited line into a struct of text fields named after the columns.

    Quoting and escapes follow the typed scan; empty and missing fields are both NULL
    (count fields with ``plans.ingest.field_count``).
    """
    ddl = ", ".join(f"`{n}` STRING" for n in spec.columns)
    return F.from_csv(line, ddl, {"sep": spec.sep, "mode": "PERMISSIVE"})


def parse_typed(line: Column, spec: TableSpec) -> Column:
    """Parse one delimited line into a struct typed by ``spec`` (same rules as the typed scan)."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    return F.from_csv(line, ddl, {"sep": spec.sep, "mode": "PERMISSIVE"})
