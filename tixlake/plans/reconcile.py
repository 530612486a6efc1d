"""An account of every raw line after an ingest.

The ingest drops the first line of each file that isn't blank, as a header. Where a file has none, that line
was data: it is counted as lost here, which nothing else reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.plans.ingest import BLANK_LINE, field_count
from tixlake.schemas import INGEST_ORDER, TableSpec
from tixlake.sources.delimited import numbered_lines, split_fields
from tixlake.sources.tables import join_path


class UnaccountedLines(RuntimeError):
    """Raw lines and written rows of a table don't add up; the message names the table."""


def table_account(spark: SparkSession, raw_root: str, trusted_root: str, spec: TableSpec) -> DataFrame:
    """One row: ``table_name, files, lines, blank_lines, header_lines, lost_lines, trusted_rows``."""
    lines = numbered_lines(spark, join_path(raw_root, spec.name)).withColumn("blank", F.col("line").rlike(BLANK_LINE))
    first = F.min(F.when(~F.col("blank"), F.struct("line_no", "line")))["line"]
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.count_if("blank").alias("n_blank"), first.alias("first"))
    fields = split_fields(F.col("first"), spec)
    named = [F.lower(F.trim(fields[c])) == c.lower() for c in spec.columns]
    header = F.coalesce(reduce(Column.__and__, named, field_count(F.col("first"), spec.sep) == len(named)), F.lit(False))
    rows = spark.read.schema(spec.schema).parquet(join_path(trusted_root, spec.name)).agg(F.count(F.lit(1)).alias("trusted_rows"))
    return (files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
                      F.coalesce(F.sum("n_blank"), F.lit(0)).alias("blank_lines"), F.count_if(header).alias("header_lines"),
                      F.count_if(F.col("first").isNotNull() & ~header).alias("lost_lines"))
            .crossJoin(rows)  # one row each
            .select(F.lit(spec.name).alias("table_name"), "*"))


def reconcile_raw_and_trusted(spark: SparkSession, raw_root: str, trusted_root: str,
                              specs: Sequence[TableSpec] = INGEST_ORDER) -> DataFrame:
    """:func:`table_account` of every table; raises :class:`UnaccountedLines` if one doesn't add up."""
    account = reduce(DataFrame.unionByName, [table_account(spark, raw_root, trusted_root, s) for s in specs])
    rows = account.collect()  # one a table
    for r in rows:
        expected = r.lines - r.blank_lines - r.header_lines - r.lost_lines
        if r.trusted_rows != expected:
            raise UnaccountedLines(f"table {r.table_name!r} has {r.trusted_rows} rows for {expected} raw lines")
    return spark.createDataFrame(rows, account.schema)
