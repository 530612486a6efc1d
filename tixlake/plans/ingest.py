"""Raw-to-trusted ingest jobs.

``<raw>/<table>/`` folders of delimited text become typed Snappy Parquet folders
``<trusted>/<table>/``. Tables run one after another in a fixed order; a failure raises
an :class:`IngestError` naming the table, and no later table is written. Each table is
one scan-and-write Spark job with no shuffle, so it parallelizes over file splits.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tixlake.functions.columns import truncate_commission
from tixlake.schemas import INGEST_ORDER, TableSpec, check_unique_names
from tixlake.sources.contracts import EXPONENT_NUMBER_TEXT, type_ok
from tixlake.sources.delimited import (csv_inferred_scan, csv_typed_scan, numbered_lines,
                                       parse_typed, split_fields)
from tixlake.sources.parquet import data_files, write_parquet
from tixlake.sources.tables import join_path

log = logging.getLogger(__name__)

RESULT_SCHEMA = "table_name string, row_count bigint"

#: Lines without fields, which every ingest skips.
BLANK_LINE = r"^[\t ]*\z"


class IngestError(RuntimeError):
    """An ingest step failed; the message names the table."""

    def __init__(self, table: str, cause: BaseException):
        super().__init__(f"ingest of table {table!r} failed: {cause}")
        self.table = table


def ingest_table(spark: SparkSession, raw_root: str, trusted_root: str, spec: TableSpec,
                 mode: str = "append", num_files: int | None = None) -> int:
    """Parse ``<raw_root>/<table>/`` with the table's schema and write it to ``<trusted_root>/<table>/``.

    Returns the number of rows written.
    """
    try:
        df = csv_typed_scan(spark, join_path(raw_root, spec.name), spec)
        return write_parquet(df, join_path(trusted_root, spec.name), mode=mode, num_files=num_files)
    except Exception as e:
        raise IngestError(spec.name, e) from e


def raw_to_trusted(spark: SparkSession, raw_root: str, trusted_root: str,
                   specs: Sequence[TableSpec] = INGEST_ORDER, mode: str = "append",
                   num_files: int | None = None) -> DataFrame:
    """Ingest every table in order; return ``(table_name, row_count)`` of the rows written.

    ``mode="append"`` adds to what is there (two runs double every table);
    ``mode="overwrite"`` replaces each table's folder, so repeated runs over the same
    raw files leave the zone unchanged and leave tables outside ``specs`` untouched.
    """
    check_unique_names(specs)
    out = []
    for spec in specs:
        n = ingest_table(spark, raw_root, trusted_root, spec, mode=mode, num_files=num_files)
        log.info("ingested %s: %d rows", spec.name, n)
        out.append((spec.name, n))
    return spark.createDataFrame(out, RESULT_SCHEMA)


# --- resumable ingest -------------------------------------------------------------------

LOG_FOLDER = "_ingest_log"
LOG_SCHEMA = "table_name string, row_count bigint"


def _noted(spark: SparkSession, log_root: str) -> dict[str, int | None]:
    """Tables that the ingest has started, with their rows once they are complete."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(join_path(log_root, "entry-*")).collect()
    except AnalysisException:
        return {}
    return {r.table_name: r.row_count for r in sorted(rows, key=lambda r: r.row_count is not None)}


def _holds_files(spark: SparkSession, folder: str) -> bool:
    try:
        return bool(data_files(spark, folder))
    except AnalysisException:  # no such folder, or nothing in it
        return False


def _note(spark: SparkSession, log_root: str, table: str, rows: int | None) -> None:
    # A folder for each entry: what a stopped write leaves behind never joins a later one.
    entry = spark.createDataFrame([(table, rows)], LOG_SCHEMA)
    entry.coalesce(1).write.json(join_path(log_root, f"entry-{uuid.uuid4().hex}"))


def raw_to_trusted_resumable(spark: SparkSession, raw_root: str, trusted_root: str,
                             specs: Sequence[TableSpec] = INGEST_ORDER,
                             num_files: int | None = None) -> DataFrame:
    """An ingest into an empty zone that can be stopped at any point and started again with the same arguments.

    ``<trusted>/_ingest_log/`` notes each table before its first write and again, with its
    row count, once the write has committed. A restart skips complete tables and writes
    the others anew in place of what a stopped attempt left, so every ``<trusted>/<table>/``
    ends with exactly one copy of its raw rows. A folder that holds files before this
    ingest has started its table is an error, as it isn't this ingest's to replace.
    Returns ``(table_name, row_count)`` for every table.
    """
    check_unique_names(specs)
    log_root = join_path(trusted_root, LOG_FOLDER)
    noted = _noted(spark, log_root)
    out = []
    for spec in specs:
        n = noted.get(spec.name)
        folder = join_path(trusted_root, spec.name)
        if n is not None:
            log.info("skipping %s: completed earlier", spec.name)
        else:
            try:
                if spec.name not in noted:
                    if _holds_files(spark, folder):
                        raise FileExistsError(f"{folder} already holds files")
                    _note(spark, log_root, spec.name, None)
                n = write_parquet(csv_typed_scan(spark, join_path(raw_root, spec.name), spec), folder,
                                  mode="overwrite", num_files=num_files)
                _note(spark, log_root, spec.name, n)
            except Exception as e:
                raise IngestError(spec.name, e) from e
        out.append((spec.name, n))
    return spark.createDataFrame(out, RESULT_SCHEMA)


# --- inferred ingest --------------------------------------------------------------------

def raw_to_trusted_inferred(spark: SparkSession, raw_root: str, trusted_root: str,
                            specs: Sequence[TableSpec] = INGEST_ORDER) -> DataFrame:
    """The older ingest: column names from each header, types inferred from the data.

    ``sales.commission`` is truncated toward zero to a whole number. Inferred types
    differ from the fixed schemas (64-bit integers, doubles, dates), so this output must
    go to its own trusted root and never be mixed with the fixed-schema ingest.
    Returns ``(table_name, row_count)``.
    """
    check_unique_names(specs)
    out = []
    for spec in specs:
        try:
            df = csv_inferred_scan(spark, join_path(raw_root, spec.name), spec)
            if spec.name == "sales" and "commission" in df.columns:
                df = df.withColumn("commission", truncate_commission("commission"))
            n = write_parquet(df, join_path(trusted_root, spec.name), mode="append")
        except Exception as e:
            raise IngestError(spec.name, e) from e
        out.append((spec.name, n))
    return spark.createDataFrame(out, RESULT_SCHEMA)


# --- ingest with quarantine ---------------------------------------------------------------

# A quoted section of a delimited line: quotes around any text, with backslash escapes.
QUOTED_TEXT = r'"(?:[^"\\]|\\.)*"'


def field_count(line, sep: str):
    """Number of fields of a delimited line: separators outside quoted sections, plus one.

    A quote opens a section only at the start of a field.
    """
    unquoted = F.regexp_replace(line, f"(^|{re.escape(sep)}){QUOTED_TEXT}", "$1")
    return F.size(F.split(unquoted, re.escape(sep), -1))


def classify_lines(spark: SparkSession, raw_root: str, spec: TableSpec,
                   relative_to: str | None = None) -> DataFrame:
    """Each considered line of a raw table with ``status`` 'good' or 'bad' and its parsed row.

    Considered lines are all that aren't blank, but for the first of each file. A line is bad
    when its field count (after quoting) differs from the schema's, or when a non-empty
    field does not match its type; numbers may have an exponent. ``file_path`` is made relative to ``relative_to``
    when given.
    """
    lines = numbered_lines(spark, join_path(raw_root, spec.name))
    if relative_to is not None:
        prefix = re.sub(r"^file:/+", "/", relative_to).rstrip("/") + "/"
        local = F.regexp_replace(F.col("file_path"), r"^file:/+", "/")
        lines = lines.withColumn(
            "file_path",
            F.when(local.startswith(prefix), F.expr(f"substr(regexp_replace(file_path, '^file:/+', '/'), {len(prefix) + 1})"))
            .otherwise(F.col("file_path")))
    lines = lines.where(~F.col("line").rlike(BLANK_LINE))
    headers = lines.groupBy("file_path").agg(F.min("line_no").alias("_header"))
    lines = lines.join(headers, "file_path").where(F.col("line_no") > F.col("_header"))
    parsed = lines.withColumn("_f", split_fields(F.col("line"), spec))
    checks = [field_count(F.col("line"), spec.sep) == len(spec.columns)]
    for fld in spec.schema.fields:
        v = F.col(f"_f.`{fld.name}`")
        checks.append(v.isNull() | (v == "") | type_ok(v, fld.dataType, EXPONENT_NUMBER_TEXT))
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    return parsed.select(
        F.lit(spec.name).alias("table_name"), "file_path", "line_no", "line",
        F.when(good, F.lit("good")).otherwise(F.lit("bad")).alias("status"))


def ingest_with_quarantine(spark: SparkSession, raw_root: str, trusted_root: str,
                           quarantine_root: str, specs: Sequence[TableSpec] = INGEST_ORDER,
                           relative_to: str | None = None) -> DataFrame:
    """Ingest good lines and divert malformed ones, verbatim, to a quarantine folder.

    Good lines are typed exactly as the plain ingest types them and appended to
    ``<trusted_root>/<table>/``; bad lines go to ``<quarantine_root>/<table>/`` with their
    file path, line number and text, and every considered line's status goes to
    ``<quarantine_root>/_status/<table>/``. All three are written from one classified
    pass over the files. Bad-line counts are logged per table. Returns
    ``(table_name, file_path, line_no, status)`` for every considered line.
    """
    check_unique_names(specs)
    status_folders = []
    for spec in specs:
        status_folder = join_path(quarantine_root, "_status", spec.name)
        try:
            classified = classify_lines(spark, raw_root, spec, relative_to).persist(
                StorageLevel.MEMORY_AND_DISK)
            good = (classified.where(F.col("status") == "good")
                    .select(parse_typed(F.col("line"), spec).alias("r")).select("r.*"))
            n_good = write_parquet(good, join_path(trusted_root, spec.name), mode="append")
            bad = classified.where(F.col("status") == "bad").select("file_path", "line_no", "line")
            n_bad = write_parquet(bad, join_path(quarantine_root, spec.name), mode="append")
            write_parquet(classified.select("table_name", "file_path", "line_no", "status"),
                          status_folder, mode="errorifexists")
            classified.unpersist()
        except Exception as e:
            raise IngestError(spec.name, e) from e
        log.info("quarantine %s: %d good lines, %d bad lines", spec.name, n_good, n_bad)
        status_folders.append(status_folder)
    return reduce(DataFrame.unionByName, [spark.read.parquet(f) for f in status_folders])
