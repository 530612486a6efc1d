"""Mending quarantined raw lines whose fault is plain, and loading them.

The faults that are mended: commas in place of the table's separator, ``\\N`` for an empty field, spaces
around numbers and booleans, whole numbers written with a point and zeros, and yes or no for a boolean.
A line that follows the table's rules after that is loaded; any other stays in quarantine as it was.

``<quarantine>/_repair/<table>/`` keeps the outcome of each run. It is written before anything else changes,
with a note of the files that the trusted table has at that time. After a stop, the next run first completes
the old one: it compares the files that have come since with the outcome, and loads only what they lack. So
each line is loaded once. Other loads into the table must wait until a repair has ended.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tixlake.plans.ingest import IngestError, field_count
from tixlake.schemas import INGEST_ORDER, TableSpec, check_unique_names
from tixlake.sources.contracts import EXPONENT_NUMBER_TEXT, type_ok
from tixlake.sources.delimited import split_fields
from tixlake.sources.parquet import write_parquet
from tixlake.sources.tables import join_path

log = logging.getLogger(__name__)

WORK_FOLDER = "_repair"
QUARANTINE_SCHEMA = "file_path string, line_no int, line string"
OUTCOME_SCHEMA = ("table_name string, file_path string, line_no int, line string, status string, "
                  "fields array<string>")
NOTE_SCHEMA = "run string, files array<string>, done boolean"


def mend_field(field: Column, data_type: T.DataType) -> Column:
    """The text of one field without its plain faults; NULL if it is empty."""
    value = F.when(field != "\\N", field)
    if not isinstance(data_type, T.StringType):
        value = F.trim(value)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        value = F.regexp_replace(value, r"^([+-]?[0-9]+)\.0+\z", "$1")
    if isinstance(data_type, T.BooleanType):
        value = (F.when(F.lower(value) == "yes", F.lit("true")).when(F.lower(value) == "no", F.lit("false"))
                 .otherwise(value))
    return F.nullif(value, F.lit(""))


def mend_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Bad lines ``(file_path, line_no, line)`` with ``status`` 'repaired' or 'unrepairable' and mended ``fields``.

    ``fields`` is NULL as a whole for a line that can't be repaired.
    """
    line, with_commas = F.col("line"), replace(spec, sep=",")
    own_count = field_count(line, spec.sep)
    split = lines.select(
        "file_path", "line_no", "line",
        F.when(own_count > 1, own_count).otherwise(field_count(line, ",")).alias("_n"),
        F.when(own_count > 1, split_fields(line, spec)).otherwise(split_fields(line, with_commas)).alias("_f"))
    mended = split.withColumn("_m", F.array(*[mend_field(F.col(f"_f.`{f.name}`"), f.dataType) for f in spec.schema.fields]))
    checks = [F.col("_m")[i].isNull() | type_ok(F.col("_m")[i], f.dataType, EXPONENT_NUMBER_TEXT)
              for i, f in enumerate(spec.schema.fields)]
    good = reduce(Column.__and__, checks, F.col("_n") == len(spec.columns))
    return mended.select(
        F.lit(spec.name).alias("table_name"), "file_path", "line_no", "line",
        F.when(good, F.lit("repaired")).otherwise(F.lit("unrepairable")).alias("status"), F.when(good, F.col("_m")).alias("fields"))


def typed_rows(outcome: DataFrame, spec: TableSpec) -> DataFrame:
    """The repaired lines of ``outcome`` as rows of the table."""
    return outcome.where("status = 'repaired'").select(
        *[F.col("fields")[i].try_cast(f.dataType).alias(f.name) for i, f in enumerate(spec.schema.fields)])


def _file_names(spark: SparkSession, folder: str, spec: TableSpec) -> list[str]:
    try:
        return sorted(f.rsplit("/", 1)[-1] for f in spark.read.schema(spec.schema).parquet(folder).inputFiles())
    except AnalysisException:  # nothing has been loaded yet
        return []


def _note(spark: SparkSession, work: str, run: str, files: list[str], done: bool) -> None:
    # A folder for each entry: what a stopped write leaves behind never joins a later one.
    entry = spark.createDataFrame([(run, files, done)], NOTE_SCHEMA)
    entry.coalesce(1).write.json(join_path(work, f"entry-{uuid.uuid4().hex}"))


def _unfinished(spark: SparkSession, work: str):
    """The note of a run that was stopped after its outcome was complete, if there is one."""
    try:
        notes = spark.read.schema(NOTE_SCHEMA).json(join_path(work, "entry-*")).collect()  # two a run
    except AnalysisException:
        return None
    done = {n.run for n in notes if n.done}
    return next((n for n in notes if n.run not in done), None)


def _outcome(spark: SparkSession, work: str, run: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(join_path(work, f"run-{run}"))


def _complete(spark: SparkSession, work: str, run: str, earlier_files: list[str], trusted: str, quarantine: str,
              spec: TableSpec) -> int:
    """Load what the trusted table still lacks of a run, and leave only its unrepairable lines in quarantine."""
    outcome = _outcome(spark, work, run)
    rows = typed_rows(outcome, spec)
    landed = sorted(set(_file_names(spark, trusted, spec)) - set(earlier_files))
    if landed:
        rows = rows.exceptAll(spark.read.schema(spec.schema).parquet(*[join_path(trusted, f) for f in landed]))
    loaded = 0 if rows.isEmpty() else write_parquet(rows, trusted, mode="append")
    write_parquet(outcome.where("status = 'unrepairable'").select("file_path", "line_no", "line"), quarantine, mode="overwrite")
    _note(spark, work, run, [], True)
    return loaded


def repair_table(spark: SparkSession, trusted_root: str, quarantine_root: str, spec: TableSpec) -> DataFrame:
    """Repair one table's quarantined lines; returns their outcome, with that of a stopped run it completed."""
    work = join_path(quarantine_root, WORK_FOLDER, spec.name)
    trusted, quarantine = join_path(trusted_root, spec.name), join_path(quarantine_root, spec.name)
    stopped = _unfinished(spark, work)
    if stopped is not None:
        _complete(spark, work, stopped.run, stopped.files, trusted, quarantine, spec)
    run = uuid.uuid4().hex
    bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    mend_lines(bad, spec).write.parquet(join_path(work, f"run-{run}"))
    files = _file_names(spark, trusted, spec)
    _note(spark, work, run, files, False)
    loaded = _complete(spark, work, run, files, trusted, quarantine, spec)
    log.info("repaired %s: %d rows loaded", spec.name, loaded)
    outcome = _outcome(spark, work, run)
    if stopped is not None:
        outcome = outcome.unionByName(_outcome(spark, work, stopped.run).where("status = 'repaired'"))
    return outcome.drop("line")


def repair_quarantined_lines(spark: SparkSession, trusted_root: str, quarantine_root: str,
                             specs: Sequence[TableSpec] = INGEST_ORDER) -> DataFrame:
    """Mend and load the lines that an ingest has put in quarantine, table by table.

    Repaired rows are appended to ``<trusted_root>/<table>/`` and leave ``<quarantine_root>/<table>/``, so a
    second run loads nothing. Returns ``(table_name, file_path, line_no, status, fields)`` for every bad line.
    """
    check_unique_names(specs)
    outcomes = []
    for spec in specs:
        try:
            outcomes.append(repair_table(spark, trusted_root, quarantine_root, spec))
        except Exception as e:
            raise IngestError(spec.name, e) from e
    return reduce(DataFrame.unionByName, outcomes)
