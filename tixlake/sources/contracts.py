"""Schema contracts applied to data.

Each table has a declared contract: a column type per field (integer, number, boolean
or string) and, for ``user.email``, an e-mail format. Contracts are versioned, and a
table may hold batches written under several versions.

* :func:`versioned_schema_scan` reads a folder of mixed-version Parquet batches as one
  pinned version: columns the version lacks in a batch are NULL, columns the version
  does not declare are ignored.
* :func:`contract_violations` counts, per column and rule, the raw text values that
  break the declared type or format, in one aggregation pass per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tixlake.schemas import INGEST_ORDER, TableSpec
from tixlake.sources.delimited import csv_text_scan
from tixlake.sources.tables import join_path

INT_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
EXPONENT_NUMBER_TEXT = NUMBER_TEXT.replace(r"\z", r"([eE][+-]?[0-9]+)?\z")
BOOLEAN_TEXT = r"(?i)^(true|false)\z"
# Unicode White_Space characters, as a regex class.
WHITE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
EMAIL_TEXT = rf"^[^@{WHITE_SPACE}]+@[^@{WHITE_SPACE}]+\z"

# Columns with an e-mail format rule, per table.
FORMAT_RULES = {"user": ["email"]}


def versioned_schema_scan(spark: SparkSession, path: str, version: T.StructType) -> DataFrame:
    """Read every Parquet batch under ``path`` as the pinned schema ``version``."""
    return spark.read.schema(version).parquet(path)


def type_ok(field, data_type: T.DataType, number_text: str = NUMBER_TEXT):
    """Whether a non-empty text value matches a declared type (text always does)."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        lo, hi = (-(2 ** 31), 2 ** 31 - 1) if isinstance(data_type, T.IntegerType) else (-(2 ** 63), 2 ** 63 - 1)
        return field.rlike(INT_TEXT) & field.try_cast("decimal(38,0)").between(lo, hi)
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return field.rlike(number_text)
    if isinstance(data_type, T.BooleanType):
        return field.rlike(BOOLEAN_TEXT)
    return F.lit(True)


def _rules(spec: TableSpec) -> list[tuple[str, str, object]]:
    out = []
    for f in spec.schema.fields:
        if not isinstance(f.dataType, T.StringType):
            v = F.col(f.name)
            out.append((f.name, "type", v.isNotNull() & (v != "") & ~type_ok(v, f.dataType)))
    for c in FORMAT_RULES.get(spec.name, []):
        v = F.col(c)
        out.append((c, "format", v.isNotNull() & (v != "") & ~v.rlike(EMAIL_TEXT)))
    return out


def table_violations(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Violation counts for one table read as text: ``(table_name, column_name, rule, violations)``."""
    rules = _rules(spec)
    if not rules:
        return None
    wide = text.agg(*[F.count_if(bad).alias(f"v{i}") for i, (_, _, bad) in enumerate(rules)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(col).alias("column_name"),
                 F.lit(rule).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)]))
    return wide.select(rows.alias("r")).select("r.*")


def contract_violations(spark: SparkSession, raw_root: str,
                        specs: Sequence[TableSpec] = INGEST_ORDER) -> DataFrame:
    """Per table, column and rule, count raw values that break the declared contract.

    Every field is read as text with the ingest's framing (first line of each file and
    empty lines dropped, quotes honoured, missing fields NULL, extra fields dropped), so
    a value's validity does not depend on which columns a query happens to parse. NULL
    and empty values are valid. Rules with zero violations are reported too.
    """
    frames = []
    for spec in specs:
        t = table_violations(csv_text_scan(spark, join_path(raw_root, spec.name), spec), spec)
        if t is not None:
            frames.append(t)
    return reduce(DataFrame.unionByName, frames)
