"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["ticket_sales", "listing", "ticket_users", "performances", "category", "tbldate",
          "venue", "raw_lines", "user_changes"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1).scaleb(v.as_tuple().exponent)))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_digits)
    return v


def bag(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return duck(tables_dir).execute(sql).fetchall()


def diff(df, tables_dir: str, sql: str, float_digits: int = 6):
    """Rows only in Spark and rows only in DuckDB (each a Counter); both empty when equal."""
    a = bag(spark_rows(df), float_digits)
    b = bag(duck_rows(tables_dir, sql), float_digits)
    return a - b, b - a


def assert_same(df, tables_dir: str, sql: str, float_digits: int = 6):
    only_spark, only_duck = diff(df, tables_dir, sql, float_digits)
    assert not only_spark and not only_duck, (
        f"only in Spark: {list(only_spark.items())[:5]}; only in SQL: {list(only_duck.items())[:5]}"
    )


def shuffle_keys(df):
    """The columns that each shuffle of ``df`` deals its rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
