"""The marts on a hand-computed fixture, their plans, and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_DATE_MART, write_raw_zone
from tests.oracle import bag
from tixlake.plans import ingest, marts
from tixlake.schemas import INGEST_ORDER
from tixlake.sources.tables import MART_ROLES, read_roles


def _golden_tables(spark, workdir, times=1):
    raw = write_raw_zone(workdir)
    trusted = os.path.join(workdir, "trusted")
    for _ in range(times):
        ingest.raw_to_trusted(spark, raw, trusted)
    return {s.name: spark.read.parquet(os.path.join(trusted, s.name)) for s in INGEST_ORDER}


def _expected(with_date: bool):
    rows = []
    for line in GOLDEN_DATE_MART.splitlines():
        vals = [None if v == "NULL" else v for v in line.split("|")]
        if not with_date:
            vals = vals[:11]
        rows.append(tuple(vals))
    return bag(rows)


def _as_text(df):
    return df.select([F.col(c).cast("string") for c in df.columns])


def test_golden_date_mart(spark, workdir):
    t = _golden_tables(spark, workdir)
    got = bag([tuple(r) for r in _as_text(marts.sales_by_date(t)).collect()])
    assert got == _expected(True)


def test_golden_category_mart_and_keyed_columns(spark, workdir):
    t = _golden_tables(spark, workdir)
    got = bag([tuple(r) for r in _as_text(marts.sales_by_category(t)).collect()])
    assert got == _expected(False)
    keyed = marts.sales_by_category_keyed(t)
    assert keyed.columns == marts.CATEGORY_MART_COLUMNS[:9] + ["bucket_catname", "catgroup", "catname"]
    assert keyed.where(~F.col("bucket_catname").eqNullSafe(F.col("catname"))).count() == 0
    dk = marts.sales_by_date_keyed(t)
    assert dk.columns == marts.CATEGORY_MART_COLUMNS + ["bucket_month", "year", "month"]


def test_double_ingest_multiplies_fanout(spark, workdir):
    t = _golden_tables(spark, workdir, times=2)
    assert marts.sales_by_date(t).count() == 610


def test_mart_schema(spark, sf0001):
    df = marts.sales_by_category_at(spark, sf0001)
    assert df.schema.simpleString() == (
        "struct<caldate:date,pricepaid:float,qtysold:int,sale_amount:decimal(20,2),"
        "commission:decimal(8,2),commission_prcnt:decimal(15,2),eventname:string,seller:string,"
        "buyer:string,catgroup:string,catname:string>")


def test_date_mart_equals_category_mart_plus_two_columns(spark, sf0001):
    a = marts.sales_by_category_at(spark, sf0001)
    b = marts.sales_by_date_at(spark, sf0001).drop("year", "month")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_prunes_scans_and_has_no_python_or_cartesian(spark, sf0001):
    plan = marts.sales_by_category_at(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ReadSchema: struct<userid:bigint,firstname:string,lastname:string>" in (
        marts.sales_by_category_at(spark, sf0001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    base = marts.sales_by_category_at(spark, sf0001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = marts.sales_by_category_at(spark, sf0001)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_missing_table_is_reported(spark, sf0001):
    with pytest.raises(KeyError):
        marts.sales_by_category({"sales": spark.range(1)})


def test_money_overflow_fails_strict_and_is_null_otherwise(spark, workdir):
    t = _golden_tables(spark, workdir)
    # A made-up sale whose price no longer fits DECIMAL(8,2) once stored as FLOAT.
    big = spark.createDataFrame([(8, 500, 1, 2, 10, 100, 1, 999999.99, 1.0, "2008-01-01 15:00:00")],
                                t["sales"].schema)
    t = dict(t, sales=big)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|overflow|Overflow"):
        marts.sales_by_category(t).collect()
    row = marts.sales_by_category(t, strict=False).collect()[0]
    assert row.sale_amount is None and row.commission_prcnt is None and str(row.commission) == "1.00"


def test_zero_amount_gives_null_percent_and_bad_day_null_date(spark, workdir):
    t = _golden_tables(spark, workdir)
    sales = spark.createDataFrame([(9, 500, 1, 2, 10, 100, 0, 10.0, 1.0, "x")], t["sales"].schema)
    days = spark.createDataFrame([(100, "2/18/2008", "MO", 1, "JAN", 1, 2008, None)], t["tbldate"].schema)
    row = marts.sales_by_category(dict(t, sales=sales, tbldate=days)).collect()
    assert {r.commission_prcnt for r in row} == {None} and {r.caldate for r in row} == {None}


def test_no_broadcast_is_forced_on_any_dimension(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = marts.sales_by_category_at(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joined_sales_carry_no_join_keys(spark, sf0001):
    wide = marts.sales_wide(read_roles(spark, sf0001, MART_ROLES), keep=["salesid"])
    assert set(wide.columns) == set(marts.DATE_MART_COLUMNS) - {"sale_amount", "commission_prcnt"} | {"salesid"}
