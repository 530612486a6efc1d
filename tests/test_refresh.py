"""Catalog registration, stored marts, the full refresh, compaction and versioned scans."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tixlake.operators import joins, merges
from tixlake.sources import catalog
from tixlake.sources.contracts import versioned_schema_scan
from tixlake.sources.parquet import compact_folder, data_files
from tixlake.sources.tables import read_role


def test_repeated_listings_are_all_that_the_marts_need(spark):
    sales = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "listid int")
    for ids in ([1, 2, 2, 3, 3, 3, None, None, 9, 9], [1, 2], []):
        listing = spark.createDataFrame([(i,) for i in ids], "listid int")
        repeated = joins.repeated_listings(listing)
        assert sorted(r.listid for r in repeated.collect()) == [i for i in ids if i and ids.count(i) > 1]
        whole, part = (sorted(map(str, joins.join_listing(sales, x).collect())) for x in (listing, repeated))
        assert whole == part


def test_compaction_keeps_rows(spark, workdir, sf0001):
    src = os.path.join(workdir, "src")
    read_role(spark, sf0001, "sales").repartition(5).write.parquet(src)
    n = compact_folder(spark, src, os.path.join(workdir, "out"), num_files=2)
    out = spark.read.parquet(os.path.join(workdir, "out"))
    assert n == out.count() == spark.read.parquet(src).count()
    assert 1 <= len(data_files(spark, os.path.join(workdir, "out"))) <= 2
    assert out.exceptAll(spark.read.parquet(src)).count() == 0


def test_versioned_scan_reads_either_version(spark, workdir, sf0001):
    sales = read_role(spark, sf0001, "sales")
    folder = os.path.join(workdir, "v")
    sales.where("salesid % 2 = 0").write.mode("append").parquet(folder)
    sales.where("salesid % 2 = 1").drop("commission").withColumn("channel", F.lit("web")).write.mode("append").parquet(folder)
    v1 = versioned_schema_scan(spark, folder, sales.schema)
    assert v1.columns == sales.columns
    assert v1.where("salesid % 2 = 1 AND commission IS NOT NULL").count() == 0
    v2_schema = sales.drop("commission").withColumn("channel", F.lit("web")).schema
    v2 = versioned_schema_scan(spark, folder, v2_schema)
    assert "commission" not in v2.columns
    assert v2.where("salesid % 2 = 0 AND channel IS NOT NULL").count() == 0


def test_merge_into_table_replaces_contents(spark, workdir):
    catalog.create_database(spark, "t_merge")
    loc = os.path.join(workdir, "users", "v0")
    spark.createDataFrame([(1, "a"), (2, "b")], "userid BIGINT, city STRING").write.parquet(loc)
    catalog.register_external_table(spark, "t_merge", "users", loc)
    out = merges.merge_into_table(spark, "t_merge.users",
                                  spark.createDataFrame([(2, "B"), (3, "c")], "userid BIGINT, city STRING"),
                                  "userid", os.path.join(workdir, "users"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(tuple(r) for r in spark.read.parquet(loc).collect()) == [(1, "a"), (2, "b")]


def _texts(folder):
    """Every text value in every Parquet file below ``folder``, hidden ones included."""
    found = set()
    for path, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                for column in pq.ParquetFile(os.path.join(path, name)).read().columns:
                    found.update(v for v in column.to_pylist() if isinstance(v, str))
    return found
