"""Graph algorithms, sketches, sampling and merges, checked against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tixlake.operators import graph, merges, sketches
from tixlake.sources.tables import read_role

EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"
# A made-up trading graph: two communities, a self-sale, and a dangling node.
EDGES = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (4, 4, 1), (5, 6, 2), (6, 7, 1), (2, 8, 1)]


def test_connected_components_small(spark):
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(EDGES, EDGE_SCHEMA)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 1, 4: 4, 5: 5, 6: 5, 7: 5}


def test_pagerank_matches_power_iteration(spark):
    got = {r.node: r.rank for r in graph.pagerank(spark.createDataFrame(EDGES, EDGE_SCHEMA)).collect()}
    nodes = sorted(got)
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in EDGES:
        w[ix[s], ix[d]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[ix[k]]) for k in nodes) < 1e-9


def test_approx_distinct_within_bounds(spark, sf001):
    sales = read_role(spark, sf001, "sales")
    est = {r.eventid: r.buyers_estimate for r in sketches.approx_distinct_buyers_by_event(sales).collect()}
    exact = {r.eventid: r.n for r in sales.where("eventid IS NOT NULL").groupBy("eventid")
             .agg(F.countDistinct("buyerid").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[e] - exact[e]) <= 0.05 * exact[e] + 1 for e in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[e] - exact[e]) <= 0.2 * exact[e] + 2 for e in exact)


def test_quantiles_are_values_with_ranks_in_bounds(spark, sf001):
    listing = read_role(spark, sf001, "listing")
    event = read_role(spark, sf001, "event")
    out = sketches.approx_price_quantiles_by_category(listing, event).collect()
    cats = event.select("eventid", "catid").distinct()
    vals = (listing.where("priceperticket IS NOT NULL").join(cats, "eventid", "left")
            .select("catid", "priceperticket").collect())
    groups = {}
    for r in vals:
        groups.setdefault(r.catid, []).append(r.priceperticket)
    for r in out:
        g = sorted(groups[r.catid])
        assert r.n == len(g)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(g))
            ranks = [i + 1 for i, x in enumerate(g) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(g) + 1


def test_heavy_hitters_meet_bounds(spark, sf001):
    sales = read_role(spark, sf001, "sales")
    n = sales.count()
    freq = {r.buyerid: r["count"] for r in sales.groupBy("buyerid").count().collect() if r.buyerid is not None}
    got = {r.buyerid: r.rows_estimate for r in sketches.approx_heavy_hitter_buyers(sales).collect()}
    assert all(b in got for b, f in freq.items() if f >= 0.001 * n)
    assert all(freq[b] >= 0.0005 * n for b in got)
    assert all(abs(got[b] - freq[b]) <= 0.0005 * n for b in got)


def test_sample_is_reproducible_and_a_subbag(spark, sf001):
    sales = read_role(spark, sf001, "sales")
    a = sketches.stratified_sales_sample(sales, seed=3)
    b = sketches.stratified_sales_sample(sales, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(sales).count() == 0
    n = sales.count()
    assert abs(a.count() - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_upsert_keeps_null_keys_and_repeats(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], "k BIGINT, v STRING")
    incoming = spark.createDataFrame([(2, "B"), (2, "B2"), (3, "c"), (None, "m")], "k BIGINT, v STRING")
    got = sorted(((r.k, r.v) for r in merges.upsert_by_key(target, incoming, "k").collect()), key=str)
    assert got == sorted([(2, "B"), (2, "B2"), (3, "c"), (None, "m"), (1, "a"), (1, "a"), (None, "n")],
                         key=str)


def test_batches_are_applied_once(spark, workdir):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "batch_id BIGINT, v STRING")
    target = os.path.join(workdir, "t")
    assert merges.append_batches_once(spark, rows.where("batch_id < 3"), target) == 3
    assert merges.append_batches_once(spark, rows, target) == 1
    assert merges.append_batches_once(spark, rows, target) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(target).select("batch_id", "v").collect()) == [
        (1, "x"), (1, "x"), (2, "y"), (3, "z")]


def test_distributed_dense_rank_matches_window(spark):
    from pyspark.sql import Window

    from tixlake.operators.ranking import dense_rank_desc
    # Made-up rows: one hot group spread over many partitions, repeats, and NULLs.
    rows = [("hot", float(i % 97)) for i in range(2000)] + [("cold", 1.0), ("cold", 1.0), (None, 5.0),
                                                           (None, 2.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = dense_rank_desc(df, "g", "v", num_partitions=9)
    want = df.withColumn("dense_rank", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") % 5000).alias("a"), F.lit(None).cast("string").alias("b"))
    one, many = (sorted(r.a for r in sketches.bernoulli_sample(rows.repartition(n), 0.1, 3).collect()) for n in (1, 7))
    assert one == many and 1700 < len(one) < 2300


def test_append_leaves_out_files_of_a_stopped_attempt(spark, tmp_path):
    target = tmp_path / "batches"
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "batch_id INT, v STRING")
    # What a task had committed when its job was stopped.
    rows.where("batch_id = 2").write.partitionBy("batch_id").parquet(str(target / "_temporary" / "0" / "task_1"))
    for _ in range(2):
        merges.append_batches_once(spark, rows, str(target))
        assert sorted(tuple(r) for r in spark.read.parquet(str(target)).select("batch_id", "v").collect()) == [(1, "x"), (2, "y")]


def test_totals_hold_large_amounts(spark):
    from tixlake.functions.columns import money_total, valid_timestamp
    df = spark.createDataFrame([(1_500_000.0, "2024-01-01 10:00:00\n"), (0.5, "2024-01-01 10:00:00")], "p FLOAT, t STRING")
    row = df.agg(money_total("p").alias("total"), F.count(valid_timestamp("t")).alias("times")).first()
    assert str(row.total) == "1500000.50" and row.times == 1


def test_a_quote_opens_a_section_only_at_the_start_of_a_field(spark):
    from tixlake.plans.ingest import field_count
    lines = spark.createDataFrame([('1|5" a|6" b|x',), ('1|"a|b"|"c|d"',)], "line STRING")
    assert [r.n for r in lines.select(field_count(F.col("line"), "|").alias("n")).collect()] == [4, 3]


def test_pagerank_reads_its_edges_once(spark):
    rows = [(i % 7, i % 5 + 3, 1) for i in range(35)]  # made up for the test
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame(rows, "src long, dst long, weight long").mapInArrow(count, "src long, dst long, weight long")
    ranks = graph.pagerank(edges, tol=0.1).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
    assert read.value == len(rows)
