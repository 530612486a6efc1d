"""Graph algorithms over the seller-buyer trading graph, as iterative DataFrame jobs.

Both algorithms keep the graph as an edge DataFrame and a per-node state DataFrame,
and each iteration is one join of edges to state plus one aggregation by node. State
is materialized every few iterations (a reliable checkpoint when the session names a
checkpoint folder, see :mod:`tixlake.operators.lineage`), which cuts the growing
lineage and lets a lost executor recover from the last materialized state.
Only a convergence scalar per iteration reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.operators.lineage import materialize
from tixlake.sources.tables import read_role


def trade_edges(sales: DataFrame) -> DataFrame:
    """``(buyer, seller, weight)``: sales rows per buyer-seller pair, both non-NULL."""
    return (sales.where(F.col("sellerid").isNotNull() & F.col("buyerid").isNotNull())
            .groupBy(F.col("buyerid").alias("src"), F.col("sellerid").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _materialize(df: DataFrame, i: int, every: int) -> DataFrame:
    if i % every == 0:
        return materialize(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _oriented(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(x, y)`` rows with ``y < x`` (self-loops dropped)."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = e.unionByName(e.select(F.col("y").alias("x"), F.col("x").alias("y")))
    low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return _oriented(both.join(low, "x").where(F.col("y") > F.col("x"))
                     .select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    low = e.groupBy("x").agg(F.min("y").alias("m"))
    spokes = e.join(low, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
    return _oriented(spokes.unionByName(low.select(F.col("x").alias("a"), F.col("m").alias("b"))))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_iter: int = 200, checkpoint_every: int = 2) -> DataFrame:
    """``(node, component)``: each node with the smallest node id of its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest node in O(log^2 n) rounds, however long
    its paths are. Each round is a few aggregations and joins over the edge list; the
    loop stops once every node has at most one edge and none points at a node that itself
    points further. Running out of rounds is an error.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    e = _materialize(_oriented(pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())),
                     0, checkpoint_every)
    for i in range(1, max_iter + 1):
        new = _materialize(_small_star(_large_star(e)), i, checkpoint_every)
        # Stars only: one edge per node, and none ends at a node with an edge of its own.
        out = new.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        chained = new.join(out.select(F.col("x").alias("y")), "y", "left_semi").select("x")
        open_ends = chained.unionByName(out.where("n > 1").select("x")).limit(1).count()
        e.unpersist()
        e = new
        if open_ends == 0:
            break
    else:
        raise RuntimeError(f"components not found within {max_iter} rounds")
    centres = e.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return (nodes.join(centres, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300,
             checkpoint_every: int = 5) -> DataFrame:
    """``(node, rank)``: weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``r(v) = (1-d)/N + d * (sum over u->v of r(u) * w(u,v) / out(u) + dangling / N)``,
    iterated until the summed absolute change is below ``tol``.
    """
    # Kept by source, so that the sums per source and the links need no shuffle of their own.
    e = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
         .repartition("u").persist(StorageLevel.MEMORY_AND_DISK))
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    links = (e.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    nodes = nodes.join(out.withColumnRenamed("u", "node"), "node", "left").select(
        "node", (F.col("out").isNull()).alias("dangling")).persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    links.count()
    e.unpersist()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = _materialize(nodes.withColumn("rank", F.lit(1.0 / n)), 0, checkpoint_every)
    dangling = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = (links.join(ranks.select(F.col("node").alias("u"), "rank"), "u")
                   .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("node", "dangling", F.col("rank").alias("old"))
               .join(contrib, "node", "left")
               .select("node", "dangling", "old",
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = _materialize(new, i, checkpoint_every)
        # One job per iteration: the change since the last iteration and the mass of
        # the dangling nodes, which the next iteration spreads over all nodes.
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling")).first()
        ranks.unpersist()
        ranks = new.select("node", "dangling", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return ranks.select("node", "rank")


def user_trade_components(sales: DataFrame) -> DataFrame:
    """Users grouped into trading communities: ``(userid, component)`` with the smallest userid."""
    edges = trade_edges(sales)
    return connected_components(edges).select(F.col("node").alias("userid"), "component")


def user_trade_pagerank(sales: DataFrame) -> DataFrame:
    """Influence of each user in the graph where money flows from buyers to sellers."""
    return pagerank(trade_edges(sales)).select(F.col("node").alias("userid"), "rank")


def user_trade_components_at(spark: SparkSession, d: str) -> DataFrame:
    return user_trade_components(read_role(spark, d, "sales"))


def user_trade_pagerank_at(spark: SparkSession, d: str) -> DataFrame:
    return user_trade_pagerank(read_role(spark, d, "sales"))
