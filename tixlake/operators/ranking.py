"""Ranking within groups without sorting a whole group in one task.

A window partitioned by a group key sorts each group in a single task, which does not
hold when one group carries a large share of the rows. :func:`dense_rank_desc` instead
range-partitions the distinct (group, value) pairs across tasks, ranks them locally,
and adds per-task offsets computed from one small row per (task, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixlake.operators.lineage import materialize


def dense_rank_desc(df: DataFrame, group: str, value: str, out: str = "dense_rank",
                    num_partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the dense rank of ``value`` (descending) within ``group``.

    NULL groups form one group and NULL values rank last. Equal values share a rank,
    and ranks have no gaps.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(group, value).distinct()
    # Range bounds are sampled anew each time they are computed, so the ranges are stored once.
    ranged = materialize(values.repartitionByRange(n, F.col(group).asc_nulls_first(), F.col(value).desc())
                         .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(F.col(value).desc())))
    per_part = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranks = (local.alias("l").join(offsets.alias("o"), (F.col("l._part") == F.col("o._part"))
                                   & F.col(f"l.{group}").eqNullSafe(F.col(f"o.{group}")))
             .select(F.col(f"l.{group}").alias(group), F.col(f"l.{value}").alias(value),
                     (F.col("o._off") + F.col("l._local")).cast("int").alias(out)))
    return (df.alias("d").join(ranks.alias("r"), F.col(f"d.{group}").eqNullSafe(F.col(f"r.{group}"))
                               & F.col(f"d.{value}").eqNullSafe(F.col(f"r.{value}")))
            .select("d.*", F.col(f"r.{out}")))
