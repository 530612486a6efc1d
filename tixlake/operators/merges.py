"""Keyed merges and idempotent appends for trusted tables.

Spark's built-in file sources have no MERGE, so a merge is expressed as DataFrame
algebra: the incoming rows, plus the target rows whose key the incoming rows do not
carry (a left anti join, which also keeps target rows with a NULL key). Rows with the
same key are never combined column by column.

A table is replaced by writing the merged rows to a new version folder and then
pointing the catalog table at it, so a failed merge leaves the target untouched and
readers switch from one complete version to the next.

Batch appends record the batch id with the data (as a partition column) and skip ids
already present.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tixlake.sources.tables import join_path


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Every incoming row, plus target rows whose key is NULL or absent from ``incoming``."""
    keys = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, target[key].eqNullSafe(keys[key]), "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def _quote(name: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def replace_table_contents(spark: SparkSession, table: str, rows: DataFrame, root: str) -> str:
    """Write ``rows`` as a new version folder under ``root`` and repoint ``table`` to it.

    Returns the new location. The old version's files are left in place for readers
    that still hold it; nothing is deleted.
    """
    location = join_path(root, f"version-{uuid.uuid4().hex[:12]}")
    rows.write.mode("errorifexists").parquet(location, compression="snappy")
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def merge_into_table(spark: SparkSession, table: str, incoming: DataFrame, key: str,
                     root: str) -> DataFrame:
    """Upsert ``incoming`` into catalog table ``table`` by ``key``; returns the new table."""
    merged = upsert_by_key(spark.table(table), incoming, key)
    replace_table_contents(spark, table, merged, root)
    return spark.table(table)


def applied_batches(spark: SparkSession, target: str, batch_col: str) -> DataFrame:
    """Distinct batch ids already stored in the target folder (empty if it does not exist)."""
    try:
        return spark.read.parquet(target).select(batch_col).distinct()
    except AnalysisException:
        return None


def append_batches_once(spark: SparkSession, batches: DataFrame, target: str,
                        batch_col: str = "batch_id") -> int:
    """Append the batches of ``batches`` (tagged by ``batch_col``) that ``target`` lacks.

    Batch ids already present are skipped, so a replayed batch adds nothing. Each batch
    is a partition folder. A dynamic partition overwrite stages every attempt in a folder
    of its own and moves finished partitions in, so a batch is wholly present or absent
    and files of an attempt that was stopped never join a later one. Returns the number
    of rows written.
    """
    done = applied_batches(spark, target, batch_col)
    new = batches if done is None else batches.join(done, batch_col, "left_anti")
    obs = Observation(f"batches-{uuid.uuid4().hex}")
    (new.hint("rebalance", F.col(batch_col)).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col)
     .parquet(target, compression="snappy"))
    return int(obs.get["rows"])
