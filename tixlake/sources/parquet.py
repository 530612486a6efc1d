"""Parquet sinks for the trusted zone.

Writes go through Spark's file commit protocol: task output is staged and only becomes
visible when the job commits, so a failed or stopped write leaves no half-visible rows.
Row counts are collected with :class:`pyspark.sql.Observation` while the write runs, so
counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tixlake.sources.tables import join_path


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  num_files: int | None = None) -> int:
    """Write ``df`` as Snappy Parquet to ``path`` and return the number of rows written.

    ``mode`` is a Spark save mode (``append`` keeps earlier files, ``overwrite`` replaces
    the folder). ``num_files`` bounds the number of files written; it repartitions
    rather than coalescing, so the scan feeding the write stays parallel.
    """
    if num_files is not None:
        if num_files < 1:
            raise ValueError("num_files must be at least 1")
        df = df.repartition(num_files)
    obs = Observation(f"write-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(
        path, compression="snappy")
    return int(obs.get["rows"])


def compact_folder(spark: SparkSession, source: str, target: str, num_files: int = 1) -> int:
    """Rewrite the Parquet folder ``source`` into ``target`` as at most ``num_files`` files.

    The bag of rows and the schema are unchanged. ``target`` must not exist yet; the
    source is never modified, so a failed compaction loses nothing.
    """
    df = spark.read.parquet(source)
    return write_parquet(df, target, mode="errorifexists", num_files=num_files)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet data files that make up a folder (hidden and marker files excluded)."""
    return sorted(spark.read.parquet(path).inputFiles())
