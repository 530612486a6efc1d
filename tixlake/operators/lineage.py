"""Materializing intermediate results.

Iterative jobs and results read more than once are materialized with a reliable
checkpoint in the folder the session names as its checkpoint directory (a shared
folder on a cluster), which cuts lineage and survives executor loss. When the session
names no checkpoint folder, results are persisted to executor memory and disk
instead; a lost block is then recomputed from its lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def has_checkpoint_dir(df: DataFrame) -> bool:
    return bool(df.sparkSession.sparkContext.getCheckpointDir())


def materialize(df: DataFrame) -> DataFrame:
    """A materialized copy of ``df``: checkpointed if possible, else persisted and computed."""
    if has_checkpoint_dir(df):
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for wide results of which each reader needs a few columns.

    The copy is Parquet in the checkpoint folder, so it is compressed and read column by column.
    """
    if not has_checkpoint_dir(df):
        return materialize(df)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/columns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
