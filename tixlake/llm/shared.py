"""What several corpus operators need: shared scratch tables and bounded caches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of characters other than space and \t-\r, as a Java regular expression.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

Model = TypeVar("Model")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scratch_path(spark: SparkSession) -> str:
    """A new path in the checkpoint folder, which the driver and all executors share.

    Without a configured folder a temporary one is used, but only in local mode, where
    driver and executors are one process.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return f"{sc.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    It cuts the lineage, survives lost executors, and gives Spark the table's real size.
    """
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_column: Column, folds: int) -> Column:
    """Whether a row is in fold 0 of ``folds``, by the CRC-32 of its id as text (NULL id: no)."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds == 0, F.lit(False))


_held: dict = {}


def worker_model(build: Callable[[Hashable], Model], source: Hashable) -> Model:
    """``build(source)``, kept by a Python worker until it needs another model.

    Tasks that follow each other share a model, while a worker that serves many stages holds one at a time.
    """
    if (build, source) not in _held:
        _held.clear()
        _held[build, source] = build(source)
    return _held[build, source]


class BoundedCache(dict):
    """``cache[key]`` is ``compute(key)``, remembered while ``key`` stays in use.

    At most ``2 * max_bytes`` are held: a full generation becomes the old one, and entries of the old one
    that are asked for again move to the new one. Keys longer than ``LONGEST_KEY`` are computed each time, as
    texts without spaces would fill the cache with whole documents.
    """

    LONGEST_KEY = 100
    ENTRY = 170  # bytes of a short key and value and their place in the table

    def __init__(self, compute, max_bytes: int):
        super().__init__()
        self.compute, self.max_bytes, self.old, self.bytes = compute, max_bytes, {}, 0

    def __missing__(self, key):
        if len(key) > self.LONGEST_KEY:
            return self.compute(key)
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if self.bytes > self.max_bytes:
            self.old, self.bytes = dict(self), 0
            self.clear()
        self.bytes += self.ENTRY + 4 * len(key)
        self[key] = value
        return value
