"""Erasing users' personal data from the trusted user table and the marts.

The rows of erased users stay, with their ``userid`` alone, so sales keep their count and amounts while names
disappear. Old files are replaced, not kept as earlier versions.

The user table can't be rewritten from itself safely: a stop would lose it. Its new content is first written
to ``work_root``, and a note there says so until the table is replaced. After a stop, the next run finishes the
replacement before it does its own work. Loads into the user table must wait until an erasure has ended. The
marts are built again from the new table, which a second run repeats if need be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tixlake.plans.refresh import build_marts
from tixlake.sources.tables import join_path

NOTE_SCHEMA = "pending boolean"


def without_personal_data(users: DataFrame, erased: DataFrame) -> DataFrame:
    """``users`` with NULL in all columns but ``userid`` for the users in ``erased``."""
    ids = erased.where("userid IS NOT NULL").select("userid", F.lit(True).alias("_erased")).distinct()
    return users.join(ids, "userid", "left").select(
        *[F.col(c) if c == "userid" else F.when(F.col("_erased").isNull(), F.col(c)).alias(c) for c in users.columns])


def _pending(spark: SparkSession, work_root: str) -> bool:
    try:
        return any(r.pending for r in spark.read.schema(NOTE_SCHEMA).json(join_path(work_root, "note")).collect())
    except AnalysisException:
        return False


def _note(spark: SparkSession, work_root: str, pending: bool) -> None:
    spark.createDataFrame([(pending,)], NOTE_SCHEMA).coalesce(1).write.mode("overwrite").json(join_path(work_root, "note"))


def _put_back(spark: SparkSession, table: str, work_root: str) -> None:
    """Replace the files of ``table`` by the rows kept in ``work_root``, and keep none there."""
    kept = join_path(work_root, "user")
    schema = spark.table(table).schema
    spark.read.schema(schema).parquet(kept).write.mode("overwrite").insertInto(table)
    _note(spark, work_root, False)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(kept)


def erase_users(spark: SparkSession, erased: DataFrame, work_root: str, trusted_db: str, mart_db: str,
                keyed: bool = False) -> DataFrame:
    """Erase the users in ``erased`` (``userid``) from ``trusted_db.user`` and both marts in ``mart_db``.

    Returns the user table as it is then. ``work_root`` belongs to this job alone and must be the same when a
    stopped run is completed.
    """
    table = f"`{trusted_db}`.`user`"
    if _pending(spark, work_root):
        _put_back(spark, table, work_root)
    spark.catalog.refreshTable(table)
    without_personal_data(spark.table(table), erased).write.mode("overwrite").parquet(join_path(work_root, "user"), compression="snappy")
    _note(spark, work_root, True)
    _put_back(spark, table, work_root)
    build_marts(spark, trusted_db, mart_db, keyed=keyed, overwrite=True)
    return spark.table(table)
