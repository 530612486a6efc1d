"""Exact duplicates of whole texts, with frequent texts kept out of the shuffle.

Texts are equal when they are identical after every run of white space is replaced by
one space. Groups of copies can hold a large share of all rows, so they are handled in
two ways:

* A Misra-Gries summary (``freqItems``) names every digest with more than ``share`` of
  the rows. Their first rows and sizes are then counted exactly. These at most
  ``1 / share`` winners are broadcast, and copies of them are judged where they are read.
* All other digests are grouped by an ordinary shuffle; none of their groups is large.

Rules for odd rows: a NULL text counts as empty. Of equal texts the row with the smallest
id stays, NULL ids last; of several equal texts with that same id, one stays. No column
but the id and the text is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.llm.shared import SPACES, read_table, stored

#: Digests with more than this share of all rows are broadcast: 10,000 digests at most.
SHARE = 1e-4


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def _order(id_col: str, row: str) -> Column:
    """Smallest id first, NULL ids last, then the row number."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))


def digest_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, digest, first)``: ``first`` orders the rows of a digest. Stored, as it is read often."""
    return stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                              F.monotonically_increasing_id().alias("row"))
                  .select("id", "digest", _order("id", "row").alias("first")))


def frequent_winners(rows: DataFrame, share: float = SHARE) -> DataFrame:
    """``(digest, winner, n)`` of the frequent digests: at most ``1 / share`` rows."""
    candidates = (rows.stat.freqItems(["digest"], share)
                  .select(F.explode("digest_freqItems").alias("digest")))
    return stored(rows.join(F.broadcast(candidates), "digest")
                  .groupBy("digest").agg(F.min("first").alias("winner"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1"))


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 share: float = SHARE) -> DataFrame:
    """One row per row of ``docs``: ``(id, keep_id, group_size, kept, text_sha256)``."""
    rows = digest_rows(docs, id_col, text_col)
    marked = rows.join(F.broadcast(frequent_winners(rows, share)), "digest", "left")
    group = Window.partitionBy("digest")
    rare = (marked.where("n IS NULL")
            .withColumns({"winner": F.min("first").over(group), "n": F.count(F.lit(1)).over(group)}))
    return (marked.where("n IS NOT NULL").unionByName(rare)
            .select(F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"),
                    F.col("n").alias("group_size"), (F.col("first") == F.col("winner")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` without exact copies, with all their columns.

    Copies of frequent texts go where they are read; what is left is shuffled once.
    """
    winners = (frequent_winners(digest_rows(docs, id_col, text_col), share)
               .select(F.col("digest").alias("_digest"), F.col("winner.id").alias("_winner"), F.lit(True).alias("_frequent")))
    left = (docs.withColumn("_digest", text_digest(F.col(text_col)))
            .join(F.broadcast(winners), "_digest", "left")
            .where(F.col("_frequent").isNull() | F.col(id_col).eqNullSafe(F.col("_winner"))))
    first = Window.partitionBy("_digest").orderBy(F.col(id_col).asc_nulls_last())
    return left.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").select(*docs.columns)


def label_copies_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return label_copies(read_table(spark, tables_dir, "documents"))
