"""Looking up what was known at a time.

:func:`join_as_of` gives each fact the latest version of its key at or before the fact's time. Facts and
versions of a key are sorted together by time, so facts are shuffled once and never repeated. The busiest
keys are cut by hour, so a key with very many facts or versions is spread over many tasks. What an hour of
such a key hands on to later ones is one version, carried over the key's hours in a second, much smaller sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: At most so many keys are cut by hour. No other key has more than about one in so many of all rows.
BUSIEST_KEYS = 200


def busiest_keys(keys: DataFrame) -> list:
    """The values of the only column of ``keys`` that hold an outsized share of its rows.

    They are fetched once, so that all parts of a plan agree on them. Which they are changes no result.
    """
    top = keys.toDF("key").where("key IS NOT NULL").agg(F.expr(f"approx_top_k(key, {BUSIEST_KEYS}, {10 * BUSIEST_KEYS})"))
    return [row.item for row in top.first()[0]]


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, version_key: str, version_at: str,
               tie: str, value: Column, name: str) -> DataFrame:
    """``facts`` with ``name``, the ``value`` of the latest version of ``key`` at or before ``at``.

    Of versions with equal times the one with the largest ``tie`` counts. ``name`` is NULL if the fact has no
    key or no time, or no version is that old; versions without key or time are ignored.
    """
    hour = F.timestamp_diff("HOUR", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(at))
    known = (versions.where(F.col(version_key).isNotNull() & F.col(version_at).isNotNull())
             .select(F.col(version_key).alias(key), F.col(version_at).alias(at), F.col(tie).alias("_tie"),
                     F.struct(value.alias("value")).alias("_version"), F.lit(False).alias("_is_fact")))
    events = facts.withColumn("_is_fact", F.lit(True)).unionByName(known, allowMissingColumns=True)
    busy = F.col(key).isin(busiest_keys(facts.select(key).union(versions.select(version_key))))

    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (events.where(busy).groupBy(key, hour.alias("_part"))
                 .agg(F.max(F.when(~F.col("_is_fact"), F.struct(at, "_tie", "_version"))).alias("_last"))
                 .select(key, "_part", F.last("_last", ignorenulls=True).over(earlier)["_version"].alias("_before")))
    # Facts without key or time find nothing, so they are dealt out by their content instead of meeting in one task.
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    part = F.when(~placed, F.xxhash64(*facts.columns)).when(busy, hour)
    upto = Window.partitionBy(key, "_part").orderBy(at, "_is_fact", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("_part", part)
            .withColumn("_version", F.last("_version", ignorenulls=True).over(upto)).where("_is_fact")
            .join(handed_on, [key, "_part"], "left")
            .select(*facts.columns, F.when(placed, F.coalesce("_version", "_before")["value"]).alias(name)))
