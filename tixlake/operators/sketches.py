"""Approximate aggregates and sampling over the sales table.

These use Spark's mergeable sketches: HyperLogLog++ (``approx_count_distinct``) and the
Greenwald-Khanna quantile summary (``percentile_approx``). Each keeps a small fixed
state per group that is built map-side and merged after the shuffle, so a hot group
(one event with a large share of sales) never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.sources.tables import read_role, read_roles


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group`` (HyperLogLog++)."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("estimate")))


def approx_distinct_buyers_by_event(sales: DataFrame) -> DataFrame:
    """Estimated number of distinct buyers of each event."""
    return approx_distinct_per_group(sales, "eventid", "buyerid").withColumnRenamed(
        "estimate", "buyers_estimate")


def approx_price_quantiles_by_category(listing: DataFrame, event: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 asking price per ticket for each category id.

    A listing's price joins every distinct category of its event's rows (NULL when the
    event has none or is unknown). The quantile summary's rank error is 1/accuracy of
    the group size.
    """
    cats = event.select("eventid", "catid").distinct()
    prices = (listing.select("eventid", "priceperticket").where(F.col("priceperticket").isNotNull())
              .join(cats, "eventid", "left"))
    q = F.percentile_approx("priceperticket", [0.5, 0.9, 0.99], accuracy)
    return (prices.groupBy("catid").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("catid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` carried by at least ``min_share`` of all rows, with their counts.

    Per-value counts are combined map-side, so only one row per distinct value and
    partition is shuffled. The total row count (NULL values included) is a plain count,
    which file sources answer from metadata. Counts are exact, which is within any
    error bound an approximate summary would give.
    """
    total = df.count()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(col).isNotNull() & (F.col("rows") >= F.lit(min_share * total)))


def approx_heavy_hitter_buyers(sales: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Buyers holding an outsized share of sales rows, with their row counts.

    The default threshold sits between the share every reported buyer must reach and
    the share below which none may be reported.
    """
    return heavy_hitters(sales, "buyerid", min_share).select(
        "buyerid", F.col("rows").alias("rows_estimate"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly for a seed.

    Each row's draw is independent of every other row's, so any grouping of the rows
    (every stratum) keeps about ``fraction`` of its rows. The draw hashes the seed, the
    row's values and its number among equal rows, so it doesn't depend on files or tasks.
    """
    scale = 1 << 40
    copies = F.sequence(F.lit(1).cast("long"), F.col("_copies"))
    drawn = F.filter(copies, lambda nth: F.pmod(F.xxhash64(F.lit(seed), *df.columns, nth), F.lit(scale)) < int(fraction * scale))
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .select(*df.columns, F.explode(drawn).alias("_nth")).drop("_nth"))


def stratified_sales_sample(sales: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """A reproducible 1% sample of sales rows from every month (stratum ``dateid div 100``).

    Sampling every row at the same rate samples every month at that rate.
    """
    return bernoulli_sample(sales, fraction, seed)


# --- entry points over a snapshot folder ---------------------------------------------

def approx_distinct_buyers_by_event_at(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_buyers_by_event(read_role(spark, d, "sales"))


def approx_price_quantiles_by_category_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("listing", "event"))
    return approx_price_quantiles_by_category(t["listing"], t["event"])


def approx_heavy_hitter_buyers_at(spark: SparkSession, d: str) -> DataFrame:
    return approx_heavy_hitter_buyers(read_role(spark, d, "sales"))


def stratified_sales_sample_at(spark: SparkSession, d: str) -> DataFrame:
    return stratified_sales_sample(read_role(spark, d, "sales"))
