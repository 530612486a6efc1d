"""Sales for outsiders, coarsened until no small group of buyers can be recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct buyers that every published group must have.
LEAST_BUYERS = 10
GROUP = ["sale_month", "buyer_state", "buyer_city"]


def _only_value(column: str) -> Column:
    """The one value of a group, NULLs aside; NULL if there is none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(f"buyer_{column}")


def anonymous_sales(sales: DataFrame, user: DataFrame, least: int = LEAST_BUYERS) -> DataFrame:
    """``(sale_month, buyer_state, buyer_city, qtysold, pricepaid)``, each group of place and month with at least
    ``least`` buyers.

    Cities of small groups are left out first, then the states of groups that are still small, then what remains
    small. Each step counts the buyers of its groups anew, from the distinct buyers of each group before.
    """
    places = user.where("userid IS NOT NULL").groupBy(F.col("userid").alias("buyerid")).agg(_only_value("city"), _only_value("state"))
    rows = (sales.select("buyerid", F.expr("dateid div 100").alias("sale_month"), "qtysold", "pricepaid")
            .join(places, "buyerid", "left"))
    for hidden in ("buyer_city", "buyer_state", None):
        groups = rows.groupBy(*GROUP, "buyerid").agg(F.lit(1)).groupBy(*GROUP).agg(F.count("buyerid").alias("buyers"))
        marked = groups.select(*[F.col(c).alias(f"_{c}") for c in GROUP], (F.col("buyers") < least).alias("small"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
        rows = rows.join(marked, same).drop(*[f"_{c}" for c in GROUP])
        rows = (rows.where("NOT small") if hidden is None else rows.withColumn(hidden, F.when(~F.col("small"), F.col(hidden)))).drop("small")
    return rows.select(*GROUP, "qtysold", "pricepaid")


def publish_anonymous_sales(sales: DataFrame, user: DataFrame, path: str) -> DataFrame:
    """Write :func:`anonymous_sales` to the new folder ``path`` and return the published table."""
    rows = anonymous_sales(sales, user)
    rows.write.parquet(path, compression="snappy")
    return sales.sparkSession.read.schema(rows.schema).parquet(path)


ANONYMOUS_SALES_SQL = """
WITH u AS (SELECT userid, CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS c, CASE WHEN count(DISTINCT state) = 1 THEN min(state) END AS s
           FROM ticket_users GROUP BY userid),
a AS (SELECT t.buyerid AS b, dateid // 100 AS m, s, c, qtysold, pricepaid FROM ticket_sales t LEFT JOIN u ON t.buyerid = u.userid),
a1 AS (SELECT * REPLACE (CASE WHEN n >= 10 THEN c END AS c) FROM (SELECT *, count(DISTINCT b) OVER (PARTITION BY m, s, c) AS n FROM a)),
a2 AS (SELECT * EXCLUDE (k) REPLACE (CASE WHEN k >= 10 THEN s END AS s) FROM (SELECT *, count(DISTINCT b) OVER (PARTITION BY m, s, c) AS k FROM a1))
SELECT m AS sale_month, s AS buyer_state, c AS buyer_city, qtysold, pricepaid
FROM (SELECT *, count(DISTINCT b) OVER (PARTITION BY m, s, c) AS k FROM a2) WHERE k >= 10
"""
