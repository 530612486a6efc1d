"""Price suggestions for listings that a stored model has never seen.

:func:`fit_prices` learns typical prices per ticket from listings and sales: of each event, of each category
at a venue, of each category, and of all. Those with few prices lean towards the next wider one. The model is
a plain table, so it can be written, kept and applied to any number of new listings by :func:`suggest_prices`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: So many prices of its own count as much as the price of the next wider group.
DOUBT = 3.0


def _one_place(event: DataFrame) -> DataFrame:
    """One venue and category for each event; a repeated event takes its smallest pair."""
    return (event.where("eventid IS NOT NULL").groupBy("eventid")
            .agg(F.min(F.struct("venueid", "catid")).alias("place")).select("eventid", "place.venueid", "place.catid"))


def _typical(prices: DataFrame, *keys: str) -> DataFrame:
    """The median of each group and how many prices it comes from."""
    known = prices
    for key in keys:
        known = known.where(F.col(key).isNotNull())
    return known.groupBy(*keys).agg(F.percentile_approx("price", 0.5, 1000).alias("own"), F.count(F.lit(1)).alias("n"))


def _leaning(wider: Column) -> Column:
    return (F.col("own") * F.col("n") + wider * DOUBT) / (F.col("n") + DOUBT)


def fit_prices(listing: DataFrame, sales: DataFrame, event: DataFrame) -> DataFrame:
    """The model: ``(eventid, venueid, catid, price)``, where NULL stands for any.

    Prices asked and prices paid per ticket count alike; only those above zero do.
    """
    asked = listing.select("eventid", F.col("priceperticket").cast("double").alias("price"))
    paid = sales.where("qtysold > 0").select("eventid", (F.col("pricepaid").cast("double") / F.col("qtysold")).alias("price"))
    prices = asked.unionByName(paid).where("price > 0").join(_one_place(event), "eventid", "left")
    every = prices.agg(F.coalesce(F.percentile_approx("price", 0.5, 1000), F.lit(1.0)).alias("every_price"))
    # One row: the median of all prices.
    category = _typical(prices, "catid").crossJoin(F.broadcast(every)).select("catid", _leaning(F.col("every_price")).alias("cat_price"))
    place = (_typical(prices, "venueid", "catid").join(category, "catid")
             .select("venueid", "catid", _leaning(F.col("cat_price")).alias("place_price")))
    by_event = (_typical(prices, "eventid").join(_one_place(event), "eventid", "left").join(category, "catid", "left")
                .join(place, ["venueid", "catid"], "left").crossJoin(F.broadcast(every))
                .select("eventid", _leaning(F.coalesce("place_price", "cat_price", "every_price")).alias("price")))
    return (by_event.unionByName(place.withColumnRenamed("place_price", "price"), allowMissingColumns=True)
            .unionByName(category.withColumnRenamed("cat_price", "price"), allowMissingColumns=True)
            .unionByName(every.withColumnRenamed("every_price", "price"), allowMissingColumns=True)
            .select("eventid", "venueid", "catid", "price"))


def suggest_prices(listing: DataFrame, model: DataFrame, event: DataFrame) -> DataFrame:
    """``listing`` with ``suggested_price``, always above zero, from the narrowest group that the model knows."""
    def level(name: str, condition: str, **keys: str) -> DataFrame:
        return model.where(condition).select(*[F.col(k).alias(v) for k, v in keys.items()], F.col("price").alias(name))

    event_price = level("_event", "eventid IS NOT NULL", eventid="eventid")
    place_price = level("_place", "venueid IS NOT NULL", venueid="_venueid", catid="_catid")
    category_price = level("_category", "eventid IS NULL AND venueid IS NULL AND catid IS NOT NULL", catid="_catid")
    every_price = level("_every", "eventid IS NULL AND venueid IS NULL AND catid IS NULL")
    rows = (listing.join(_one_place(event).withColumnsRenamed({"venueid": "_venueid", "catid": "_catid"}), "eventid", "left")
            .join(event_price, "eventid", "left").join(place_price, ["_venueid", "_catid"], "left")
            .join(category_price, "_catid", "left").crossJoin(F.broadcast(every_price)))  # one row
    return rows.select(*listing.columns, F.coalesce("_event", "_place", "_category", "_every").alias("suggested_price"))
