"""How the daily offers are spread over the days. The rows are made up for the test."""

from __future__ import annotations

from tests.oracle import shuffle_keys
from tixlake.plans import market


def test_days_are_not_shuffled_once_for_each_size_of_block(spark):
    listing = spark.createDataFrame([(1, 1, 2, 9.5, "2024-01-01 10:00:00")], "listid long, eventid long, numtickets int, priceperticket float, listtime string")
    sales = spark.createDataFrame([(1, 2, "2024-01-05 10:00:00")], "listid long, qtysold int, saletime string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        offers = market.event_daily_offers(listing, sales)
        assert ["eventid", "level", "block"] not in shuffle_keys(offers)
        assert [(str(r.day), r.tickets_left, r.lowest_price) for r in offers.orderBy("day").collect()] == [
            *[(f"2024-01-0{d}", 2, 9.5) for d in range(1, 5)], ("2024-01-05", 0, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
