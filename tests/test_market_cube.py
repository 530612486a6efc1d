"""How the sales cube deals its rows. The rows are made up for the test."""

from __future__ import annotations

from tests.oracle import shuffle_keys
from tixlake.plans import market


def test_splits_of_a_buyer_are_summed_without_a_shuffle(spark):
    sales = spark.createDataFrame([(1, 20240101, 1, 2, 9.5)], "eventid long, dateid long, buyerid long, qtysold int, pricepaid float")
    event = spark.createDataFrame([(1, 1, 1)], "eventid long, catid long, venueid long")
    cube = market.sales_cube(sales, event, spark.createDataFrame([(1, "Shows")], "catid long, catgroup string"),
                             spark.createDataFrame([(1, "NY")], "venueid long, venuestate string"))
    assert not [k for k in shuffle_keys(cube) if {"by_year", "buyerid"} <= set(k)]
