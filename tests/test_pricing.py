"""Suggested prices of listings that the stored model has never seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tixlake.plans import pricing
from tixlake.sources.tables import read_roles


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_prices_of_unseen_listings(spark, data_root, workdir, snapshot):
    t = read_roles(spark, os.path.join(data_root, snapshot), ("listing", "sales", "event"))
    new = F.coalesce(F.col("listid") % 10 == 0, F.lit(False))
    known = t["listing"].where(~new)
    pricing.fit_prices(known, t["sales"].where(~new), t["event"]).write.parquet(f"{workdir}/model")
    model = spark.read.parquet(f"{workdir}/model")
    rows = t["listing"].where(new)
    out = pricing.suggest_prices(rows, model, t["event"])
    assert out.count() == rows.count() and out.where("suggested_price IS NULL OR suggested_price <= 0").count() == 0
    median = known.agg(F.median("priceperticket")).first()[0]
    errors = out.agg(F.avg(F.abs(F.col("priceperticket") - F.col("suggested_price"))), F.avg(F.abs(F.col("priceperticket") - median))).first()
    assert errors[0] <= 1.1 * errors[1]
    hidden = rows.withColumns({"priceperticket": F.lit(1.0).cast("float"), "totalprice": F.lit(None).cast("float")})
    pair = out.select("listid", "suggested_price"), pricing.suggest_prices(hidden, model, t["event"]).select("listid", "suggested_price")
    assert pair[0].exceptAll(pair[1]).count() == 0


def test_unknown_places_and_no_prices_at_all(spark):
    event = spark.createDataFrame([(1, 5, 7), (2, 5, 7), (3, 6, 7), (4, 6, 8), (5, None, None)], "eventid int, venueid int, catid int")
    listing = spark.createDataFrame([(1, 10.0)] * 50 + [(3, 90.0)] * 50 + [(None, 40.0)], "eventid int, priceperticket float")
    sales = spark.createDataFrame([], "eventid int, qtysold int, pricepaid float")
    new = spark.createDataFrame([(e,) for e in (1, 2, 3, 4, 5, 77, None)], "eventid int")
    got = {r.eventid: r.suggested_price for r in pricing.suggest_prices(new, pricing.fit_prices(listing, sales, event), event).collect()}
    assert got[1] < 13 and got[2] < 20 < 80 < got[3] and got[4] == got[5] == got[77] == got[None]
    nothing = pricing.fit_prices(listing.limit(0), sales, event)
    assert {r.suggested_price for r in pricing.suggest_prices(new, nothing, event).collect()} == {1.0}
