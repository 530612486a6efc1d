"""Model-based jobs: shapes, and held-out accuracy against simple baselines."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tixlake.plans import models
from tixlake.sources.tables import read_roles


def test_price_model_beats_the_mean_on_held_out_listings(spark, sf001):
    t = read_roles(spark, sf001, ("listing", "sales", "event", "venue", "category"))
    around = t["sales"], t["event"], t["venue"], t["category"]
    listing = t["listing"].where("listid IS NOT NULL AND priceperticket > 0")
    train, test = listing.where(F.col("listid") % 5 != 0), listing.where(F.col("listid") % 5 == 0)
    out = models.suggest_listing_prices(models.fit_listing_prices(train, *around), test, *around)
    assert out.count() == test.count()
    mean = train.agg(F.avg(F.log("priceperticket"))).first()[0]
    err, base = out.agg(F.avg((F.log("suggested_price") - F.log("priceperticket")) ** 2),
                        F.avg((F.lit(mean) - F.log("priceperticket")) ** 2)).first()
    assert err < base


def test_like_prediction_shapes(spark, sf001):
    t = read_roles(spark, sf001, ("user", "sales", "event", "category"))
    out = models.predict_user_likes(t["user"], t["sales"], t["event"], t["category"])
    users = t["user"].where("userid IS NOT NULL").select("userid").distinct().count()
    assert out.count() == 10 * users
    assert out.where("probability < 0 OR probability > 1").count() == 0
    assert out.where("source = 'predicted' AND value IS NULL").count() == 0


def test_segments_forecast_and_anomalies(spark, sf001):
    t = read_roles(spark, sf001, ("sales", "event", "category", "tbldate", "listing"))
    seg = models.buyer_segments_kmeans(t["sales"], t["event"], t["category"], k=4)
    assert seg.select("segment").distinct().count() <= 4
    assert seg.count() == t["sales"].where("buyerid IS NOT NULL").select("buyerid").distinct().count()
    fc = models.forecast_daily_revenue(t["sales"], t["tbldate"]).collect()
    assert len(fc) == 30 and all(r.forecast_low <= r.forecast_amount <= r.forecast_high for r in fc)
    an = models.sale_anomaly_scores(t["sales"], t["listing"])
    assert an.count() == t["sales"].count()
    assert an.where("score < 0").count() == 0


def test_forecast_beats_the_mean_on_held_out_months(spark, sf001):
    t = read_roles(spark, sf001, ("sales", "tbldate"))
    actual = models.daily_revenue(t["sales"], t["tbldate"]).toPandas().set_index("day")["amount"]
    errors = []
    for cut in (20261001, 20261101, 20261201):
        before = F.col("dateid") < cut
        fc = models.forecast_daily_revenue(t["sales"].where(before), t["tbldate"].where(before)).toPandas().set_index("sale_day")
        assert len(fc) == 30 and fc["forecast_amount"].nunique() == 7  # one level, seven weekdays
        there = actual[fc.index]
        errors.append(((there - fc["forecast_amount"]).abs().mean(), (there - actual[actual.index < fc.index.min()].mean()).abs().mean()))
    assert errors[-1][0] < errors[-1][1]
    assert sum(e for e, _ in errors) < sum(base for _, base in errors)


def test_forecast_without_history(spark):
    sales = spark.createDataFrame([], "dateid int, pricepaid float")
    days = spark.createDataFrame([], "dateid int, caldate string, holiday boolean")
    assert models.forecast_daily_revenue(sales, days).count() == 0


def test_like_prediction_is_no_worse_than_the_majority_on_hidden_flags(spark, sf001):
    t = read_roles(spark, sf001, ("user", "sales", "event", "category"))
    hidden = t["user"].withColumn("likesports", F.when(F.col("userid") % 5 == 0, None)
                                  .otherwise(F.col("likesports")))
    pred = models.predict_user_likes(hidden, t["sales"], t["event"], t["category"]).where("flag = 'likesports'")
    truth = (models.user_like_labels(t["user"]).where("userid % 5 = 0 AND likesports IS NOT NULL")
             .select("userid", F.col("likesports").alias("y")))
    j = pred.join(truth, "userid")
    acc = j.agg(F.avg((F.col("value").cast("int") == F.col("y")).cast("double"))).first()[0]
    share = truth.agg(F.avg("y")).first()[0]
    assert acc >= max(share, 1 - share) - 0.02


def test_user_history_versions_invariants(spark, sf001):
    from tixlake.plans import quality
    users = read_roles(spark, sf001, ("user",))["user"]
    hist = quality.user_history_versions(users)
    distinct = users.where("userid IS NOT NULL").distinct()
    assert hist.count() == distinct.count()
    per_user = hist.groupBy("userid").agg(F.count(F.lit(1)).alias("n"), F.max("version").alias("v"),
                                          F.sum(F.col("is_current").cast("int")).alias("cur"))
    assert per_user.where("n != v OR cur != 1").count() == 0
    assert hist.where("valid_to < valid_from OR is_current != (valid_to IS NULL)").count() == 0
    assert hist.agg(F.sum("row_count")).first()[0] == users.where("userid IS NOT NULL").count()


def test_planted_anomalies_are_flagged(spark, sf001):
    t = read_roles(spark, sf001, ("sales", "listing"))
    schema = t["sales"].schema
    # Made-up sales: a price far above the usual, a sale before its listing, a commission of half the price, and
    # a price ten times the first.
    planted = spark.createDataFrame([
        (-1, 1, 2, 3, 67, 20240101, 1, 99999.0, 15000.0, "2024-06-01 10:00:00"),
        (-2, 1, 2, 3, 67, 20240101, 1, 100.0, 15.0, "2000-01-01 00:00:00"),
        (-3, 1, 2, 3, 67, 20240101, 1, 100.0, 50.0, "2027-06-01 10:00:00"),
        (-4, 1, 2, 3, 67, 20240101, 1, 999990.0, 150000.0, "2024-06-01 10:00:00"),
    ], schema)
    scores = models.sale_anomaly_scores(t["sales"].unionByName(planted), t["listing"])
    flagged = {r.salesid: r.flagged for r in scores.where("salesid < 0").collect()}
    assert flagged == {-1: True, -2: True, -3: True, -4: True}
    share = scores.agg(F.avg(F.col("flagged").cast("double"))).first()[0]
    assert share < 0.04
    score = {r.salesid: r.score for r in scores.where("salesid < 0").collect()}
    assert score[-4] > score[-1]


def test_segments_are_reproducible(spark, sf001):
    t = read_roles(spark, sf001, ("sales", "event", "category"))
    a = models.buyer_segments_kmeans(t["sales"], t["event"], t["category"], k=4, seed=3)
    b = models.buyer_segments_kmeans(t["sales"], t["event"], t["category"], k=4, seed=3)
    assert a.exceptAll(b).count() == 0


def test_user_versions_follow_the_loads(spark, workdir):
    """Made-up users: the file with the smaller name is written last."""
    from tixlake.plans import quality
    path = f"{workdir}/user"
    loads = [("b", [(1, "Kent"), (1, "Reno"), (2, "Waco")], 1_700_000_000), ("a", [(1, "Kent"), (1, "Bend"), (2, None)], 1_800_000_000)]
    os.makedirs(path)
    for name, rows, time in loads:
        file = f"{path}/{name}.parquet"
        pd.DataFrame(rows, columns=["userid", "city"]).to_parquet(file)
        os.utime(file, (time, time))
    hist = quality.user_history_versions(spark.read.parquet(path)).orderBy("userid", "version").collect()
    assert [(r.userid, r.version, r.city, r.is_current, r.row_count) for r in hist] == [
        (1, 1, "Kent", False, 2), (1, 2, "Reno", False, 1), (1, 3, "Bend", True, 1), (2, 1, "Waco", False, 1), (2, 2, None, True, 1)]
    assert hist[1].valid_from < hist[1].valid_to == hist[2].valid_from
