"""Model-based jobs: segments, preference prediction, forecasts, prices and anomalies.

Features are built with DataFrame aggregations (partial aggregation map-side, then
small joins); models are Spark ML estimators, which train with distributed passes
over the feature rows. Nothing is collected to the driver except model coefficients
and the short list of category groups used as feature columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.functions.columns import money_total, valid_date, valid_timestamp
from tixlake.operators.lineage import materialize_columns
from tixlake.schemas import LIKE_FLAGS
from tixlake.sources.tables import read_roles


def _group_key(col):
    """Category group text normalized for use as a feature (case and spaces folded)."""
    return F.coalesce(F.lower(F.trim(col)), F.lit("unknown"))


def event_groups(event: DataFrame, category: DataFrame) -> DataFrame:
    """One category group per event (the smallest when an event carries several)."""
    return (event.select("eventid", "catid").where(F.col("eventid").isNotNull())
            .join(category.select("catid", "catgroup"), "catid", "left")
            .groupBy("eventid").agg(F.min(_group_key(F.col("catgroup"))).alias("grp")))


def _groups(category: DataFrame) -> list[str]:
    rows = category.select(_group_key(F.col("catgroup")).alias("g")).distinct().collect()
    return sorted({r.g for r in rows} | {"unknown"})


def category_mix(sales: DataFrame, event: DataFrame, category: DataFrame, who: str) -> DataFrame:
    """Per user in role ``who`` (``buyerid`` or ``sellerid``): share of sales rows per category group."""
    groups = _groups(category)
    s = (sales.where(F.col(who).isNotNull()).select(who, "eventid")
         .join(event_groups(event, category), "eventid", "left")
         .withColumn("grp", F.coalesce("grp", F.lit("unknown"))))
    counts = s.groupBy(who).pivot("grp", groups).agg(F.count(F.lit(1)))
    total = sum(F.coalesce(F.col(f"`{g}`"), F.lit(0)) for g in groups)
    return counts.select(who, *[(F.coalesce(F.col(f"`{g}`"), F.lit(0)) / total).alias(f"mix_{i}")
                                for i, g in enumerate(groups)])


def buyer_features(sales: DataFrame, event: DataFrame, category: DataFrame) -> DataFrame:
    """Per buyer: spend, purchases, tickets and category mix."""
    base = (sales.where(F.col("buyerid").isNotNull()).groupBy("buyerid")
            .agg(F.coalesce(money_total("pricepaid"), F.lit(0)).cast("double").alias("spend"),
                 F.count(F.lit(1)).cast("double").alias("purchases"),
                 F.coalesce(F.sum("qtysold"), F.lit(0)).cast("double").alias("tickets")))
    return base.join(category_mix(sales, event, category, "buyerid"), "buyerid")


def buyer_segments_kmeans(sales: DataFrame, event: DataFrame, category: DataFrame,
                          k: int = 6, seed: int = 17) -> DataFrame:
    """Cluster buyers by spend, frequency, tickets and category mix (standardized k-means)."""
    feats = buyer_features(sales, event, category)
    cols = [c for c in feats.columns if c != "buyerid"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "buyerid", F.col("segment").cast("int"), "spend", "purchases", "tickets")


def user_like_labels(user: DataFrame) -> DataFrame:
    """Per user: each flag true if any of its rows says true, false if rows say only false."""
    return (user.where(F.col("userid").isNotNull()).groupBy("userid")
            .agg(*[F.max(F.col(f).cast("int")).alias(f) for f in LIKE_FLAGS]))


def logistic_probability(intercept: float, weights, columns: list[str]):
    """``1 / (1 + exp(-(b + sum w_i x_i)))`` as a built-in column expression."""
    logit = F.lit(float(intercept))
    for w, c in zip(weights, columns):
        logit = logit + F.lit(float(w)) * F.col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def predict_user_likes(user: DataFrame, sales: DataFrame, event: DataFrame,
                       category: DataFrame) -> DataFrame:
    """Each user's ten flags: known values, and predictions for the unknown ones.

    One logistic regression per flag, trained on users whose flag is known, from the
    category mix of their purchases and their purchase count. Returns
    ``(userid, flag, value, source, probability)`` with source 'known' or 'predicted'.
    """
    labels = user_like_labels(user)
    buys = category_mix(sales, event, category, "buyerid").withColumnRenamed("buyerid", "userid")
    mix_cols = [c for c in buys.columns if c != "userid"]
    buys = buys.select("userid", *[F.col(c).alias(f"b_{c}") for c in mix_cols])
    activity = (sales.select(F.col("buyerid").alias("userid")).where(F.col("userid").isNotNull())
                .groupBy("userid").agg(F.log1p(F.count(F.lit(1)).cast("double")).alias("buy_log")))
    data = labels.join(buys, "userid", "left").join(activity, "userid", "left")
    feat_cols = [c for c in data.columns if c.startswith("b_")] + ["buy_log"]
    data = materialize_columns(data.fillna(0.0, subset=feat_cols))  # an unknown flag stays NULL
    assembled = VectorAssembler(inputCols=feat_cols, outputCol="features").transform(data)
    flags = []
    for flag in LIKE_FLAGS:
        known = F.col(flag).isNotNull()
        train = assembled.where(known).select("features", F.col(flag).cast("double").alias("label"))
        model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
        p = logistic_probability(model.intercept, model.coefficients.toArray(), feat_cols)
        flags.append(F.struct(
            F.lit(flag).alias("flag"), F.when(known, F.col(flag) == 1).otherwise(p >= 0.5).alias("value"),
            F.when(known, F.lit("known")).otherwise(F.lit("predicted")).alias("source"), p.alias("probability")))
    return data.select("userid", F.inline(F.array(*flags)))


def daily_revenue(sales: DataFrame, tbldate: DataFrame) -> DataFrame:
    """Paid amount per calendar day (by the sale's ``dateid``), with day features."""
    per_date = (sales.where(F.col("dateid").isNotNull()).groupBy("dateid")
                .agg(money_total("pricepaid").cast("double").alias("amount")))
    days = (tbldate.select("dateid", valid_date("caldate").alias("day"), "holiday")
            .where(F.col("day").isNotNull())
            .groupBy("dateid").agg(F.min("day").alias("day"), F.max(F.col("holiday").cast("int")).alias("holiday")))
    return days.join(per_date, "dateid", "left").select(
        "day", F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("holiday", F.lit(0)).alias("holiday"))


def forecast_daily_revenue(sales: DataFrame, tbldate: DataFrame, horizon: int = 30,
                           half_life: float = 30.0) -> DataFrame:
    """Forecast the paid amount of each of the ``horizon`` days after the history.

    Each weekday has a factor, its median day against the median of all days. The level is
    the weighted median of all days without that factor, where a day counts half as much
    as one ``half_life`` days later; the weighted quartiles give a band. Medians are used
    because a few very large days (a hot event's sales) pull averages and fitted trends
    off course. Factors for months didn't help on held-out months. Returns ``(sale_day,
    forecast_amount, forecast_low, forecast_high)``.
    """
    hist = daily_revenue(sales, tbldate).withColumn("weekday", F.dayofweek("day"))
    median, last = hist.agg(F.median("amount"), F.max("day")).first()
    weekdays = hist.groupBy("weekday").agg(F.median("amount").alias("own")).select(
        "weekday", F.when((F.col("own") > 0) & F.lit((median or 0) > 0), F.col("own") / F.lit(median)).otherwise(1.0).alias("factor"))
    age = F.date_diff(F.lit(last), F.col("day"))
    level = (hist.join(weekdays, "weekday")
             .select((F.col("amount") / F.col("factor")).alias("amount"),
                     F.greatest(F.lit(1), F.round(F.pow(F.lit(0.5), age / half_life) * 1e9).cast("long")).alias("weight"))
             .agg(F.percentile("amount", [0.25, 0.5, 0.75], F.col("weight")).alias("q")))
    days = level.select("q", F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("sale_day"))
    factor = F.coalesce("factor", F.lit(1.0))
    return days.withColumn("weekday", F.dayofweek("sale_day")).join(weekdays, "weekday", "left").select(
        "sale_day", (F.col("q")[1] * factor).alias("forecast_amount"), (F.col("q")[0] * factor).alias("forecast_low"),
        (F.col("q")[2] * factor).alias("forecast_high"))


def listing_features(listing: DataFrame, sales: DataFrame, event: DataFrame, venue: DataFrame,
                     category: DataFrame) -> DataFrame:
    """Per listing: category group, venue size, days to the event, tickets, event's past price."""
    ev = (event.where(F.col("eventid").isNotNull()).groupBy("eventid")
          .agg(F.min("venueid").alias("venueid"), F.min(valid_timestamp("starttime")).alias("start")))
    seats = venue.groupBy("venueid").agg(F.max("venueseats").alias("seats"))
    past = (sales.where(F.col("eventid").isNotNull() & (F.col("qtysold") > 0)).groupBy("eventid")
            .agg((F.sum(F.col("pricepaid").cast("double")) / F.sum("qtysold")).alias("event_price")))
    grp = event_groups(event, category)
    lt = valid_timestamp("listtime")
    df = (listing.select("listid", "eventid", "numtickets", "priceperticket", lt.alias("lt"))
          .join(ev, "eventid", "left").join(seats, "venueid", "left")
          .join(past, "eventid", "left").join(grp, "eventid", "left"))
    return df.select(
        "listid", "eventid", "priceperticket",
        F.coalesce(F.log1p(F.col("seats").cast("double")), F.lit(0.0)).alias("log_seats"),
        F.coalesce(F.timestamp_diff("HOUR", F.col("lt"), F.col("start")) / 24.0, F.lit(0.0)).alias("days_ahead"),
        F.coalesce(F.col("numtickets").cast("double"), F.lit(1.0)).alias("tickets"),
        F.coalesce(F.log1p(F.col("event_price")), F.lit(0.0)).alias("log_event_price"),
        F.coalesce("grp", F.lit("unknown")).alias("grp"))


def fit_listing_prices(listing: DataFrame, sales: DataFrame, event: DataFrame, venue: DataFrame,
                       category: DataFrame) -> PipelineModel:
    """A model of log price per ticket, trained on listings with a positive price.

    It can be saved, and :func:`suggest_listing_prices` applies it to listings that it has never seen.
    """
    train = (listing_features(listing, sales, event, venue, category).where(F.col("priceperticket") > 0)
             .withColumn("label", F.log(F.col("priceperticket").cast("double"))))
    return Pipeline(stages=[
        StringIndexer(inputCol="grp", outputCol="grp_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="grp_index", outputCol="grp_flags", handleInvalid="keep"),
        VectorAssembler(inputCols=["log_seats", "days_ahead", "tickets", "log_event_price", "grp_flags"], outputCol="features"),
        LinearRegression(regParam=0.01),
    ]).fit(train)


def suggest_listing_prices(model: PipelineModel, listing: DataFrame, sales: DataFrame, event: DataFrame,
                           venue: DataFrame, category: DataFrame) -> DataFrame:
    """``(listid, eventid, priceperticket, suggested_price)``; the listing's own price isn't used."""
    return model.transform(listing_features(listing, sales, event, venue, category)).select(
        "listid", "eventid", "priceperticket", F.exp("prediction").alias("suggested_price"))


def listing_price_model(listing: DataFrame, sales: DataFrame, event: DataFrame, venue: DataFrame,
                        category: DataFrame) -> DataFrame:
    """Suggested price per ticket for every listing, from a model fitted to all of them."""
    around = sales, event, venue, category
    return suggest_listing_prices(fit_listing_prices(listing, *around), listing, *around)


def sale_anomaly_scores(sales: DataFrame, listing: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each sale by how unusual its price, quantity, commission and timing are.

    ``price_z`` is the distance of the log price per ticket from the event's median, in robust
    standard deviations (those of the event or of all sales, whichever is larger).
    ``commission_z`` is the distance of the commission from the usual share of the amount,
    where a cent is never unusual. ``over_quantity`` marks more tickets than were listed,
    ``before_listing`` a sale before its listing. A sale is ``flagged`` if any part by itself
    is unusual: a distance of ``threshold`` or more, or a mark. ``score`` adds the parts up.
    """
    lst = (listing.where(F.col("listid").isNotNull()).groupBy("listid")
           .agg(F.max("numtickets").alias("numtickets"), F.min(valid_timestamp("listtime")).alias("lt")))
    paid, commission = F.col("pricepaid").cast("double"), F.col("commission").cast("double")
    s = sales.select(
        "salesid", "listid", "eventid", "qtysold", paid.alias("paid"), commission.alias("commission"),
        valid_timestamp("saletime").alias("st"),
        F.when(F.col("qtysold") > 0, F.log(F.greatest(paid / F.col("qtysold"), F.lit(0.0)) + 0.01)).alias("price"),
        F.when(paid > 0, commission / paid).alias("rate"))
    usual = s.agg(F.percentile_approx("price", 0.5, 1000), F.percentile_approx("rate", 0.5, 1000)).first()
    price, rate = (x or 0.0 for x in usual)
    medians = s.where("price IS NOT NULL").groupBy("eventid").agg(F.percentile_approx("price", 0.5, 1000).alias("median"))
    s = (s.join(medians, "eventid", "left")
         .withColumn("off", F.abs(F.col("price") - F.coalesce("median", F.lit(price)))))
    spreads = s.where("off IS NOT NULL").groupBy("eventid").agg(F.percentile_approx("off", 0.5, 1000).alias("spread"))
    usual = s.agg(F.percentile_approx("off", 0.5, 1000), F.percentile_approx(F.abs(F.col("rate") - rate), 0.5, 1000)).first()
    price_spread, rate_spread = (1.4826 * (x or 0.0) for x in usual)
    scored = (s.join(spreads, "eventid", "left").join(lst, "listid", "left").select(
        "salesid", "listid", "eventid",
        F.coalesce(F.col("off") / (F.greatest(F.col("spread") * 1.4826, F.lit(price_spread)) + 1e-3), F.lit(0.0)).alias("price_z"),
        F.coalesce(F.abs(F.col("commission") - F.col("paid") * rate) / (F.abs("paid") * rate_spread + 0.01), F.lit(0.0)).alias("commission_z"),
        F.coalesce((F.col("qtysold") > F.col("numtickets")).cast("double"), F.lit(0.0)).alias("over_quantity"),
        F.coalesce((F.col("st") < F.col("lt")).cast("double"), F.lit(0.0)).alias("before_listing")))
    marks = F.col("over_quantity") + F.col("before_listing")
    return (scored.withColumn("score", F.col("price_z") + F.log1p("commission_z") + threshold * marks)
            .withColumn("flagged", (F.greatest("price_z", "commission_z") >= threshold) | (marks > 0)))


# --- entry points over a snapshot folder -----------------------------------------------

def buyer_segments_kmeans_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event", "category"))
    return buyer_segments_kmeans(t["sales"], t["event"], t["category"])


def predict_user_likes_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("user", "sales", "event", "category"))
    return predict_user_likes(t["user"], t["sales"], t["event"], t["category"])


def forecast_daily_revenue_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "tbldate"))
    return forecast_daily_revenue(t["sales"], t["tbldate"])


def listing_price_model_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("listing", "sales", "event", "venue", "category"))
    return listing_price_model(t["listing"], t["sales"], t["event"], t["venue"], t["category"])


def sale_anomaly_scores_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "listing"))
    return sale_anomaly_scores(t["sales"], t["listing"])
