"""Sales reports over the trusted tables.

Each report is a function of DataFrames, plus an ``*_at(spark, tables_dir)`` entry point
that reads a snapshot folder. Reports aggregate the fact table by its own key first
(partial aggregation runs map-side), and only then join the much smaller aggregate to
a dimension, so a hot key (one event or buyer holding a large share of sales) is
collapsed before any shuffle. Top-k reports use ``orderBy().limit()``, which Spark plans
as a per-partition top-k followed by a merge of k rows per partition, never a global
sort. Each report also carries an independent SQL statement of what it computes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.functions.columns import commission_percent, money, money_total, sale_amount, valid_date, valid_timestamp
from tixlake.functions.sql import date_sql, money_sql, ts_sql
from tixlake.operators.joins import distinct_event_categories
from tixlake.operators.ranking import dense_rank_desc
from tixlake.sources.tables import MART_ROLES, read_role, read_roles, require


def _ranked(top: DataFrame, order_cols, rank_name: str = "rank") -> DataFrame:
    """Number an already-limited top-k result 1..k (k rows, so one window partition)."""
    w = Window.orderBy(*order_cols)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


# --- per-buyer and per-seller --------------------------------------------------------

def buyer_lifetime_value(sales: DataFrame) -> DataFrame:
    """Per buyer: purchases, tickets, money spent, distinct events, first and last sale."""
    ts = valid_timestamp("saletime")
    return (sales.where(F.col("buyerid").isNotNull())
            .groupBy("buyerid")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("qtysold").cast("bigint").alias("tickets"),
                 money_total("pricepaid").alias("amount"),
                 F.countDistinct("eventid").alias("events"),
                 F.min(ts).alias("first_sale"),
                 F.max(ts).alias("last_sale")))


BUYER_LIFETIME_VALUE_SQL = f"""
SELECT buyerid, count(*) AS purchases, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum({money_sql('pricepaid')}) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT eventid) AS events,
       min({ts_sql('saletime')}) AS first_sale, max({ts_sql('saletime')}) AS last_sale
FROM ticket_sales WHERE buyerid IS NOT NULL GROUP BY buyerid
"""


def top_sellers_by_commission(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the largest commission total (ties by smaller sellerid)."""
    per_seller = (sales.where(F.col("sellerid").isNotNull())
                  .groupBy("sellerid")
                  .agg(money_total("commission").alias("commission_total"),
                       F.count(F.lit(1)).alias("sale_rows"))
                  .where(F.col("commission_total").isNotNull()))
    order = [F.col("commission_total").desc(), F.col("sellerid").asc()]
    top = per_seller.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "sellerid", "commission_total", "sale_rows")


TOP_SELLERS_BY_COMMISSION_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY commission_total DESC, sellerid) AS INT) AS rank,
         sellerid, commission_total, sale_rows
  FROM (SELECT sellerid, CAST(sum({money_sql('commission')}) AS DECIMAL(18,2)) AS commission_total,
               count(*) AS sale_rows
        FROM ticket_sales WHERE sellerid IS NOT NULL GROUP BY sellerid)
  WHERE commission_total IS NOT NULL)
WHERE rank <= 20
"""


def seller_buyer_top_pairs(sales: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` seller-buyer pairs with the most sales rows."""
    pairs = (sales.where(F.col("sellerid").isNotNull() & F.col("buyerid").isNotNull())
             .groupBy("sellerid", "buyerid")
             .agg(F.count(F.lit(1)).alias("sale_rows"),
                  F.sum("qtysold").cast("bigint").alias("tickets")))
    order = [F.col("sale_rows").desc(), F.col("sellerid").asc(), F.col("buyerid").asc()]
    return _ranked(pairs.orderBy(*order).limit(k), order).select(
        "rank", "sellerid", "buyerid", "sale_rows", "tickets")


SELLER_BUYER_TOP_PAIRS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sale_rows DESC, sellerid, buyerid) AS INT) AS rank,
         sellerid, buyerid, sale_rows, tickets
  FROM (SELECT sellerid, buyerid, count(*) AS sale_rows, CAST(sum(qtysold) AS BIGINT) AS tickets
        FROM ticket_sales WHERE sellerid IS NOT NULL AND buyerid IS NOT NULL
        GROUP BY sellerid, buyerid))
WHERE rank <= 50
"""


def first_purchase_per_buyer(sales: DataFrame) -> DataFrame:
    """Each buyer's earliest sale (ties: smaller salesid, then smaller eventid, NULLs last).

    One aggregation with a struct minimum, so it combines map-side and never sorts a
    buyer's rows in one task.
    """
    cand = (sales.select("buyerid", "salesid", "eventid",
                         valid_timestamp("saletime").alias("ts"))
            .where(F.col("buyerid").isNotNull() & F.col("ts").isNotNull()))
    best = F.min(F.struct(F.col("ts"), F.col("salesid").isNull(), F.col("salesid"),
                          F.col("eventid").isNull(), F.col("eventid"))).alias("b")
    return (cand.groupBy("buyerid").agg(best)
            .select("buyerid", F.col("b.salesid").alias("salesid"),
                    F.col("b.ts").alias("first_sale"), F.col("b.eventid").alias("eventid")))


FIRST_PURCHASE_PER_BUYER_SQL = f"""
SELECT buyerid, salesid, ts AS first_sale, eventid FROM (
  SELECT buyerid, salesid, eventid, ts,
         row_number() OVER (PARTITION BY buyerid ORDER BY ts, salesid NULLS LAST, eventid NULLS LAST) AS rn
  FROM (SELECT buyerid, salesid, eventid, {ts_sql('saletime')} AS ts FROM ticket_sales)
  WHERE buyerid IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""


def consecutive_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Gaps between neighbouring distinct times per key, as ``(key, gap_seconds)`` rows.

    Times are first split by hour, so the window that orders a key's times only ever
    holds one key-hour: a key with a large share of all rows is spread over as many
    tasks as it has active hours. The gap that crosses from one active hour to the next
    is bridged from the first and last row of each hour. Everything is sorted rather than
    held in hash tables, so a task needs little memory; a repeated time makes no gap.
    """
    t = (df.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull())
         .withColumn("_h", F.date_trunc("hour", F.col(ts))))
    in_hour = Window.partitionBy(key, "_h").orderBy(ts)
    rows = t.select(key, ts, F.lag(ts).over(in_hour).alias("_prev"), F.lead(ts).over(in_hour).alias("_next"))
    # Of equal times, the one that opens the hour comes first.
    ordered = Window.partitionBy(key).orderBy(ts, F.desc("_opens"))
    bridge = (rows.where("_prev IS NULL OR _next IS NULL").select(key, ts, F.col("_prev").isNull().alias("_opens"))
              .withColumn("_prev", F.lag(ts).over(ordered)).where("_opens"))
    return (rows.select(key, ts, "_prev").unionByName(bridge.select(key, ts, "_prev")).where(F.col("_prev") < F.col(ts))
            .select(key, F.timestamp_diff("SECOND", F.col("_prev"), F.col(ts)).alias("gap_seconds")))


def buyer_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Per buyer with two or more distinct purchase times: the mean and longest gap in days."""
    t = sales.select("buyerid", valid_timestamp("saletime").alias("ts"))
    gaps = consecutive_gaps(t, "buyerid", "ts")
    return (gaps.groupBy("buyerid")
            .agg((F.count(F.lit(1)) + 1).alias("purchase_times"),
                 (F.sum("gap_seconds") / F.count(F.lit(1)) / 86400.0).alias("avg_gap_days"),
                 (F.max("gap_seconds") / 86400.0).alias("max_gap_days")))


BUYER_PURCHASE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT buyerid, {ts_sql('saletime')} AS ts FROM ticket_sales),
g AS (SELECT buyerid, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY buyerid ORDER BY ts)) AS gap
      FROM t WHERE buyerid IS NOT NULL AND ts IS NOT NULL)
SELECT buyerid, count(*) AS purchase_times, sum(gap) / count(gap) / 86400.0 AS avg_gap_days,
       max(gap) / 86400.0 AS max_gap_days
FROM g GROUP BY buyerid HAVING count(*) >= 2
"""


def cohort_retention_by_month(sales: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month still buying N months later."""
    t = valid_timestamp("saletime")
    active = (sales.where(F.col("buyerid").isNotNull())
              .select("buyerid", (F.year(t) * 12 + F.month(t) - 1).alias("m"))
              .where(F.col("m").isNotNull()).distinct())
    cohort = active.groupBy("buyerid").agg(F.min("m").alias("cm"))
    cm = F.col("cm")
    label = F.format_string("%04d-%02d", F.floor(cm / 12), cm % 12 + 1)
    return (active.join(cohort, "buyerid")
            .groupBy(label.alias("cohort_month"), (F.col("m") - cm).cast("int").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("buyers")))


COHORT_RETENTION_BY_MONTH_SQL = f"""
WITH v AS (SELECT DISTINCT buyerid, date_trunc('month', {ts_sql('saletime')}) AS m
           FROM ticket_sales WHERE buyerid IS NOT NULL),
a AS (SELECT * FROM v WHERE m IS NOT NULL),
c AS (SELECT buyerid, min(m) AS cm FROM a GROUP BY buyerid)
SELECT strftime(c.cm, '%Y-%m') AS cohort_month, CAST(datediff('month', c.cm, a.m) AS INT) AS month_offset,
       count(DISTINCT a.buyerid) AS buyers
FROM a JOIN c USING (buyerid) GROUP BY 1, 2
"""


# --- per-event -----------------------------------------------------------------------

def event_sell_through(event: DataFrame, listing: DataFrame, sales: DataFrame) -> DataFrame:
    """Per event: tickets listed, tickets sold and their ratio."""
    events = event.select("eventid").where(F.col("eventid").isNotNull()).distinct()
    listed = listing.groupBy("eventid").agg(F.sum("numtickets").alias("l"))
    sold = sales.groupBy("eventid").agg(F.sum("qtysold").alias("s"))
    out = (events.join(listed, "eventid", "left").join(sold, "eventid", "left")
           .select("eventid", F.coalesce("l", F.lit(0)).cast("bigint").alias("tickets_listed"),
                   F.coalesce("s", F.lit(0)).cast("bigint").alias("tickets_sold")))
    return out.withColumn(
        "sell_through",
        F.when(F.col("tickets_listed") != 0,
               F.col("tickets_sold").cast("double") / F.col("tickets_listed")))


EVENT_SELL_THROUGH_SQL = """
WITH e AS (SELECT DISTINCT eventid FROM performances WHERE eventid IS NOT NULL),
l AS (SELECT eventid, sum(numtickets) AS n FROM listing GROUP BY eventid),
s AS (SELECT eventid, sum(qtysold) AS n FROM ticket_sales GROUP BY eventid)
SELECT e.eventid, CAST(coalesce(l.n, 0) AS BIGINT) AS tickets_listed,
       CAST(coalesce(s.n, 0) AS BIGINT) AS tickets_sold,
       CASE WHEN coalesce(l.n, 0) <> 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / l.n END AS sell_through
FROM e LEFT JOIN l USING (eventid) LEFT JOIN s USING (eventid)
"""


def venue_fill_rate(venue: DataFrame, event: DataFrame, sales: DataFrame) -> DataFrame:
    """Per venue: seats, events, tickets sold over its events, and sold / (seats x events)."""
    seats = (venue.where(F.col("venueid").isNotNull()).groupBy("venueid")
             .agg(F.max("venueseats").alias("seats")))
    venue_events = (event.select("venueid", "eventid")
                    .where(F.col("venueid").isNotNull() & F.col("eventid").isNotNull()).distinct())
    sold = (sales.where(F.col("eventid").isNotNull()).groupBy("eventid")
            .agg(F.sum("qtysold").alias("q")))
    per_venue = (venue_events.join(sold, "eventid", "left").groupBy("venueid")
                 .agg(F.count(F.lit(1)).alias("ev"), F.sum("q").alias("sold")))
    out = (seats.join(per_venue, "venueid", "left")
           .select("venueid", "seats", F.coalesce("ev", F.lit(0)).cast("bigint").alias("events"),
                   F.coalesce("sold", F.lit(0)).cast("bigint").alias("tickets_sold")))
    cap = F.col("seats").cast("bigint") * F.col("events")
    return out.withColumn("fill_rate", F.when(cap != 0, F.col("tickets_sold").cast("double") / cap))


VENUE_FILL_RATE_SQL = """
WITH v AS (SELECT venueid, max(venueseats) AS seats FROM venue WHERE venueid IS NOT NULL GROUP BY venueid),
ve AS (SELECT DISTINCT venueid, eventid FROM performances WHERE venueid IS NOT NULL AND eventid IS NOT NULL),
s AS (SELECT eventid, sum(qtysold) AS q FROM ticket_sales WHERE eventid IS NOT NULL GROUP BY eventid),
a AS (SELECT ve.venueid, count(*) AS ev, sum(s.q) AS sold FROM ve LEFT JOIN s USING (eventid) GROUP BY ve.venueid)
SELECT v.venueid, v.seats, CAST(coalesce(a.ev, 0) AS BIGINT) AS events,
       CAST(coalesce(a.sold, 0) AS BIGINT) AS tickets_sold,
       CASE WHEN CAST(v.seats AS BIGINT) * coalesce(a.ev, 0) <> 0
            THEN CAST(coalesce(a.sold, 0) AS DOUBLE) / (CAST(v.seats AS BIGINT) * a.ev) END AS fill_rate
FROM v LEFT JOIN a USING (venueid)
"""


def price_spread_by_event(listing: DataFrame) -> DataFrame:
    """Per event: listings, priced listings, min/max/mean asking price per ticket."""
    p = F.col("priceperticket")
    return (listing.where(F.col("eventid").isNotNull()).groupBy("eventid")
            .agg(F.count(F.lit(1)).alias("listings"), F.count(p).alias("priced"),
                 F.min(p).alias("min_price"), F.max(p).alias("max_price"),
                 F.avg(p.cast("double")).alias("avg_price")))


PRICE_SPREAD_BY_EVENT_SQL = """
SELECT eventid, count(*) AS listings, count(priceperticket) AS priced,
       min(priceperticket) AS min_price, max(priceperticket) AS max_price,
       avg(CAST(priceperticket AS DOUBLE)) AS avg_price
FROM listing WHERE eventid IS NOT NULL GROUP BY eventid
"""


def _event_amounts(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("eventid").isNotNull()).groupBy("eventid")
            .agg(money_total("pricepaid").alias("amount"),
                 F.sum("qtysold").cast("bigint").alias("tickets")))


def top_events_by_revenue(sales: DataFrame, event: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` events with the largest paid amount, with their (smallest) name."""
    order = [F.col("amount").desc_nulls_last(), F.col("eventid").asc()]
    top = _event_amounts(sales).orderBy(*order).limit(k)
    names = (event.where(F.col("eventid").isNotNull()).groupBy("eventid")
             .agg(F.min("eventname").alias("eventname")))
    return (_ranked(top, order).join(names, "eventid", "left")
            .select("rank", "eventid", "eventname", "amount", "tickets"))


TOP_EVENTS_BY_REVENUE_SQL = f"""
WITH a AS (SELECT eventid, CAST(sum({money_sql('pricepaid')}) AS DECIMAL(18,2)) AS amount,
                  CAST(sum(qtysold) AS BIGINT) AS tickets
           FROM ticket_sales WHERE eventid IS NOT NULL GROUP BY eventid),
r AS (SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, eventid) AS INT) AS rank, * FROM a),
n AS (SELECT eventid, min(eventname) AS eventname FROM performances GROUP BY eventid)
SELECT r.rank, r.eventid, n.eventname, r.amount, r.tickets
FROM r LEFT JOIN n USING (eventid) WHERE r.rank <= 20
"""


def rank_events_within_category(sales: DataFrame, event: DataFrame, category: DataFrame) -> DataFrame:
    """Dense rank of events by paid amount within each category name (NULL name is a group).

    The rank is computed without sorting a whole category in one task (see
    :func:`tixlake.operators.ranking.dense_rank_desc`).
    """
    pairs = (event.select("eventid", "catid").where(F.col("eventid").isNotNull())
             .join(category.select("catid", "catname"), "catid", "left")
             .select("eventid", "catname").distinct())
    amounts = _event_amounts(sales).select("eventid", "amount")
    scored = (pairs.join(amounts, "eventid", "left")
              .withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))))
    return dense_rank_desc(scored, "catname", "amount").select("catname", "eventid", "amount", "dense_rank")


RANK_EVENTS_WITHIN_CATEGORY_SQL = f"""
WITH p AS (SELECT DISTINCT e.eventid, c.catname FROM performances e
           LEFT JOIN category c ON e.catid = c.catid WHERE e.eventid IS NOT NULL),
a AS (SELECT eventid, CAST(sum({money_sql('pricepaid')}) AS DECIMAL(18,2)) AS amount
      FROM ticket_sales WHERE eventid IS NOT NULL GROUP BY eventid),
s AS (SELECT p.catname, p.eventid, CAST(coalesce(a.amount, 0) AS DECIMAL(18,2)) AS amount
      FROM p LEFT JOIN a USING (eventid))
SELECT catname, eventid, amount,
       CAST(dense_rank() OVER (PARTITION BY catname ORDER BY amount DESC) AS INT) AS dense_rank
FROM s
"""


def sales_running_total_by_event(sales: DataFrame) -> DataFrame:
    """For each sale, tickets sold for its event up to and including it.

    Order is ``(saletime, salesid)`` with NULL salesid first; equal rows are peers and
    share a value. The running sum is split by sale hour: a window sums within one
    event-hour, and the offset of all earlier hours of the event comes from a second
    window over one small row per event-hour. A hot event therefore spreads over as
    many tasks as it has active hours. The window and the per-hour totals share one
    shuffle of the sales by (event, hour).
    """
    rows = (sales.select("salesid", "eventid", valid_timestamp("saletime").alias("saletime"),
                         "qtysold")
            .where(F.col("eventid").isNotNull() & F.col("saletime").isNotNull())
            .withColumn("_d", F.date_trunc("hour", F.col("saletime"))))
    w_in = (Window.partitionBy("eventid", "_d")
            .orderBy(F.col("saletime").asc(), F.col("salesid").asc_nulls_first())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = rows.withColumn("_in", F.coalesce(F.sum("qtysold").over(w_in), F.lit(0)).cast("bigint"))
    days = rows.groupBy("eventid", "_d").agg(F.coalesce(F.sum("qtysold"), F.lit(0)).cast("bigint").alias("_t"))
    w_days = Window.partitionBy("eventid").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("eventid", "_d", F.coalesce(F.sum("_t").over(w_days), F.lit(0)).alias("_off"))
    return (within.join(offsets, ["eventid", "_d"])
            .select("salesid", "eventid", "saletime", "qtysold",
                    (F.col("_off") + F.col("_in")).alias("running_tickets")))


SALES_RUNNING_TOTAL_BY_EVENT_SQL = f"""
WITH r AS (SELECT salesid, eventid, {ts_sql('saletime')} AS saletime, qtysold FROM ticket_sales)
SELECT salesid, eventid, saletime, qtysold,
       CAST(coalesce(sum(qtysold) OVER (PARTITION BY eventid ORDER BY saletime, salesid NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_tickets
FROM r WHERE eventid IS NOT NULL AND saletime IS NOT NULL
"""


# --- by listing time ------------------------------------------------------------------

def listing_time_to_sale(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Per sale month: sale-listing pairs and hours between listing and sale."""
    s = (sales.select("listid", valid_timestamp("saletime").alias("st"))
         .where(F.col("listid").isNotNull() & F.col("st").isNotNull()))
    lst = (listing.select("listid", valid_timestamp("listtime").alias("lt"))
           .where(F.col("listid").isNotNull() & F.col("lt").isNotNull()))
    pairs = s.join(lst, "listid").select(
        F.date_format("st", "yyyy-MM").alias("sale_month"),
        F.timestamp_diff("SECOND", F.col("lt"), F.col("st")).alias("d"))
    return (pairs.groupBy("sale_month")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 (F.sum("d") / F.count(F.lit(1)) / 3600.0).alias("avg_delay_hours"),
                 (F.max("d") / 3600.0).alias("max_delay_hours"),
                 F.count_if(F.col("d") < 0).alias("early_pairs")))


LISTING_TIME_TO_SALE_SQL = f"""
WITH s AS (SELECT listid, {ts_sql('saletime')} AS st FROM ticket_sales),
l AS (SELECT listid, {ts_sql('listtime')} AS lt FROM listing),
p AS (SELECT strftime(st, '%Y-%m') AS m, epoch(st) - epoch(lt) AS d
      FROM s JOIN l USING (listid) WHERE st IS NOT NULL AND lt IS NOT NULL)
SELECT m AS sale_month, count(*) AS pairs, sum(d) / count(*) / 3600.0 AS avg_delay_hours,
       max(d) / 3600.0 AS max_delay_hours, count(*) FILTER (WHERE d < 0) AS early_pairs
FROM p GROUP BY m
"""


def sales_before_listing(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Sale-listing pairs (same listid) where the sale is earlier than the listing."""
    s = (sales.select("salesid", "listid", valid_timestamp("saletime").alias("saletime"))
         .where(F.col("listid").isNotNull() & F.col("saletime").isNotNull()))
    lst = (listing.select("listid", valid_timestamp("listtime").alias("listtime"))
           .where(F.col("listid").isNotNull() & F.col("listtime").isNotNull()))
    return (s.join(lst, "listid").where(F.col("saletime") < F.col("listtime"))
            .select("salesid", "listid", "saletime", "listtime",
                    (F.timestamp_diff("SECOND", F.col("saletime"), F.col("listtime")) / 3600.0)
                    .alias("hours_early")))


SALES_BEFORE_LISTING_SQL = f"""
WITH s AS (SELECT salesid, listid, {ts_sql('saletime')} AS saletime FROM ticket_sales),
l AS (SELECT listid, {ts_sql('listtime')} AS listtime FROM listing)
SELECT s.salesid, s.listid, s.saletime, l.listtime, (epoch(l.listtime) - epoch(s.saletime)) / 3600.0 AS hours_early
FROM s JOIN l ON s.listid = l.listid WHERE s.saletime < l.listtime
"""


# --- by calendar ----------------------------------------------------------------------

def _daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy("dateid").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        money_total("pricepaid").alias("amount"),
        money_total("commission").alias("commission_total"))


def daily_sales_totals(sales: DataFrame) -> DataFrame:
    """Per sale ``dateid`` (NULL included): rows, tickets, paid amount and commission."""
    return _daily(sales)


DAILY_SALES_TOTALS_SQL = f"""
SELECT dateid, count(*) AS sale_rows, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum({money_sql('pricepaid')}) AS DECIMAL(18,2)) AS amount,
       CAST(sum({money_sql('commission')}) AS DECIMAL(18,2)) AS commission_total
FROM ticket_sales GROUP BY dateid
"""


def weekday_sales_profile(sales: DataFrame, tbldate: DataFrame) -> DataFrame:
    """Sales rows, tickets and amount per calendar ``day`` text (NULL for unmatched days).

    Sales are first reduced to one row per ``dateid``; each matching calendar row then
    contributes that day's totals, which equals joining row by row.
    """
    daily = _daily(sales)
    j = daily.join(tbldate.select("dateid", "day"), "dateid", "left")
    return j.groupBy("day").agg(F.sum("sale_rows").alias("sale_rows"),
                                F.sum("tickets").alias("tickets"),
                                F.sum("amount").cast("decimal(18,2)").alias("amount"))


WEEKDAY_SALES_PROFILE_SQL = f"""
SELECT d.day, count(*) AS sale_rows, CAST(sum(s.qtysold) AS BIGINT) AS tickets,
       CAST(sum({money_sql('s.pricepaid')}) AS DECIMAL(18,2)) AS amount
FROM ticket_sales s LEFT JOIN tbldate d ON s.dateid = d.dateid GROUP BY d.day
"""


def holiday_sales_lift(sales: DataFrame, tbldate: DataFrame) -> DataFrame:
    """Average daily amount on holidays, other days and days of unknown status."""
    groups = tbldate.groupBy("holiday").agg(F.countDistinct("dateid").alias("days"))
    daily = _daily(sales).where(F.col("dateid").isNotNull())
    joined = (daily.join(tbldate.select("dateid", "holiday"), "dateid")
              .groupBy("holiday").agg(F.sum("sale_rows").alias("sale_rows"),
                                      F.sum("amount").cast("decimal(18,2)").alias("amount")))
    out = groups.join(joined, groups["holiday"].eqNullSafe(joined["holiday"]), "left").select(
        groups["holiday"], "days", F.coalesce("sale_rows", F.lit(0)).cast("bigint").alias("sale_rows"),
        "amount")
    return out.withColumn("amount_per_day",
                          F.when(F.col("days") != 0, F.col("amount").cast("double") / F.col("days")))


HOLIDAY_SALES_LIFT_SQL = f"""
WITH g AS (SELECT holiday, count(DISTINCT dateid) AS days FROM tbldate GROUP BY holiday),
j AS (SELECT d.holiday, count(*) AS sale_rows,
             CAST(sum({money_sql('s.pricepaid')}) AS DECIMAL(18,2)) AS amount
      FROM ticket_sales s JOIN tbldate d ON s.dateid = d.dateid GROUP BY d.holiday)
SELECT g.holiday, g.days, CAST(coalesce(j.sale_rows, 0) AS BIGINT) AS sale_rows, j.amount,
       CASE WHEN g.days <> 0 THEN CAST(j.amount AS DOUBLE) / g.days END AS amount_per_day
FROM g LEFT JOIN j ON g.holiday IS NOT DISTINCT FROM j.holiday
"""


def moving_avg_daily_revenue(sales: DataFrame) -> DataFrame:
    """Daily paid amount by sale day and its trailing seven-day mean (missing days are 0).

    The trailing sum is computed without a global window: each day's amount is copied
    to itself and the six following days, then summed per target day.
    """
    day = F.to_date(valid_timestamp("saletime"))
    per_day = (sales.select(day.alias("sale_day"), "pricepaid")
               .where(F.col("sale_day").isNotNull())
               .groupBy("sale_day").agg(money_total("pricepaid").alias("amount")))
    span = per_day.agg(F.min("sale_day").alias("lo"), F.max("sale_day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("sale_day"))
    shifted = (per_day.select(F.explode(F.sequence(F.col("sale_day"), F.date_add("sale_day", 6)))
                              .alias("sale_day"), "amount")
               .groupBy("sale_day").agg(F.sum("amount").alias("s7")))
    zero = F.lit(0).cast("decimal(18,2)")
    return (days.join(per_day, "sale_day", "left").join(shifted, "sale_day", "left")
            .select("sale_day", F.coalesce("amount", zero).cast("decimal(18,2)").alias("amount"),
                    (F.coalesce("s7", zero).cast("double") / 7.0).alias("moving_avg_7d")))


MOVING_AVG_DAILY_REVENUE_SQL = f"""
WITH p AS (SELECT CAST({ts_sql('saletime')} AS DATE) AS d, {money_sql('pricepaid')} AS m FROM ticket_sales),
a AS (SELECT d, sum(m) AS amount FROM p WHERE d IS NOT NULL GROUP BY d),
r AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM a),
x AS (SELECT r.d, CAST(coalesce(a.amount, 0) AS DECIMAL(18,2)) AS amount FROM r LEFT JOIN a USING (d))
SELECT d AS sale_day, amount,
       CAST(sum(amount) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS moving_avg_7d
FROM x
"""


def calendar_gap_report(tbldate: DataFrame, sales: DataFrame) -> DataFrame:
    """Days missing between the first and last valid calendar day, with sales pointing at them."""
    present = tbldate.select(valid_date("caldate").alias("d")).where(F.col("d").isNotNull()).distinct()
    span = present.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    every = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    missing = every.join(present, "d", "left_anti").select(
        F.col("d").alias("missing_date"),
        (F.year("d") * 10000 + F.month("d") * 100 + F.dayofmonth("d")).cast("bigint").alias("dateid"))
    counts = sales.where(F.col("dateid").isNotNull()).groupBy("dateid").agg(F.count(F.lit(1)).alias("n"))
    return (missing.join(counts, "dateid", "left")
            .select("missing_date", "dateid", F.coalesce("n", F.lit(0)).alias("sale_rows")))


CALENDAR_GAP_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT {date_sql('caldate')} AS d FROM tbldate),
v AS (SELECT d FROM p WHERE d IS NOT NULL),
r AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM v),
m AS (SELECT d FROM r WHERE d NOT IN (SELECT d FROM v)),
c AS (SELECT dateid, count(*) AS n FROM ticket_sales GROUP BY dateid)
SELECT m.d AS missing_date, CAST(year(m.d) * 10000 + month(m.d) * 100 + day(m.d) AS BIGINT) AS dateid,
       coalesce(c.n, 0) AS sale_rows
FROM m LEFT JOIN c ON c.dateid = year(m.d) * 10000 + month(m.d) * 100 + day(m.d)
"""


# --- by user attributes ---------------------------------------------------------------

def sales_by_buyer_state(sales: DataFrame, user: DataFrame) -> DataFrame:
    """Sales per buyer ``state`` as stored (NULL for unmatched buyers).

    Sales are reduced to one row per buyer before the join, so a frequent buyer is a
    single row by the time it meets the user table.
    """
    per_buyer = sales.groupBy("buyerid").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        money_total("pricepaid").alias("amount"))
    users = user.select(F.col("userid").alias("buyerid"), "state")
    j = per_buyer.join(users, "buyerid", "left")
    return j.groupBy("state").agg(F.sum("sale_rows").alias("sale_rows"),
                                  F.sum("tickets").alias("tickets"),
                                  F.sum("amount").cast("decimal(18,2)").alias("amount"),
                                  F.countDistinct("buyerid").alias("buyers"))


SALES_BY_BUYER_STATE_SQL = f"""
SELECT u.state, count(*) AS sale_rows, CAST(sum(s.qtysold) AS BIGINT) AS tickets,
       CAST(sum({money_sql('s.pricepaid')}) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT s.buyerid) AS buyers
FROM ticket_sales s LEFT JOIN ticket_users u ON s.buyerid = u.userid GROUP BY u.state
"""


def user_like_counts(user: DataFrame, flags=None) -> DataFrame:
    """For each preference flag, user rows saying yes, no and unknown (NULL).

    One pass over the table computes all thirty counts; the one-row result is then
    turned into one row per flag.
    """
    from tixlake.schemas import LIKE_FLAGS
    flags = list(flags or LIKE_FLAGS)
    aggs = []
    for f in flags:
        c = F.col(f)
        aggs += [F.count_if(c).alias(f"{f}__y"), F.count_if(~c).alias(f"{f}__n"),
                 F.count_if(c.isNull()).alias(f"{f}__u")]
    wide = user.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"{f}__y").alias("yes_rows"),
                 F.col(f"{f}__n").alias("no_rows"), F.col(f"{f}__u").alias("unknown_rows"))
        for f in flags]))
    return wide.select(stacked.alias("r")).select("r.*")


USER_LIKE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS yes_rows, "
    f"count(*) FILTER (WHERE NOT {f}) AS no_rows, count(*) FILTER (WHERE {f} IS NULL) AS unknown_rows "
    f"FROM ticket_users"
    for f in ["likesports", "liketheatre", "likeconcerts", "likejazz", "likeclassical",
              "likeopera", "likerock", "likevegas", "likebroadway", "likemusicals"])


# --- over the marts ---------------------------------------------------------------------

def revenue_by_category(mart: DataFrame) -> DataFrame:
    """Totals per ``(catgroup, catname)`` of the category mart, fan-out included."""
    return mart.groupBy("catgroup", "catname").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        F.sum("sale_amount").alias("amount"),
        F.sum("commission").alias("commission_total"),
        F.avg(F.col("commission_prcnt").cast("double")).alias("avg_commission_prcnt"))


def revenue_by_month(mart: DataFrame) -> DataFrame:
    """Totals per calendar ``(year, month)`` of the date mart, fan-out included."""
    return mart.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        F.sum("sale_amount").alias("amount"),
        F.sum("commission").alias("commission_total"))


def counted_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each sale with ``mart_rows``, the rows that it has in the date mart; no row is repeated for it.

    A repeated key multiplies a sale's mart rows, so each lookup table is reduced to one count per key first.
    """
    sales, listing, user, event, tbldate = require(tables, "sales", "listing", "user", "event", "tbldate")

    def counts(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name)).agg(F.count(F.lit(1)).alias(f"_{name}"))

    lookups = {"listid": counts(listing, "listid", "listid"), "sellerid": counts(user, "userid", "sellerid"),
               "buyerid": counts(user, "userid", "buyerid"), "eventid": counts(event, "eventid", "eventid"),
               "dateid": counts(tbldate, "dateid", "dateid")}
    rows, times = sales, F.lit(1).cast("long")
    for key, lookup in lookups.items():
        rows = rows.join(lookup, key, "left")
        times = times * F.coalesce(f"_{key}", F.lit(1))
    return rows.select(*sales.columns, times.alias("mart_rows"))


def _mart_totals(rows: DataFrame, *keys: str, percent: bool = False) -> DataFrame:
    """Mart totals from sales that stand for ``mart_rows`` rows each."""
    times = F.col("mart_rows").cast("decimal(18,0)")
    rate = commission_percent("commission", "pricepaid", "qtysold")
    totals = [F.sum("mart_rows").alias("sale_rows"), F.sum(F.col("qtysold") * F.col("mart_rows")).alias("tickets"),
              F.sum((sale_amount("pricepaid", "qtysold") * times).cast("decimal(28,2)")).cast("decimal(30,2)").alias("amount"),
              F.sum((money("commission") * times).cast("decimal(28,2)")).cast("decimal(18,2)").alias("commission_total")]
    if percent:
        totals.append(F.try_divide(F.sum((rate * times).cast("decimal(28,2)")).cast("double"),
                                   F.sum(F.when(rate.isNotNull(), F.col("mart_rows")))).alias("avg_commission_prcnt"))
    return rows.groupBy(*keys).agg(*totals)


def revenue_by_category_counted(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`revenue_by_category` of the category mart, without writing out its repeated rows."""
    categories = distinct_event_categories(*require(tables, "event", "category")).where("eventid IS NOT NULL")
    return _mart_totals(counted_sales(tables).join(categories, "eventid", "left"), "catgroup", "catname", percent=True)


def revenue_by_month_counted(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`revenue_by_month` of the date mart, without writing out its repeated rows.

    A day that the calendar holds twice may belong to two months, so its rows are joined as they are.
    """
    days = tables["tbldate"].select("dateid", "year", "month")
    once = dict(tables) | {"tbldate": tables["tbldate"].dropDuplicates(["dateid"])}
    categories = (distinct_event_categories(*require(tables, "event", "category")).where("eventid IS NOT NULL")
                  .groupBy("eventid").agg(F.count(F.lit(1)).alias("_categories")))
    rows = (counted_sales(once).join(categories, "eventid", "left").join(days, "dateid", "left")
            .withColumn("mart_rows", F.col("mart_rows") * F.coalesce("_categories", F.lit(1))))
    return _mart_totals(rows, "year", "month")


def _mart_sql_view(mart_sql: str) -> str:
    return f"WITH mart AS ({mart_sql})"


def _revenue_by_category_sql() -> str:
    from tixlake.plans.marts import SALES_BY_CATEGORY_SQL
    return _mart_sql_view(SALES_BY_CATEGORY_SQL) + """
SELECT catgroup, catname, count(*) AS sale_rows, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(sale_amount) AS DECIMAL(30,2)) AS amount, CAST(sum(commission) AS DECIMAL(18,2)) AS commission_total,
       avg(CAST(commission_prcnt AS DOUBLE)) AS avg_commission_prcnt
FROM mart GROUP BY catgroup, catname
"""


def _revenue_by_month_sql() -> str:
    from tixlake.plans.marts import SALES_BY_DATE_SQL
    return _mart_sql_view(SALES_BY_DATE_SQL) + """
SELECT year, month, count(*) AS sale_rows, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(sale_amount) AS DECIMAL(30,2)) AS amount, CAST(sum(commission) AS DECIMAL(18,2)) AS commission_total
FROM mart GROUP BY year, month
"""


REVENUE_BY_CATEGORY_SQL = _revenue_by_category_sql()
REVENUE_BY_MONTH_SQL = _revenue_by_month_sql()


# --- entry points over a snapshot folder ------------------------------------------------

def _sales(spark, d):
    return read_role(spark, d, "sales")


def buyer_lifetime_value_at(spark: SparkSession, d: str) -> DataFrame:
    return buyer_lifetime_value(_sales(spark, d))


def top_sellers_by_commission_at(spark: SparkSession, d: str) -> DataFrame:
    return top_sellers_by_commission(_sales(spark, d))


def seller_buyer_top_pairs_at(spark: SparkSession, d: str) -> DataFrame:
    return seller_buyer_top_pairs(_sales(spark, d))


def first_purchase_per_buyer_at(spark: SparkSession, d: str) -> DataFrame:
    return first_purchase_per_buyer(_sales(spark, d))


def buyer_purchase_gaps_at(spark: SparkSession, d: str) -> DataFrame:
    return buyer_purchase_gaps(_sales(spark, d))


def cohort_retention_by_month_at(spark: SparkSession, d: str) -> DataFrame:
    return cohort_retention_by_month(_sales(spark, d))


def event_sell_through_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("event", "listing", "sales"))
    return event_sell_through(t["event"], t["listing"], t["sales"])


def venue_fill_rate_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("venue", "event", "sales"))
    return venue_fill_rate(t["venue"], t["event"], t["sales"])


def price_spread_by_event_at(spark: SparkSession, d: str) -> DataFrame:
    return price_spread_by_event(read_role(spark, d, "listing"))


def top_events_by_revenue_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event"))
    return top_events_by_revenue(t["sales"], t["event"])


def rank_events_within_category_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event", "category"))
    return rank_events_within_category(t["sales"], t["event"], t["category"])


def sales_running_total_by_event_at(spark: SparkSession, d: str) -> DataFrame:
    return sales_running_total_by_event(_sales(spark, d))


def listing_time_to_sale_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "listing"))
    return listing_time_to_sale(t["sales"], t["listing"])


def sales_before_listing_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "listing"))
    return sales_before_listing(t["sales"], t["listing"])


def daily_sales_totals_at(spark: SparkSession, d: str) -> DataFrame:
    return daily_sales_totals(_sales(spark, d))


def weekday_sales_profile_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "tbldate"))
    return weekday_sales_profile(t["sales"], t["tbldate"])


def holiday_sales_lift_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "tbldate"))
    return holiday_sales_lift(t["sales"], t["tbldate"])


def moving_avg_daily_revenue_at(spark: SparkSession, d: str) -> DataFrame:
    return moving_avg_daily_revenue(_sales(spark, d))


def calendar_gap_report_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("tbldate", "sales"))
    return calendar_gap_report(t["tbldate"], t["sales"])


def sales_by_buyer_state_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "user"))
    return sales_by_buyer_state(t["sales"], t["user"])


def user_like_counts_at(spark: SparkSession, d: str) -> DataFrame:
    return user_like_counts(read_role(spark, d, "user"))


def revenue_by_category_at(spark: SparkSession, d: str) -> DataFrame:
    return revenue_by_category_counted(read_roles(spark, d, MART_ROLES))


def revenue_by_month_at(spark: SparkSession, d: str) -> DataFrame:
    return revenue_by_month_counted(read_roles(spark, d, MART_ROLES))
