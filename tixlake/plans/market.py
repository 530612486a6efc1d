"""Market reports: sales by every mix of dimensions, circular trades, and what was on offer each day."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.functions.columns import money, valid_timestamp
from tixlake.functions.sql import money_sql, ts_sql
from tixlake.sources.tables import read_roles

AMOUNT = "decimal(18,2)"


def sales_cube(sales: DataFrame, event: DataFrame, category: DataFrame, venue: DataFrame) -> DataFrame:
    """Sales by year, category group and venue state, with every subtotal; each sale counts once in each.

    An event with several categories or places belongs to several rows of one split, so a subtotal can be less
    than the sum of its parts. Sales are summed by event, year and buyer, and then brought together by buyer before
    they are dealt to the splits, as the splits have many times as many rows. Buyers are counted by a second sum, so
    no row of the cube is put together from all its sales in one task.
    """
    pairs = (event.where("eventid IS NOT NULL").join(category.select("catid", "catgroup"), "catid", "left")
             .join(venue.select("venueid", "venuestate"), "venueid", "left")
             .groupBy("eventid").agg(F.collect_set(F.struct("catgroup", "venuestate")).alias("places")))
    bought = (sales.withColumn("sale_year", F.expr("dateid div 10000")).groupBy("eventid", "sale_year", "buyerid")
              .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("qtysold").alias("tickets"), F.sum(money("pricepaid", 18)).alias("amount")))
    nowhere = F.array(F.struct(F.lit(None).cast("string").alias("catgroup"), F.lit(None).cast("string").alias("venuestate")))

    def split(by_group: bool, by_state: bool) -> Column:
        def part(place: Column) -> Column:
            none = F.lit(None).cast("string")
            return F.struct(F.lit(by_group).alias("by_group"), F.lit(by_state).alias("by_state"),
                            (place["catgroup"] if by_group else none).alias("catgroup"),
                            (place["venuestate"] if by_state else none).alias("venuestate"))
        return F.array_distinct(F.transform("places", part))

    # A given number of partitions: adaptive execution would merge them by their size before the splits.
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["by_year", "by_group", "by_state", "sale_year", "catgroup", "venuestate"]
    totals = [F.sum(c).alias(c) for c in ("sale_rows", "tickets", "amount")]
    return (bought.join(pairs, "eventid", "left").withColumn("places", F.coalesce("places", nowhere))
            .drop("eventid").repartition(partitions, "buyerid")
            .withColumn("part", F.explode(F.flatten(F.array(*[split(g, s) for g, s in product((True, False), repeat=2)]))))
            .withColumn("by_year", F.explode(F.array(F.lit(True), F.lit(False))))
            .withColumn("sale_year", F.when(F.col("by_year"), F.col("sale_year")))
            .select("by_year", "sale_year", "part.*", "buyerid", "sale_rows", "tickets", "amount")
            .groupBy(*keys, "buyerid").agg(*totals)
            .groupBy(*keys).agg(*totals, F.count("buyerid").alias("buyers"))
            .withColumn("amount", F.col("amount").cast(AMOUNT)))


def _sales_cube_sql() -> str:
    parts = []
    for year, group, state in product((True, False), repeat=3):
        chosen = [c if on else f"NULL AS {c}" for c, on in (("sale_year", year), ("catgroup", group), ("venuestate", state))]
        parts.append(f"""SELECT {year} AS by_year, {group} AS by_group, {state} AS by_state, sale_year, catgroup, venuestate,
count(*) AS sale_rows, CAST(sum(qtysold) AS BIGINT) AS tickets, CAST(sum(cents) AS DECIMAL(18,2)) AS amount, count(DISTINCT buyerid) AS buyers
FROM (SELECT DISTINCT id, qtysold, cents, buyerid, {", ".join(chosen)} FROM s) GROUP BY sale_year, catgroup, venuestate""")
    return f"""
WITH p AS (SELECT DISTINCT e.eventid, c.catgroup, v.venuestate FROM performances e LEFT JOIN category c ON e.catid = c.catid
           LEFT JOIN venue v ON e.venueid = v.venueid),
n AS (SELECT row_number() OVER () AS id, * FROM ticket_sales),
s AS (SELECT n.id, n.qtysold, n.buyerid, n.dateid // 10000 AS sale_year, {money_sql('n.pricepaid')} AS cents, p.catgroup, p.venuestate
      FROM n LEFT JOIN p ON n.eventid = p.eventid)
""" + "\nUNION ALL\n".join(parts)


SALES_CUBE_SQL = _sales_cube_sql()


def circular_trades(sales: DataFrame) -> DataFrame:
    """Two or three users who sold tickets for one event round in a circle.

    Circles of three are looked for from their member with the fewest trading partners, so a user who trades with
    very many others never has all pairs of them tried.
    """
    trades = (sales.where("eventid IS NOT NULL AND sellerid IS NOT NULL AND buyerid IS NOT NULL AND sellerid != buyerid")
              .groupBy("eventid", F.col("sellerid").alias("a"), F.col("buyerid").alias("b"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(money("pricepaid", 18)).alias("amount")))
    partners = (trades.select("eventid", F.explode(F.array("a", "b")).alias("user")).groupBy("eventid", "user")
                .agg(F.count(F.lit(1)).alias("partners")))
    ranked = trades
    for end in ("a", "b"):
        rank = partners.select("eventid", F.col("user").alias(end), F.struct("partners", "user").alias(f"rank_{end}"))
        ranked = ranked.join(rank, ["eventid", end])

    def side(df: DataFrame, name: str, **ends: str) -> DataFrame:
        return df.select("eventid", *[F.col(k).alias(v) for k, v in ends.items()], F.struct("n", "amount").alias(name))

    back = side(trades, "second", a="user2", b="user1")
    two = (side(trades, "first", a="user1", b="user2").where("user1 < user2").join(back, ["eventid", "user1", "user2"])
           .select("eventid", "user1", "user2", F.lit(None).cast("long").alias("user3"), F.array("first", "second").alias("trades")))
    # u sells to v, the one with the fewest partners; v sells to w; w sells to u.
    three = (side(ranked.where("rank_b < rank_a"), "first", a="u", b="v")
             .join(side(ranked.where("rank_a < rank_b"), "second", a="v", b="w"), ["eventid", "v"]).where("u != w")
             .join(side(trades, "third", a="w", b="u"), ["eventid", "w", "u"]))
    least = F.least("u", "v", "w")
    order = F.when(least == F.col("v"), F.array("v", "w", "u")).when(least == F.col("w"), F.array("w", "u", "v")).otherwise(F.array("u", "v", "w"))
    three = three.select("eventid", order.alias("users"), F.array("first", "second", "third").alias("trades")).select(
        "eventid", *[F.col("users")[i].alias(f"user{i + 1}") for i in range(3)], "trades")
    amounts = F.filter(F.col("trades.amount"), lambda x: x.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast("decimal(30,2)"), lambda s, x: (s + x).cast("decimal(30,2)"))
    return two.unionByName(three).select(
        "eventid", "user1", "user2", "user3", F.aggregate("trades.n", F.lit(0).cast("long"), lambda s, x: s + x).alias("sale_rows"),
        F.when(F.size(amounts) > 0, total).cast(AMOUNT).alias("amount"))


CIRCULAR_TRADES_SQL = f"""
WITH t AS (SELECT eventid, sellerid AS a, buyerid AS b, count(*) AS n, sum({money_sql('pricepaid')}) AS m FROM ticket_sales
           WHERE eventid IS NOT NULL AND sellerid <> buyerid GROUP BY ALL)
SELECT x.eventid, x.a AS user1, x.b AS user2, NULL AS user3, x.n + y.n AS sale_rows,
       CAST(CASE WHEN coalesce(x.m, y.m) IS NOT NULL THEN coalesce(x.m, 0) + coalesce(y.m, 0) END AS DECIMAL(18,2)) AS amount
FROM t x JOIN t y ON x.eventid = y.eventid AND x.a = y.b AND x.b = y.a AND x.a < x.b
UNION ALL
SELECT x.eventid, x.a, x.b, y.b, x.n + y.n + z.n,
       CAST(CASE WHEN coalesce(x.m, y.m, z.m) IS NOT NULL THEN coalesce(x.m, 0) + coalesce(y.m, 0) + coalesce(z.m, 0) END AS DECIMAL(18,2))
FROM t x JOIN t y ON x.eventid = y.eventid AND x.b = y.a JOIN t z ON y.eventid = z.eventid AND y.b = z.a AND z.b = x.a
WHERE x.a < x.b AND x.a < y.b AND x.b <> y.b
"""

#: Days are grouped into blocks of 1, 2, 4, ... days; 2^16 days reach from 1970 to 2149.
LEVELS = 16


def _blocks(first: Column, end: Column) -> Column:
    """The few blocks of days that together make up the days from ``first`` to before ``end``."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("int")
        a, b = F.ceil(first / size).cast("int"), F.floor(end / size).cast("int")
        low = F.when((a < b) & (a % 2 == 1), F.struct(level.alias("level"), a.alias("block")))
        high = F.when((a < b) & (b % 2 == 1), F.struct(level.alias("level"), (b - 1).alias("block")))
        return F.array(low, high)
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)))


def event_daily_offers(listing: DataFrame, sales: DataFrame) -> DataFrame:
    """``(eventid, day, tickets_left, lowest_price)`` of every day on which an event's tickets were on offer.

    A listing isn't repeated for each of its days. It adds its changes to the tickets left, which are summed up
    along the days. So does its price if it never sells out; else its price goes to the few blocks of days on which
    it had any left. Only in the end are the changes and blocks spread over the days.
    """
    offers = listing.distinct().select("listid", "eventid", "numtickets", "priceperticket", F.unix_date(valid_timestamp("listtime").cast("date")).alias("day")).dropna()
    sold = (sales.distinct().select("listid", "qtysold", F.unix_date(valid_timestamp("saletime").cast("date")).alias("day")).dropna()
            .groupBy("listid", "day").agg(F.sum("qtysold").alias("sold")))
    upto = Window.partitionBy("listid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # At most one entry a day for each listing.
    history = (sold.withColumn("sold", F.sum("sold").over(upto)).groupBy("listid")
               .agg(F.array_sort(F.collect_list(F.struct("day", "sold"))).alias("history")))
    first = F.coalesce(F.array_max(F.filter("history", lambda h: h["day"] <= F.col("day")))["sold"], F.lit(0))
    left = F.concat(F.array(F.struct(F.col("day").alias("day"), F.greatest(F.col("numtickets") - first, F.lit(0)).alias("left"))),
                    F.coalesce(F.transform(F.filter("history", lambda h: h["day"] > F.col("day")), lambda h: F.struct(
                        h["day"].alias("day"), F.greatest(F.col("numtickets") - h["sold"], F.lit(0)).alias("left"))), F.array()))
    states = offers.join(history, "listid", "left").withColumn("states", left)
    sold_out = F.get(F.filter("states", lambda s: s["left"] <= 0), F.lit(0))["day"]
    states = states.withColumn("sold_out", sold_out)
    change = F.transform("states", lambda s, i: F.struct(
        s["day"].alias("day"), (s["left"] - F.when(i > 0, F.get("states", i - 1)["left"]).otherwise(0)).alias("change"),
        F.when((i == 0) & F.col("sold_out").isNull(), F.col("priceperticket")).alias("price")))
    changes = (states.select("eventid", F.explode(change).alias("c")).groupBy("eventid", "c.day")
               .agg(F.sum("c.change").alias("change"), F.min("c.price").alias("price")))
    last_sale = F.coalesce(F.array_max("history")["day"], F.col("day"))
    ends = states.groupBy("eventid").agg(F.greatest(F.max("day"), F.max(last_sale)).alias("last"))
    by_day = Window.partitionBy("eventid").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    totals = (changes.select("eventid", "day", F.sum("change").over(running).alias("tickets_left"), F.min("price").over(running).alias("lasting"),
                             (F.lead("day").over(by_day) - 1).alias("until")).join(ends, "eventid")
              .select("eventid", F.explode(F.sequence("day", F.coalesce("until", "last"))).alias("day"), "tickets_left", "lasting"))
    size = F.pow(F.lit(2), F.col("level")).cast("int")
    lowest = (states.where("sold_out IS NOT NULL").select("eventid", "priceperticket", F.explode(_blocks(F.col("day"), F.col("sold_out"))).alias("b"))
              .groupBy("eventid", "b.level", "b.block").agg(F.min("priceperticket").alias("price"))
              .select("eventid", "price", F.explode(F.sequence(F.col("block") * size, (F.col("block") + 1) * size - 1)).alias("day"))
              .groupBy("eventid", "day").agg(F.min("price").alias("price")))
    return (totals.join(lowest, ["eventid", "day"], "left")
            .select("eventid", F.date_from_unix_date("day").alias("day"), "tickets_left", F.least("lasting", "price").alias("lowest_price")))


EVENT_DAILY_OFFERS_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS id, listid, eventid, numtickets, priceperticket, CAST({ts_sql('listtime')} AS DATE) AS d
           FROM (SELECT DISTINCT * FROM listing) WHERE listid IS NOT NULL AND eventid IS NOT NULL AND numtickets IS NOT NULL
           AND priceperticket IS NOT NULL AND {ts_sql('listtime')} IS NOT NULL),
s AS (SELECT listid, CAST({ts_sql('saletime')} AS DATE) AS d, sum(qtysold) AS q FROM (SELECT DISTINCT * FROM ticket_sales)
      WHERE listid IS NOT NULL AND qtysold IS NOT NULL AND {ts_sql('saletime')} IS NOT NULL GROUP BY ALL),
e AS (SELECT l.eventid, min(l.d) AS a, greatest(max(l.d), coalesce(max(s.d), max(l.d))) AS b FROM l LEFT JOIN s USING (listid) GROUP BY l.eventid),
days AS (SELECT eventid, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM e),
o AS (SELECT days.eventid, day, id, any_value(priceperticket) AS price, greatest(any_value(numtickets) - coalesce(sum(q), 0), 0) AS n
      FROM days JOIN l ON days.eventid = l.eventid AND l.d <= day LEFT JOIN s ON s.listid = l.listid AND s.d <= day GROUP BY ALL)
SELECT eventid, day, CAST(sum(n) AS BIGINT) AS tickets_left, min(price) FILTER (WHERE n > 0) AS lowest_price FROM o GROUP BY eventid, day
"""


def sales_cube_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event", "category", "venue"))
    return sales_cube(t["sales"], t["event"], t["category"], t["venue"])


def circular_trades_at(spark: SparkSession, d: str) -> DataFrame:
    return circular_trades(read_roles(spark, d, ("sales",))["sales"])


def event_daily_offers_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("listing", "sales"))
    return event_daily_offers(t["listing"], t["sales"])
