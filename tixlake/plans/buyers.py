"""Reports about who bought what: user profiles as of each sale, and events with common buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.functions.columns import full_name, valid_timestamp
from tixlake.functions.sql import ts_sql
from tixlake.operators.asof import join_as_of
from tixlake.sources.tables import read_role, read_stored

#: Events of one buyer that are paired within one task; the pairs of busier buyers are split into blocks.
EVENTS_PER_BLOCK = 1000


def sales_with_users_as_of(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Every sale with the seller's and buyer's name and the buyer's place as they were when it was made.

    ``changes`` logs whole user profiles with the time from which they hold. Users that had no profile yet, and
    sales without a valid time, give NULL. Later changes never alter a sale's row.
    """
    profiles = changes.select("userid", "change_id", "city", "state", valid_timestamp("changed_at").alias("changed_at"),
                              full_name("firstname", "lastname").alias("name"))
    rows = sales.select("salesid", "sellerid", "buyerid", valid_timestamp("saletime").alias("sold_at"))
    for role, value in (("seller", F.col("name")), ("buyer", F.struct("name", "city", "state"))):
        rows = join_as_of(rows, profiles, f"{role}id", "sold_at", "userid", "changed_at", "change_id", value, role)
    return rows.select("salesid", "sellerid", "buyerid", "sold_at", "seller", F.col("buyer.name").alias("buyer"),
                       F.col("buyer.city").alias("buyer_city"), F.col("buyer.state").alias("buyer_state"))


SALES_WITH_USERS_AS_OF_SQL = f"""
WITH c AS (
    SELECT userid, since, arg_max(struct_pack(name := firstname || ' ' || lastname, city := city, state := state), change_id) AS p
    FROM (SELECT *, {ts_sql('changed_at')} AS since FROM user_changes) WHERE userid IS NOT NULL AND since IS NOT NULL
    GROUP BY userid, since
), s AS (SELECT salesid, sellerid, buyerid, {ts_sql('saletime')} AS sold_at FROM ticket_sales)
SELECT s.salesid, s.sellerid, s.buyerid, s.sold_at, a.p.name AS seller, b.p.name AS buyer, b.p.city AS buyer_city, b.p.state AS buyer_state
FROM s ASOF LEFT JOIN c a ON s.sellerid = a.userid AND s.sold_at >= a.since
ASOF LEFT JOIN c b ON s.buyerid = b.userid AND s.sold_at >= b.since
"""


def events_bought_together(sales: DataFrame, top: int = 10, per_block: int = EVENTS_PER_BLOCK) -> DataFrame:
    """For each event, the ``top`` other events that most of its buyers also bought.

    Every event is sent the lists of what its buyers bought, and counts and ranks its partners where they arrive. A
    buyer of very many events has them dealt into blocks, and every two blocks are paired on their own, so no task
    gets all pairs of a busy buyer.
    """
    # A given number of partitions: adaptive execution would merge them by the size of the lists, not of their pairs.
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = sales.select("buyerid", "eventid").where("buyerid IS NOT NULL AND eventid IS NOT NULL")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("events") - 1) / per_block).cast("int")),
                         lambda i: F.slice("events", i * per_block + 1, per_block))
    lists = (bought.groupBy("buyerid").agg(F.collect_set("eventid").alias("events")).select("buyerid", blocks.alias("blocks"))
             .select("buyerid", "blocks", F.posexplode("blocks").alias("i", "own"))
             .select("buyerid", "i", "own", F.posexplode("blocks").alias("j", "others")).repartition("buyerid", "i", "j"))
    pairs = (lists.select(F.explode("own").alias("eventid"), "others").repartition(partitions, "eventid")
             .select("eventid", F.explode("others").alias("other_eventid")).where("eventid != other_eventid")
             .groupBy("eventid", "other_eventid").agg(F.count(F.lit(1)).alias("shared_buyers")))
    order = Window.partitionBy("eventid").orderBy(F.desc("shared_buyers"), "other_eventid")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("eventid", "rank", "other_eventid", "shared_buyers"))


EVENTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT buyerid, eventid FROM ticket_sales WHERE buyerid IS NOT NULL AND eventid IS NOT NULL),
p AS (SELECT x.eventid, y.eventid AS other_eventid, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.buyerid = y.buyerid AND x.eventid <> y.eventid GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY eventid ORDER BY shared_buyers DESC, other_eventid) AS rank FROM p)
SELECT eventid, CAST(rank AS INT) AS rank, other_eventid, shared_buyers FROM r WHERE rank <= 10
"""


def sales_with_users_as_of_at(spark: SparkSession, d: str) -> DataFrame:
    return sales_with_users_as_of(read_role(spark, d, "sales"), read_stored(spark, d, "user_changes"))


def events_bought_together_at(spark: SparkSession, d: str) -> DataFrame:
    return events_bought_together(read_role(spark, d, "sales"))
