"""The mart's building blocks as standalone jobs.

Each join, the category lookup and each column rule can be run on its own over a
snapshot folder, which is how a data team checks one step of the mart at a time.
Every step carries an SQL statement of what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tixlake.functions import columns as C
from tixlake.functions.sql import date_sql, money_sql
from tixlake.operators import joins as J
from tixlake.plans.marts import SALES_BY_CATEGORY_SQL, project_sale_columns, sales_wide
from tixlake.sources.tables import MART_ROLES, read_role, read_roles

SALE_KEYS = ["salesid", "listid", "sellerid", "buyerid", "eventid", "dateid", "qtysold"]


def _sales(spark, d):
    return read_role(spark, d, "sales")


def join_event_category_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("event", "category"))
    return J.event_categories(t["event"], t["category"])


JOIN_EVENT_CATEGORY_SQL = """
SELECT e.catid, e.eventid, c.catgroup, c.catname
FROM performances e LEFT JOIN category c ON e.catid = c.catid
"""


def distinct_event_categories_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("event", "category"))
    return J.distinct_event_categories(t["event"], t["category"])


DISTINCT_EVENT_CATEGORIES_SQL = """
SELECT DISTINCT e.eventid, c.catgroup, c.catname
FROM performances e LEFT JOIN category c ON e.catid = c.catid
"""


def join_sales_listing_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "listing"))
    return J.join_listing(t["sales"].select(*SALE_KEYS), t["listing"]).select(*SALE_KEYS)


JOIN_SALES_LISTING_SQL = f"""
SELECT {', '.join('s.' + c for c in SALE_KEYS)}
FROM ticket_sales s LEFT JOIN listing l ON s.listid = l.listid
"""


def join_sales_seller_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "user"))
    return J.join_seller(t["sales"].select(*SALE_KEYS), t["user"]).select(*SALE_KEYS, "seller")


JOIN_SALES_SELLER_SQL = f"""
SELECT {', '.join('s.' + c for c in SALE_KEYS)}, u.firstname || ' ' || u.lastname AS seller
FROM ticket_sales s LEFT JOIN ticket_users u ON s.sellerid = u.userid
"""


def join_sales_buyer_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "user"))
    return J.join_buyer(t["sales"].select(*SALE_KEYS), t["user"]).select(*SALE_KEYS, "buyer")


JOIN_SALES_BUYER_SQL = f"""
SELECT {', '.join('s.' + c for c in SALE_KEYS)}, u.firstname || ' ' || u.lastname AS buyer
FROM ticket_sales s LEFT JOIN ticket_users u ON s.buyerid = u.userid
"""


def join_sales_event_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event"))
    return J.join_event(t["sales"].select(*SALE_KEYS), t["event"]).select(*SALE_KEYS, "eventname")


JOIN_SALES_EVENT_SQL = f"""
SELECT {', '.join('s.' + c for c in SALE_KEYS)}, e.eventname
FROM ticket_sales s LEFT JOIN performances e ON s.eventid = e.eventid
"""


def join_sales_date_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "tbldate"))
    return J.join_date(t["sales"].select(*SALE_KEYS), t["tbldate"],
                       columns=("caldate", "year", "month")).select(*SALE_KEYS, "caldate", "year", "month")


JOIN_SALES_DATE_SQL = f"""
SELECT {', '.join('s.' + c for c in SALE_KEYS)}, d.caldate, d.year, d.month
FROM ticket_sales s LEFT JOIN tbldate d ON s.dateid = d.dateid
"""


def join_sales_category_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("sales", "event", "category"))
    lookup = J.distinct_event_categories(t["event"], t["category"])
    return J.join_category(t["sales"].select(*SALE_KEYS), lookup).select(*SALE_KEYS, "catgroup", "catname")


JOIN_SALES_CATEGORY_SQL = f"""
WITH cat AS (SELECT DISTINCT e.eventid, c.catgroup, c.catname
             FROM performances e LEFT JOIN category c ON e.catid = c.catid)
SELECT {', '.join('s.' + c for c in SALE_KEYS)}, cat.catgroup, cat.catname
FROM ticket_sales s LEFT JOIN cat ON s.eventid = cat.eventid
"""


def project_sale_columns_at(spark: SparkSession, d: str) -> DataFrame:
    """The mart projection over the joined rows (the category mart's columns)."""
    return project_sale_columns(sales_wide(read_roles(spark, d, MART_ROLES)))


PROJECT_SALE_COLUMNS_SQL = SALES_BY_CATEGORY_SQL


def bucket_key_at(spark: SparkSession, d: str) -> DataFrame:
    """A plain ``bucket_<column>`` copy, here of the calendar month."""
    t = read_role(spark, d, "tbldate")
    return t.select("dateid", "month", C.bucket_key("month"))


BUCKET_KEY_SQL = "SELECT dateid, month, month AS bucket_month FROM tbldate"


def calendar_date_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_role(spark, d, "tbldate")
    return t.select("dateid", "caldate", C.calendar_date("caldate").alias("day"))


CALENDAR_DATE_SQL = f"SELECT dateid, caldate, {date_sql('caldate')} AS day FROM tbldate"


def money_cast_at(spark: SparkSession, d: str) -> DataFrame:
    s = _sales(spark, d)
    return s.select("salesid", C.money("pricepaid").alias("pricepaid"), C.money("commission").alias("commission"))


MONEY_CAST_SQL = f"""
SELECT salesid, CAST({money_sql('pricepaid')} AS DECIMAL(8,2)) AS pricepaid,
       CAST({money_sql('commission')} AS DECIMAL(8,2)) AS commission
FROM ticket_sales
"""


def sale_amount_at(spark: SparkSession, d: str) -> DataFrame:
    s = _sales(spark, d)
    return s.select("salesid", C.sale_amount("pricepaid", "qtysold").alias("sale_amount"))


SALE_AMOUNT_SQL = f"""
SELECT salesid, CAST({money_sql('pricepaid')} * qtysold AS DECIMAL(20,2)) AS sale_amount FROM ticket_sales
"""


def commission_percent_at(spark: SparkSession, d: str) -> DataFrame:
    s = _sales(spark, d)
    return s.select("salesid", C.commission_percent("commission", "pricepaid", "qtysold").alias("commission_prcnt"))


COMMISSION_PERCENT_SQL = f"""
WITH c AS (SELECT salesid, CAST(round({money_sql('commission')} * 100) AS BIGINT) AS c,
                  CAST(round({money_sql('pricepaid')} * 100) AS BIGINT) * qtysold AS a FROM ticket_sales)
SELECT salesid, CASE WHEN a <> 0 THEN CAST(CAST(sign(c) * sign(a) * ((20000 * abs(c) + abs(a)) // (2 * abs(a)))
                     AS DECIMAL(18,0)) / 100 AS DECIMAL(15,2)) END AS commission_prcnt
FROM c
"""


def full_name_at(spark: SparkSession, d: str) -> DataFrame:
    u = read_role(spark, d, "user")
    return u.select("userid", C.full_name("firstname", "lastname").alias("full_name"))


FULL_NAME_SQL = "SELECT userid, firstname || ' ' || lastname AS full_name FROM ticket_users"


def truncate_commission_at(spark: SparkSession, d: str) -> DataFrame:
    s = _sales(spark, d)
    return s.select("salesid", C.truncate_commission("commission").alias("commission"))


TRUNCATE_COMMISSION_SQL = "SELECT salesid, CAST(trunc(commission) AS BIGINT) AS commission FROM ticket_sales"
