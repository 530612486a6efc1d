"""The denormalized sales marts.

Both marts are one row per combination of a sale with its matching listing rows,
seller rows, buyer rows, event rows, calendar rows and distinct event categories
(left outer joins throughout), projected to exact decimal measures:

* ``sales_by_category``: ``caldate, pricepaid, qtysold, sale_amount, commission,
  commission_prcnt, eventname, seller, buyer, catgroup, catname``;
* ``sales_by_date``: the same plus the sale day's ``year`` and ``month``;
* the ``_keyed`` variants add ``bucket_catname`` / ``bucket_month`` copies.

The joins run fact-first in a fixed order; each dimension is narrowed to the columns
the mart needs before its join so scans read only those columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.functions.columns import calendar_date, commission_percent, money, sale_amount
from tixlake.operators import joins as J
from tixlake.sources.tables import MART_ROLES, read_roles, require

CATEGORY_MART_COLUMNS = [
    "caldate", "pricepaid", "qtysold", "sale_amount", "commission", "commission_prcnt",
    "eventname", "seller", "buyer", "catgroup", "catname",
]
DATE_MART_COLUMNS = CATEGORY_MART_COLUMNS + ["year", "month"]


def sales_wide(tables: Mapping[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """The seven-way left join behind both marts, before the final projection.

    Carries every column either mart needs (including the calendar ``year`` and
    ``month``), so one materialization can feed both marts, and the ``keep`` columns of the
    sales. Event names and categories are joined to each other first, so the sales are joined
    on ``eventid`` once, and adaptive execution can split an event that holds many of them.
    Per-row work on a dimension (the calendar day parse, the full names) is done on the
    dimension side, once per dimension row rather than once per sale.
    """
    sales, listing, user, event, tbldate, category = require(tables, *MART_ROLES)
    facts = sales.select("listid", "sellerid", "buyerid", "eventid", "dateid",
                         "qtysold", "pricepaid", "commission", *keep)
    out = J.join_listing(facts, listing)
    out = J.join_seller(out, user)
    out = J.join_buyer(out, user)
    out = J.join_event_details(out, event, category)
    days = tbldate.select("dateid", calendar_date("caldate").alias("caldate"), "year", "month")
    out = J.join_date(out, days, columns=("caldate", "year", "month"))
    # Without the join keys, each shuffle carries only the keys that later joins need.
    return out.select("caldate", "year", "month", "pricepaid", "qtysold", "commission",
                      "eventname", "seller", "buyer", "catgroup", "catname", *keep)


def project_sale_columns(wide: DataFrame, with_date_parts: bool = False, strict: bool = True,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Select, compute and order the mart columns from :func:`sales_wide` rows.

    With ``strict`` (the default) a money value too large for its decimal type fails
    the job, as the marts' exact measures cannot hold it; with ``strict=False`` such a
    measure is NULL instead (``money_precision_risks`` lists those sales). ``keep`` columns follow.
    """
    cols = [
        F.col("caldate"),
        F.col("pricepaid"),
        F.col("qtysold"),
        sale_amount("pricepaid", "qtysold", strict).alias("sale_amount"),
        money("commission", strict=strict).alias("commission"),
        commission_percent("commission", "pricepaid", "qtysold", strict).alias("commission_prcnt"),
        F.col("eventname"), F.col("seller"), F.col("buyer"),
        F.col("catgroup"), F.col("catname"),
    ]
    if with_date_parts:
        cols += [F.col("year"), F.col("month")]
    return wide.select(*cols, *keep)


def sales_by_category(tables: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """Every sale with its day, exact measures, event, seller, buyer and categories."""
    return project_sale_columns(sales_wide(tables), strict=strict)


def sales_by_date(tables: Mapping[str, DataFrame], strict: bool = True) -> DataFrame:
    """:func:`sales_by_category` plus the calendar ``year`` and ``month`` of the sale day."""
    return project_sale_columns(sales_wide(tables), with_date_parts=True, strict=strict)


def sales_by_category_keyed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The category mart with ``bucket_catname`` (a copy of ``catname``) before ``catgroup``."""
    m = sales_by_category(tables)
    return m.select(*CATEGORY_MART_COLUMNS[:9], F.col("catname").alias("bucket_catname"),
                    "catgroup", "catname")


def sales_by_date_keyed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The date mart with ``bucket_month`` (a copy of ``month``) before ``year``."""
    m = sales_by_date(tables)
    return m.select(*CATEGORY_MART_COLUMNS, F.col("month").alias("bucket_month"), "year", "month")


# Entry points over a snapshot folder of ``<table>.parquet`` files.

def sales_by_category_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_category(read_roles(spark, tables_dir, MART_ROLES))


def sales_by_date_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_date(read_roles(spark, tables_dir, MART_ROLES))


def sales_by_category_keyed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_category_keyed(read_roles(spark, tables_dir, MART_ROLES))


def sales_by_date_keyed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_date_keyed(read_roles(spark, tables_dir, MART_ROLES))


# The same marts as SQL statements (DuckDB dialect) over views named after the stored tables. Money is
# rounded through the shortest decimal text of the float, and the commission percent
# uses integer cents so that ties round half-up exactly.
_MART_SQL_BODY = r"""
WITH cat AS (
    SELECT DISTINCT e.eventid, c.catgroup, c.catname
    FROM performances e LEFT JOIN category c ON e.catid = c.catid
), s AS (
    SELECT *,
           CAST(CAST(CAST(pricepaid AS DOUBLE) AS VARCHAR) AS DECIMAL(18,2)) AS p_money,
           CAST(CAST(CAST(commission AS DOUBLE) AS VARCHAR) AS DECIMAL(18,2)) AS c_money
    FROM ticket_sales
), j AS (
    SELECT s.*, d.caldate, d.year, d.month, e.eventname, cat.catgroup, cat.catname,
           us.firstname || ' ' || us.lastname AS seller,
           ub.firstname || ' ' || ub.lastname AS buyer,
           CAST(round(p_money * 100) AS BIGINT) * qtysold AS a_cents,
           CAST(round(c_money * 100) AS BIGINT) AS c_cents
    FROM s
    LEFT JOIN listing l ON s.listid = l.listid
    LEFT JOIN ticket_users us ON s.sellerid = us.userid
    LEFT JOIN ticket_users ub ON s.buyerid = ub.userid
    LEFT JOIN performances e ON s.eventid = e.eventid
    LEFT JOIN tbldate d ON s.dateid = d.dateid
    LEFT JOIN cat ON s.eventid = cat.eventid
)
SELECT CASE WHEN regexp_full_match(caldate, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(caldate AS DATE) END AS caldate,
       pricepaid, qtysold,
       CAST(p_money * qtysold AS DECIMAL(20,2)) AS sale_amount,
       CAST(c_money AS DECIMAL(8,2)) AS commission,
       CASE WHEN a_cents <> 0 THEN CAST(sign(c_cents) * sign(a_cents)
            * ((20000 * abs(c_cents) + abs(a_cents)) // (2 * abs(a_cents))) AS DECIMAL(18,0)) / 100
       END::DECIMAL(15,2) AS commission_prcnt,
       eventname, seller, buyer, {extra_before}catgroup, catname{extra_after}
FROM j
"""



def _mart_sql(before: str = "", after: str = "") -> str:
    return _MART_SQL_BODY.replace("{extra_before}", before).replace("{extra_after}", after)


SALES_BY_CATEGORY_SQL = _mart_sql()
SALES_BY_DATE_SQL = _mart_sql(after=", year, month")
SALES_BY_CATEGORY_KEYED_SQL = _mart_sql(before="catname AS bucket_catname, ")
SALES_BY_DATE_KEYED_SQL = _mart_sql(after=", month AS bucket_month, year, month")
