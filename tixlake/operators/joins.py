"""Lookup joins of the sales fact table to its dimensions.

Every mart join is a LEFT OUTER equi-join on one key: an unmatched or NULL key keeps
the sale with NULLs, and a repeated dimension key repeats the sale. No join drops,
deduplicates or merges rows, because each of those changes the row count once keys
repeat (which they do after any second load).

The join strategy is left to Catalyst and adaptive execution: a side whose scan is below
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, a larger one is joined by
sort-merge, and AQE switches to a broadcast at runtime when the real shuffle size is
small. One event may hold a large share of all sales: AQE splits the partition of such a key,
as long as no second join needs the same partitioning. :func:`join_event_details` therefore adds
all that is known of an event in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tixlake.functions.columns import full_name


def event_categories(event: DataFrame, category: DataFrame) -> DataFrame:
    """Each event row with its category group and name (``event LEFT JOIN category``)."""
    return event.select("eventid", "catid").join(category.select("catid", "catgroup", "catname"), "catid", "left")


def distinct_event_categories(event: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct ``(eventid, catgroup, catname)`` of events joined to categories.

    NULLs compare equal for the distinct. One event can still have several rows when
    its rows carry different categories.
    """
    return event_categories(event, category).select("eventid", "catgroup", "catname").distinct()


def join_listing(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Repeat each sale once per listing row with its ``listid``; adds no column."""
    return sales.join(listing.select("listid"), "listid", "left")


def repeated_listings(listing: DataFrame) -> DataFrame:
    """The ``listid`` of all listing rows that share theirs with another row.

    :func:`join_listing` gives the same result with these rows alone, as a single match changes nothing in a sale.
    """
    rows = F.count(F.lit(1)).over(Window.partitionBy("listid"))
    return listing.select("listid").where("listid IS NOT NULL").withColumn("_rows", rows).where("_rows > 1").select("listid")


def _user_names(user: DataFrame, key: str, name: str) -> DataFrame:
    return user.select(F.col("userid").alias(key), full_name("firstname", "lastname").alias(name))


def join_seller(sales: DataFrame, user: DataFrame) -> DataFrame:
    """Add ``seller`` (first and last name) from the user rows with ``userid = sellerid``."""
    return sales.join(_user_names(user, "sellerid", "seller"), "sellerid", "left")


def join_buyer(sales: DataFrame, user: DataFrame) -> DataFrame:
    """Add ``buyer`` (first and last name) from the user rows with ``userid = buyerid``."""
    return sales.join(_user_names(user, "buyerid", "buyer"), "buyerid", "left")


def join_event(sales: DataFrame, event: DataFrame) -> DataFrame:
    """Add ``eventname`` from the event rows with the sale's ``eventid``."""
    return sales.join(event.select("eventid", "eventname"), "eventid", "left")


def join_event_details(sales: DataFrame, event: DataFrame, category: DataFrame) -> DataFrame:
    """:func:`join_event` and :func:`join_category` in one: each event row with each of its categories.

    The lookup is put together by a null-safe join, which spreads it differently from what the join with the
    sales needs. So that join shuffles both its sides, as AQE requires for splitting a partition.
    """
    categories = distinct_event_categories(event, category).withColumnRenamed("eventid", "_eventid")
    lookup = event.select("eventid", "eventname").join(categories, F.col("eventid").eqNullSafe(F.col("_eventid"))).drop("_eventid")
    return sales.join(lookup, "eventid", "left")


def join_date(sales: DataFrame, tbldate: DataFrame, columns=("caldate",)) -> DataFrame:
    """Add calendar fields of the *sale's* day (its ``dateid``)."""
    return sales.join(tbldate.select("dateid", *columns), "dateid", "left")


def join_category(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``catgroup`` and ``catname`` from :func:`distinct_event_categories` by ``eventid``."""
    return sales.join(lookup, "eventid", "left")
