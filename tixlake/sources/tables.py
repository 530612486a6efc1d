"""Reading trusted tables from a folder that holds one ``<table>.parquet`` per table.

Jobs address tables by role (``sales``, ``listing``, ``user``, ``event``, ``tbldate``,
``category``, ``venue``). A trusted folder written by the ingest uses the role names;
a published snapshot uses the longer stored names below. Both are accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Stored file name of each role in a published snapshot folder.
STORED_NAMES: dict[str, str] = {
    "sales": "ticket_sales",
    "listing": "listing",
    "user": "ticket_users",
    "event": "performances",
    "tbldate": "tbldate",
    "category": "category",
    "venue": "venue",
}

# Declared schemas of the published snapshot tables (ids are 64-bit). Reading with a
# declared schema skips footer-based schema inference on every read.
_FLAGS = ", ".join(f"{f} BOOLEAN" for f in (
    "likesports", "liketheatre", "likeconcerts", "likejazz", "likeclassical",
    "likeopera", "likerock", "likevegas", "likebroadway", "likemusicals"))
SNAPSHOT_SCHEMAS: dict[str, str] = {
    "ticket_sales": "salesid BIGINT, listid BIGINT, sellerid BIGINT, buyerid BIGINT, eventid BIGINT, "
                    "dateid BIGINT, qtysold INT, pricepaid FLOAT, commission FLOAT, saletime STRING",
    "listing": "listid BIGINT, sellerid BIGINT, eventid BIGINT, dateid BIGINT, numtickets INT, "
               "priceperticket FLOAT, totalprice FLOAT, listtime STRING",
    "performances": "eventid BIGINT, venueid BIGINT, catid BIGINT, dateid BIGINT, eventname STRING, "
                    "starttime STRING",
    "ticket_users": "userid BIGINT, username STRING, firstname STRING, lastname STRING, city STRING, "
                    f"state STRING, email STRING, phone STRING, {_FLAGS}",
    "category": "catid BIGINT, catgroup STRING, catname STRING, catdesc STRING",
    "tbldate": "dateid BIGINT, caldate STRING, day STRING, week INT, month STRING, qtr INT, year INT, "
               "holiday BOOLEAN",
    "venue": "venueid BIGINT, venuename STRING, venuecity STRING, venuestate STRING, venueseats INT",
}

MART_ROLES = ("sales", "listing", "user", "event", "tbldate", "category")
ALL_ROLES = tuple(STORED_NAMES)


def join_path(root: str, *parts: str) -> str:
    """Join path parts with single slashes; a root may or may not end in ``/``."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def read_stored(spark: SparkSession, tables_dir: str, stored_name: str) -> DataFrame:
    """One table of a snapshot folder, by its stored name (e.g. ``ticket_sales``).

    Known tables are read with their declared schema; others take it from the files.
    """
    reader = spark.read
    if stored_name in SNAPSHOT_SCHEMAS:
        reader = reader.schema(SNAPSHOT_SCHEMAS[stored_name])
    return reader.parquet(join_path(tables_dir, f"{stored_name}.parquet"))


def read_role(spark: SparkSession, tables_dir: str, role: str) -> DataFrame:
    """One table of a snapshot folder, by its role (e.g. ``sales``)."""
    return read_stored(spark, tables_dir, STORED_NAMES[role])


def read_roles(spark: SparkSession, tables_dir: str,
               roles: Iterable[str] = ALL_ROLES) -> dict[str, DataFrame]:
    """A mapping role -> DataFrame for the given roles of a snapshot folder."""
    return {r: read_role(spark, tables_dir, r) for r in roles}


def require(tables: Mapping[str, DataFrame], *roles: str) -> list[DataFrame]:
    missing = [r for r in roles if r not in tables]
    if missing:
        raise KeyError(f"missing input tables: {missing}")
    return [tables[r] for r in roles]
