"""Table specs for the seven ticket-sales tables.

A :class:`TableSpec` binds a raw folder name to the positional schema its delimited
files are read with and the separator they use. The ingest writes 32-bit ids, as the
raw contract declares; trusted tables that were loaded by other means may carry
64-bit ids, and every job below reads columns by name so both work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is laid out: folder name, positional schema, separator."""

    name: str
    schema: T.StructType
    sep: str = "|"
    header: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_I, _S, _B, _F = T.IntegerType(), T.StringType(), T.BooleanType(), T.FloatType()

# The ten preference flags of a user row, in file order.
LIKE_FLAGS = [
    "likesports", "liketheatre", "likeconcerts", "likejazz", "likeclassical",
    "likeopera", "likerock", "likevegas", "likebroadway", "likemusicals",
]

CATEGORY = TableSpec("category", _struct(
    ("catid", _I), ("catgroup", _S), ("catname", _S), ("catdesc", _S)))

TBLDATE = TableSpec("tbldate", _struct(
    ("dateid", _I), ("caldate", _S), ("day", _S), ("week", _I), ("month", _S),
    ("qtr", _I), ("year", _I), ("holiday", _B)))

EVENT = TableSpec("event", _struct(
    ("eventid", _I), ("venueid", _I), ("catid", _I), ("dateid", _I),
    ("eventname", _S), ("starttime", _S)))

LISTING = TableSpec("listing", _struct(
    ("listid", _I), ("sellerid", _I), ("eventid", _I), ("dateid", _I),
    ("numtickets", _I), ("priceperticket", _F), ("totalprice", _F), ("listtime", _S)))

SALES = TableSpec("sales", _struct(
    ("salesid", _I), ("listid", _I), ("sellerid", _I), ("buyerid", _I), ("eventid", _I),
    ("dateid", _I), ("qtysold", _I), ("pricepaid", _F), ("commission", _F),
    ("saletime", _S)), sep="\t")

USER = TableSpec("user", _struct(
    ("userid", _I), ("username", _S), ("firstname", _S), ("lastname", _S), ("city", _S),
    ("state", _S), ("email", _S), ("phone", _S), *[(f, _B) for f in LIKE_FLAGS]))

VENUE = TableSpec("venue", _struct(
    ("venueid", _I), ("venuename", _S), ("venuecity", _S), ("venuestate", _S),
    ("venueseats", _I)))

# Ingest order of the raw-to-trusted job.
INGEST_ORDER: tuple[TableSpec, ...] = (CATEGORY, TBLDATE, EVENT, LISTING, SALES, USER, VENUE)

SPECS: dict[str, TableSpec] = {s.name: s for s in INGEST_ORDER}


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(SPECS)}") from None


def check_unique_names(specs) -> None:
    """Reject a spec list that names one table twice (two tables would share a folder)."""
    seen: set[str] = set()
    for s in specs:
        if s.name in seen:
            raise ValueError(f"duplicate table name {s.name!r}")
        seen.add(s.name)
