"""Publishing Parquet folders through the Spark catalog.

Trusted folders become external tables (the catalog records the location; the data
stays where it is), a whole database can be mounted under a second name as views, and
query results are stored as tables that refuse to replace an existing one unless asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _check_unique(names: Iterable[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n.lower() in seen:
            raise ValueError(f"duplicate table name {n!r}")
        seen.add(n.lower())


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create ``db`` if missing; managed tables of a new database go under ``location`` if given."""
    loc = "" if location is None else " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(db)}{loc}")


def register_external_table(spark: SparkSession, db: str, name: str, location: str,
                            schema: T.StructType | None = None, replace: bool = False) -> None:
    """Expose the Parquet folder ``location`` as table ``db.name``, read in place.

    With a ``schema`` the table has exactly those columns; without one the columns come
    from the files. An existing table of that name is an error unless ``replace``, which
    drops only the catalog entry (an external table's files are never deleted).
    """
    full = f"{_q(db)}.{_q(name)}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = f"({_ddl(schema)}) " if schema is not None else ""
    loc = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {full} {cols}USING parquet LOCATION '{loc}'")


def register_tables(spark: SparkSession, db: str, locations: Mapping[str, str],
                    schemas: Mapping[str, T.StructType] | None = None,
                    replace: bool = False) -> list[str]:
    """Register several folders as external tables of ``db``; duplicate names are rejected."""
    names = list(locations)
    _check_unique(names)
    create_database(spark, db)
    for n in names:
        register_external_table(spark, db, n, locations[n], (schemas or {}).get(n), replace)
    return names


def mount_alias(spark: SparkSession, source_db: str, alias_db: str, replace: bool = False) -> list[str]:
    """Make every table of ``source_db`` readable as ``alias_db.<table>`` without copying data.

    Each alias is a view over the source table, so it always reads the current data.
    Re-run it to pick up tables added to the source database later.
    """
    create_database(spark, alias_db)
    names = [t.name for t in spark.catalog.listTables(source_db)]
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
    for n in names:
        spark.sql(f"{verb} {_q(alias_db)}.{_q(n)} AS SELECT * FROM {_q(source_db)}.{_q(n)}")
    return names


def refresh_tables(spark: SparkSession, db: str, names: Iterable[str]) -> None:
    """Drop cached file lists so the next read sees files appended since the last read."""
    for n in names:
        spark.catalog.refreshTable(f"{_q(db)}.{_q(n)}")


def table_exists(spark: SparkSession, full_name: str) -> bool:
    return spark.catalog.tableExists(full_name)


def create_table_as(df: DataFrame, full_name: str, overwrite: bool = False) -> int:
    """Store ``df`` as the catalog table ``full_name`` and return the rows written.

    An existing table is an error unless ``overwrite``. Rows are counted while the
    table is written, without reading it back.
    """
    obs = Observation(f"table-{uuid.uuid4().hex}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite" if overwrite else "errorifexists").format("parquet")
     .option("compression", "snappy").saveAsTable(full_name))
    return int(obs.get["rows"])


def create_bucketed_table(df: DataFrame, full_name: str, key: str, num_buckets: int,
                          overwrite: bool = False) -> None:
    """Store ``df`` as a table hash-bucketed and sorted by ``key`` into ``num_buckets`` buckets.

    Two tables bucketed the same way on their join key are joined without shuffling
    either side, and a table bucketed on its own key is joined to any other input
    by shuffling only that input.
    """
    (df.write.mode("overwrite" if overwrite else "errorifexists").format("parquet")
     .option("compression", "snappy").bucketBy(num_buckets, key).sortBy(key)
     .saveAsTable(full_name))
