"""Data-quality reports: the sources of NULLs, orphans, repeats and fan-out in the marts.

Loads append, so keys and whole rows repeat, and foreign keys can point nowhere. These
jobs measure that without changing anything; :func:`dedupe_rows` and
:func:`clean_user_dimension` produce cleaned tables for a caller to store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.functions.columns import valid_date, valid_timestamp
from tixlake.functions.sql import date_sql, ts_sql
from tixlake.sources.tables import ALL_ROLES, STORED_NAMES, read_role, read_roles

# Foreign keys between the tables: (child role, child column, parent role, parent column).
RELATIONS = [
    ("sales", "listid", "listing", "listid"),
    ("sales", "sellerid", "user", "userid"),
    ("sales", "buyerid", "user", "userid"),
    ("sales", "eventid", "event", "eventid"),
    ("sales", "dateid", "tbldate", "dateid"),
    ("listing", "sellerid", "user", "userid"),
    ("listing", "eventid", "event", "eventid"),
    ("listing", "dateid", "tbldate", "dateid"),
    ("event", "venueid", "venue", "venueid"),
    ("event", "catid", "category", "catid"),
    ("event", "dateid", "tbldate", "dateid"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orphan_key_report(tables: dict[str, DataFrame], names: dict[str, str] = STORED_NAMES) -> DataFrame:
    """Per foreign key: child rows with a NULL key, a matched key, or an orphaned key.

    Each child table is scanned once: its foreign keys are stacked into
    ``(relation, key)`` rows and counted per distinct pair (combined map-side, so a hot
    key is one row per task before the shuffle). Each parent's distinct keys are tagged
    with every relation pointing at it, and one join on ``(relation, key)`` classifies
    all relations together.
    """
    spark = next(iter(tables.values())).sparkSession
    children, parents = [], []
    for child in dict.fromkeys(c for c, _, _, _ in RELATIONS):
        rels = [(i, col) for i, (c, col, _, _) in enumerate(RELATIONS) if c == child]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(i).alias("rel"), F.col(col).cast("bigint").alias("k")) for i, col in rels]))
        children.append(tables[child].select(stacked.alias("s")).select("s.*"))
    for parent, pcol in dict.fromkeys((p, pc) for _, _, p, pc in RELATIONS):
        rels = [i for i, (_, _, p, pc) in enumerate(RELATIONS) if (p, pc) == (parent, pcol)]
        keys = (tables[parent].select(F.col(pcol).cast("bigint").alias("k"))
                .where(F.col("k").isNotNull()).distinct())
        parents.append(keys.select(F.explode(F.array(*[F.lit(i) for i in rels])).alias("rel"), "k"))
    counts = _union(children).groupBy("rel", "k").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.join(_union(parents).withColumn("hit", F.lit(True)), ["rel", "k"], "left")
    per_rel = flagged.groupBy("rel").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("hit"), F.col("n"))).alias("matched_rows"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("hit").isNull(), F.col("n"))).alias("orphan_rows"))
    described = spark.createDataFrame(
        [(i, names[c], col, names[p]) for i, (c, col, p, _) in enumerate(RELATIONS)],
        "rel int, child_table string, child_column string, parent_table string")
    zero = F.lit(0).cast("bigint")
    return (described.join(per_rel, "rel", "left")
            .select("child_table", "child_column", "parent_table",
                    F.coalesce("null_rows", zero).alias("null_rows"),
                    F.coalesce("matched_rows", zero).alias("matched_rows"),
                    F.coalesce("orphan_rows", zero).alias("orphan_rows")))


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{STORED_NAMES[c]}' AS child_table, '{col}' AS child_column, '{STORED_NAMES[p]}' AS parent_table, "
    f"count(*) FILTER (WHERE c.{col} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE c.{col} IN (SELECT {pc} FROM {STORED_NAMES[p]})) AS matched_rows, "
    f"count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
    f"(SELECT {pc} FROM {STORED_NAMES[p]} WHERE {pc} IS NOT NULL)) AS orphan_rows "
    f"FROM {STORED_NAMES[c]} c"
    for c, col, p, pc in RELATIONS)


def duplicate_key_report(tables: dict[str, DataFrame], names: dict[str, str] = STORED_NAMES) -> DataFrame:
    """Per table (key = first column): rows, NULL keys, repeated keys and repeated whole rows."""
    out = []
    for role in ALL_ROLES:
        df = tables[role]
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(F.col(key).alias("k")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"))
        repeated = F.col("k").isNotNull() & (F.col("n") > 1)
        out.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(repeated).alias("repeated_keys"),
            F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).alias("rows_with_repeated_key"),
            F.coalesce(F.sum(F.col("n") - F.col("d")), F.lit(0)).alias("repeated_rows"),
        ).select(F.lit(names[role]).alias("table_name"), "row_count", "null_keys", "repeated_keys",
                 "rows_with_repeated_key", "repeated_rows"))
    return _union(out)


def _duplicate_key_sql(stored: str, key: str) -> str:
    return (f"SELECT '{stored}' AS table_name, (SELECT count(*) FROM {stored}) AS row_count, "
            f"(SELECT count(*) FROM {stored} WHERE {key} IS NULL) AS null_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {stored} WHERE {key} IS NOT NULL GROUP BY {key} "
            f"HAVING count(*) > 1)) AS repeated_keys, "
            f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {stored} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)) AS rows_with_repeated_key, "
            f"(SELECT count(*) FROM {stored}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {stored})) "
            f"AS repeated_rows")


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicate_key_sql(STORED_NAMES[r], k) for r, k in [
        ("sales", "salesid"), ("listing", "listid"), ("user", "userid"), ("event", "eventid"),
        ("tbldate", "dateid"), ("category", "catid"), ("venue", "venueid")])


# Unicode White_Space characters, as a regex class that Java and RE2 both accept.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _tidy(col: str):
    trimmed = F.regexp_replace(F.col(col), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    return F.when(trimmed != "", trimmed)


def email_is_valid(col):
    """One '@' with text on both sides, no white space, and a dot inside the domain."""
    shape = col.rlike(f"^[^@{WHITE_SPACE_CLASS[1:-1]}]+@[^@{WHITE_SPACE_CLASS[1:-1]}]+$")
    domain = F.substring_index(col, "@", -1)
    return F.when(col.isNotNull(), shape & domain.rlike(r"^.+\..+$"))


def clean_user_dimension(user: DataFrame) -> DataFrame:
    """Trimmed names and places, lower-case e-mail with a validity flag, one row per distinct result."""
    email = F.lower(_tidy("email"))
    cleaned = user.select(
        "userid", _tidy("firstname").alias("firstname"), _tidy("lastname").alias("lastname"),
        _tidy("city").alias("city"), _tidy("state").alias("state"), email.alias("email"))
    return cleaned.select(
        "userid", "firstname", "lastname",
        F.concat("firstname", F.lit(" "), "lastname").alias("full_name"),
        "city", "state", "email", email_is_valid(F.col("email")).alias("email_valid")).distinct()


def _tidy_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'), '')"


_NOT_WS = WHITE_SPACE_CLASS[1:-1]
CLEAN_USER_DIMENSION_SQL = f"""
WITH c AS (SELECT userid, {_tidy_sql('firstname')} AS firstname, {_tidy_sql('lastname')} AS lastname,
                  {_tidy_sql('city')} AS city, {_tidy_sql('state')} AS state,
                  lower({_tidy_sql('email')}) AS email FROM ticket_users)
SELECT DISTINCT userid, firstname, lastname, firstname || ' ' || lastname AS full_name, city, state, email,
       CASE WHEN email IS NOT NULL THEN regexp_full_match(email, '[^@{_NOT_WS}]+@[^@{_NOT_WS}]+')
            AND regexp_full_match(split_part(email, '@', 2), '.+\\..+') END AS email_valid
FROM c
"""


def timestamp_text_audit(tables: dict[str, DataFrame], names: dict[str, str] = STORED_NAMES) -> DataFrame:
    """NULL, valid and invalid values of every date and time text column."""
    specs = [("sales", "saletime", valid_timestamp), ("listing", "listtime", valid_timestamp),
             ("event", "starttime", valid_timestamp), ("tbldate", "caldate", valid_date)]
    out = []
    for role, col, parse in specs:
        c = F.col(col)
        out.append(tables[role].agg(
            F.count_if(c.isNull()).alias("null_rows"),
            F.count_if(parse(c).isNotNull()).alias("valid_rows"),
            F.count_if(c.isNotNull() & parse(c).isNull()).alias("invalid_rows"),
        ).select(F.lit(names[role]).alias("table_name"), F.lit(col).alias("column_name"),
                 "null_rows", "valid_rows", "invalid_rows"))
    return _union(out)


TIMESTAMP_TEXT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE ({p}) IS NOT NULL) AS valid_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({p}) IS NULL) AS invalid_rows FROM {t}"
    for t, c, p in [("ticket_sales", "saletime", ts_sql("saletime")),
                    ("listing", "listtime", ts_sql("listtime")),
                    ("performances", "starttime", ts_sql("starttime")),
                    ("tbldate", "caldate", date_sql("caldate"))])


def self_dealing_sales(sales: DataFrame) -> DataFrame:
    """Sales whose buyer is their seller, repeats kept."""
    return (sales.where(F.col("sellerid").isNotNull() & (F.col("sellerid") == F.col("buyerid")))
            .select("salesid", "sellerid", "eventid", "pricepaid"))


SELF_DEALING_SALES_SQL = """
SELECT salesid, sellerid, eventid, pricepaid FROM ticket_sales
WHERE sellerid IS NOT NULL AND sellerid = buyerid
"""

# Largest magnitude a FLOAT keeps to the cent, and the magnitude whose cents need a
# seventh integer digit (so no longer fit DECIMAL(8,2)).
FLOAT_CENTS_LIMIT = 131072.0
DECIMAL_8_2_LIMIT = 999999.995


def money_precision_risks(sales: DataFrame) -> DataFrame:
    """One row per sale and money risk: zero price, lost cents, or decimal overflow."""
    p = F.col("pricepaid").cast("double")
    c = F.col("commission").cast("double")
    risks = F.array(
        F.when(p == 0, F.lit("zero_price")),
        F.when(F.abs(p) >= FLOAT_CENTS_LIMIT, F.lit("cents_lost")),
        F.when((F.abs(p) >= DECIMAL_8_2_LIMIT) | (F.abs(c) >= DECIMAL_8_2_LIMIT), F.lit("overflow")))
    return (sales.select("salesid", "pricepaid", "commission", F.explode(risks).alias("risk"))
            .where(F.col("risk").isNotNull()))


MONEY_PRECISION_RISKS_SQL = """
SELECT salesid, pricepaid, commission, 'zero_price' AS risk FROM ticket_sales WHERE pricepaid = 0
UNION ALL
SELECT salesid, pricepaid, commission, 'cents_lost' FROM ticket_sales WHERE abs(CAST(pricepaid AS DOUBLE)) >= 131072
UNION ALL
SELECT salesid, pricepaid, commission, 'overflow' FROM ticket_sales
WHERE abs(CAST(pricepaid AS DOUBLE)) >= 999999.995 OR abs(CAST(commission AS DOUBLE)) >= 999999.995
"""


def event_category_conflicts(event: DataFrame, category: DataFrame) -> DataFrame:
    """Events whose rows carry two or more distinct (catgroup, catname) pairs."""
    e = event.select("eventid", "catid").where(F.col("eventid").isNotNull())
    pairs = (e.join(category.select("catid", "catgroup", "catname"), "catid", "left")
             .select("eventid", "catgroup", "catname").distinct()
             .groupBy("eventid").agg(F.count(F.lit(1)).alias("pair_count"))
             .where(F.col("pair_count") >= 2))
    catids = e.groupBy("eventid").agg(F.array_sort(F.collect_set("catid")).alias("catids"))
    return pairs.join(catids, "eventid").select("eventid", "pair_count", "catids")


EVENT_CATEGORY_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT e.eventid, c.catgroup, c.catname FROM performances e
           LEFT JOIN category c ON e.catid = c.catid WHERE e.eventid IS NOT NULL),
n AS (SELECT eventid, count(*) AS pair_count FROM p GROUP BY eventid HAVING count(*) >= 2),
k AS (SELECT eventid, list_sort(list_distinct(list(catid))) AS catids FROM performances
      WHERE eventid IS NOT NULL GROUP BY eventid)
SELECT n.eventid, n.pair_count, coalesce(k.catids, []) AS catids FROM n JOIN k USING (eventid)
"""


def user_versions_report(user: DataFrame) -> DataFrame:
    """Users with two or more distinct rows: versions, rows, and their distinct cities and e-mails."""
    u = user.where(F.col("userid").isNotNull())
    per_row = u.groupBy(*u.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("userid")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("row_count"),
                 F.array_sort(F.collect_set("city")).alias("cities"),
                 F.array_sort(F.collect_set("email")).alias("emails"))
            .where(F.col("versions") >= 2))


USER_VERSIONS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ticket_users WHERE userid IS NOT NULL GROUP BY ALL)
SELECT userid, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count,
       list_sort(list_distinct(list(city))) AS cities, list_sort(list_distinct(list(email))) AS emails
FROM d GROUP BY userid HAVING count(*) >= 2
"""


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared and NULL equal to NULL."""
    return df.distinct()


DEDUPE_TRUSTED_SALES_SQL = "SELECT DISTINCT * FROM ticket_sales"


def dedupe_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the distinct rows of the Parquet folder ``source`` to ``target`` and read them back."""
    dedupe_rows(spark.read.parquet(source)).write.mode("errorifexists").parquet(
        target, compression="snappy")
    return spark.read.parquet(target)


def user_history_versions(user: DataFrame) -> DataFrame:
    """A dated history of user versions: one validity interval per distinct user row.

    ``user`` is a table read from files. Its rows carry no change date, so a version dates
    from the time its first file was written, and versions are ordered by that time, then by
    file and row. It is valid until the next version of the user comes; the last one is
    current. A row that reappears later unchanged does not open a new version.
    """
    attrs = user.columns
    came = F.struct(F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
    versions = (user.where(F.col("userid").isNotNull()).select("*", came.alias("_came")).groupBy(*attrs)
                .agg(F.min("_came").alias("_first"), F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("userid").orderBy("_first")
    return (versions
            .withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead("_first.time").over(w))
            .withColumn("is_current", F.lead("_first").over(w).isNull())
            .select("userid", "version", *[c for c in attrs if c != "userid"],
                    F.col("_first.time").alias("valid_from"), "valid_to", "is_current", "row_count"))


# --- entry points over a snapshot folder ---------------------------------------------------

def orphan_key_report_at(spark: SparkSession, d: str) -> DataFrame:
    return orphan_key_report(read_roles(spark, d))


def duplicate_key_report_at(spark: SparkSession, d: str) -> DataFrame:
    return duplicate_key_report(read_roles(spark, d))


def clean_user_dimension_at(spark: SparkSession, d: str) -> DataFrame:
    return clean_user_dimension(read_role(spark, d, "user"))


def timestamp_text_audit_at(spark: SparkSession, d: str) -> DataFrame:
    return timestamp_text_audit(read_roles(spark, d, ("sales", "listing", "event", "tbldate")))


def self_dealing_sales_at(spark: SparkSession, d: str) -> DataFrame:
    return self_dealing_sales(read_role(spark, d, "sales"))


def money_precision_risks_at(spark: SparkSession, d: str) -> DataFrame:
    return money_precision_risks(read_role(spark, d, "sales"))


def event_category_conflicts_at(spark: SparkSession, d: str) -> DataFrame:
    t = read_roles(spark, d, ("event", "category"))
    return event_category_conflicts(t["event"], t["category"])


def user_versions_report_at(spark: SparkSession, d: str) -> DataFrame:
    return user_versions_report(read_role(spark, d, "user"))


def dedupe_trusted_sales_at(spark: SparkSession, d: str) -> DataFrame:
    return dedupe_rows(read_role(spark, d, "sales"))


def user_history_versions_at(spark: SparkSession, d: str) -> DataFrame:
    return user_history_versions(read_role(spark, d, "user"))
