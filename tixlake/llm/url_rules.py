"""Allow and block rules for URLs, applied by a sorted sweep.

A rule has a host and a path. It fits its host and all subdomains where the URL's path starts with
the rule's path; the longest fitting rule wins, and of two of one length the one with the longer host.

Hosts are reversed (``www.example.com`` becomes ``com.example.www``), and a page asks about its host
and each domain above it that has rules. Under one host a path prefix is an interval of sorted paths,
so nested rules are nested intervals. :func:`boundaries` sweeps the rules once and notes, at each start
or end of an interval, the rule on top of the stack. :func:`sweep` sorts pages and boundaries together
by range, so that a host with many pages spreads over many tasks, and gives each page the rule on top
at its place. The last boundary of a range is handed on to the next one.

Rules for odd rows: a NULL URL or one without ``://`` has an empty host and path, fits no rule and is
allowed. Repeated rules count once; if they disagree, the page is blocked. Repeated pages are judged each.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, stored

#: (host, path, verdict)
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path up to a query or fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit("")))


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def boundaries(rules: DataFrame) -> DataFrame:
    """``(host, at, top)``: the innermost rule from path ``at`` on, NULL outside all rules.

    Paths are compared as UTF-8 bytes; the byte FF, which UTF-8 never has, ends a prefix. The height of
    the stack is a running sum of starts and ends, and its top is the latest start of that height.
    """
    rule = F.struct(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
    once = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    path = F.col("path").cast("binary")
    ends = once.select(_reversed(F.split("host", r"\.")).alias("host"), F.explode(F.array(
        F.struct(path.alias("at"), F.lit(1).alias("step"), rule.alias("start")),
        F.struct(F.concat(path, F.lit(bytearray(b"\xff"))).alias("at"), F.lit(-1).alias("step"), F.lit(None).alias("start")),
    )).alias("end")).select("host", "end.*")
    ends = ends.withColumn("height", F.sum("step").over(Window.partitionBy("host").orderBy("at")))
    top = F.last("start", ignorenulls=True).over(Window.partitionBy("host", "height").orderBy("at"))
    return ends.select("host", "at", F.when(F.col("height") > 0, top).alias("top"))


def sweep(points: DataFrame, bounds: DataFrame) -> DataFrame:
    """``(row, top)`` for the points ``(row, host, at)`` that lie within a rule."""
    mark = F.struct("host", "at", "top")
    both = (points.select("host", "at", "row", F.lit(None).cast(bounds.select(mark.alias("m")).schema["m"].dataType).alias("mark"))
            .unionByName(bounds.select("host", "at", F.lit(-1).cast("long").alias("row"), mark.alias("mark"))))
    ranged = stored(both.repartitionByRange("host", "at", "row").withColumn("part", F.spark_partition_id()))
    in_part = Window.partitionBy("part").orderBy("host", "at", "row")
    # One row per range: its last boundary, else that of an earlier range.
    handed_on = (ranged.groupBy("part").agg(F.max("mark").alias("last"))
                 .withColumn("handed", F.last("last", ignorenulls=True).over(
                     Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
                 .select("part", "handed"))
    return (ranged.withColumn("latest", F.last("mark", ignorenulls=True).over(in_part))
            .where("mark IS NULL").join(handed_on, "part")
            .withColumn("latest", F.coalesce("latest", "handed"))
            .where("latest.host = host AND latest.top IS NOT NULL")
            .select("row", F.col("latest.top").alias("top")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row; ``rules`` has ``host``, ``path`` and ``verdict``."""
    host, path = host_and_path(F.col(url_col))
    rows = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               host.alias("host"), path.alias("path")))
    bounds = stored(boundaries(rules))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _reversed(F.slice(labels, -n, n)))
    points = (rows.select("row", F.col("path").cast("binary").alias("at"), F.explode(domains).alias("host"))
              .join(bounds.select("host").distinct(), "host", "left_semi"))
    best = (sweep(points, bounds).groupBy("row")
            .agg(F.max(F.struct(F.length("top.rule").alias("length"), F.col("top.host_length"), F.col("top"))).alias("best")))
    return (rows.join(best, "row", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.top.rule").alias("rule"),
                    F.coalesce("best.top.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_pages_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of :data:`RULES` on the URL of every stored page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), rule_table(spark, RULES))
