"""WARC archives: writing pages with repeated payloads stored once, and reading records back.

Writing: each page becomes a ``response`` record that holds the HTTP response. Of pages with equal
payloads of at least ``least`` bytes, the one with the largest id is written so, and the others become
``revisit`` records that refer to it and hold no payload. Archives are plain text files of Spark.

Reading: a payload can hold the very line that starts a record, so a start is only a candidate.

1. Tasks scan parts of files, cut at that line, and emit each candidate's length up to its successor.
2. For each file, pointer jumping from its first byte marks the candidates on the chain of records.
3. Files whose candidates are all on the chain are done: the scan has taken their digests. Only files
   with false starts are read again, and the pieces of their broken records are joined up.

What step 2 groups is a few numbers per record of one archive file. Archives of every version 1.x are read; a
file that doesn't begin with a record is an error.

Rules for odd rows: a NULL payload counts as empty and a NULL URL leaves its header empty. Without an id,
a page gets a record without one and is revisited only if no equal page has an id. Rows that share
id and payload are all written as responses, or all as revisits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tixlake.llm.shared import read_table, scratch_path, stored

#: What starts a record, up to the minor version.
START = "WARC/1."
VERSION = "1\r\n"
BREAK = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields])


def write_archives(pages: DataFrame, path: str, least: int = 1000, date: str = "2000-01-01T00:00:00Z",
                   per_file: int = 100_000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row of ``pages`` to new files below ``path``."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("n"), F.sha1(payload.cast("binary")).alias("digest"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    repeated = stored(rows.where(F.col("n") >= least).groupBy("digest")
                      .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("times")).where("times > 1"))
    revisit = F.col("kept").isNotNull() & ~F.col("id").eqNullSafe(F.col("kept"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"),
                    _lines(("Content-Type", F.lit("text/html; charset=UTF-8")), ("Content-Length", F.col("n"))), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    reference = F.when(revisit, _lines(("WARC-Refers-To", _record_id(F.col("kept"), F.col("digest"))),
                                       ("WARC-Profile", F.lit(PROFILE)))).otherwise("")
    record = F.concat(
        F.lit(START + VERSION), _lines(("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
                             ("WARC-Record-ID", _record_id(F.col("id"), F.col("digest"))), ("WARC-Date", F.lit(date)),
                             ("WARC-Target-URI", url), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))),
        reference, _lines(("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", block_bytes)),
        F.lit("\r\n"), block)
    (rows.join(repeated, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", BREAK).option("maxRecordsPerFile", per_file).text(path))


def _pieces(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The text after each candidate start, with its place: ``(file, part, row, piece)``."""
    return (spark.read.option("lineSep", START).text(paths)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("piece")))


def _parsed(pieces: DataFrame) -> DataFrame:
    """What a piece says if it is a whole record: header fields, its length, and its payload's digest."""
    cut = F.instr("piece", BREAK)
    head = F.when(cut > 0, F.substring("piece", F.lit(1), cut + 1))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))

    data = F.col("piece").cast("binary")
    rows = pieces.withColumns({"n": F.octet_length("piece").cast("long"), "head": head})
    rows = rows.withColumns({"body_at": F.octet_length("head") + 2, "body": field("Content-Length").try_cast("long")})
    # An HTTP message has a header of its own, up to the next empty line; other blocks are all payload.
    first = F.char_length("head") + 3
    http = F.when(field("Content-Type").ilike("application/http%"), F.call_function("locate", F.lit(BREAK), F.col("piece"), first))
    rows = rows.withColumn("payload_at", F.col("body_at") + F.when(
        http > 0, F.octet_length(F.substring("piece", first, http - first + len(BREAK)))).otherwise(0))
    payload = F.substring(data, (F.col("payload_at") + 1).cast("int"),
                          (F.col("body_at") + F.col("body") - F.col("payload_at")).cast("int"))
    return rows.select(
        "file", "part", "row", "n",
        F.when(F.col("piece").rlike(r"\A\d\r\n"), F.lit(len(START)) + F.col("body_at") + F.col("body") + len(BREAK)).alias("length"),
        field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Refers-To").alias("refers_to"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"))


def reachable(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which candidates lie on the chain from the first one, by pointer jumping.

    ``starts`` rises; a length of 0 or a successor that is no candidate ends a chain.
    """
    n = len(starts)
    ends = starts + lengths
    step = np.searchsorted(starts, ends)
    step = np.where((lengths > 0) & (step < n) & (starts[np.minimum(step, n - 1)] == ends), step, n)
    step, seen = np.r_[step, n], np.zeros(n + 1, bool)
    seen[0] = True
    while not (step == n).all():
        seen[step[np.flatnonzero(seen)]] = True
        step = step[step]
    return seen[:n]


def _chained(candidates: DataFrame) -> DataFrame:
    """``candidates`` with ``record``, the number of the record in the file that a piece belongs to,
    and ``starts``, whether it starts that record."""
    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("row", "ascending")])
        # The text before a file's first start is a piece as well, an empty one.
        if table["n"][0].as_py():
            raise ValueError(f"{table['file'][0]} doesn't begin with a record")
        after = np.cumsum(table["n"].to_numpy() + len(START))
        table, starts = table.slice(1), after[:-1] - len(START)
        if table.num_rows == 0:
            seen = np.zeros(0, bool)
        else:
            seen = reachable(starts, table["length"].fill_null(0).to_numpy())
        return table.append_column("record", pa.array(np.cumsum(seen))).append_column("starts", pa.array(seen))

    schema = ", ".join(f"{n} {t}" for n, t in candidates.dtypes)
    return candidates.groupBy("file").applyInArrow(chain, schema + ", record long, starts boolean")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(record_type, record_id, refers_to, payload_bytes, payload_digest)`` of every record below ``path``."""
    columns = ["record_type", "record_id", "refers_to", "payload_bytes", "payload_digest"]
    records = stored(_chained(_parsed(_pieces(spark, [path]))))
    broken = stored(records.where("NOT starts").select("file").distinct())
    if broken.limit(1).count() == 0:
        return records.select(*columns)
    pieces = stored(_pieces(spark, [path]).join(broken, "file", "left_semi"))
    places = _chained(_parsed(pieces)).select("file", "part", "row", "record")
    whole = (pieces.join(places, ["file", "part", "row"]).groupBy("file", "record")
             .agg(F.sort_array(F.collect_list(F.struct("part", "row", "piece"))).alias("pieces"))
             .select("file", F.lit(0).cast("long").alias("part"), F.col("record").alias("row"),
                     F.array_join(F.col("pieces.piece"), START).alias("piece")))
    return records.join(broken, "file", "left_anti").select(*columns).unionByName(_parsed(whole).select(*columns))


def archived_pages(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of archived pages; a revisit
    shows the payload of the record it refers to."""
    def page(record_id: str) -> Column:
        return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(.*):[0-9a-f]{40}>$", 1), F.lit("")).cast(id_type)

    records = stored(read_archives(spark, path))
    originals = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to"))
                 .agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(originals, "refers_to", "left")
    return (records.where("record_type = 'response'").unionByName(revisits)
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))


def archive_pages_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page, written to new archives in the shared folder and read back from them."""
    path = scratch_path(spark)
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return archived_pages(spark, path)
