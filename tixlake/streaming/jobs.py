"""Structured Streaming jobs over arriving sales.

Sources are file streams (Parquet batches of sales rows, or raw delimited sales
files). Every job keeps a checkpoint, so it can be stopped at any point and started
again with the same checkpoint without losing or repeating output:

* append-only results (the streaming mart, deduplicated rows, ingested files) go to a
  Parquet file sink, whose commit log makes each micro-batch visible exactly once;
* continuously updated results (hourly windows, per-event totals, buyer sessions) are
  written by ``foreachBatch`` as a changelog partitioned by micro-batch id, and
  :func:`latest_by_key` reads the current value of every key (dropping keys whose
  last change is a removal). A micro-batch replayed after a failure produces the same
  rows under the same id, so a second copy does not change the latest values.

What a job remembers of earlier rows is kept in RocksDB, on the executors' disks: the distinct rows of a long
history don't fit in memory. A checkpoint that was begun with another state store goes on with that one.

Event time is the sale's wall-clock text. Spark's watermarks need an instant, so the
wall time is read as UTC for windowing and converted back for output; hour windows
therefore align with wall-clock hours.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from tixlake.functions.columns import money_total, valid_timestamp
from tixlake.plans.marts import project_sale_columns, sales_wide
from tixlake.schemas import TableSpec



def _epoch():
    """The wall time 1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def event_instant(wall_time) -> "F.Column":
    """A TIMESTAMP_NTZ wall time as the instant of that wall time in UTC."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), wall_time))


def wall_time(instant) -> "F.Column":
    """Inverse of :func:`event_instant`."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), _epoch())


def seconds_to_wall_time(seconds) -> "F.Column":
    return F.timestamp_add("SECOND", seconds, _epoch())


# --- sources and sinks ---------------------------------------------------------------------

def sales_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Sales rows arriving as Parquet files in ``path``, in arrival order."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def raw_file_stream(spark: SparkSession, path: str, spec: TableSpec,
                    max_files_per_trigger: int = 1) -> DataFrame:
    """Raw delimited files landing in ``path``, parsed exactly like the batch ingest."""
    return (spark.readStream.schema(spec.schema).option("sep", spec.sep)
            .option("header", spec.header).option("mode", "PERMISSIVE")
            .option("maxFilesPerTrigger", max_files_per_trigger).csv(path))


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(df: DataFrame, writer, once: bool) -> StreamingQuery:
    """Start ``writer``, with ``STATE_SETTINGS`` where the session has no setting of its own."""
    conf = df.sparkSession.conf
    ours = [k for k in STATE_SETTINGS if conf.get(k, None) is None]
    for k in ours:
        conf.set(k, STATE_SETTINGS[k])
    try:
        return (writer.trigger(availableNow=True) if once else writer).start()
    finally:
        for k in ours:
            conf.unset(k)


def to_parquet_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per micro-batch."""
    w = (df.writeStream.format("parquet").option("path", path).option("compression", "snappy")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(df, w, available_now)


def to_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                 available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's changed rows to ``path/_batch=<id>/``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("_batch").parquet(path, compression="snappy"))
    w = (df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    return _start(df, w, available_now)


def latest_by_key(spark: SparkSession, path: str, keys: list[str], alive: str | None = None) -> DataFrame:
    """The current row of every key of a changelog written by :func:`to_changelog`.

    One aggregation per key picks the row of the highest micro-batch; with ``alive``,
    keys whose latest row is a removal are dropped.
    """
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), "_batch").alias("v"))
              .select(*keys, "v.*"))
    if alive:
        latest = latest.where(F.col(alive)).drop(alive)
    return latest


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# --- the jobs ----------------------------------------------------------------------------

def stream_sales_by_category(sales: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The category mart over a sales stream: stream-static left joins to the dimensions."""
    tables = dict(dims)
    tables["sales"] = sales
    return project_sale_columns(sales_wide(tables))


def stream_hourly_revenue(sales: DataFrame, lateness: str | None = None) -> DataFrame:
    """Hourly tumbling-window totals by sale time.

    By default no row is ever too late: the state is one running total per hour of
    history, which stays small however much data arrives. A ``lateness`` (for example
    ``"31 days"``) adds a watermark that lets Spark drop closed hours from the state and
    ignore rows arriving later than that.
    """
    s = (sales.select(event_instant(valid_timestamp("saletime")).alias("et"), "qtysold", "pricepaid")
         .where(F.col("et").isNotNull()))
    if lateness:
        s = s.withWatermark("et", lateness)
    return (s.groupBy(F.window("et", "1 hour"))
            .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("qtysold").cast("bigint").alias("tickets"),
                 money_total("pricepaid").alias("amount"))
            .select(wall_time(F.col("window.start")).alias("window_start"),
                    wall_time(F.col("window.end")).alias("window_end"),
                    "sale_rows", "tickets", "amount"))


def stream_event_totals(sales: DataFrame) -> DataFrame:
    """Running per-event totals of rows, tickets and paid amount."""
    return (sales.where(F.col("eventid").isNotNull()).groupBy("eventid")
            .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("qtysold").cast("bigint").alias("tickets"),
                 money_total("pricepaid").alias("amount")))


def stream_listing_balance(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Per ``listid`` the tickets ``offered`` and ``sold`` so far, from both streams as they arrive.

    Rows of one stream that are equal in all columns count once. Each change of a listing gives its new
    balance, so a later row can also take back that a listing was oversold.
    """
    rows = (listings.withColumn("_stream", F.lit("listing"))
            .unionByName(sales.withColumn("_stream", F.lit("sales")), allowMissingColumns=True))
    return (rows.where(F.col("listid").isNotNull()).dropDuplicates()
            .groupBy("listid").agg(F.max("numtickets").alias("offered"), F.sum("qtysold").alias("sold")))


def oversold_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listings that have sold more than they offered, from the changelog of :func:`stream_listing_balance`."""
    return latest_by_key(spark, path, ["listid"]).where("sold > offered").select("listid", "offered", "sold")


def stream_dedupe(sales: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each distinct row once (all columns compared, NULL equal to NULL).

    By default the state holds one entry per distinct row ever seen, spread over the
    shuffle partitions, so a repeat is dropped however late it comes. With a
    ``lateness`` a repeat is only recognised within that span of sale time, and state
    older than the watermark is dropped, which bounds it.
    """
    if not lateness:
        return sales.dropDuplicates()
    cols = sales.columns
    timed = sales.withColumn("_et", event_instant(valid_timestamp("saletime")))
    return (timed.withWatermark("_et", lateness).dropDuplicatesWithinWatermark(cols)
            .select(*cols))


SESSION_OUTPUT = ("buyerid long, session_start_s long, last_s long, sale_rows long, "
                  "tickets long, alive boolean")
SESSION_STATE = "sessions binary"
SESSION_COLUMNS = pa.schema([(c, pa.int64()) for c in ("buyerid", "start", "last", "rows", "tickets")])

#: Buyers are dealt into this many groups, whose sessions are updated together.
BUYER_GROUPS = 1024


def _pack(sessions: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, SESSION_COLUMNS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(pa.Table.from_pandas(sessions, SESSION_COLUMNS, preserve_index=False))
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    table = pa.ipc.open_stream(bytes(packed)).read_all()
    return pd.DataFrame({c: pd.array(table[c].to_pandas(integer_object_nulls=True), dtype="Int64") if c == "tickets"
                         else table[c].to_numpy() for c in table.column_names})


def _sessionize(gap_s: int, evict: bool):
    """Session state update of one group of buyers for ``applyInPandasWithState``.

    State is the group's open sessions (times in epoch seconds), which are disjoint for each buyer. Arriving
    sales are put among them as sessions of one row; then neighbours within ``gap_s`` of each other become one,
    for all buyers of the group at once. Sessions with new sales are emitted with ``alive`` true; sessions merged
    away or re-keyed by an earlier start are emitted as removals. Sessions that end before the watermark can no
    longer change and are dropped from the state, which keeps it bounded by the allowed lateness.
    """
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pd.DataFrame({"buyerid": b["buyerid"], "start": b["t"], "last": b["t"], "rows": 1,
                               "tickets": b["qtysold"].astype("Int64"), "new": True}) for b in batches if len(b)]
        if state.exists:
            parts.append(_unpack(state.get[0]).assign(new=False))
        s = pd.concat(parts, ignore_index=True).sort_values(["buyerid", "start"], kind="stable", ignore_index=True)
        # The latest time so far of each buyer: an earlier session may reach beyond the sales within it.
        reach = s.groupby("buyerid")["last"].cummax()
        opens = (s["buyerid"] != s["buyerid"].shift()) | (s["start"] - reach.shift() > gap_s)
        number = opens.cumsum()
        g = s.groupby(number)
        merged = pd.DataFrame({"buyerid": g["buyerid"].first(), "start": g["start"].first(), "last": g["last"].max(),
                               "rows": g["rows"].sum(), "tickets": g["tickets"].sum(min_count=1)})
        changed = merged[g["new"].any()]
        gone = s[~s["new"] & (s["start"] != g["start"].transform("first"))]
        if evict and state.getCurrentWatermarkMs() > 0:
            merged = merged[merged["last"] >= state.getCurrentWatermarkMs() // 1000 - gap_s]
        if len(merged):
            state.update((_pack(merged),))
        else:
            state.remove()
        for rows, alive in ((changed, True), (gone, False)):
            if len(rows):
                yield pd.DataFrame({"buyerid": rows["buyerid"], "session_start_s": rows["start"], "last_s": rows["last"],
                                    "sale_rows": rows["rows"], "tickets": rows["tickets"], "alive": alive})
    return update


def stream_buyer_sessions(sales: DataFrame, gap_minutes: int = 30, lateness: str | None = None) -> DataFrame:
    """Session changes per buyer: purchases closer than ``gap_minutes`` share a session.

    By default every row counts however late it arrives, so the state keeps all sessions,
    packed by groups of buyers: a call to Python per buyer would take most of the time. With a ``lateness`` the watermark bounds the state: sessions
    that ended before it are emitted for the last time and dropped.
    """
    ts = valid_timestamp("saletime")
    s = (sales.select("buyerid", ts.alias("ts"), "qtysold")
         .where(F.col("buyerid").isNotNull() & F.col("ts").isNotNull())
         .select("buyerid", event_instant(F.col("ts")).alias("et"),
                 F.timestamp_diff("SECOND", _epoch(), F.col("ts")).alias("t"), "qtysold"))
    if lateness:
        s = s.withWatermark("et", lateness)
    return (s.withColumn("buyer_group", F.pmod(F.xxhash64("buyerid"), F.lit(BUYER_GROUPS))).groupBy("buyer_group")
            .applyInPandasWithState(_sessionize(gap_minutes * 60, bool(lateness)), SESSION_OUTPUT, SESSION_STATE,
                                    "append", GroupStateTimeout.NoTimeout))


def buyer_sessions_view(changes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Current sessions from the latest session changes (see :func:`latest_by_key`)."""
    return changes.select(
        "buyerid", seconds_to_wall_time(F.col("session_start_s")).alias("session_start"),
        seconds_to_wall_time(F.col("last_s") + gap_minutes * 60).alias("session_end"),
        "sale_rows", "tickets")
