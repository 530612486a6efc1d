"""Streaming jobs: restart from checkpoint, late rows, and session merging."""

from __future__ import annotations

import os
import time


from tixlake.streaming import jobs

SALES_SCHEMA = ("salesid BIGINT, listid BIGINT, sellerid BIGINT, buyerid BIGINT, eventid BIGINT, "
                "dateid BIGINT, qtysold INT, pricepaid FLOAT, commission FLOAT, saletime STRING")


def _land(spark, rows, folder, k):
    """Write made-up sales rows as one new file in ``folder`` with a later modification time."""
    stage = folder + f"_stage{k}"
    spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(stage)
    part = [f for f in os.listdir(stage) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"chunk-{k}.parquet")
    os.rename(os.path.join(stage, part), target)
    os.utime(target, (time.time() + k, time.time() + k))


def _sale(i, buyer, ts, qty=1, event=1, price=10.0):
    return (i, 1, 2, buyer, event, 20240101, qty, price, 1.0, ts)


def test_sessions_merge_across_batches_and_restarts(spark, workdir):
    src, log, ckpt = (os.path.join(workdir, p) for p in ("src", "log", "ckpt"))
    batches = [
        [_sale(1, 7, "2024-01-01 10:00:00"), _sale(2, 7, "2024-01-01 11:00:00", qty=None),
         _sale(3, 8, "2024-01-01 10:00:00"), _sale(4, 8, "bad time")],
        # Exactly 30 minutes after 10:00 joins; 10:45 then bridges 10:30 and 11:00.
        [_sale(5, 7, "2024-01-01 10:30:00", qty=2), _sale(6, None, "2024-01-01 10:00:00")],
        [_sale(7, 7, "2024-01-01 10:45:00"), _sale(8, 8, "2023-06-01 09:00:00")],
    ]
    for k, rows in enumerate(batches):
        _land(spark, rows, src, k)
        q = jobs.to_changelog(jobs.stream_buyer_sessions(jobs.sales_stream(spark, src, SALES_SCHEMA)),
                              log, ckpt, output_mode="append")
        jobs.run(q)
    got = jobs.buyer_sessions_view(jobs.latest_by_key(spark, log, ["buyerid", "session_start_s"], "alive"))
    rows = sorted((r.buyerid, str(r.session_start), str(r.session_end), r.sale_rows, r.tickets)
                  for r in got.collect())
    assert rows == [
        (7, "2024-01-01 10:00:00", "2024-01-01 11:30:00", 4, 4),
        (8, "2023-06-01 09:00:00", "2023-06-01 09:30:00", 1, 1),
        (8, "2024-01-01 10:00:00", "2024-01-01 10:30:00", 1, 1),
    ]


def test_sessions_of_many_buyers_take_few_calls(spark, workdir, monkeypatch):
    """Buyers share calls and state, and still no session mixes two of them."""
    monkeypatch.setattr(jobs, "BUYER_GROUPS", 2)
    src, log, ckpt = (os.path.join(workdir, p) for p in ("src", "log", "ckpt"))
    _land(spark, [_sale(i, i, f"2024-01-01 10:{i:02d}:00", qty=None if i % 2 else i) for i in range(40)], src, 0)
    _land(spark, [_sale(i, i, "2024-01-01 09:45:00", qty=None) for i in range(40)], src, 1)
    jobs.run(jobs.to_changelog(jobs.stream_buyer_sessions(jobs.sales_stream(spark, src, SALES_SCHEMA)),
                               log, ckpt, output_mode="append"))
    states = spark.read.format("statestore").load(ckpt)
    assert states.count() == 2
    got = {}
    for r in jobs.latest_by_key(spark, log, ["buyerid", "session_start_s"], "alive").collect():
        got.setdefault(r.buyerid, []).append((r.sale_rows, r.tickets))
    # The second sale, at 9:45, is within 30 minutes of those up to 10:15.
    assert {b: sorted(v, key=str) for b, v in got.items()} == {
        i: [(2, None if i % 2 else i)] if i <= 15 else sorted([(1, None), (1, None if i % 2 else i)], key=str) for i in range(40)}


def test_sessions_before_the_watermark_leave_the_state(spark, workdir):
    src, log, ckpt = (os.path.join(workdir, p) for p in ("src", "log", "ckpt"))
    for k, ts in enumerate(("2024-01-01 10:00:00", "2024-03-01 10:00:00", "2024-03-01 10:10:00")):
        _land(spark, [_sale(k, 7, ts)], src, k)
    jobs.run(jobs.to_changelog(jobs.stream_buyer_sessions(jobs.sales_stream(spark, src, SALES_SCHEMA), lateness="1 day"),
                               log, ckpt, output_mode="append"))
    got = jobs.buyer_sessions_view(jobs.latest_by_key(spark, log, ["buyerid", "session_start_s"], "alive")).collect()
    assert sorted((str(r.session_start), r.sale_rows) for r in got) == [("2024-01-01 10:00:00", 1), ("2024-03-01 10:00:00", 2)]
    state = spark.read.format("statestore").load(ckpt).selectExpr("value.*").first()[0]
    assert jobs._unpack(state["sessions"])["rows"].tolist() == [2]


def test_hourly_totals_count_very_late_rows(spark, workdir):
    src, log, ckpt = (os.path.join(workdir, p) for p in ("src", "log", "ckpt"))
    _land(spark, [_sale(1, 1, "2024-03-01 10:15:00", qty=2), _sale(2, 1, "2024-03-01 10:59:59")], src, 0)
    jobs.run(jobs.to_changelog(jobs.stream_hourly_revenue(jobs.sales_stream(spark, src, SALES_SCHEMA)), log, ckpt))
    _land(spark, [_sale(3, 1, "2024-03-01 10:00:00", price=0.125), _sale(4, 1, "2023-01-01 00:00:00")], src, 1)
    jobs.run(jobs.to_changelog(jobs.stream_hourly_revenue(jobs.sales_stream(spark, src, SALES_SCHEMA)), log, ckpt))
    got = {str(r.window_start): (r.sale_rows, r.tickets, str(r.amount))
           for r in jobs.latest_by_key(spark, log, ["window_start"]).collect()}
    assert got == {"2024-03-01 10:00:00": (3, 4, "20.13"), "2023-01-01 00:00:00": (1, 1, "10.00")}


def test_dedupe_and_event_totals_survive_restart(spark, workdir):
    src = os.path.join(workdir, "src")
    rows = [_sale(1, 1, "2024-01-01 00:00:00"), _sale(1, 1, "2024-01-01 00:00:00"),
            _sale(2, None, None, qty=None, event=None)]
    for k in range(2):
        _land(spark, rows, src, k)
        jobs.run(jobs.to_parquet_sink(jobs.stream_dedupe(jobs.sales_stream(spark, src, SALES_SCHEMA)),
                                      os.path.join(workdir, "dedup"), os.path.join(workdir, "c1")))
        jobs.run(jobs.to_changelog(jobs.stream_event_totals(jobs.sales_stream(spark, src, SALES_SCHEMA)),
                                   os.path.join(workdir, "tot"), os.path.join(workdir, "c2")))
    assert spark.read.parquet(os.path.join(workdir, "dedup")).count() == 2
    tot = jobs.latest_by_key(spark, os.path.join(workdir, "tot"), ["eventid"]).collect()
    assert [(r.eventid, r.sale_rows, r.tickets, str(r.amount)) for r in tot] == [(1, 4, 4, "40.00")]


def test_stream_mart_matches_batch_mart(spark, sf0001, workdir):
    from tixlake.plans.marts import sales_by_category_at
    from tixlake.sources.tables import read_role, read_roles
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    read_role(spark, sf0001, "sales").write.parquet(os.path.join(workdir, "stage"))
    for k, f in enumerate(sorted(p for p in os.listdir(os.path.join(workdir, "stage")) if p.startswith("part-"))):
        os.rename(os.path.join(workdir, "stage", f), os.path.join(src, f"c{k}.parquet"))
    dims = read_roles(spark, sf0001, ("listing", "user", "event", "tbldate", "category"))
    schema = read_role(spark, sf0001, "sales").schema
    jobs.run(jobs.to_parquet_sink(jobs.stream_sales_by_category(jobs.sales_stream(spark, src, schema), dims),
                                  os.path.join(workdir, "mart"), os.path.join(workdir, "ckpt")))
    got = spark.read.parquet(os.path.join(workdir, "mart"))
    want = sales_by_category_at(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bounded_state_options(spark, workdir):
    src = os.path.join(workdir, "src")
    rows = [_sale(1, 1, "2024-01-01 00:00:00"), _sale(1, 1, "2024-01-01 00:00:00"),
            _sale(2, 1, "2024-01-01 00:30:00")]
    _land(spark, rows, src, 0)
    _land(spark, [_sale(1, 1, "2024-01-01 00:00:00"), _sale(3, 1, "2024-03-01 00:00:00")], src, 1)
    jobs.run(jobs.to_parquet_sink(
        jobs.stream_dedupe(jobs.sales_stream(spark, src, SALES_SCHEMA), lateness="1 day"),
        os.path.join(workdir, "dedup"), os.path.join(workdir, "c1")))
    got = sorted(r.salesid for r in spark.read.parquet(os.path.join(workdir, "dedup")).collect())
    assert got == [1, 2, 3]
    jobs.run(jobs.to_changelog(
        jobs.stream_hourly_revenue(jobs.sales_stream(spark, src, SALES_SCHEMA), lateness="31 days"),
        os.path.join(workdir, "log"), os.path.join(workdir, "c2")))
    hours = {str(r.window_start): r.sale_rows
             for r in jobs.latest_by_key(spark, os.path.join(workdir, "log"), ["window_start"]).collect()}
    assert hours == {"2024-01-01 00:00:00": 4, "2024-03-01 00:00:00": 1}


def test_state_is_kept_on_disk(spark, workdir):
    src, ckpt = (os.path.join(workdir, p) for p in ("src", "ckpt"))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    _land(spark, [_sale(1, 1, "2024-01-01 00:00:00")], src, 0)
    jobs.run(jobs.to_parquet_sink(jobs.stream_dedupe(jobs.sales_stream(spark, src, SALES_SCHEMA)), os.path.join(workdir, "out"), ckpt))
    files = {os.path.splitext(f)[1] for _, _, names in os.walk(os.path.join(ckpt, "state")) for f in names}
    assert files & {".changelog", ".zip"} and ".delta" not in files, files
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
