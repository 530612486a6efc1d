"""Profiles as of a sale and events with common buyers, with one busy key, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import shuffle_keys
from tixlake.operators import asof, joins
from tixlake.operators.asof import join_as_of
from tixlake.plans import buyers


@pytest.mark.parametrize("busiest", [None, [], [1]])
def test_latest_version_at_or_before(spark, monkeypatch, busiest):
    """Whichever keys are cut by hour; facts and versions repeat and lack keys and times."""
    if busiest is not None:
        monkeypatch.setattr(asof, "busiest_keys", lambda keys: busiest)
    rng = random.Random(1)
    times = [f"2024-01-{d:02d} {h:02d}:00:{s:02d}" for d in (1, 2, 9) for h in (0, 5, 23) for s in (0, 1, 59)]
    facts = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*times, None])) for i in range(400)] + [(7, 1, times[3])] * 2
    versions = [(i, rng.choice([1, 1, 1, 1, 2, None]), rng.choice([*times[2:], None]), rng.choice(["a", "b", None])) for i in range(150)]
    left = spark.createDataFrame(facts, "id int, who int, t string").withColumn("t", F.to_timestamp_ntz("t"))
    right = spark.createDataFrame(versions, "change int, who2 int, t2 string, v string").withColumn("t2", F.to_timestamp_ntz("t2"))

    def plain(who, t):
        known = [(t2, change, v) for change, w, t2, v in versions if None not in (w, t2, who, t) and w == who and t2 <= t]
        return max(known, key=lambda k: k[:2])[2] if known else None
    got = join_as_of(left, right, "who", "t", "who2", "t2", "change", F.col("v"), "value").collect()
    assert Counter((r.id, r.who, r.t and str(r.t), r.value) for r in got) == Counter((i, w, t, plain(w, t)) for i, w, t in facts)


def _as_of(facts, versions):
    return join_as_of(facts, versions, "who", "t", "who2", "t2", "change", F.col("v"), "value")


def test_lookup_shuffles_facts_once_and_spreads_busy_keys(spark):
    time = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    who = F.when(F.col("id") % 5 == 0, 1).when(F.col("id") % 5 > 1, F.col("id"))  # one busy key, and many facts without one
    facts = spark.range(20_000).select(F.col("id").alias("fact_id"), who.alias("who"), time.alias("t"))
    versions = spark.range(9000).select(F.col("id").alias("change"), F.col("id").alias("who2"), time.alias("t2"), F.lit("v").alias("v"))
    assert asof.busiest_keys(facts.select("who")) == [1]
    out = _as_of(facts, versions)
    assert [k for k in shuffle_keys(out) if "_part" in k] == [["who", "_part"]]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = Counter((r.who, r.task) for r in out.select("who", F.spark_partition_id().alias("task")).collect() if r.who in (1, None))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks.values()) == 8000 and max(tasks.values()) < 1000


def test_lookup_without_facts_or_versions(spark):
    facts = spark.createDataFrame([(1, 1, "2024-01-01 00:00:00")], "id int, who int, t string").withColumn("t", F.to_timestamp_ntz("t"))
    versions = spark.createDataFrame([], "change int, who2 int, t2 timestamp_ntz, v string")
    assert [r.value for r in _as_of(facts, versions).collect()] == [None]
    assert _as_of(facts.where("id > 1"), versions).collect() == []


def test_busy_buyers_are_split_into_blocks(spark):
    rng = random.Random(2)
    rows = [(1, e) for e in range(300)] + [(rng.randint(2, 40), rng.randint(0, 80)) for _ in range(900)] + [(None, 1), (5, None)]
    together = defaultdict(Counter)
    for b in range(1, 41):
        own = {e for who, e in rows if who == b and e is not None}
        for e in own:
            together[e].update(own - {e})
    expected = {(e, i, o, n) for e, c in together.items() for i, (o, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    sales = spark.createDataFrame(rows, "buyerid long, eventid long")
    for per_block in (20, 1000):
        assert {tuple(r) for r in buyers.events_bought_together(sales, per_block=per_block).collect()} == expected


def test_sales_of_a_hot_event_are_spread_over_tasks(spark):
    """Adaptive execution splits the join on the event without being forced to."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    sales = (spark.range(0, 100_000, 1, 8).select(F.when(F.col("id") % 4 == 0, 1).otherwise(F.col("id") % 5000).alias("eventid"),
                                                 F.sha2(F.col("id").cast("string"), 256).alias("text")))
    event = spark.range(5000).select(F.col("id").alias("eventid"), F.lit("e").alias("eventname"), F.lit(1).alias("catid"))
    category = spark.createDataFrame([(1, "g", "n")], "catid int, catgroup string, catname string")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = joins.join_event_details(sales, event, category).withColumn("task", F.spark_partition_id())
        tasks = Counter(r.task for r in out.select("eventid", "task", "text").collect() if r.eventid == 1)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(tasks) > 1 and sum(tasks.values()) >= 25_000


def test_pairs_of_events_are_not_shuffled(spark):
    sales = spark.createDataFrame([(1, 1), (1, 2)], "buyerid long, eventid long")
    assert [k for k in shuffle_keys(buyers.events_bought_together(sales)) if "buyerid" not in k] == [["eventid"]]
