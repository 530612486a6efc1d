"""Gaps between the purchases of a buyer. All times are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tixlake.plans.reports import consecutive_gaps


def test_gaps_are_found_by_sorting_alone(spark):
    times = ["10:00:00", "10:00:00", "10:20:00", "11:05:00", "11:05:00", "13:00:00"]
    rows = [(1, f"2024-01-01 {t}") for t in times] + [(2, "2024-01-01 10:00:00")] * 2 + [(None, "2024-01-01 10:00:00"), (1, None)]
    df = spark.createDataFrame(rows, "who int, t string").withColumn("t", F.to_timestamp_ntz("t"))
    gaps = consecutive_gaps(df, "who", "t")
    assert sorted(map(tuple, gaps.collect())) == [(1, 1200), (1, 2700), (1, 6900)]
    assert "HashAggregate" not in gaps._jdf.queryExecution().executedPlan().toString()
