"""Repair of quarantined lines: what is mended, what stays, and repeated or stopped runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tixlake.plans import ingest, repair
from tixlake.schemas import TableSpec

PROBE = TableSpec("probe", T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType()),
    T.StructField("b", T.BooleanType()), T.StructField("f", T.FloatType())]))

# Deliberately faulty lines, made up for these tests, and their mended fields.
LINES = {
    "1|fine|true|1.5": "good",
    '2,"a, b",true,1e3': ["2", "a, b", "true", "1e3"],
    "3|\\N|yes|\\N": ["3", None, "true", None],
    " 4 | kept |NO| 2 ": ["4", " kept ", "false", "2"],
    "-5.000|x| True |": ["-5", "x", "True", None],
    "6.5|x|true|1": None,
    "7|x|maybe|1": None,
    "8|x|true": None,
    "9,x,true": None,
    "2147483648.0|x|true|1": None,
    ".0|x|true|1": None,
    "10.0|same|true|1": ["10", "same", "true", "1"],
    "10.00|same|true|1": ["10", "same", "true", "1"],
    "   |x|yes|1": [None, "x", "true", "1"],
}
ROWS = {(1, "fine", True, 1.5), (2, "a, b", True, 1000.0), (3, None, True, None), (4, " kept ", False, 2.0),
        (-5, "x", True, None), (10, "same", True, 1.0), (None, "x", True, 1.0)}


@pytest.fixture()
def zone(spark, workdir):
    folder = os.path.join(workdir, "raw", "probe")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w") as f:
        f.write("\n".join(["i|s|b|f", *LINES]) + "\n")
    trusted, quarantine = os.path.join(workdir, "trusted"), os.path.join(workdir, "quarantine")
    ingest.ingest_with_quarantine(spark, os.path.join(workdir, "raw"), trusted, quarantine, specs=[PROBE])
    return trusted, quarantine


def _rows(spark, zone):
    return [tuple(r) for r in spark.read.parquet(os.path.join(zone[0], "probe")).collect()]


def _assert_loaded_once(spark, zone):
    rows = _rows(spark, zone)
    assert set(rows) == ROWS and len(rows) == len(ROWS) + 1  # one row is there twice in the input
    left = spark.read.parquet(os.path.join(zone[1], "probe")).collect()
    assert {r.line for r in left} == {k for k, v in LINES.items() if v is None} and len(left) == 6


def test_plain_faults_are_mended_once(spark, zone):
    out = repair.repair_quarantined_lines(spark, *zone, specs=[PROBE])
    want = {(n, "unrepairable" if v is None else "repaired", v and tuple(v))
            for n, v in enumerate(LINES.values(), start=2) if v != "good"}
    assert {(r.line_no, r.status, r.fields and tuple(r.fields)) for r in out.collect()} == want
    _assert_loaded_once(spark, zone)
    again = repair.repair_quarantined_lines(spark, *zone, specs=[PROBE])
    assert {r.status for r in again.collect()} == {"unrepairable"}
    _assert_loaded_once(spark, zone)


@pytest.mark.parametrize("write, part", [(1, 0.0), (1, 0.5), (1, 1.0), (2, 0.0)])
def test_stopped_repair_is_completed(spark, zone, monkeypatch, write, part):
    """A stop before, within or after the load (first write), or while the quarantine is replaced (second)."""
    real, calls = repair.write_parquet, []

    def stopping(df, path, mode):
        calls.append(path)
        if len(calls) < write:
            return real(df, path, mode=mode)
        rows = df.collect()
        real(spark.createDataFrame(rows[:int(len(rows) * part)], df.schema), path, mode=mode)
        raise RuntimeError("stopped")

    monkeypatch.setattr(repair, "write_parquet", stopping)
    with pytest.raises(ingest.IngestError, match="probe"):
        repair.repair_quarantined_lines(spark, *zone, specs=[PROBE])
    monkeypatch.setattr(repair, "write_parquet", real)
    out = repair.repair_quarantined_lines(spark, *zone, specs=[PROBE])
    assert out.where("status = 'repaired'").count() == 7
    _assert_loaded_once(spark, zone)
