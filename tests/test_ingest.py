"""Raw-to-trusted ingest: parsing rules, quarantine, restarts, overwrite and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.fixtures import write_raw_zone
from tixlake.plans import ingest, reconcile
from tixlake.schemas import INGEST_ORDER, TableSpec, spec
from tixlake.sources.contracts import contract_violations, table_violations
from tixlake.sources.delimited import csv_text_scan, csv_typed_scan, numbered_lines

# A made-up table exercising the parsing rules, one case per line.
MALFORMED_SPEC = TableSpec("probe", T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("s", T.StringType()),
    T.StructField("b", T.BooleanType()), T.StructField("f", T.FloatType())]))
MALFORMED = "\n".join([
    "i|s|b|f",
    "1|a|TRUE|1.5",
    "2||false|",
    "3|b|t|2",
    "4|b|1|2",
    "x|c|true|3",
    "6|d",
    "7|e|true|4|extra",
    '8|"p|q"|true|5',
    " 9|f|true|6",
    "10.0|g|true|7",
    "",
    '12|"a \\"b\\" c"|true|1',
    "13|\\N|true|\\N",
    "2147483648|h|true|1",
    '14|""|true|1',
]) + "\n"
EXPECTED = [
    (1, "a", True, 1.5), (2, None, False, None), (3, "b", None, 2.0), (4, "b", None, 2.0),
    (None, "c", True, 3.0), (6, "d", None, None), (7, "e", True, 4.0), (8, "p|q", True, 5.0),
    (None, "f", True, 6.0), (None, "g", True, 7.0), (12, 'a "b" c', True, 1.0),
    (13, "\\N", True, None), (None, "h", True, 1.0), (14, None, True, 1.0),
]
# Lines 2..16 of the file, minus the empty line 12: which are well-formed.
GOOD_LINES = {2, 3, 9, 13, 16}


def _write(root, name, text):
    folder = os.path.join(root, name)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_typed_scan_follows_permissive_rules(spark, workdir):
    folder = _write(workdir, "probe", MALFORMED)
    rows = [tuple(r) for r in csv_typed_scan(spark, folder, MALFORMED_SPEC).collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED, key=str)


def test_first_line_of_every_file_is_dropped(spark, workdir):
    folder = os.path.join(workdir, "noheader")
    os.makedirs(folder)
    for k in range(2):
        with open(os.path.join(folder, f"f{k}.txt"), "w") as f:
            f.write(f"{k}|a|true|1\n{k + 10}|b|false|2\n")
    assert csv_typed_scan(spark, folder, MALFORMED_SPEC).count() == 2


def test_numbered_lines_are_exact(spark, workdir):
    folder = _write(workdir, "probe", MALFORMED)
    rows = numbered_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(MALFORMED.splitlines()) + 1))
    assert [r.line for r in rows] == MALFORMED.splitlines()


def test_quarantine_splits_good_and_bad_lines(spark, workdir):
    raw = os.path.join(workdir, "raw")
    _write(raw, "probe", MALFORMED)
    out = ingest.ingest_with_quarantine(spark, raw, os.path.join(workdir, "trusted"),
                                        os.path.join(workdir, "quarantine"), specs=[MALFORMED_SPEC],
                                        relative_to=workdir)
    status = {r.line_no: r.status for r in out.collect()}
    assert 12 not in status and 1 not in status
    assert {n for n, s in status.items() if s == "good"} == GOOD_LINES
    assert {r.file_path for r in out.collect()} == {"raw/probe/part-0.txt"}
    bad = spark.read.parquet(os.path.join(workdir, "quarantine", "probe"))
    assert bad.count() == len(status) - len(GOOD_LINES)
    assert set(bad.columns) == {"file_path", "line_no", "line"}
    assert spark.read.parquet(os.path.join(workdir, "trusted", "probe")).count() == len(GOOD_LINES)


def test_contract_violations_count_each_rule(spark, workdir):
    folder = _write(workdir, "probe", MALFORMED)
    got = {(r.column_name, r.rule): r.violations
           for r in table_violations(csv_text_scan(spark, folder, MALFORMED_SPEC), MALFORMED_SPEC).collect()}
    # i: x, ' 9', 10.0, 2147483648; b: t, 1; f: \N
    assert got == {("i", "type"): 4, ("b", "type"): 2, ("f", "type"): 1}


def test_email_format_rule(spark, workdir):
    user = spec("user")
    body = ("h\n" + "\n".join([
        "1|u|A|B|C|S|a@b.example|p" + "|" * 10,
        "2|u|A|B|C|S|a at b.example|p" + "|" * 10,
        "3|u|A|B|C|S|a@@b.example|p" + "|" * 10,
        "4|u|A|B|C|S| a@b.example|p" + "|" * 10,
        "5|u|A|B|C|S||p" + "|" * 10,
    ]) + "\n")
    folder = _write(workdir, "user", body)
    got = {(r.column_name, r.rule): r.violations
           for r in table_violations(csv_text_scan(spark, folder, user), user).collect()}
    assert got[("email", "format")] == 3
    assert got[("userid", "type")] == 0


def test_raw_to_trusted_counts_and_types(spark, workdir):
    raw = write_raw_zone(workdir)
    out = {r.table_name: r.row_count for r in ingest.raw_to_trusted(spark, raw + "/", workdir + "/trusted/").collect()}
    assert out == {"category": 2, "tbldate": 2, "event": 4, "listing": 3, "sales": 7, "user": 3, "venue": 2}
    sales = spark.read.parquet(os.path.join(workdir, "trusted", "sales"))
    assert sales.schema == spec("sales").schema
    users = spark.read.parquet(os.path.join(workdir, "trusted", "user"))
    assert users.where(F.col("userid") == 1).first().liketheatre is None
    files = os.listdir(os.path.join(workdir, "trusted", "sales"))
    assert any(f.endswith(".snappy.parquet") for f in files)


def test_append_twice_doubles_and_overwrite_is_idempotent(spark, workdir):
    raw = write_raw_zone(workdir)
    a, o = os.path.join(workdir, "append"), os.path.join(workdir, "over")
    for _ in range(2):
        ingest.raw_to_trusted(spark, raw, a)
        ingest.raw_to_trusted(spark, raw, o, mode="overwrite")
    assert spark.read.parquet(os.path.join(a, "sales")).count() == 14
    assert spark.read.parquet(os.path.join(o, "sales")).count() == 7


def test_missing_raw_folder_raises_naming_the_table_and_stops(spark, workdir):
    tables = {"category": "1|a|b|c", "tbldate": "100|2008-01-01|TU|1|JAN|1|2008|TRUE"}
    raw = write_raw_zone(workdir, tables)
    trusted = os.path.join(workdir, "trusted")
    with pytest.raises(ingest.IngestError, match="'event'"):
        ingest.raw_to_trusted(spark, raw, trusted)
    assert not os.path.exists(os.path.join(trusted, "listing"))


def test_duplicate_table_names_are_rejected(spark, workdir):
    with pytest.raises(ValueError, match="duplicate"):
        ingest.raw_to_trusted(spark, workdir, workdir, specs=[spec("sales"), spec("sales")])


def test_resumable_ingest_survives_stops(spark, workdir, monkeypatch):
    raw = write_raw_zone(workdir)
    trusted = os.path.join(workdir, "trusted")
    ingest.raw_to_trusted_resumable(spark, raw, trusted, specs=INGEST_ORDER[:3])
    note, write = ingest._note, ingest.write_parquet

    def stop_before_the_record(spark, log_root, table, rows):
        if rows is not None:
            raise OSError("stopped")
        note(spark, log_root, table, rows)

    def stop_during_the_write(df, path, **options):
        write(df, path, **options)
        os.remove(os.path.join(path, "_SUCCESS"))
        os.makedirs(os.path.join(path, "_temporary", "0"))
        raise OSError("stopped")
    for name, stop in (("_note", stop_before_the_record), ("write_parquet", stop_during_the_write)):
        with monkeypatch.context() as m:
            m.setattr(ingest, name, stop)
            with pytest.raises(ingest.IngestError, match="listing"):
                ingest.raw_to_trusted_resumable(spark, raw, trusted)
    ingest.raw_to_trusted_resumable(spark, raw, trusted)
    out = {r.table_name: r.row_count for r in ingest.raw_to_trusted_resumable(spark, raw, trusted).collect()}
    tables = {s.name: spark.read.parquet(os.path.join(trusted, s.name)) for s in INGEST_ORDER}
    assert {n: df.count() for n, df in tables.items()} == out == {
        "category": 2, "tbldate": 2, "event": 4, "listing": 3, "sales": 7, "user": 3, "venue": 2}
    assert tables["sales"].columns == spec("sales").columns


def test_resumable_ingest_leaves_tables_of_others_alone(spark, workdir):
    raw = write_raw_zone(workdir)
    trusted = os.path.join(workdir, "trusted")
    ingest.raw_to_trusted(spark, raw, trusted)
    with pytest.raises(ingest.IngestError, match="already holds files"):
        ingest.raw_to_trusted_resumable(spark, raw, trusted)
    assert spark.read.parquet(os.path.join(trusted, "category")).count() == 2


def test_quarantine_skips_blank_lines_and_reads_exponents(spark, workdir):
    _write(os.path.join(workdir, "raw"), "probe", " \t\n\ni|s|b|f\n\t\n1|a|true|1e3\n2|b|true|1e\n3|c|false|-2.5E-1\n")
    out = ingest.ingest_with_quarantine(spark, os.path.join(workdir, "raw"), os.path.join(workdir, "trusted"),
                                        os.path.join(workdir, "quarantine"), specs=[MALFORMED_SPEC])
    assert {r.line_no: r.status for r in out.collect()} == {5: "good", 6: "bad", 7: "good"}


def test_every_raw_line_is_accounted_for(spark, workdir):
    raw, trusted = os.path.join(workdir, "raw"), os.path.join(workdir, "trusted")
    _write(raw, "probe", " \t\n I |s|B|f\n1|a|true|1\n\nx|b\n")
    with open(os.path.join(raw, "probe", "part-1.txt"), "w") as f:
        f.write("7|no header|true|1\n8|b|true|1\n")
    ingest.raw_to_trusted(spark, raw, trusted, specs=[MALFORMED_SPEC])
    account = reconcile.reconcile_raw_and_trusted(spark, raw, trusted, [MALFORMED_SPEC]).collect()
    assert [tuple(r) for r in account] == [("probe", 2, 7, 2, 1, 1, 3)]
    spark.read.parquet(os.path.join(trusted, "probe")).limit(1).write.mode("append").parquet(os.path.join(trusted, "probe"))
    with pytest.raises(reconcile.UnaccountedLines, match="probe"):
        reconcile.reconcile_raw_and_trusted(spark, raw, trusted, [MALFORMED_SPEC])


def test_inferred_ingest_truncates_commission(spark, workdir):
    raw = write_raw_zone(workdir)
    ingest.raw_to_trusted_inferred(spark, raw, os.path.join(workdir, "inferred"))
    sales = spark.read.parquet(os.path.join(workdir, "inferred", "sales"))
    assert dict(sales.dtypes)["commission"] == "bigint"
    assert sorted(r.commission for r in sales.collect()) == [0, 0, 3, 3, 7, 9, 109]


def test_contract_violations_cover_every_typed_column(spark, workdir):
    raw = write_raw_zone(workdir)
    rows = contract_violations(spark, raw).collect()
    typed = sum(1 for s in INGEST_ORDER for f in s.schema.fields if not isinstance(f.dataType, T.StringType))
    assert len(rows) == typed + 1
    assert {(r.table_name, r.column_name, r.rule): r.violations for r in rows}[("user", "email", "format")] == 1
