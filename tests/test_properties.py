"""Property tests of the column rules against plain Python on generated values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tixlake.functions.columns import commission_percent, money, valid_date, valid_timestamp

FLOATS = st.floats(min_value=-99999.0, max_value=99999.0, allow_nan=False, width=32)


def _cents(x: float) -> Decimal:
    return Decimal(float(np.float32(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(FLOATS, FLOATS, st.integers(min_value=-5, max_value=50)), min_size=1, max_size=60))
def test_money_and_percent_match_exact_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "p FLOAT, c FLOAT, q INT")
    got = df.select(money("p").alias("m"), commission_percent("c", "p", "q").alias("pc")).collect()
    for (p, c, q), r in zip(rows, got):
        assert r.m == _cents(p)
        amount = _cents(p) * q
        want = None if amount == 0 else (_cents(c) * 100 / amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.pc == want


def _py_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


TIME_TEXT = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.from_regex(r"\A(19|20)\d\d-[01]\d-[0-3]\d [0-2]\d:[0-6]\d:[0-6]\d\Z"),
    st.from_regex(r"\A[0-3]\d/[0-3]\d/20\d\d [0-2]\d:[0-5]\d\Z"),
    st.text(max_size=20),
    st.none(),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(TIME_TEXT, min_size=1, max_size=60))
def test_valid_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r.t for r in df.select(valid_timestamp("s").alias("t")).collect()]
    assert got == [_py_ts(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"\A(19|20)\d\d-[01]\d-[0-3]\d\Z"), st.text(max_size=12), st.none()),
                min_size=1, max_size=60))
def test_valid_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r.d for r in df.select(valid_date("s").alias("d")).collect()]
    assert got == [_py_date(t) for t in texts]
