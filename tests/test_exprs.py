"""Column helpers against plain Python, on generated values."""

import datetime as dt
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from promolens.functions.exprs import div_round_half_up, local_day_of_instant, pct

PAIRS = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
    min_size=1, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(PAIRS)
def test_div_round_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(div_round_half_up("n", "d")).collect()]
    want = [math.floor(Fraction(n, d) + Fraction(1, 2)) for n, d in pairs]
    assert got == want


INSTANTS = st.lists(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(INSTANTS, st.sampled_from([-360, 0, 330, -600]))
def test_local_day_of_instant(spark, instants, offset):
    rows = [(t.replace(tzinfo=dt.timezone.utc),) for t in instants]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(local_day_of_instant(F.col("ts"), offset)).collect()]
    want = [(t + dt.timedelta(minutes=offset)).date() for t in instants]
    assert got == want


def test_pct_guards_zero_and_negative_bases(spark):
    df = spark.createDataFrame([(5, 0), (5, -2), (1, 4)], "x bigint, y bigint")
    assert [r[0] for r in df.select(pct("x", "y")).collect()] == [0.0, 0.0, 25.0]
