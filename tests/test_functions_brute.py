"""Column functions against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry import functions as qf

TEXT = st.one_of(st.none(), st.text(
    alphabet=st.one_of(st.characters(blacklist_categories=("Cs",)), st.sampled_from(" \t]]é")),
    max_size=40))
CASES = settings(max_examples=8, deadline=None)


def column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def py_substring(s, start, length):
    if s is None:
        return None
    end = start + length - 1
    if end < 1:
        return ""
    first = max(start, 1)
    return s[first - 1:end]


@CASES
@given(values=st.lists(TEXT, max_size=30), start=st.integers(-5, 30), length=st.integers(0, 30))
def test_substring(spark, values, start, length):
    df = column(spark, values, "s string")
    got = [r[0] for r in df.select(qf.str_substring("s", start, length)).collect()]
    assert got == [py_substring(v, start, length) for v in values]


@CASES
@given(values=st.lists(TEXT, max_size=30))
def test_quotename(spark, values):
    df = column(spark, values, "s string")
    got = [r[0] for r in df.select(qf.str_quotename("s")).collect()]
    assert got == [None if v is None or len(v) > 128 else "[" + v.replace("]", "]]") + "]"
                   for v in values]


@CASES
@given(pairs=st.lists(st.tuples(TEXT, TEXT), max_size=30))
def test_concat_and_plus(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(qf.str_concat("a", F.lit(" "), "b"), qf.str_plus("a", F.lit(" "), "b")).collect()
    assert [r[0] for r in got] == [(a or "") + " " + (b or "") for a, b in pairs]
    assert [r[1] for r in got] == [None if a is None or b is None else a + " " + b for a, b in pairs]


@CASES
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**6, 10**6)), max_size=40),
       n=st.integers(1, 50))
def test_modulo_keeps_dividend_sign(spark, values, n):
    df = column(spark, values, "x long")
    got = [r[0] for r in df.select(qf.math_modulo("x", n)).collect()]
    assert got == [None if v is None else v - n * int(v / n) if abs(v) < 2**52 else None
                   for v in values]


@CASES
@given(values=st.lists(st.floats(-1e6, 1e6, allow_nan=False), max_size=40))
def test_cast_decimal_rounds_to_nearest_cent(spark, values):
    df = column(spark, values, "x double")
    got = [r[0] for r in df.select(qf.cast_decimal("x", 18, 2)).collect()]
    for v, g in zip(values, got):
        exact = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        cents = Decimal(v) * 100
        near_half = abs(cents - cents.to_integral_value() - Decimal("0.5").copy_sign(cents)) < Decimal("1e-7")
        assert g == exact or (near_half and abs(g - exact) == Decimal("0.01"))


@CASES
@given(rows=st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2040, 1, 1)),
                               st.one_of(st.none(), st.integers(-40, 40))), max_size=30))
def test_date_add_days_truncates(spark, rows):
    df = spark.createDataFrame(rows, "d date, q int")
    days = F.col("q") * F.lit(1.5)
    got = df.select(qf.date_add_days("d", days)).collect()
    expected = [None if q is None else dt.datetime.combine(d, dt.time()) + dt.timedelta(days=int(q * 1.5))
                for d, q in rows]
    assert [r[0] for r in got] == expected


@CASES
@given(keys=st.lists(st.one_of(st.none(), st.integers(-2**62, 2**62)), max_size=40),
       seed=st.integers(0, 1000), salt=st.sampled_from(["a", "price", "x:y"]))
def test_seeded_rand_unit_interval_and_deterministic(spark, keys, seed, salt):
    df = column(spark, keys, "k long")
    a = [r[0] for r in df.select(qf.seeded_rand("k", seed, salt)).collect()]
    b = [tuple(r) for r in df.repartition(3).select("k", qf.seeded_rand("k", seed, salt)).collect()]
    by_key = {}
    for k, r in zip(keys, a):
        assert (r is None) == (k is None)
        if r is not None:
            assert 0.0 <= r < 1.0
            assert by_key.setdefault(k, r) == r
    for row in b:
        if row[0] is not None:
            assert by_key[row[0]] == row[1]
