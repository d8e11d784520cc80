"""Exact money arithmetic against Python's decimal module (brute force)."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from orderlake.functions.money import cents, ratio_half_up


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12)), min_size=40, max_size=40))
def test_ratio_matches_decimal_half_up(spark, pairs):
    pairs = pairs + [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (0, 7), (3, 0), (1005, 1000), (-2500, 1000)]
    df = spark.createDataFrame([(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs],
                               "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), 2, F.col("d"), 2, 3, factor=100)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
        else:
            assert value == _half_up(Decimal(100) * Decimal(n) / Decimal(d), 3), (n, d, value)


def test_cents_ignore_nan_and_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,), (2.25,), (float("inf"),)], "x double")
    assert df.agg(F.sum(cents(F.col("x")))).first()[0] == Decimal("3.75")
    only_bad = spark.createDataFrame([(float("nan"),), (None,)], "x double")
    assert only_bad.agg(F.sum(cents(F.col("x")))).first()[0] is None


def test_average_order_value_half_up(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)],
                               "r decimal(18,2), n bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("r"), 2, F.col("n"), 0, 2)).collect()]
    assert got == [Decimal("3.33"), Decimal("0.03"), Decimal("-0.03")]
