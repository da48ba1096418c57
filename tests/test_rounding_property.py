"""Exact means: rounding half away from zero from the exact value."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.functions.numeric import rounded_mean

cents = st.integers(min_value=-10_000_000, max_value=10_000_000)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40), st.integers(min_value=0, max_value=2))
def test_rounded_mean_matches_exact_decimal(spark, values, places):
    amounts = [Decimal(v) / 100 for v in values]
    df = spark.createDataFrame([(a,) for a in amounts], "x decimal(12,2)")
    got = df.agg(rounded_mean("x", places, "decimal(16,2)").alias("m")).first().m
    exact = sum(amounts) / len(amounts)
    want = exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    assert got == want
