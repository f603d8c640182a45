"""Tests for column expressions against pure Python reference arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.functions import cleaning, money

few_large_examples = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
stored_cents = st.integers(1 - 10**12, 10**12 - 1)


def evaluate(spark, column, **inputs: pa.Array) -> list:
    return (
        spark.createDataFrame(pa.table(inputs)).select(column).toArrow()[0].to_pylist()
    )


def round_to_cents(value: float | None) -> Decimal | None:
    if value is None or not math.isfinite(value) or abs(round(value, 2)) >= 1e10:
        return None
    return Decimal(repr(round(value, 2)))


def test_quantize_price_rounds_exact_binary_value(spark):
    values = [
        2.675,
        2.665,
        0.125,
        0.375,
        1.005,
        0.005,
        -12.9,
        math.nan,
        math.inf,
        1e10,
        None,
    ]
    expected = [
        *map(Decimal, ["2.67", "2.67", "0.12", "0.38", "1.00", "0.01", "-12.90"]),
        *[None] * 4,
    ]

    assert evaluate(spark, cleaning.quantize_price("x"), x=pa.array(values)) == expected


def test_quantize_price_matches_python_at_and_near_rounding_ties(spark):
    rng = np.random.default_rng(1)
    cents = np.concatenate(
        [
            np.arange(20_000),
            (10 ** rng.uniform(4, 12, 20_000)).astype(int),
            [10**12 - 1],
        ]
    )
    ties = (2 * cents + 1) / 200
    values = np.concatenate(
        [ties, -ties, np.nextafter(ties, 0), np.nextafter(ties, np.inf)]
    ).tolist()

    assert evaluate(spark, cleaning.quantize_price("x"), x=pa.array(values)) == [
        round_to_cents(x) for x in values
    ]


@few_large_examples
@given(st.lists(st.floats() | st.floats(-2e10, 2e10), min_size=200, max_size=200))
def test_quantize_price_matches_python_for_any_double(spark, values):
    assert evaluate(spark, cleaning.quantize_price("x"), x=pa.array(values)) == [
        round_to_cents(x) for x in values
    ]


def test_truncate_volume_rounds_toward_zero_and_returns_null_outside_int64(spark):
    values = [2.9, -12.9, -0.5, 1e10, -(2.0**63), 2.0**63, math.nan, -math.inf]
    expected = [2, -12, 0, 10**10, -(2**63), None, None, None]

    assert (
        evaluate(spark, cleaning.truncate_volume("x"), x=pa.array(values)) == expected
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(stored_cents, stored_cents | st.sampled_from([0, 32, -800])),
        min_size=100,
        max_size=100,
    )
)
def test_change_percent_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    def compute_exact_percent(close: int, previous: int) -> Decimal | None:
        if previous == 0:
            return None
        basis_points = Fraction(10_000 * (close - previous), previous)
        return Decimal(int(abs(basis_points) + Fraction(1, 2))) / (
            100 if basis_points > 0 else -100
        )

    close, previous = (
        pa.array([Decimal(n) / 100 for n in cents], pa.decimal128(12, 2))
        for cents in zip(*pairs)
    )
    actual = evaluate(
        spark, money.change_percent("close", "previous"), close=close, previous=previous
    )

    assert actual == [compute_exact_percent(*pair) for pair in pairs]
