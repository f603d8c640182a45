"""Exact arithmetic on stored prices.

Prices have two decimal places, so sums and ratios are computed on cents as 64-bit integers. This is exact apart from
one final rounding step, and much cheaper than decimal division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_cents_sql(price: str) -> str:
    return f"CAST(({price}) * 100 AS BIGINT)"


def _divide_half_up_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division rounded half away from zero. A zero divisor gives null.

    The doubled quotient truncates to an odd number if and only if the quotient's fractional part is at least a half.
    """
    divisor = f"nullif({divisor}, 0)"
    return f"((2 * ({dividend})) DIV {divisor} - ({dividend}) DIV {divisor})"


def to_cents(price: str) -> Column:
    """Convert a price to integer cents."""
    return F.expr(_to_cents_sql(price))


def from_cents(cents: str) -> Column:
    """Convert integer cents to a decimal price."""
    return F.expr(f"CAST(({cents}) * 0.01 AS DECIMAL(12, 2))")


def mean_price(total_cents: str, count: str) -> Column:
    """Return the mean of ``count`` prices, rounded half away from zero to the cent, or null if there are none."""
    return from_cents(_divide_half_up_sql(total_cents, count))


def change_amount(close: str, prev_close: str) -> Column:
    """Return the change from the previous close, or null if the previous close is zero (no quote)."""
    return F.expr(f"IF({prev_close} != 0, {close} - {prev_close}, NULL)")


def change_percent(close: str, prev_close: str) -> Column:
    """Return the percentage change from the previous close, rounded half away from zero to two decimal places."""
    basis_points = _divide_half_up_sql(
        f"10000 * {_to_cents_sql(f'{close} - {prev_close}')}", _to_cents_sql(prev_close)
    )
    return F.expr(f"CAST({basis_points} * 0.01 AS DECIMAL(20, 2))")


def price_ratio(close: str, base: str) -> Column:
    """Return ``close / base`` as a double, or null unless both prices are positive."""
    return F.expr(
        f"IF({close} > 0 AND {base} > 0, {_to_cents_sql(close)} / {_to_cents_sql(base)}, NULL)"
    )


def change_exceeds_percent(percent: int, close: str, base: str) -> Column:
    """Check whether two positive prices differ by more than ``percent`` of the base, using exact arithmetic."""
    return F.expr(
        f"{close} > 0 AND {base} > 0 AND abs({close} - {base}) * 100 > {base} * {percent}"
    )
