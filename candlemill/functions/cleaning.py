"""Conversions from provider floats to storage types, and row validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.schemas import MAX_LENGTHS, PRICE_COLUMNS

LOOKBACK_DAYS = 730

# The smallest double that rounds to 10^10, which overflows DECIMAL(12, 2) by one cent.
_PRICE_LIMIT = "9999999999.995D"
_VOLUME_LIMIT = f"{2**63}D"


def quantize_price(price: str) -> Column:
    """Round a double to cents, matching Python's ``round``. Return null for NaN or overflow.

    Rounding is half-even on the exact binary value, so 2.675 gives 2.67 and 0.125 gives 0.12. Spark's ``round`` and
    ``bround`` use the shortest decimal representation instead.

    Floating-point multiplication by 100 can produce a tie even when the exact product is not one. Dekker's splitting
    (1971) recovers the rounding error of that multiplication, and its sign breaks these false ties.
    """
    scaled = f"({price} * 100D)"
    split_product = f"({price} * {2**27 + 1}D)"
    high_part = f"({split_product} - ({split_product} - {price}))"
    rounding_error = f"({high_part} * 100D - {scaled}) + ({price} - {high_part}) * 100D"
    tie_correction = (
        f"IF(abs({scaled} - rint({scaled})) = 0.5D, signum({rounding_error}) / 4, 0D)"
    )
    rounded = f"CAST(CAST(rint({scaled} + {tie_correction}) AS BIGINT) * 0.01 AS DECIMAL(12, 2))"
    return F.expr(f"IF(abs({price}) < {_PRICE_LIMIT}, {rounded}, NULL)")


def truncate_volume(volume: str) -> Column:
    """Truncate a double toward zero. Return null for NaN or BIGINT overflow."""
    return F.expr(f"IF({_volume_in_range_sql(volume)}, CAST({volume} AS BIGINT), NULL)")


def _volume_in_range_sql(volume: str) -> str:
    return f"({volume} >= -{_VOLUME_LIMIT} AND {volume} < {_VOLUME_LIMIT})"


def in_lookback(date: str = "date", run_at: str = "run_at") -> Column:
    """Check whether a bar falls on the run date or within the preceding `LOOKBACK_DAYS` days."""
    age_days = f"datediff(CAST({run_at} AS DATE), CAST({date} AS DATE))"
    return F.expr(f"{age_days} >= 0 AND {age_days} <= {LOOKBACK_DAYS}")


# Each rule set maps a rule name to the SQL predicate that matches violating rows.
RANGE_RULES = {
    **{
        f"bad_{price}": f"abs({price}) >= {_PRICE_LIMIT} AND NOT isnan({price})"
        for price in PRICE_COLUMNS
    },
    "bad_volume": f"NOT {_volume_in_range_sql('volume')} AND NOT isnan(volume)",
}

RAW_BAR_RULES = {
    "provider_error": "error IS NOT NULL",
    "missing_date": "date IS NULL AND error IS NULL",
    **RANGE_RULES,
}

INSTRUMENT_RULES = {
    "null_code": "code IS NULL",
    "long_code": f"length(code) > {MAX_LENGTHS['code']}",
    "null_name": "name IS NULL",
    "long_name": f"length(name) > {MAX_LENGTHS['name']}",
    "long_type": f"length(type) > {MAX_LENGTHS['type']}",
}


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Check whether a row violates any rule. A predicate that evaluates to null is not a violation."""
    conditions = " OR ".join(f"({condition})" for condition in rules.values())
    return F.expr(f"coalesce({conditions}, false)")


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule a row violates, or null if there is none."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return F.expr(f"CASE {branches} END")


def all_violated_rules(rules: Mapping[str, str]) -> Column:
    """Return the names of all rules a row violates, as an array in rule order."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return F.expr(f"array_compact(array({names}))")
