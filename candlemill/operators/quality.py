"""Data quality checks and control totals for stored tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.cleaning import (
    INSTRUMENT_RULES,
    all_violated_rules,
    violates_any_rule,
)
from candlemill.functions.money import change_exceeds_percent
from candlemill.operators.snapshot import with_previous_bar
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS

# The daily price limit of the Korean exchanges. A larger move indicates a stock split or a data error.
DAILY_LIMIT_PERCENT = 30

PLAUSIBILITY_RULES = {
    "missing_value": " OR ".join(f"{measure} IS NULL" for measure in MEASURE_COLUMNS),
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "negative_volume": "volume < 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "jump": "jumped",
}

_EXACT_SUMS = (
    "sum(CAST(close AS DECIMAL(28, 2))) AS close_sum",
    "sum(CAST(volume AS DECIMAL(28, 0))) AS volume_sum",
)


def find_implausible_bars(prices: DataFrame) -> DataFrame:
    """Find bars that fit the schema but violate `PLAUSIBILITY_RULES`, returning one row per bar and ``finding``."""
    return (
        with_previous_bar(prices)
        .withColumn(
            "jumped", change_exceeds_percent(DAILY_LIMIT_PERCENT, "close", "prev_close")
        )
        .filter(violates_any_rule(PLAUSIBILITY_RULES))
        .select(
            *BAR_KEY, F.explode(all_violated_rules(PLAUSIBILITY_RULES)).alias("finding")
        )
    )


def audit_constraints(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Count ``violations`` of the constraints that Parquet cannot enforce, returning one row per ``rule``.

    Covers not-null, string length, unique key and foreign key constraints.
    """
    bars_per_code = (
        prices.groupBy(*BAR_KEY)
        .count()
        .groupBy(F.expr("stock_code AS code"))
        .agg(
            F.expr("sum(count) AS bars"),
            F.expr("sum(count - 1) AS repeated"),
            F.expr("sum(IF(date IS NULL, count, 0)) AS undated"),
        )
    )
    code_counts = bars_per_code.join(stocks.groupBy("code").count(), "code", "full")
    row_rules = {**INSTRUMENT_RULES, "null_type": "type IS NULL"}
    audits = [
        _count_violations(
            stocks, {rule: f"int({condition})" for rule, condition in row_rules.items()}
        ),
        _count_violations(
            code_counts,
            {
                "repeated_code": "count - 1",
                "orphan_bar": "IF(count IS NULL, bars, 0)",
                "null_date": "undated",
                "repeated_bar": "repeated",
            },
        ),
        _count_violations(
            prices.groupBy("id").count(),
            {
                "null_id": "IF(id IS NULL, count, 0)",
                "repeated_id": "IF(id IS NULL, 0, count - 1)",
            },
        ),
    ]
    return reduce(DataFrame.union, audits)


def _count_violations(df: DataFrame, violation_exprs: dict[str, str]) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum({count_expr}), 0) AS {rule}"
        for rule, count_expr in violation_exprs.items()
    ]
    return df.selectExpr(*sum_exprs).unpivot(
        [], list(violation_exprs), "rule", "violations"
    )


def compute_totals_by_month(prices: DataFrame) -> DataFrame:
    """Compute control totals per calendar month for reconciling a copy with its source."""
    return prices.groupBy(F.expr("trunc(date, 'month') AS month")).agg(
        F.expr("count(*) AS bar_count"),
        F.expr("count(DISTINCT stock_code) AS instrument_count"),
        F.expr("count_if(close IS NULL) AS null_closes"),
        *map(F.expr, _EXACT_SUMS),
        F.expr("max(id) AS max_id"),
    )


def compute_totals_by_instrument(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute control totals for every instrument, including those with no bars."""
    totals = prices.groupBy(F.expr("stock_code AS code")).agg(
        F.expr("count(*) AS bar_count"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        *map(F.expr, _EXACT_SUMS),
    )
    return stocks.select("code").join(totals, "code", "left").fillna({"bar_count": 0})
