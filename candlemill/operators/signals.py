"""Trading signals derived from simple moving averages (SMAs)."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.money import price_ratio
from candlemill.functions.time import date_asc_window
from candlemill.operators.history import (
    SMA_COLUMNS,
    SMA_LENGTHS,
    compute_latest_averages,
    with_moving_averages,
)
from candlemill.operators.ranking import number_rows
from candlemill.schemas import BAR_KEY
from candlemill.scratch import freeze


def _with_crossovers(prices: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Return each bar with its SMAs and a ``signal_<fast>_<slow>`` column per pair: golden, dead or null.

    Bars are skipped while the slow SMA's window is incomplete or the two SMAs are equal, so touching without crossing
    does not produce a signal.
    """
    lengths = sorted({length for pair in pairs for length in pair})
    preceding_window = date_asc_window().rowsBetween(Window.unboundedPreceding, -1)
    signals = {}
    for fast, slow in pairs:
        regime = F.expr(f"""CASE WHEN position < {slow} THEN NULL
                     WHEN sma_{fast} > sma_{slow} THEN 'golden'
                     WHEN sma_{fast} < sma_{slow} THEN 'dead' END""")
        prev_regime = F.last(regime, ignorenulls=True).over(preceding_window)
        signals[f"signal_{fast}_{slow}"] = F.when(regime != prev_regime, regime)
    return with_moving_averages(prices.select(*BAR_KEY, "close"), lengths).withColumns(
        signals
    )


def find_sma_crossovers(
    prices: DataFrame, pairs: Sequence[tuple[int, int]] = tuple(pairwise(SMA_LENGTHS))
) -> DataFrame:
    """Return the bars where a fast SMA crosses above (golden) or below (dead) a slow SMA."""
    stack_args = ", ".join(
        f"'{fast}_{slow}', signal_{fast}_{slow}, sma_{fast}, sma_{slow}"
        for fast, slow in pairs
    )
    stack_expr = (
        f"stack({len(pairs)}, {stack_args}) AS (pair, signal, fast_sma, slow_sma)"
    )
    return (
        _with_crossovers(prices, pairs)
        .selectExpr(*BAR_KEY, stack_expr)
        .filter("signal IS NOT NULL")
    )


def summarize_crossover_outcomes(
    prices: DataFrame,
    fast: int = 5,
    slow: int = 20,
    horizons: Sequence[int] = SMA_LENGTHS,
) -> DataFrame:
    """Aggregate forward price ratios by crossover signal and horizon, measured in bars.

    There are only a few groups, and Spark's exact ``median`` would collect each into a single task. The median is
    computed instead by numbering the rows with a distributed sort and averaging the middle ones.
    """
    history_window = date_asc_window()
    forward_closes = {
        f"close_{horizon}": F.lead("close", horizon).over(history_window)
        for horizon in horizons
    }
    stack_args = ", ".join(f"{horizon}, close_{horizon}" for horizon in horizons)
    group_keys = ["signal", "horizon"]
    outcomes = (
        _with_crossovers(prices, [(fast, slow)])
        .withColumns(forward_closes)
        .withColumnRenamed(f"signal_{fast}_{slow}", "signal")
        .filter("signal IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(horizons)}, {stack_args}) AS (horizon, later_close)"
        )
        .select(
            *group_keys, price_ratio("later_close", "close").alias("ratio"), *BAR_KEY
        )
        .filter("ratio IS NOT NULL")
    )
    ranked_outcomes = number_rows(freeze(outcomes), ["ratio", *BAR_KEY], group_keys)
    # Two rows per horizon, so it is safe to broadcast.
    group_counts = ranked_outcomes.groupBy(*group_keys).agg(
        F.expr("count(*) AS event_count")
    )
    return (
        ranked_outcomes.join(F.broadcast(group_counts), group_keys)
        .groupBy(*group_keys, "event_count")
        .agg(
            F.expr("count_if(ratio > 1) AS up_count"),
            F.expr("avg(ratio) AS mean_ratio"),
            F.expr(
                "avg(IF(abs(2 * position - event_count - 1) <= 1, ratio, NULL)) AS median_ratio"
            ),
        )
    )


def classify_trends(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each instrument's latest close and SMAs, with a ``trend`` label based on their relative order."""
    column_pairs = list(pairwise(("close", *SMA_COLUMNS)))
    is_uptrend = " AND ".join(f"{fast} > {slow}" for fast, slow in column_pairs)
    is_downtrend = " AND ".join(f"{fast} < {slow}" for fast, slow in column_pairs)
    trend_expr = f"""CASE WHEN bar_count < {max(SMA_LENGTHS)} OR close IS NULL THEN 'unknown'
                     WHEN {is_uptrend} THEN 'up' WHEN {is_downtrend} THEN 'down' ELSE 'mixed' END"""
    return (
        stocks.select("code", "name")
        .join(
            compute_latest_averages(bars).withColumnRenamed("stock_code", "code"),
            "code",
            "left",
        )
        .fillna({"bar_count": 0})
        .withColumn("trend", F.expr(trend_expr))
    )


def backtest_trend_strategy(
    prices: DataFrame, lengths: Sequence[int] = SMA_LENGTHS, cost: float = 0.001
) -> DataFrame:
    """Backtest an SMA crossover strategy against buy-and-hold for each instrument and SMA ``pair``.

    Only positive closes are used. Once the longest SMA has a full window, the signal is long while the fast SMA is
    above the slow one. Trades execute at the next close to avoid look-ahead bias, and each costs a fraction ``cost`` of
    equity. Equity starts at 1, and open positions are not liquidated at the end.
    """
    history_window = date_asc_window()
    warmup_bars = max(lengths)
    holding_flags, results = {}, []
    for fast, slow in combinations(sorted(lengths), 2):
        pair = f"{fast}_{slow}"
        signal = F.expr(f"position >= {warmup_bars} AND sma_{fast} > sma_{slow}")
        holding_flags[f"after_{pair}"] = F.lag(signal, 1, False).over(history_window)
        holding_flags[f"before_{pair}"] = F.lag(signal, 2, False).over(history_window)
        is_long = F.col(f"before_{pair}")
        trades = F.count_if(is_long != F.col(f"after_{pair}"))
        equity = F.product(
            F.when(is_long, price_ratio("close", "prev_close")).otherwise(1)
        ) * F.pow(1 - cost, trades)
        metrics = {
            "pair": F.lit(pair),
            "trade_count": trades,
            "bars_held": F.count_if(is_long),
            "final_equity": equity,
        }
        results.append(
            F.struct(*[value.alias(name) for name, value in metrics.items()])
        )
    buy_and_hold_equity = price_ratio(
        "max_by(close, date)", f"max(IF(position = {warmup_bars + 1}, close, NULL))"
    )
    return (
        with_moving_averages(
            prices.filter("close > 0").select(*BAR_KEY, "close"), lengths
        )
        .withColumns(
            {"prev_close": F.lag("close").over(history_window), **holding_flags}
        )
        .filter(f"position > {warmup_bars}")
        .groupBy("stock_code")
        .agg(
            F.array(*results).alias("results"), buy_and_hold_equity.alias("hold_equity")
        )
        .selectExpr("stock_code", "inline(results)", "hold_equity")
    )
