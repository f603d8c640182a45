"""Price histories and their simple moving averages."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.errors import InvalidRangeError, UnknownInstrumentError
from candlemill.functions.money import to_cents, mean_price
from candlemill.functions.time import (
    date_desc_window,
    date_asc_window,
    cumulative_window,
)
from candlemill.operators.partitions import repartition_by_key, estimate_partition_count
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS

SMA_LENGTHS = (5, 20, 60)
SMA_COLUMNS = tuple(f"sma_{length}" for length in SMA_LENGTHS)

# History lookback limits and the chart's preset ranges, in calendar days.
MIN_DAYS, DEFAULT_DAYS, MAX_DAYS = 30, 180, 730
CHART_RANGES = (30, 90, 180, 365)


def get_history_start(today: date, days: int) -> date:
    """Return the start date of a history with a lookback of ``days`` calendar days."""
    if not MIN_DAYS <= days <= MAX_DAYS:
        raise InvalidRangeError(
            f"days must be from {MIN_DAYS} to {MAX_DAYS}, not {days}"
        )
    return today - timedelta(days=days)


def filter_trailing_history(
    prices: DataFrame, today: date, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Filter to bars dated at most ``days`` days before ``today``. Future-dated bars are kept."""
    return prices.filter(f"date >= DATE '{get_history_start(today, days)}'")


def get_closes_since(prices: DataFrame, start_date: date) -> DataFrame:
    """Return the closes on or after ``start_date``, plus each instrument's last close before it.

    This is enough to look up the previous close for those dates, and avoids shuffling older bars.
    """
    is_recent = F.expr(f"date >= DATE '{start_date}'")
    prior_closes = (
        prices.filter(~is_recent)
        .groupBy("stock_code")
        .agg(F.max("date"), F.max_by("close", "date"))
    )
    return prices.filter(is_recent).select(*BAR_KEY, "close").union(prior_closes)


def explode_by_range(
    prices: DataFrame, today: date, ranges: Sequence[int]
) -> DataFrame:
    """Explode each bar into one row per trailing range that contains it, with the range length as ``days``.

    Bars are repartitioned by instrument before the explode, so each is shuffled only once.
    """
    return (
        filter_trailing_history(prices, today, max(ranges))
        .repartition("stock_code")
        .withColumn("days", F.explode(F.lit(list(ranges))))
        .filter(f"date >= date_sub(DATE '{today}', days)")
    )


def lookup_instruments(stocks: DataFrame, codes: Collection[str]) -> DataFrame:
    """Return the instruments that exactly match ``codes``. Raises `UnknownInstrumentError` for an unknown code."""
    matched = stocks.filter(F.col("code").isin(list(codes)))
    unknown_codes = set(codes) - {row.code for row in matched.select("code").collect()}
    if unknown_codes:
        raise UnknownInstrumentError(
            f"unknown instruments: {', '.join(sorted(unknown_codes))}"
        )
    return matched


def with_trailing_sums(
    bars: DataFrame,
    terms: Mapping[str, Column],
    lengths: Sequence[int],
    history: WindowSpec | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``position`` and, per term T and length N, a rolling sum ``T_N`` over the current and up to N - 1 prior bars.

    Spark recomputes a sliding frame for every row, whereas the difference of two running totals costs the same for any
    window length. The terms must be integers or decimals for the result to be exact. Nulls count as 0.
    """
    history = history or date_asc_window()
    running_window = cumulative_window(history)
    running_totals = {
        f"{name}_so_far": F.sum(F.coalesce(term, F.lit(0))).over(running_window)
        for name, term in terms.items()
    }
    trailing_sums = {
        f"{name}_{length}": F.col(total_col) - F.lag(total_col, length, 0).over(history)
        for name, total_col in zip(terms, running_totals)
        for length in lengths
    }
    # Repartition explicitly; otherwise Spark would compute the terms first and include them in the shuffle.
    return (
        repartition_by_key(bars, "stock_code", tasks)
        .withColumns({"position": F.count("*").over(running_window), **running_totals})
        .withColumns(trailing_sums)
        .drop(*running_totals)
    )


def build_sma_columns(lengths: Sequence[int] = SMA_LENGTHS) -> list[Column]:
    """Build an ``sma_N`` column from ``cents_N`` and ``closes_N`` for each length."""
    return [mean_price(f"cents_{n}", f"closes_{n}").alias(f"sma_{n}") for n in lengths]


def with_moving_averages(
    bars: DataFrame,
    lengths: Sequence[int] = SMA_LENGTHS,
    history: WindowSpec | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``sma_N`` for each length, and the bar's ``position`` in its history.

    Windows are measured in bars, not days, and early bars use a partial window. A null close counts toward the window
    length but is excluded from the average.
    """
    terms = {"cents": to_cents("close"), "closes": F.expr("int(close IS NOT NULL)")}
    totals = with_trailing_sums(bars, terms, lengths, history, tasks)
    return totals.select(*bars.columns, *build_sma_columns(lengths), "position")


def build_latest_sum_aggregates() -> dict[str, Column]:
    """Build the ``cents_N`` and ``closes_N`` aggregates for the latest bar, using the ``recency`` rank."""
    aggregates = {}
    for length in SMA_LENGTHS:
        close_in_window = f"IF(recency <= {length}, close, NULL)"
        aggregates[f"cents_{length}"] = F.sum(to_cents(close_in_window))
        aggregates[f"closes_{length}"] = F.expr(f"count({close_in_window})")
    return aggregates


def compute_latest_averages(prices: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each instrument's bar count and its latest date, close and moving averages.

    ``extra_aggs`` adds named per-instrument aggregates, which may use the ``recency`` rank (1 is the latest bar).
    """
    return (
        prices.withColumn("recency", F.row_number().over(date_desc_window()))
        .groupBy("stock_code")
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("max(date) AS date"),
            F.expr("max_by(close, date) AS close"),
            *[
                aggregate.alias(name)
                for name, aggregate in (
                    build_latest_sum_aggregates() | extra_aggs
                ).items()
            ],
        )
        .select(
            "stock_code",
            "bar_count",
            "date",
            "close",
            *build_sma_columns(),
            *extra_aggs,
        )
    )


def get_price_history(
    stocks: DataFrame,
    prices: DataFrame,
    today: date,
    days: int = DEFAULT_DAYS,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Return the trailing bars and moving averages for ``codes``, or for all instruments by default.

    Bars before the range are excluded from the averages, so a given date's average depends on ``days``. Raises
    `InvalidRangeError` if ``days`` is out of bounds and `UnknownInstrumentError` if a code is not in ``stocks``.
    """
    bars = filter_trailing_history(prices, today, days).select(
        *BAR_KEY, *MEASURE_COLUMNS
    )
    if codes is None:
        bars = bars.join(
            stocks.selectExpr("code AS stock_code"), "stock_code", "left_semi"
        )
    else:
        lookup_instruments(stocks, codes)
        bars = bars.filter(F.col("stock_code").isin(list(codes)))
    return with_moving_averages(bars)


def compute_range_histories(
    prices: DataFrame, today: date, ranges: Sequence[int] = (*CHART_RANGES, MAX_DAYS)
) -> DataFrame:
    """Return closes and moving averages for several trailing ranges at once."""
    closes = explode_by_range(prices.select(*BAR_KEY, "close"), today, ranges)
    per_range_window = Window.partitionBy("stock_code", "days").orderBy("date")
    averaged = with_moving_averages(closes, history=per_range_window)
    return averaged.select("days", *BAR_KEY, "close", *SMA_COLUMNS)


def estimate_range_partitions(prices: DataFrame, ranges: DataFrame) -> int:
    """Estimate the partitions `compute_requested_histories` needs for input and exploded rows, assuming one bar a day."""
    return estimate_partition_count(
        prices.sparkSession,
        prices.count() + (ranges.agg(F.sum("days")).first()[0] or 0),
    )


def compute_requested_histories(
    prices: DataFrame, ranges: DataFrame, today: date, tasks: int | None = None
) -> DataFrame:
    """Return bars and moving averages for each ``code`` and ``days`` pair in ``ranges``. Pairs must be distinct and valid.

    Each bar is shuffled once, however many ranges contain it. The result has ``tasks`` partitions, keyed by instrument.
    """
    requests = repartition_by_key(
        ranges.selectExpr("code AS stock_code", "days"), "stock_code", tasks
    )
    ranges_by_code = requests.groupBy("stock_code").agg(
        F.collect_list("days").alias("ranges")
    )
    bars = (
        repartition_by_key(
            filter_trailing_history(prices, today, MAX_DAYS), "stock_code", tasks
        )
        .join(ranges_by_code, "stock_code")
        .select(*BAR_KEY, *MEASURE_COLUMNS, F.explode("ranges").alias("days"))
        .filter(f"date >= date_sub(DATE '{today}', days)")
    )
    return with_moving_averages(
        bars,
        history=Window.partitionBy("stock_code", "days").orderBy("date"),
        tasks=tasks,
    )


def adjust_for_splits(
    prices: DataFrame, min_ratio: Fraction = Fraction(9, 5)
) -> DataFrame:
    """Back-adjust bars to each instrument's latest share basis, so charts and averages are continuous across splits.

    A bar's level is its high plus its low, if both are positive, so a bad close alone cannot trigger a split.
    ``is_split`` is true if the level differs from the previous one by a ratio of at least ``min_ratio``; that ratio is
    rounded to an integer. Prices are multiplied by the cumulative ``factor`` of later splits, and volumes divided by it.
    """
    level = F.when(F.expr("high > 0 AND low > 0"), to_cents("high + low"))
    preceding_rows = (Window.unboundedPreceding, -1)
    max_level = "greatest(level, last_level)"
    min_level = "least(level, last_level)"
    meets_threshold = (
        f"{max_level} * {min_ratio.denominator} >= {min_level} * {min_ratio.numerator}"
    )
    split_ratio = f"((2 * {max_level} + {min_level}) DIV (2 * {min_level}))"
    multiplier = F.expr(
        f"IF(is_split, IF(level < last_level, 1 / {split_ratio}, {split_ratio}), 1)"
    )
    return (
        prices.withColumn("level", level)
        .withColumn(
            "last_level",
            F.last("level", ignorenulls=True).over(
                date_asc_window().rowsBetween(*preceding_rows)
            ),
        )
        .withColumn(
            "is_split",
            F.expr(f"coalesce(level != last_level AND {meets_threshold}, false)"),
        )
        .withColumn(
            "factor",
            F.coalesce(
                F.product(multiplier).over(
                    date_desc_window().rowsBetween(*preceding_rows)
                ),
                F.lit(1.0),
            ),
        )
        .selectExpr(
            *BAR_KEY,
            "is_split",
            "factor",
            *[f"double({price}) * factor AS {price}" for price in PRICE_COLUMNS],
            "try_divide(volume, factor) AS volume",
        )
    )


def resample_candles(
    prices: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars into longer candles. Zero prices indicate trading halts and are treated as null."""
    period_starts = ", ".join(
        f"'{period}', trunc(date, '{period}')" for period in periods
    )
    return (
        prices.selectExpr(
            *BAR_KEY,
            *[f"nullif({price}, 0) AS {price}" for price in PRICE_COLUMNS],
            "volume",
            f"stack({len(periods)}, {period_starts}) AS (period, period_start)",
        )
        .groupBy("stock_code", "period", "period_start")
        .agg(
            F.expr("min_by(open, date) FILTER (WHERE open IS NOT NULL) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, date) FILTER (WHERE close IS NOT NULL) AS close"),
            F.expr("sum(CAST(volume AS DECIMAL(28, 0))) AS volume"),
            F.expr("count(*) AS bar_count"),
        )
    )
