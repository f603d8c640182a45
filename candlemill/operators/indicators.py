"""Technical indicators over full price histories. Each requires a single shuffle, by instrument."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.money import to_cents, change_percent, from_cents
from candlemill.functions.time import date_asc_window, cumulative_window
from candlemill.operators.history import with_trailing_sums
from candlemill.operators.snapshot import with_previous_bar
from candlemill.schemas import BAR_KEY

# Doubles overflow past about 1e308; the remaining orders of magnitude are headroom for the values being averaged.
_DECADES_PER_BLOCK = 280

# Upper bound on the number of days from year 1 to year 9999.
_DAY_NUMBERS = 2**22


def _filter_positive_closes(prices: DataFrame) -> DataFrame:
    """Filter to bars with a positive close and add ``step``, a zero-based row index per instrument."""
    closes = prices.filter("close > 0").select(*BAR_KEY, "close")
    return closes.withColumn("step", F.row_number().over(date_asc_window()) - 1)


def with_exponential_smoothing(
    df: DataFrame, ema_specs: dict[str, tuple[str, float]]
) -> DataFrame:
    """Add exponential moving averages (EMAs), specified as ``{name: (value, alpha)}``, over a zero-based ``step``.

    Each EMA is seeded with its first value and updated with smoothing factor ``alpha``. The recurrence can be written
    as a running sum: with ``decay = 1 - alpha``, the EMA at step t is ``decay**t`` times the sum of
    ``alpha * value / decay**i`` over steps i up to t. A window function can therefore compute it without a Python UDF.
    The powers would overflow on a long history, so they reset in blocks, each continuing from the previous block's
    final EMA. Blocks span thousands of bars, so the contribution of any earlier block is far below rounding error.
    """
    block_size = int(
        _DECADES_PER_BLOCK
        / -math.log10(1 - max(alpha for _, alpha in ema_specs.values()))
    )
    block_window = cumulative_window(
        Window.partitionBy("stock_code", "block").orderBy("date")
    )
    preceding_window = (
        Window.partitionBy("stock_code")
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_emas, combined_emas = {}, {}
    for name, (value, alpha) in ema_specs.items():
        decay = f"{1 - alpha!r}D"
        scale = f"pow({decay}, step % {block_size})"
        term = F.expr(f"IF(step = 0, 1D, {alpha!r}D) * ({value}) / {scale}")
        block_emas[name] = F.sum(term).over(block_window) * F.expr(scale)
        block_end = F.expr(
            f"IF(step % {block_size} = {block_size - 1}, {name} * {decay}, NULL)"
        )
        carryover = F.last(block_end, ignorenulls=True).over(preceding_window) * F.expr(
            scale
        )
        combined_emas[name] = F.coalesce(F.col(name) + carryover, F.col(name))
    blocks = df.withColumn("block", F.expr(f"step DIV {block_size}"))
    return blocks.withColumns(block_emas).withColumns(combined_emas).drop("block")


def compute_macd(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of positive closes, their difference ``macd`` and its signal line."""
    ema_specs = {
        f"ema_{period}": ("double(close)", 2 / (period + 1)) for period in (fast, slow)
    }
    emas = with_exponential_smoothing(_filter_positive_closes(prices), ema_specs)
    macd = emas.withColumn("macd", F.expr(f"ema_{fast} - ema_{slow}"))
    macd_with_signal = with_exponential_smoothing(
        macd, {"macd_signal": ("macd", 2 / (signal + 1))}
    )
    return macd_with_signal.select(*BAR_KEY, *ema_specs, "macd", "macd_signal")


def compute_rsi(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) over positive closes. It is 50 until the price changes.

    Average gain and loss are seeded with the simple means of the first ``period`` changes, then smoothed exponentially.
    """
    window = date_asc_window()
    changes = _filter_positive_closes(prices).withColumn(
        "move", to_cents("close") - F.lag(to_cents("close")).over(window)
    )

    def seed_with_mean(change_expr: str) -> Column:
        initial_mean = (
            F.sum(F.expr(change_expr)).over(cumulative_window(window)) / period
        )
        return F.when(F.expr(f"step = {period}"), initial_mean).otherwise(
            F.expr(change_expr)
        )

    inputs = (
        changes.withColumns(
            {
                "up": seed_with_mean("greatest(move, 0)"),
                "down": seed_with_mean("greatest(-move, 0)"),
            }
        )
        .withColumn("step", F.expr(f"step - {period}"))
        .filter("step >= 0")
    )
    smoothed = with_exponential_smoothing(
        inputs, {"gain": ("up", 1 / period), "loss": ("down", 1 / period)}
    )
    return smoothed.selectExpr(
        *BAR_KEY, "IF(gain + loss > 0, gain / (gain + loss) * 100, 50) AS rsi"
    )


def compute_bollinger_bands(
    prices: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute bands ``num_std`` standard deviations around the mean of ``period`` closes, which must all be positive.

    The variance is computed from exact sums, so constant closes give zero-width bands at any price.
    """
    terms = {
        "priced": F.expr("int(close > 0)"),
        "cents": to_cents("close"),
        "squares": F.expr("close * close"),
    }
    close_sum = f"(CAST(cents_{period} AS DECIMAL(16, 0)) * 0.01)"
    return (
        with_trailing_sums(prices, terms, [period])
        .filter(f"priced_{period} = {period}")
        .selectExpr(
            *BAR_KEY,
            "close",
            f"cents_{period} / {100 * period} AS middle_band",
            f"sqrt({period} * squares_{period} - {close_sum} * {close_sum}) * {num_std / period!r}D AS reach",
        )
        .selectExpr(
            *BAR_KEY,
            "close",
            "middle_band - reach AS lower_band",
            "middle_band",
            "middle_band + reach AS upper_band",
        )
    )


def find_volume_spikes(
    prices: DataFrame, period: int = 20, min_ratio: int = 3
) -> DataFrame:
    """Find bars whose volume is at least ``min_ratio`` times the mean of the preceding ``period`` bars."""
    volume = "CAST(volume AS DECIMAL(20, 0))"
    window_size = period + 1
    terms = {"total": F.expr(volume), "volumes": F.expr("int(volume IS NOT NULL)")}
    return (
        with_trailing_sums(prices, terms, [window_size])
        .selectExpr(
            "*",
            f"total_{window_size} - volume AS total",
            f"volumes_{window_size} - 1 AS volumes",
        )
        .filter(
            f"position > {period} AND total > 0 AND {volume} * volumes >= total * {min_ratio}"
        )
        .withColumn("baseline", F.expr("double(total) / volumes"))
        .selectExpr(*BAR_KEY, "volume", "baseline", "volume / baseline AS ratio")
    )


def find_yearly_highs_lows(prices: DataFrame, days: int = 365) -> DataFrame:
    """Find bars that close above or below all positive closes in the preceding ``days`` days.

    An instrument needs at least that much history. Each close is packed with its day number into one integer, so a
    single ``max`` finds both the extreme and the latest day on which it occurred.
    """
    window = Window.partitionBy("stock_code").orderBy("day")
    lookback_window = window.rangeBetween(-days, -1)
    epoch = "DATE '0001-01-01'"
    closes = prices.filter("close > 0").withColumn(
        "day", F.expr(f"datediff(date, {epoch})")
    )
    return (
        _find_extrema_candidates(closes.repartition("stock_code"), days)
        .withColumn("cents", to_cents("close"))
        .withColumns(
            {
                "listed_on": F.min("day").over(cumulative_window(window)),
                "high": F.max(F.expr(f"cents * {_DAY_NUMBERS} + day")).over(
                    lookback_window
                ),
                "low": F.max(F.expr(f"-cents * {_DAY_NUMBERS} + day")).over(
                    lookback_window
                ),
            }
        )
        .filter(f"day - listed_on >= {days}")
        .selectExpr(
            "*",
            "stack(2, 'high', cents, high, 'low', -cents, low) AS (side, own, record)",
        )
        .filter(f"own * {_DAY_NUMBERS} > record")
        .withColumn("record_day", F.expr(f"pmod(record, {_DAY_NUMBERS})"))
        .select(
            *BAR_KEY,
            "side",
            "close",
            from_cents(f"abs(record - record_day) DIV {_DAY_NUMBERS}").alias(
                "prior_extreme"
            ),
            F.expr(f"date_add({epoch}, int(record_day)) AS prior_date"),
        )
    )


def _find_extrema_candidates(closes: DataFrame, days: int) -> DataFrame:
    """Filter to the bars that could be the highest or lowest close in any window of ``days`` days.

    With dates bucketed into blocks of that length, any window is a suffix of one block plus a prefix of the next. Its
    extremes must therefore be a prefix or suffix maximum or minimum within their block.
    """
    block_window = Window.partitionBy("stock_code", "block")
    flagged = closes.withColumn("block", F.expr(f"day DIV {days}"))
    for name, order in (("so_far", F.asc("day")), ("from_here", F.desc("day"))):
        frame = cumulative_window(block_window.orderBy(order))
        extremes = F.max("close").over(frame), F.min("close").over(frame)
        flagged = flagged.withColumn(name, F.col("close").isin(*extremes))
    return flagged.filter("so_far OR from_here")


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates.

    A history is split into episodes, each starting with a close at the running peak. An episode's trough is its lowest
    close, and its recovery date is the start of the next episode.
    """
    running_window = cumulative_window(date_asc_window())
    episodes = (
        prices.filter("close > 0")
        .withColumn("peak", F.max("close").over(running_window))
        .withColumn(
            "peak_date",
            F.max(F.expr("IF(close = peak, date, NULL)")).over(running_window),
        )
        .groupBy("stock_code", "peak_date")
        .agg(F.expr("max(peak) AS peak"), F.expr("min(struct(close, date)) AS trough"))
    )
    peak_date_window = Window.partitionBy("stock_code").orderBy("peak_date")
    # 26 decimal places are enough to distinguish any two ratios of 12-digit prices.
    trough_ratio = F.expr("CAST(trough.close AS DECIMAL(23, 13)) / peak")
    depth_window = Window.partitionBy("stock_code").orderBy(trough_ratio, "peak_date")
    date_cols = {
        "peak_date": "peak_date",
        "trough_date": "trough.date",
        "recovery_date": "recovered",
    }
    return (
        episodes.withColumn("recovered", F.lead("peak_date").over(peak_date_window))
        .withColumn("depth_rank", F.row_number().over(depth_window))
        .filter("depth_rank = 1")
        .select(
            "stock_code",
            (-change_percent("trough.close", "peak"))
            .cast("decimal(5,2)")
            .alias("drawdown_percent"),
            *[
                F.expr(f"IF(trough.close < peak, {column}, NULL) AS {alias}")
                for alias, column in date_cols.items()
            ],
        )
    )


def find_price_streaks(prices: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find streaks of at least ``min_bars`` consecutive rising or falling closes."""
    window = date_asc_window()
    direction = "IF(close > 0 AND prev_close > 0, int(sign(close - prev_close)), 0)"
    direction_changed = F.col("move") != F.lag("move").over(window)
    return (
        with_previous_bar(prices)
        .withColumn("move", F.expr(direction))
        .withColumn("turn_date", F.when(direction_changed, F.col("date")))
        .withColumn("start_date", F.max("turn_date").over(cumulative_window(window)))
        .filter("move != 0")
        .groupBy("stock_code", "start_date")
        .agg(
            F.expr("max(date) AS end_date"),
            F.expr("IF(max(move) > 0, 'up', 'down') AS direction"),
            F.expr("count(*) AS bar_count"),
            F.expr("min_by(prev_close, date) AS from_close"),
            F.expr("max_by(close, date) AS to_close"),
        )
        .filter(f"bar_count >= {min_bars}")
    )
