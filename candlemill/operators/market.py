"""Market-wide analytics: top movers, breadth, rankings and indices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.money import change_percent, change_exceeds_percent
from candlemill.functions.time import cumulative_window
from candlemill.operators.history import (
    CHART_RANGES,
    get_history_start,
    filter_trailing_history,
)
from candlemill.operators.instruments import filter_by_instrument_type
from candlemill.operators.quality import DAILY_LIMIT_PERCENT
from candlemill.operators.ranking import rank_descending
from candlemill.operators.snapshot import compute_daily_changes, with_returns
from candlemill.schemas import STOCK

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _changes_with_instruments(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    return (
        compute_daily_changes(prices)
        .withColumnRenamed("stock_code", "code")
        .join(stocks, "code")
    )


def find_top_movers(stocks: DataFrame, prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` biggest gainers and losers among stocks.

    Spark applies the limit within each partition before the shuffle, so no single task receives a full day of rows.
    """
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs("change_percent").desc(), "code"
    )
    return (
        _changes_with_instruments(stocks, prices)
        .filter(f"type = '{STOCK}' AND change_percent != 0")
        .withColumn("side", F.expr("IF(change_percent > 0, 'gainer', 'loser')"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top_n}")
        .select("date", "side", "position", "code", "name", "close", "change_percent")
    )


def compute_market_breadth(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute advancer and decliner counts and the advance-decline line per instrument type and day."""
    running_window = cumulative_window(Window.partitionBy("type").orderBy("date"))
    return (
        _changes_with_instruments(stocks, prices)
        .groupBy("type", "date")
        .agg(
            F.expr("count_if(change_percent > 0) AS advancers"),
            F.expr("count_if(change_percent < 0) AS decliners"),
            F.expr("count_if(coalesce(change_percent, 0) = 0) AS neutral"),
        )
        .withColumn(
            "advance_decline_line",
            F.sum(F.expr("advancers - decliners")).over(running_window),
        )
    )


def estimate_change_quantiles(
    stocks: DataFrame, prices: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate `QUANTILES` of the daily percent change per month and instrument type using mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "change_percent", list(QUANTILES.values()), accuracy
    )
    return (
        _changes_with_instruments(stocks, prices)
        .filter("change_percent IS NOT NULL")
        .groupBy(F.expr("trunc(date, 'month') AS month"), "type")
        .agg(F.expr("count(*) AS change_count"), estimates.alias("estimates"))
        .selectExpr(
            "*", *[f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)]
        )
        .drop("estimates")
    )


def compute_range_performance(
    stocks: DataFrame,
    prices: DataFrame,
    today: date,
    ranges: Sequence[int] = CHART_RANGES,
) -> DataFrame:
    """Compute each instrument's percent change over each trailing range, ranked within its instrument type."""
    range_conditions = {
        days: f"date >= DATE '{get_history_start(today, days)}'" for days in ranges
    }
    first_closes = [
        F.expr(
            f"IF(count_if({in_range}) >= 2, min_by(close, IF({in_range}, date, NULL)), NULL)"
            f" AS first_{days}"
        )
        for days, in_range in range_conditions.items()
    ]
    stack_args = ", ".join(f"{days}, first_{days}" for days in ranges)
    changes = (
        filter_trailing_history(prices, today, max(ranges))
        .filter("close > 0")
        .groupBy(F.expr("stock_code AS code"))
        .agg(F.expr("max_by(close, date) AS last_close"), *first_closes)
        .join(stocks, "code")
        .selectExpr("*", f"stack({len(ranges)}, {stack_args}) AS (days, first_close)")
        .filter("first_close IS NOT NULL")
        .select("days", "code", "type", "first_close", "last_close")
        .withColumn("change_percent", change_percent("last_close", "first_close"))
    )
    return rank_descending(
        changes, "change_percent", ["days", "type"], "code", "type_rank"
    )


def rank_by_turnover(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each stock's monthly turnover (traded value), market share and rank."""
    turnovers = (
        prices.filter("close > 0 AND volume > 0")
        .withColumn("volume", F.expr("CAST(volume AS DECIMAL(19, 0))"))
        .groupBy(F.expr("trunc(date, 'month') AS month"), "stock_code")
        .agg(F.expr("sum(close * volume) AS turnover"), F.expr("sum(volume) AS volume"))
    )
    stock_turnovers = filter_by_instrument_type(turnovers, stocks).withColumnRenamed(
        "stock_code", "code"
    )
    ranked = rank_descending(
        stock_turnovers, "turnover", ["month"], "code", "turnover_rank"
    )
    # One row per calendar month, so it is safe to broadcast.
    monthly_totals = ranked.groupBy("month").agg(F.expr("sum(turnover) AS market"))
    return ranked.join(F.broadcast(monthly_totals), "month").selectExpr(
        "month",
        "code",
        "turnover",
        "double(turnover) / double(volume) AS average_price",
        "double(turnover) / double(market) AS market_share",
        "turnover_rank",
    )


def compute_equal_weight_index(
    stocks: DataFrame, prices: DataFrame, base_level: float = 1000.0
) -> DataFrame:
    """Compound the mean daily stock return into an index, excluding over-limit moves (splits and data errors)."""
    exceeds_limit = change_exceeds_percent(DAILY_LIMIT_PERCENT, "close", "prev_close")
    daily_growth = (
        with_returns(filter_by_instrument_type(prices, stocks))
        .filter(F.isnotnull("simple_return") & ~exceeds_limit)
        .groupBy("date")
        .agg(
            F.expr("count(*) AS member_count"),
            F.expr("1 + avg(simple_return) AS growth"),
        )
    )
    # Only one row per trading day remains, so an unpartitioned window is safe.
    index_level = (
        F.product("growth").over(cumulative_window(Window.orderBy("date"))) * base_level
    )
    return daily_growth.select("date", "member_count", index_level.alias("index_level"))


def compute_index_beta(
    stocks: DataFrame, prices: DataFrame, index_code: str, min_pairs: int = 60
) -> DataFrame:
    """Compute each stock's beta and correlation against an index, pairing returns that cover the same period.

    The index is a single series with at most one row per calendar day, so it is broadcast.
    """
    index_returns = (
        with_returns(prices.filter(F.col("stock_code") == index_code))
        .filter("simple_return IS NOT NULL")
        .selectExpr("date", "prev_date", "simple_return AS market")
    )
    covariance = "covar_pop(own, market)"
    market_variance, stock_variance = (
        f"IF(min({column}) < max({column}), var_pop({column}), NULL)"
        for column in ("market", "own")
    )
    return (
        with_returns(filter_by_instrument_type(prices, stocks))
        .filter("simple_return IS NOT NULL")
        .selectExpr("stock_code AS code", "date", "prev_date", "simple_return AS own")
        .join(F.broadcast(index_returns), ["date", "prev_date"])
        .groupBy("code")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(f"try_divide({covariance}, {market_variance}) AS beta"),
            F.expr(
                f"try_divide({covariance}, sqrt({market_variance} * {stock_variance})) AS correlation"
            ),
        )
        .filter(f"pair_count >= {min_pairs}")
    )
