"""Queries for technical indicators and the trading signals derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators, risk, signals
from candlemill.operators.history import filter_trailing_history
from candlemill.plans.defaults import TODAY
from candlemill.sources.inputs import read_stored_tables, read_table


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the golden and dead crosses of the 5/20 and 20/60 SMA pairs."""
    return signals.find_sma_crossovers(read_table(spark, data_dir, "stock_prices"))


def crossover_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward price ratios 5, 20 and 60 bars after a crossover."""
    return signals.summarize_crossover_outcomes(
        read_table(spark, data_dir, "stock_prices")
    )


def trend_screener(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Classify each instrument's trend by the relative order of its latest close and SMAs."""
    stocks, prices = read_stored_tables(spark, data_dir)
    return signals.classify_trends(stocks, filter_trailing_history(prices, today))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages, the MACD and its signal line."""
    return indicators.compute_macd(read_table(spark, data_dir, "stock_prices"))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.compute_rsi(read_table(spark, data_dir, "stock_prices"))


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the 20-bar SMA."""
    return indicators.compute_bollinger_bands(
        read_table(spark, data_dir, "stock_prices")
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume is at least three times the trailing average."""
    return indicators.find_volume_spikes(read_table(spark, data_dir, "stock_prices"))


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that close at a new 52-week high or low."""
    return indicators.find_yearly_highs_lows(
        read_table(spark, data_dir, "stock_prices")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    return indicators.compute_max_drawdown(read_table(spark, data_dir, "stock_prices"))


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive rising or falling closes."""
    return indicators.find_price_streaks(read_table(spark, data_dir, "stock_prices"))


def backtest_trend_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the crossover strategy against buy-and-hold for each instrument and pair of charted SMAs."""
    return signals.backtest_trend_strategy(read_table(spark, data_dir, "stock_prices"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's one-day 99% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return risk.compute_value_at_risk(read_table(spark, data_dir, "stock_prices"))
