"""Quote and price history queries over the stored tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import history, snapshot
from candlemill.operators.history import DEFAULT_DAYS
from candlemill.plans.defaults import TODAY
from candlemill.schemas import BAR_KEY
from candlemill.sources.inputs import read_stored_tables, read_table


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instrument with its latest quote, price change and sort position."""
    return snapshot.market_snapshot(*read_stored_tables(spark, data_dir))


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instrument's quote as of each month end."""
    return snapshot.build_month_end_snapshots(*read_stored_tables(spark, data_dir))


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous close, price change and change direction for every bar."""
    return snapshot.compute_daily_changes(read_table(spark, data_dir, "stock_prices"))


def price_history(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    days: int = DEFAULT_DAYS,
    codes: Collection[str] | None = None,
) -> DataFrame:
    """Return trailing bars with moving averages for `codes`, or for all instruments by default."""
    stocks, prices = read_stored_tables(spark, data_dir)
    return history.get_price_history(stocks, prices, today, days, codes)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored close with moving averages computed over the instrument's full history."""
    prices = read_table(spark, data_dir, "stock_prices")
    return history.with_moving_averages(prices.select(*BAR_KEY, "close"))


def history_range_presets(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return closes and moving averages for each preset chart range and for the maximum range."""
    return history.compute_range_histories(
        read_table(spark, data_dir, "stock_prices"), today
    )


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly candles."""
    return history.resample_candles(read_table(spark, data_dir, "stock_prices"))


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust every bar for its instrument's subsequent splits."""
    return history.adjust_for_splits(read_table(spark, data_dir, "stock_prices"))
