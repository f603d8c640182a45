"""Plans that replay an input table through a streaming job in several batches and return the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.defaults import LOAD_TIME
from candlemill.plans.sandbox import (
    create_empty_store,
    create_store_with_instruments,
    create_store_with_prices,
)
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS
from candlemill.sources.inputs import read_table, read_tables
from candlemill.streaming import alerts, averages, instruments, monitors, prices
from candlemill.streaming.landing import replay

FETCH_KEY = ("run_at", "code")


def stream_price_refresh(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Stream the raw bars into the price table and return the updated table."""
    raw_bars, listings = read_tables(spark, data_dir, "raw_bars", "listings")
    store = create_store_with_prices(spark, data_dir)
    replay(
        raw_bars,
        FETCH_KEY,
        num_batches,
        lambda landing: prices.stream_price_refresh(
            store, landing, listings, load_time
        ),
    )
    return store.prices().select(*BAR_KEY, *MEASURE_COLUMNS)


def stream_market_snapshot(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the raw bars and return the live quote for each instrument."""
    raw_bars, listings, stored_prices = read_tables(
        spark, data_dir, "raw_bars", "listings", "stock_prices"
    )
    store = create_empty_store(spark)
    replay(
        raw_bars,
        FETCH_KEY,
        num_batches,
        lambda landing: prices.stream_quotes(store, landing, listings, stored_prices),
    )
    return prices.live_quotes(store)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the raw bars, compare them with the stored closes and return the price alerts."""
    raw_bars, stored_prices = read_tables(spark, data_dir, "raw_bars", "stock_prices")
    store = create_empty_store(spark)
    replay(
        raw_bars,
        ["seq"],
        num_batches,
        lambda landing: alerts.stream_price_alerts(store, landing, stored_prices),
    )
    return store.table(alerts.PRICE_ALERT_TABLE).read()


def stream_moving_averages(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the stored bars and return the latest moving averages for each instrument."""
    bars = read_table(spark, data_dir, "stock_prices")
    store = create_empty_store(spark)
    replay(
        bars,
        ["id"],
        num_batches,
        lambda landing: averages.stream_moving_averages(store, landing),
    )
    return averages.live_averages(store)


def stream_instrument_updates(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the listing updates into the instrument table and return the updated table."""
    updates = read_table(spark, data_dir, "listing_updates")
    store = create_store_with_instruments(spark, data_dir)
    replay(
        updates,
        ["update_id"],
        num_batches,
        lambda landing: instruments.stream_instrument_updates(store, landing),
    )
    return store.stocks()


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the raw bars and return the row, error and missing-value counts for each run."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    store = create_empty_store(spark)
    replay(
        raw_bars,
        ["seq"],
        num_batches,
        lambda landing: monitors.stream_ingest_monitor(store, landing),
    )
    return monitors.INGEST_COUNTS.read(store)


def stream_request_traffic(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream the request log and return the request counts by hour and status."""
    requests, stocks = read_tables(spark, data_dir, "history_requests", "stocks")
    store = create_empty_store(spark)
    replay(
        requests,
        ["request_id"],
        num_batches,
        lambda landing: monitors.stream_request_traffic(store, landing, stocks),
    )
    return monitors.REQUEST_TRAFFIC.read(store)
