"""Sandbox stores in the shared scratch directory, for running jobs without modifying their inputs."""

from pyspark.sql import SparkSession

from candlemill.scratch import new_scratch_path
from candlemill.session import run_concurrently
from candlemill.sources.inputs import read_stored_tables, read_table
from candlemill.sources.store import Store


def create_empty_store(spark: SparkSession) -> Store:
    """Create a store with no tables."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_with_instruments(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the instruments from `data_dir`."""
    store = create_empty_store(spark).ensure_tables()
    store.instrument_table.insert(read_table(spark, data_dir, "stocks"))
    return store


def create_store_with_prices(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with the instruments and bars from `data_dir`."""
    store, (stocks, prices) = create_empty_store(
        spark
    ).ensure_tables(), read_stored_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: store.instrument_table.insert(stocks),
        lambda: store.price_table.insert(prices),
    )
    return store
