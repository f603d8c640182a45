"""Load and maintenance jobs. Each runs against a sandbox copy and returns the resulting data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.filesystem import ensure_mounted_folder
from candlemill.jobs import collector, maintenance, publish, refresh
from candlemill.operators import fetches, quality, reconcile
from candlemill.plans.defaults import FETCH_TIME, LOAD_TIME
from candlemill.plans.sandbox import (
    create_empty_store,
    create_store_with_instruments,
    create_store_with_prices,
)
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS
from candlemill.scratch import new_scratch_path
from candlemill.sources.database import Database, sqlite_database, upsert_into_database
from candlemill.sources.inputs import read_stored_tables, read_table, read_tables
from candlemill.sources.provider import Provider, extract_call_results, fetch_bars
from candlemill.sources.recorded import RecordedProvider


def collect_market_data(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run the collector on all raw bars and return the updated price table."""
    store = create_store_with_prices(spark, data_dir)
    collector.collect(
        store, *read_tables(spark, data_dir, "listings", "raw_bars"), load_time
    )
    return store.prices()


def bootstrap_store(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run an initial load into an empty store and return control totals per instrument."""
    store = create_empty_store(spark)
    collector.collect(
        store, *read_tables(spark, data_dir, "listings", "raw_bars"), load_time
    )
    return quality.compute_totals_by_instrument(store.stocks(), store.prices())


def scheduled_refresh(
    spark: SparkSession, data_dir: str, retry_delay: float = 1
) -> DataFrame:
    """Apply the collector runs sequentially and return write metrics for each run."""
    listings, raw_bars = read_tables(spark, data_dir, "listings", "raw_bars")
    store = create_store_with_prices(spark, data_dir)
    return refresh.refresh_pending_runs(
        store, listings, raw_bars, refresh.RetryPolicy(delay_seconds=retry_delay)
    )


def register_instruments(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the listings into the instrument table and return the updated table."""
    store = create_store_with_instruments(spark, data_dir)
    collector.register_instruments(
        store, read_table(spark, data_dir, "listings"), load_time
    )
    return store.stocks()


def fetch_from_provider(
    spark: SparkSession,
    data_dir: str,
    provider: Provider | None = None,
    run_at: datetime = FETCH_TIME,
) -> DataFrame:
    """Fetch bars for all listed codes and return the landed responses. The default provider replays the raw bars."""
    listings, raw_bars = read_tables(spark, data_dir, "listings", "raw_bars")
    provider = provider or RecordedProvider.from_raw_bars(
        raw_bars, new_scratch_path(spark, "recording")
    )
    return extract_call_results(
        fetch_bars(listings, provider, run_at, new_scratch_path(spark, "landing"))
    )


def load_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV exports and return the updated price table."""
    store = create_store_with_prices(spark, data_dir)
    collector.load_files(store, read_table(spark, data_dir, "bar_files"))
    return store.prices().select(*BAR_KEY, *MEASURE_COLUMNS)


def refresh_and_publish_snapshot(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load all raw bars, then publish and return the market snapshot."""
    store = create_store_with_prices(spark, data_dir)
    collector.collect(
        store, *read_tables(spark, data_dir, "listings", "raw_bars"), load_time
    )
    return publish.publish_snapshot(store)


def refresh_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the moving averages from the raw bars and return the inserted or updated rows."""
    listings, raw_bars, prices = read_tables(
        spark, data_dir, "listings", "raw_bars", "stock_prices"
    )
    store = create_empty_store(spark)
    publish.build_moving_averages(store, prices)
    changed_histories = reconcile.get_changed_histories(
        prices, fetches.get_accepted_bars(raw_bars, listings)
    )
    return publish.refresh_moving_averages(store, changed_histories)


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated migration of the stored tables to a new store and return monthly control totals."""
    store = create_empty_store(spark)
    maintenance.migrate(store, *read_stored_tables(spark, data_dir))
    return quality.compute_totals_by_month(store.prices())


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete delisted instruments and return a removal flag and before/after bar counts per instrument."""
    stocks, prices, delistings = read_tables(
        spark, data_dir, "stocks", "stock_prices", "delistings"
    )
    store = create_store_with_prices(spark, data_dir)
    maintenance.cascade_delete(store, delistings)

    def count_bars(bars: DataFrame, output_col: str) -> DataFrame:
        return bars.groupBy(F.expr("stock_code AS code")).agg(
            F.count("*").alias(output_col)
        )

    return (
        stocks.select("code")
        .join(store.stocks().selectExpr("code", "false AS removed"), "code", "left")
        .join(count_bars(prices, "bars_before"), "code", "left")
        .join(count_bars(store.prices(), "bars_after"), "code", "left")
        .fillna({"removed": True, "bars_before": 0, "bars_after": 0})
    )


def quarantine_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw bars and return one row per rule violation."""
    quarantined = maintenance.quarantine_invalid_rows(
        create_empty_store(spark), read_table(spark, data_dir, "raw_bars")
    )
    return quarantined.selectExpr("seq", "explode(rules) AS rule", "run_at", "code")


def sync_serving_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Sync the load's changes to the serving database and return the status of each listed instrument.

    If provided, `database` must already contain the stored tables. Otherwise they are first copied into a new SQLite
    file, which requires the scratch directory to be on a mounted file system.
    """
    stocks, prices = read_stored_tables(spark, data_dir)
    if database is None:
        database = sqlite_database(
            ensure_mounted_folder(spark, new_scratch_path(spark, "serving"))
            + "/market.db"
        )
        upsert_into_database(database, stocks, prices)
    return publish.sync_changes(
        database, prices, *read_tables(spark, data_dir, "listings", "raw_bars")
    )
