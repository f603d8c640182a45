"""Validation and reporting queries for provider data and listing edits before they are loaded."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import fetches, instruments
from candlemill.operators.partitions import estimate_partition_count
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS
from candlemill.sources import bar_files
from candlemill.sources.inputs import read_table, read_tables


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch status (stored, empty or failed) for each run and listed instrument."""
    return fetches.ingest_report(*read_tables(spark, data_dir, "raw_bars", "listings"))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed instruments that the latest run did not refresh."""
    return fetches.find_instruments_to_refetch(
        *read_tables(spark, data_dir, "raw_bars", "listings")
    )


def approx_load_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct instruments and bars in each run."""
    return fetches.estimate_load_cardinality(read_table(spark, data_dir, "raw_bars"))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw rows in each run's lookback window to dates, prices rounded to cents and integer volumes."""
    lookback_bars = fetches.filter_to_lookback(read_table(spark, data_dir, "raw_bars"))
    return fetches.normalize_bars(lookback_bars).select(
        "seq", "run_at", *BAR_KEY, *MEASURE_COLUMNS
    )


def isolate_failed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars each run would store, excluding any fetch that contains an invalid row."""
    raw_bars, listings = read_tables(spark, data_dir, "raw_bars", "listings")
    accepted_bars = fetches.get_accepted_bars(
        raw_bars, listings, estimate_partition_count(spark, raw_bars.count())
    )
    return accepted_bars.select("run_at", *BAR_KEY, *MEASURE_COLUMNS)


def orphan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose code is in neither ``stocks`` nor ``listings``."""
    _, orphans = instruments.split_orphans(
        *read_tables(spark, data_dir, "raw_bars", "stocks", "listings")
    )
    return orphans.select("seq", "run_at", "code", "date").distinct()


def check_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export is valid, empty or rejected, with the rejection reason."""
    return bar_files.validate_files(
        *read_tables(spark, data_dir, "bar_files", "stocks")
    )


def check_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listing update against the instrument table's constraints and report any violations."""
    validated_updates = instruments.validate_instruments(
        read_table(spark, data_dir, "listing_updates")
    )
    return validated_updates.select("update_id", "accepted", "problems").distinct()


def union_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stock and index listings to one row per instrument."""
    return instruments.deduplicate_listings(read_table(spark, data_dir, "listings"))


def universe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that are new, have changed name or type, or are no longer listed."""
    return instruments.find_universe_drift(
        *read_tables(spark, data_dir, "listings", "stocks")
    )
