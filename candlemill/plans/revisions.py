"""Queries that reconcile raw bars against stored bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import fetches, reconcile
from candlemill.operators.partitions import estimate_partition_count
from candlemill.sources.inputs import read_table, read_tables


def _read_stored_and_accepted_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prices, raw_bars, listings = read_tables(
        spark, data_dir, "stock_prices", "raw_bars", "listings"
    )
    return prices, fetches.get_accepted_bars(raw_bars, listings)


def price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that a load would insert or update."""
    return reconcile.find_price_changes(
        *_read_stored_and_accepted_bars(spark, data_dir)
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history (SCD Type 2) of each bar across collector runs."""
    prices, raw_bars, listings = read_tables(
        spark, data_dir, "stock_prices", "raw_bars", "listings"
    )
    num_partitions = estimate_partition_count(spark, prices.count() + raw_bars.count())
    return reconcile.build_revision_history(
        prices,
        fetches.get_accepted_bars(raw_bars, listings, num_partitions),
        num_partitions,
    )


def snapshot_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instrument's point-in-time quote after each collector run."""
    runs = fetches.list_runs(read_table(spark, data_dir, "raw_bars"))
    return reconcile.get_quotes_as_of_runs(
        *_read_stored_and_accepted_bars(spark, data_dir), runs
    )


def withdrawn_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that the provider no longer returns."""
    return reconcile.find_withdrawn_bars(
        *_read_stored_and_accepted_bars(spark, data_dir)
    )


def restated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments whose price history the provider has rescaled."""
    return reconcile.find_restated_histories(
        *_read_stored_and_accepted_bars(spark, data_dir)
    )
