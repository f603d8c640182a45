"""Data quality checks on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import calendar, quality
from candlemill.plans.defaults import TODAY
from candlemill.sources.inputs import read_stored_tables, read_table, read_tables


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, length and key constraint on the stored tables."""
    return quality.audit_constraints(*read_stored_tables(spark, data_dir))


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that fail price or volume sanity checks."""
    return quality.find_implausible_bars(read_table(spark, data_dir, "stock_prices"))


def stale_instruments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find instruments whose latest quote is stale or missing."""
    tables = read_tables(spark, data_dir, "stocks", "stock_prices", "listings")
    return calendar.find_stale_instruments(*tables, today)


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each instrument's price history."""
    return calendar.find_missing_bar_gaps(read_table(spark, data_dir, "stock_prices"))
