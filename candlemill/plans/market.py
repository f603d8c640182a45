"""Market-wide analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import calendar, market
from candlemill.plans.defaults import MAIN_INDEX, TODAY
from candlemill.sources.inputs import read_stored_tables, read_table


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gaining and top ten losing stocks for each day."""
    return market.find_top_movers(*read_stored_tables(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts and the advance-decline line by instrument type."""
    return market.compute_market_breadth(*read_stored_tables(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily percent changes by month and instrument type."""
    return market.estimate_change_quantiles(*read_stored_tables(spark, data_dir))


def range_performance(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rank instruments by percent change over each preset chart range."""
    return market.compute_range_performance(*read_stored_tables(spark, data_dir), today)


def turnover_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by turnover (traded value) within each month."""
    return market.rank_by_turnover(*read_stored_tables(spark, data_dir))


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index of all stocks."""
    return market.compute_equal_weight_index(*read_stored_tables(spark, data_dir))


def index_beta(
    spark: SparkSession, data_dir: str, index_code: str = MAIN_INDEX
) -> DataFrame:
    """Compute each stock's beta and correlation against the given index."""
    return market.compute_index_beta(*read_stored_tables(spark, data_dir), index_code)


def aligned_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all instruments to a common trading calendar, forward-filling missing closes."""
    return calendar.build_aligned_close_panel(
        read_table(spark, data_dir, "stock_prices")
    )
