"""Queries and JSON exports for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import publish
from candlemill.operators import dashboard, history, snapshot
from candlemill.operators.history import DEFAULT_DAYS
from candlemill.plans.defaults import PREFERRED_CODE, TODAY
from candlemill.scratch import new_scratch_path
from candlemill.sources import documents
from candlemill.sources.inputs import read_stored_tables, read_table


def dashboard_header(
    spark: SparkSession, data_dir: str, preferred_code: str | None = PREFERRED_CODE
) -> DataFrame:
    """Return the last-updated date, the instrument count and the default instrument to chart."""
    return dashboard.build_header(*read_stored_tables(spark, data_dir), preferred_code)


def dashboard_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picker's stocks and indices with their group, label and sort position."""
    return dashboard.build_picker(read_table(spark, data_dir, "stocks"))


def dashboard_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted quote table, ranked by descending price."""
    return dashboard.build_quote_table(
        snapshot.attach_quotes(*read_stored_tables(spark, data_dir))
    )


def sort_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's ascending and descending sort position for every quote table column."""
    return dashboard.compute_sort_positions(
        snapshot.market_snapshot(*read_stored_tables(spark, data_dir))
    )


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return each instrument's price history as chart arrays, with flags for the SMAs that can be plotted."""
    bars = history.get_price_history(*read_stored_tables(spark, data_dir), today, days)
    return dashboard.with_indicator_flags(dashboard.build_chart_series(bars))


def candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as an increasing, decreasing or flat candle."""
    return dashboard.compute_candle_direction(
        read_table(spark, data_dir, "stock_prices")
    )


def export_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the market snapshot as JSON and read it back."""
    export_dir = new_scratch_path(spark, "export")
    publish.export_snapshot(*read_stored_tables(spark, data_dir), export_dir)
    return documents.read_snapshot(spark, export_dir)


def export_history_json(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Export each instrument's price history as JSON and read it back."""
    export_dir = new_scratch_path(spark, "export")
    publish.export_histories(
        *read_stored_tables(spark, data_dir), export_dir, today, days
    )
    return documents.read_histories(spark, export_dir)
