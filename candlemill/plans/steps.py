"""Intermediate steps of the larger queries, for tracing how output values are derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import cleaning, display
from candlemill.operators import dashboard, fetches, history, quality, snapshot
from candlemill.plans.defaults import PREFERRED_CODE, TODAY
from candlemill.plans.quotes import price_history
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS, PRICE_COLUMNS
from candlemill.sources.inputs import read_stored_tables, read_table, read_tables


def ingest_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw rows to their run's lookback window, keeping rows with a null date."""
    return fetches.filter_to_lookback(read_table(spark, data_dir, "raw_bars"))


def quantize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's prices alongside the values rounded to cents for storage."""
    quantized_cols = [
        cleaning.quantize_price(col_name).alias(f"stored_{col_name}")
        for col_name in PRICE_COLUMNS
    ]
    return read_table(spark, data_dir, "raw_bars").select(
        "seq", *PRICE_COLUMNS, *quantized_cols
    )


def truncate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's volume alongside the value truncated to an integer for storage."""
    truncated_col = cleaning.truncate_volume("volume").alias("stored_volume")
    return read_table(spark, data_dir, "raw_bars").select(
        "seq", "volume", truncated_col
    )


def empty_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed instruments with an empty fetch in each run. Their stored bars are left unchanged."""
    report = fetches.ingest_report(
        *read_tables(spark, data_dir, "raw_bars", "listings")
    )
    return report.filter(f"status = '{fetches.EMPTY}'").select("run_at", "code")


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar for each instrument, regardless of age."""
    return snapshot.get_latest_bars(
        read_table(spark, data_dir, "stock_prices"), 1
    ).select(*BAR_KEY, *MEASURE_COLUMNS)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and close of each instrument's previous bar, the baseline for its price change."""
    latest_two_bars = snapshot.get_latest_bars(
        read_table(spark, data_dir, "stock_prices"), 2
    )
    return latest_two_bars.filter("recency = 2").selectExpr(
        "stock_code", "date AS prev_date", "close AS prev_close"
    )


def attach_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every instrument to its latest quote and price change. The result is unordered."""
    return snapshot.attach_quotes(*read_stored_tables(spark, data_dir))


def change_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest and previous closes and the difference between them."""
    return attach_quotes(spark, data_dir).select(
        "code", "latest_close", "prev_close", "change_amount"
    )


def change_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest and previous closes and the percent change between them."""
    return attach_quotes(spark, data_dir).select(
        "code", "latest_close", "prev_close", "change_percent"
    )


def change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each instrument's latest change as positive, negative or neutral for display."""
    direction = display.change_direction("change_percent").alias("direction")
    return attach_quotes(spark, data_dir).select("code", "change_percent", direction)


def wire_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert quotes to the wire format sent to the browser."""
    return dashboard.to_wire_format(attach_quotes(spark, data_dir))


def format_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format quotes for display in the quote table. The result is unordered."""
    return dashboard.format_quotes(attach_quotes(spark, data_dir))


def order_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each instrument a sort position, ordered by type and name."""
    return snapshot.order_instruments(read_table(spark, data_dir, "stocks"))


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stocks and indices with the group name for their instrument type."""
    return dashboard.with_type_group(read_table(spark, data_dir, "stocks"))


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a display label, short code and badge to each instrument."""
    return dashboard.with_display_labels(read_table(spark, data_dir, "stocks"))


def default_instrument(
    spark: SparkSession, data_dir: str, preferred_code: str | None = PREFERRED_CODE
) -> DataFrame:
    """Return the default instrument for the chart."""
    return dashboard.get_default_instrument(
        read_table(spark, data_dir, "stocks"), preferred_code
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar date and the instrument count."""
    return dashboard.get_data_freshness(*read_stored_tables(spark, data_dir))


def trailing_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Filter stored bars to the default trailing date range."""
    return history.filter_trailing_history(
        read_table(spark, data_dir, "stock_prices"), today
    )


def order_history(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each bar's row number within its instrument's history, ordered by ascending date."""
    return price_history(spark, data_dir, today).select(*BAR_KEY, "position")


def result_counts(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Count the bars in each instrument's trailing history, returning 0 if it has none."""
    stocks, prices = read_stored_tables(spark, data_dir)
    return quality.compute_totals_by_instrument(
        stocks, history.filter_trailing_history(prices, today)
    ).select("code", "bar_count")


def series_arrays(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Aggregate each instrument's history into aligned arrays for charting."""
    return dashboard.build_chart_series(price_history(spark, data_dir, today))


def indicator_presence(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Flag which moving averages are available for each instrument's chart."""
    flag_cols = [f"has_{col_name}" for col_name in history.SMA_COLUMNS]
    return dashboard.with_indicator_flags(series_arrays(spark, data_dir, today)).select(
        "code", *flag_cols
    )
