"""Market snapshots with each instrument's latest quote and price change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.display import change_direction, collation_key
from candlemill.functions.money import change_amount, change_percent, price_ratio
from candlemill.functions.time import date_asc_window, cumulative_window
from candlemill.operators.ranking import number_rows

QUOTE_COLUMNS = ("latest_date", "latest_close", "latest_volume", "prev_close")


def get_latest_bars(
    prices: DataFrame, limit: int, *partition_cols: str | Column
) -> DataFrame:
    """Return the latest ``limit`` bars per instrument and ``partition_cols``, ranked by ``recency`` (1 is the latest).

    Spark also applies the limit before the shuffle, so older bars are dropped in the scan task.
    """
    recency_window = Window.partitionBy("stock_code", *partition_cols).orderBy(
        F.desc("date")
    )
    return prices.withColumn("recency", F.row_number().over(recency_window)).filter(
        f"recency <= {limit}"
    )


def get_latest_quotes(prices: DataFrame) -> DataFrame:
    """Return each instrument's latest bar and previous close, even if they are stale or null."""
    return (
        get_latest_bars(prices, 2)
        .groupBy("stock_code")
        .agg(
            F.expr("max(date) AS latest_date"),
            F.expr("max(close) FILTER (WHERE recency = 1) AS latest_close"),
            F.expr("max(volume) FILTER (WHERE recency = 1) AS latest_volume"),
            F.expr("max(close) FILTER (WHERE recency = 2) AS prev_close"),
        )
    )


def with_change(quotes: DataFrame, close_col: str = "latest_close") -> DataFrame:
    """Add ``change_amount`` and ``change_percent``, measured from ``prev_close`` to ``close_col``."""
    return quotes.select(
        "*",
        change_amount(close_col, "prev_close").alias("change_amount"),
        change_percent(close_col, "prev_close").alias("change_percent"),
    )


def attach_quotes(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each instrument to its latest quote and price change, keeping instruments without prices."""
    quotes = get_latest_quotes(prices).withColumnRenamed("stock_code", "code")
    return with_change(
        stocks.select("code", "name", "type").join(quotes, "code", "left")
    )


def instrument_order() -> list[Column]:
    """Return the standard instrument sort keys: type, then name, with code as the tiebreaker."""
    return [collation_key("type"), collation_key("name"), F.col("code")]


def order_instruments(instruments: DataFrame) -> DataFrame:
    """Add each instrument's ``position`` in the standard sort order."""
    return number_rows(instruments, instrument_order())


def market_snapshot(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each instrument with its latest quote, price change and sort position."""
    return order_instruments(attach_quotes(stocks, prices))


def with_previous_bar(prices: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_close`` from the instrument's previous bar, regardless of date gaps."""
    history_window = date_asc_window()
    return prices.select(
        "*",
        F.lag("date").over(history_window).alias("prev_date"),
        F.lag("close").over(history_window).alias("prev_close"),
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add the previous bar and ``simple_return``, which is null unless both closes are positive."""
    return with_previous_bar(prices).withColumn(
        "simple_return", price_ratio("close", "prev_close") - 1
    )


def compute_daily_changes(prices: DataFrame) -> DataFrame:
    """Return the previous close, price change and direction for each bar."""
    closes = with_previous_bar(prices).select(
        "stock_code", "date", "close", "prev_close"
    )
    return with_change(closes, "close").withColumn(
        "direction", change_direction("change_percent")
    )


def build_month_end_snapshots(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each instrument's month-end quote for every month in the price table's date range.

    Each quote is forward-filled from its own month up to, but excluding, the month of the next bar. A null placeholder
    quote covers the months between the start of the table and the instrument's first bar.
    """
    date_range = prices.agg(
        F.expr("struct(min(date) AS first, max(date) AS last)")
    ).scalar()
    bars = get_latest_bars(prices, 2, F.trunc("date", "month")).selectExpr(
        "stock_code AS code",
        "date AS latest_date",
        "close AS latest_close",
        "volume AS latest_volume",
    )
    placeholders = stocks.selectExpr("code", "true AS known")
    history_window = Window.partitionBy("code").orderBy(
        F.asc_nulls_first("latest_date")
    )
    quotes = bars.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "known": F.first("known").over(cumulative_window(history_window)),
            "prev_close": F.lag("latest_close").over(history_window),
            "next_date": F.lead("latest_date").over(history_window),
        }
    )
    filled_quotes = (
        quotes.withColumn("span", date_range)
        .selectExpr(
            "*",
            "trunc(coalesce(latest_date, span.first), 'month') AS since",
            "trunc(coalesce(add_months(next_date, -1), span.last), 'month') AS until",
        )
        .filter("known AND since <= until")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, since)))) AS months_on"
        )
    )
    month_end = F.expr("last_day(add_months(since, months_on)) AS month_end")
    return with_change(filled_quotes.select(month_end, "code", *QUOTE_COLUMNS))
