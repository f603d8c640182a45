"""Build the market calendar and use it to align price histories and detect gaps and stale data.

A market day is a date on which any instrument has a bar.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.time import date_asc_window, cumulative_window
from candlemill.schemas import BAR_KEY


def list_market_days(prices: DataFrame) -> list[date]:
    """Collect the sorted market days. There are at most 366 per year, regardless of the number of instruments."""
    return sorted(row.date for row in prices.select("date").distinct().collect())


def build_market_calendar(prices: DataFrame) -> DataFrame:
    """Return `list_market_days` as a broadcast DataFrame of ``date`` and zero-based ``day_no``."""
    days = list_market_days(prices)
    calendar = pa.table(
        {
            "day_no": pa.array(range(len(days)), "int32"),
            "date": pa.array(days, "date32"),
        }
    )
    return F.broadcast(prices.sparkSession.createDataFrame(calendar))


def _with_day_numbers(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each bar's ``day_no`` and, as ``next_day_no``, that of the same instrument's next bar."""
    numbered = prices.join(calendar, "date")
    return numbered.withColumn("next_day_no", F.lead("day_no").over(date_asc_window()))


def find_missing_bar_gaps(prices: DataFrame) -> DataFrame:
    """Find the ranges of market days missing between consecutive bars of each instrument."""
    calendar = build_market_calendar(prices)
    return (
        _with_day_numbers(prices, calendar)
        .filter("next_day_no > day_no + 1")
        .selectExpr(
            "stock_code", "day_no + 1 AS first_no", "next_day_no - 1 AS last_no"
        )
        .join(calendar.toDF("first_no", "gap_start"), "first_no")
        .join(calendar.toDF("last_no", "gap_end"), "last_no")
        .selectExpr(
            "stock_code",
            "gap_start",
            "gap_end",
            "last_no - first_no + 1L AS missing_days",
        )
    )


def build_aligned_close_panel(prices: DataFrame) -> DataFrame:
    """Forward-fill each instrument's last positive close over every market day from its first bar to its last."""
    calendar = build_market_calendar(prices)
    fill_window = cumulative_window(date_asc_window())

    def forward_fill(column: str) -> Column:
        return F.last(F.expr(f"IF(close > 0, {column}, NULL)"), ignorenulls=True).over(
            fill_window
        )

    return (
        _with_day_numbers(prices, calendar)
        .withColumns(
            {"close_date": forward_fill("date"), "close": forward_fill("close")}
        )
        .selectExpr(
            "stock_code",
            "close",
            "close_date",
            "posexplode(sequence(day_no, coalesce(next_day_no - 1, day_no))) AS (age, day_no)",
        )
        .join(calendar, "day_no")
        .selectExpr(*BAR_KEY, "close", "close_date", "age = 0 AS has_bar")
    )


def find_stale_instruments(
    stocks: DataFrame, prices: DataFrame, listings: DataFrame, today: date
) -> DataFrame:
    """Find instruments with no bar on or after ``today``, with their lag in calendar days and market days."""
    calendar = build_market_calendar(prices).filter(f"date <= DATE '{today}'")
    latest_dates = prices.groupBy(F.expr("stock_code AS code")).agg(
        F.expr("max(date) AS date")
    )
    return (
        stocks.select("code")
        .join(latest_dates, "code", "left")
        .filter(f"date IS NULL OR date < DATE '{today}'")
        .join(listings.selectExpr("code", "true AS listed").distinct(), "code", "left")
        .join(calendar, "date", "left")
        .withColumn("last_day_no", calendar.agg(F.max("day_no")).scalar())
        .selectExpr(
            "code",
            "date AS latest_date",
            f"datediff(DATE '{today}', date) AS days_behind",
            "bigint(last_day_no - day_no) AS market_days_behind",
            "coalesce(listed, false) AS listed",
        )
    )
