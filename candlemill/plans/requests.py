"""Queries over the log of history requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import history, requests
from candlemill.plans.defaults import TODAY
from candlemill.sources import documents
from candlemill.sources.inputs import read_table, read_tables


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status and a price history summary for each request."""
    return requests.answer_requests(
        *read_tables(spark, data_dir, "history_requests", "stocks", "stock_prices")
    )


def serve_history_documents(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the JSON history document for each requested instrument and range, then parse it as a client would."""
    request_log, stocks, prices = read_tables(
        spark, data_dir, "history_requests", "stocks", "stock_prices"
    )
    ranges = requests.get_requested_ranges(request_log, stocks)
    num_partitions = history.estimate_range_partitions(prices, ranges)
    bars = history.compute_requested_histories(prices, ranges, today, num_partitions)
    history_docs = documents.build_history_documents(
        ranges, bars, "days", tasks=num_partitions
    )
    parsed = history_docs.select(
        "days",
        F.inline(
            F.array(F.from_json(documents.history_json(), documents.HISTORY_SCHEMA))
        ),
    )
    return parsed.selectExpr(
        "stock.code", "days", "stock.name", "stock.type", "count AS bar_count", "data"
    )


def lookup_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching instrument, if any, for each request."""
    request_log, stocks = read_tables(spark, data_dir, "history_requests", "stocks")
    return requests.with_instrument_details(
        request_log.select("code", "request_id").distinct(), stocks
    )


def quote_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar stored as of each request's timestamp."""
    return requests.get_quotes_as_of_requests(
        *read_tables(spark, data_dir, "history_requests", "stock_prices")
    )


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, chart title and request count for each requested code."""
    return requests.resolve_names(
        *read_tables(spark, data_dir, "history_requests", "stocks")
    )


def approx_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that account for at least 1% of all requests."""
    return requests.find_frequent_codes(read_table(spark, data_dir, "history_requests"))
