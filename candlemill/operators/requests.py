"""Batch processing of a log of price history requests.

Each request has an instrument ``code`` and a number of ``days`` as a string. One popular instrument can account for a
large share of requests, so results are computed once per distinct query and joined back to the requests with a
skew-aware join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.display import format_title
from candlemill.functions.time import cumulative_window
from candlemill.operators.history import (
    DEFAULT_DAYS,
    MAX_DAYS,
    MIN_DAYS,
    SMA_COLUMNS,
    build_sma_columns,
    build_latest_sum_aggregates,
)
from candlemill.operators.joins import skew_join
from candlemill.scratch import freeze

OK, UNKNOWN_CODE, BAD_RANGE = 200, 404, 422


def parse_requested_days() -> Column:
    """Parse ``days`` as an integer, returning `DEFAULT_DAYS` if missing and null if malformed or out of range."""
    parsed_days = "try_cast(days AS INT)"
    return F.expr(
        f"""CASE WHEN days IS NULL THEN {DEFAULT_DAYS}
                 WHEN days NOT RLIKE r'\\A0*[0-9]{{1,9}}\\z' THEN NULL
                 WHEN {parsed_days} BETWEEN {MIN_DAYS} AND {MAX_DAYS} THEN {parsed_days} END"""
    )


def _status_column() -> Column:
    return F.expr(
        f"CASE WHEN days_used IS NULL THEN {BAD_RANGE} WHEN found THEN {OK} ELSE {UNKNOWN_CODE} END"
    )


def with_instrument_details(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add a ``found`` flag and the instrument's ``name`` and ``type``, matching exactly on ``code``."""
    instruments = stocks.selectExpr("code", "true AS found", "name", "type")
    return skew_join(requests, instruments, ["code"]).fillna({"found": False})


def with_status(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add the HTTP ``status`` of each request. An invalid range takes precedence over an unknown code."""
    enriched_requests = with_instrument_details(requests, stocks).withColumn(
        "days_used", parse_requested_days()
    )
    return enriched_requests.select(*requests.columns, _status_column().alias("status"))


def answer_requests(
    requests: DataFrame, stocks: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the status and a price history summary for each distinct request."""
    parsed_requests = requests.withColumn(
        "days_used", parse_requested_days()
    ).selectExpr(
        "request_id",
        "code",
        "days_used",
        "date_sub(CAST(requested_at AS DATE), days_used) AS start",
    )
    queries = (
        parsed_requests.filter("start IS NOT NULL")
        .select("code", "start")
        .distinct()
        .join(stocks.selectExpr("code", "name", "true AS found"), "code")
    )
    summaries = freeze(_summarize_histories(queries, prices))
    return skew_join(
        parsed_requests.distinct(), summaries, ["code", "start"], like=parsed_requests
    ).select(
        "request_id",
        _status_column().alias("status"),
        F.expr("IF(found, days_used, NULL) AS days_used"),
        "name",
        "bar_count",
        "first_date",
        "last_date",
        "close",
        *SMA_COLUMNS,
    )


def _summarize_histories(queries: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize the bars on or after ``start`` for each (``code``, ``start``) query.

    Queries are unioned with the bars and sorted newest first, so the bars preceding a query row are exactly its
    history. Running aggregates then resolve all queries in a single pass, without joining queries to bars.
    """
    bars = prices.selectExpr("stock_code AS code", "date", "close")
    running_window = cumulative_window(
        Window.partitionBy("code").orderBy(F.desc("day"), F.asc_nulls_first("start"))
    )
    aggregates = {
        "first_date": F.min("date"),
        "last_date": F.max("date"),
        "last_close": F.max_by("close", "date"),
        **build_latest_sum_aggregates(),
    }
    return (
        bars.unionByName(queries, allowMissingColumns=True)
        .withColumn("day", F.coalesce("date", "start"))
        .withColumn("recency", F.count("date").over(running_window))
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("start IS NOT NULL")
        .select(
            *queries.columns,
            F.expr("recency AS bar_count"),
            "first_date",
            "last_date",
            F.expr("last_close AS close"),
            *build_sma_columns(),
        )
    )


def get_requested_ranges(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per stored instrument and distinct valid ``days`` value requested for it."""
    ranges = (
        requests.select("code", parse_requested_days().alias("days"))
        .filter("days IS NOT NULL")
        .distinct()
    )
    return ranges.join(stocks, "code")


def get_quotes_as_of_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest bar stored as of each distinct request, with its age in days."""
    dated_requests = requests.selectExpr(
        "request_id", "code", "requested_at", "CAST(requested_at AS DATE) AS day"
    )
    quote_intervals = freeze(
        _build_quote_intervals(dated_requests.select("code", "day").distinct(), prices)
    )
    return (
        skew_join(
            dated_requests.distinct(),
            quote_intervals,
            ["code", "day"],
            "inner",
            like=dated_requests,
        )
        .filter("since <= requested_at AND (until IS NULL OR requested_at < until)")
        .selectExpr(
            "request_id",
            "code",
            "quote_date",
            "close",
            "datediff(day, quote_date) AS age_days",
        )
    )


def _build_quote_intervals(request_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Split each (``code``, ``day``) into [``since``, ``until``) intervals during which the latest bar is constant.

    Start-of-day timestamps are unioned and sorted with the bars' creation timestamps, so a single pass finds all
    intervals. A day usually has one or two.
    """
    stored = prices.filter("created_at IS NOT NULL").selectExpr(
        "stock_code code", "created_at since", "date", "close"
    )
    time_window = Window.partitionBy("code").orderBy(
        "since", F.desc_nulls_first("date")
    )
    aggregates = {
        "day": F.max("day"),
        "quote_date": F.max("date"),
        "close": F.max_by("close", "date"),
    }
    return (
        stored.unionByName(
            request_days.selectExpr("*", "CAST(day AS TIMESTAMP_NTZ) AS since"),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: aggregate.over(cumulative_window(time_window))
                for name, aggregate in aggregates.items()
            }
        )
        .filter("date IS NULL OR date = quote_date AND day = CAST(since AS DATE)")
        .select(
            "code",
            "day",
            "since",
            F.lead("since").over(time_window).alias("until"),
            "quote_date",
            "close",
        )
    )


def resolve_names(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each requested code with its name and chart title. The name falls back to the code if unknown."""
    request_counts = requests.groupBy("code").agg(
        F.expr("count(DISTINCT request_id) AS request_count")
    )
    counts_with_names = request_counts.join(
        stocks.selectExpr("code", "true AS found", "name"), "code", "left"
    )
    return (
        counts_with_names.fillna({"found": False})
        .withColumn("name", F.coalesce("name", "code"))
        .select(
            "code",
            "found",
            "name",
            format_title("name", "code").alias("title"),
            "request_count",
        )
    )


def find_frequent_codes(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find codes that account for at least ``min_share`` of the logged rows, with their estimated counts.

    A single pass builds a frequent-items sketch per partition, and only the sketches are shuffled. They are sized to
    keep the error below 10% of ``min_share``, and the threshold is set at 90% of it. As a result, no frequent code is
    missed, and no code below 80% of ``min_share`` is included.
    """
    threshold = 0.9 * min_share
    sketch = (
        f"approx_top_k(code, {int(2 / min_share)}, {int(40 / min_share)}) AS leaders"
    )
    return (
        requests.selectExpr(sketch, "count(*) AS total")
        .selectExpr("inline(leaders)", "total")
        .filter(f"count >= {threshold}D * total")
        .selectExpr("item AS code", "count AS request_estimate")
    )
