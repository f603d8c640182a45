"""Streaming ingestion of raw provider responses into the price table, live quotes and alerts.

Corrections can arrive arbitrarily late, so no watermark is safe. Instead, each stream uses a table as its state and
applies micro-batches with an idempotent, order-independent merge. All rows of a fetch must arrive in the same file
drop.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from candlemill.filesystem import read_marker, write_marker
from candlemill.functions.time import date_desc_window
from candlemill.jobs.collector import (
    FETCH_REPORTS,
    load_staged_days,
    register_instruments,
)
from candlemill.operators.fetches import (
    get_accepted_bars,
    summarize_fetches,
    extract_daily_rows,
)
from candlemill.operators.snapshot import get_latest_bars, with_change
from candlemill.schemas import BAR_KEY, PRICE_TYPE, RAW_BARS_SCHEMA, build_schema
from candlemill.scratch import staged
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_hash
from candlemill.streaming.landing import LandingZone

_QUOTE_BAR_SCHEMA = build_schema(
    date=DateType(), run_at=TimestampNTZType(), close=PRICE_TYPE, volume=LongType()
)

LIVE_QUOTES = TableSpec(
    "live_quotes",
    build_schema(
        stock_code=StringType(),
        latest_date=DateType(),
        latest_close=PRICE_TYPE,
        latest_volume=LongType(),
        prev_close=PRICE_TYPE,
        change_percent=DecimalType(20, 2),
        bars=ArrayType(_QUOTE_BAR_SCHEMA),
    ),
    ("stock_code",),
    partition_by_hash("stock_code"),
)


def stream_price_refresh(
    store: Store, landing: LandingZone, listings: DataFrame, load_time: datetime
) -> StreamingQuery:
    """Register the listings, then upsert each micro-batch into the price table and write its fetch reports."""
    register_instruments(store, listings, load_time)

    def process_batch(raw_bars: DataFrame) -> None:
        with staged(extract_daily_rows(raw_bars)) as daily_rows:
            load_staged_days(store, listings, daily_rows)
            store.table(FETCH_REPORTS).merge(summarize_fetches(daily_rows, listings))

    return landing.start(
        landing.read(store.spark, RAW_BARS_SCHEMA),
        store,
        "price_refresh",
        process_batch,
    )


def stream_quotes(
    store: Store, landing: LandingZone, listings: DataFrame, prices: DataFrame
) -> StreamingQuery:
    """Start a stream that maintains `LIVE_QUOTES`, seeded from the bars in ``prices``.

    Bars are never deleted, so an older bar can never become one of an instrument's latest two. The state therefore only
    needs those two bars and their run timestamps.
    """
    table = store.table(LIVE_QUOTES)
    # Only the marker file confirms that seeding finished: an interrupted write may leave the table partially populated.
    if read_marker(store.spark, f"{table.path}_seeded") is None:
        seed_bars = prices.withColumn("run_at", F.expr("CAST(NULL AS TIMESTAMP_NTZ)"))
        table.replace(
            _merge_quotes(table.create().read(), get_latest_bars(seed_bars, 2))
        )
        write_marker(store.spark, f"{table.path}_seeded", "")

    def process_batch(raw_bars: DataFrame) -> None:
        date_rank = F.dense_rank().over(date_desc_window()).alias("recency")
        table.revise(
            get_accepted_bars(raw_bars, listings)
            .select("*", date_rank)
            .filter("recency <= 2"),
            _merge_quotes,
        )

    return landing.start(
        landing.read(store.spark, RAW_BARS_SCHEMA),
        store,
        LIVE_QUOTES.name,
        process_batch,
    )


def _merge_quotes(quotes: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    stored_bars = quotes.selectExpr("stock_code", "inline(bars)")
    return _build_quotes(
        stored_bars.union(incoming_bars.select(*stored_bars.columns))
        .repartition("stock_code")
        .groupBy(*BAR_KEY)
        .agg(F.expr("max(struct(run_at, close, volume)) AS newest"))
        .select(*BAR_KEY, "newest.*")
    )


def _build_quotes(bars: DataFrame) -> DataFrame:
    bars_desc_sql = (
        f"sort_array(collect_list(struct({', '.join(_QUOTE_BAR_SCHEMA.names)})), false)"
    )
    return with_change(
        get_latest_bars(bars, 2)
        .groupBy("stock_code")
        .agg(F.expr(f"{bars_desc_sql} AS bars"))
        .selectExpr(
            "*",
            "bars[0].date AS latest_date",
            "bars[0].close AS latest_close",
            "bars[0].volume AS latest_volume",
            "get(bars, 1).close AS prev_close",
        )
    )


def live_quotes(store: Store) -> DataFrame:
    """Read the current quotes written by `stream_quotes`."""
    return store.table(LIVE_QUOTES).read().drop("bars")
