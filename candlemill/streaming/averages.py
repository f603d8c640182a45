"""Latest moving averages per instrument, computed from a stream of stored bars that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, LongType, StringType

from candlemill.operators.history import (
    SMA_COLUMNS,
    SMA_LENGTHS,
    compute_latest_averages,
)
from candlemill.schemas import BAR_KEY, PRICE_TYPE, STOCK_PRICES_SCHEMA, build_schema
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_hash
from candlemill.streaming.landing import LandingZone

LIVE_AVERAGES = TableSpec(
    "live_averages",
    build_schema(
        stock_code=StringType(),
        date=DateType(),
        close=PRICE_TYPE,
        bar_count=LongType(),
        **dict.fromkeys(SMA_COLUMNS, PRICE_TYPE),
        bars=ArrayType(build_schema(date=DateType(), close=PRICE_TYPE)),
    ),
    ("stock_code",),
    partition_by_hash("stock_code"),
)


def stream_moving_averages(store: Store, landing: LandingZone) -> StreamingQuery:
    """Maintain `LIVE_AVERAGES`. Bars may be duplicated or arbitrarily late; the last close received is used."""
    table = store.table(LIVE_AVERAGES)
    bars = landing.read(store.spark, STOCK_PRICES_SCHEMA).select(*BAR_KEY, "close")
    return landing.start(
        bars,
        store,
        LIVE_AVERAGES.name,
        lambda batch: table.revise(batch, revised_averages),
    )


def revised_averages(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Merge incoming ``bars`` into existing `LIVE_AVERAGES` ``rows`` and recompute the averages.

    Each row's state holds the dates already counted (at most one entry per calendar day) and the closes within the
    longest moving average window.
    """
    stored_bars = rows.selectExpr("stock_code", "inline(bars)", "false AS fresh")
    closes = (
        stored_bars.unionByName(bars.selectExpr(*BAR_KEY, "close", "true AS fresh"))
        .groupBy(*BAR_KEY)
        .agg(
            F.expr(
                "IF(bool_or(fresh), max(close) FILTER (WHERE fresh), max(close)) AS close"
            )
        )
    )
    state_entry_sql = (
        f"struct(date, IF(recency <= {max(SMA_LENGTHS)}, close, NULL) AS close)"
    )
    return compute_latest_averages(
        closes, bars=F.expr(f"sort_array(collect_list({state_entry_sql}))")
    )


def live_averages(store: Store) -> DataFrame:
    """Read the current averages written by `stream_moving_averages`."""
    return store.table(LIVE_AVERAGES).read().drop("bars")
