"""Publish tables and documents derived from a store for downstream consumers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from candlemill.jobs.maintenance import DELISTED
from candlemill.operators import history, snapshot
from candlemill.operators.fetches import get_accepted_bars
from candlemill.operators.instruments import validate_listings, deduplicate_listings
from candlemill.operators.reconcile import find_price_changes
from candlemill.schemas import BAR_KEY, PRICE_TYPE, build_schema
from candlemill.scratch import freeze, staged
from candlemill.sources import documents
from candlemill.sources.database import (
    Database,
    delete_from_database,
    upsert_into_database,
)
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_hash, partition_by_month

SNAPSHOT = TableSpec(
    "snapshot",
    build_schema(
        code=StringType(),
        name=StringType(),
        type=StringType(),
        latest_date=DateType(),
        latest_close=PRICE_TYPE,
        latest_volume=LongType(),
        prev_close=PRICE_TYPE,
        change_amount=DecimalType(13, 2),
        change_percent=DecimalType(20, 2),
    ),
    ("code",),
    partition_by_hash("code"),
)

MOVING_AVERAGES = TableSpec(
    "moving_averages",
    build_schema(
        stock_code=StringType(),
        date=DateType(),
        **dict.fromkeys(history.SMA_COLUMNS, PRICE_TYPE)
    ),
    BAR_KEY,
    partition_by_month("date"),
)


def publish_snapshot(store: Store) -> DataFrame:
    """Overwrite `SNAPSHOT` with the latest quote for each stored instrument, and return the table."""
    table = store.table(SNAPSHOT)
    table.replace(snapshot.attach_quotes(store.stocks(), store.prices()))
    return table.read()


def _compute_moving_averages(prices: DataFrame) -> DataFrame:
    averages = history.with_moving_averages(prices.select(*BAR_KEY, "close"))
    return averages.select(*MOVING_AVERAGES.schema.names)


def build_moving_averages(store: Store, prices: DataFrame) -> None:
    """Overwrite `MOVING_AVERAGES` with the averages for every bar, computed from the full price history."""
    store.table(MOVING_AVERAGES).replace(_compute_moving_averages(prices))


def refresh_moving_averages(store: Store, histories: DataFrame) -> DataFrame:
    """Incrementally update `MOVING_AVERAGES` after a load and return the changed rows.

    ``histories`` must contain all bars of every instrument the load may have affected; extra instruments are harmless.
    Only month partitions with new or changed averages are rewritten.
    """
    table = store.table(MOVING_AVERAGES).create()
    recomputed = _compute_moving_averages(histories)
    existing = table.read()
    join_conditions = [recomputed[name] == existing[name] for name in BAR_KEY]
    join_conditions += [
        recomputed[name].eqNullSafe(existing[name]) for name in history.SMA_COLUMNS
    ]
    changed = freeze(recomputed.join(existing, join_conditions, "left_anti"))
    table.merge(changed)
    return changed


def export_snapshot(stocks: DataFrame, prices: DataFrame, folder: str) -> None:
    """Write the market snapshot as JSON under ``folder``, overwriting any previous export."""
    pages = documents.build_snapshot_documents(snapshot.market_snapshot(stocks, prices))
    documents.write_snapshot(pages, folder)


def export_histories(
    stocks: DataFrame,
    prices: DataFrame,
    folder: str,
    today: date,
    days: int = history.DEFAULT_DAYS,
) -> None:
    """Write every instrument's history as JSON under ``folder``, overwriting any previous export."""
    bars = history.with_moving_averages(
        history.filter_trailing_history(prices, today, days)
    )
    documents.write_histories(documents.build_history_documents(stocks, bars), folder)


def build_history_document(
    store: Store, code: str, today: date, days: int = history.DEFAULT_DAYS
) -> str:
    """Return one instrument's ``{stock, count, data}`` document for a date range as a JSON string.

    The scan uses partition pruning on the month and predicate pushdown on the code. Raises `InvalidRangeError` for an
    invalid range (checked first), or `UnknownInstrumentError` for an unknown code.
    """
    recent_prices = store.prices(since=history.get_history_start(today, days))
    instrument = history.lookup_instruments(store.stocks(), [code])
    bars = history.with_moving_averages(
        recent_prices.filter(F.col("stock_code") == code)
    )
    return (
        documents.build_history_documents(instrument, bars)
        .select(documents.history_json())
        .first()[0]
    )


def publish_all(
    store: Store, folder: str, today: date, days: int = history.DEFAULT_DAYS
) -> None:
    """Refresh the snapshot, the moving averages and the documents under ``folder`` from the store."""
    stocks, prices = store.stocks(), store.prices()
    recent_prices = store.prices(since=history.get_history_start(today, days))
    averages_table = store.table(MOVING_AVERAGES).create()
    published_codes = averages_table.read().select("stock_code").distinct()
    with staged(
        published_codes.join(
            stocks.selectExpr("code AS stock_code"), "stock_code", "left_anti"
        )
    ) as orphaned_codes:
        averages_table.delete(orphaned_codes)
    refresh_moving_averages(store, prices)
    quotes = snapshot.order_instruments(publish_snapshot(store))
    documents.write_snapshot(documents.build_snapshot_documents(quotes), folder)
    export_histories(stocks, recent_prices, folder, today, days)


def sync_store(
    store: Store, database: Database, since: date | None = None
) -> DataFrame:
    """Sync the store to a serving database and return the sync status of each stored instrument.

    Delisted instruments are deleted unless they have been relisted. Only bars dated on or after ``since`` are sent.
    """
    delete_from_database(
        database, store.table(DELISTED).read().join(store.stocks(), "code", "left_anti")
    )
    return upsert_into_database(database, store.stocks(), store.prices(since))


def sync_changes(
    database: Database, prices: DataFrame, listings: DataFrame, raw_bars: DataFrame
) -> DataFrame:
    """Apply a load to a database that already contains ``prices``, and return each instrument's sync status.

    Upserts the listed instruments and only the bars that are new or changed.
    """
    validate_listings(listings)
    with staged(
        find_price_changes(prices, get_accepted_bars(raw_bars, listings))
    ) as changes:
        return upsert_into_database(database, deduplicate_listings(listings), changes)
