"""Collect, maintain and query daily market data.

Commands exit with 0 on success, even if some fetches or files were rejected, and with 1 on failure.
"""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.errors import ConstraintError, InvalidRangeError, UnknownInstrumentError
from candlemill.jobs import collector, maintenance, publish, refresh
from candlemill.operators import history, quality, snapshot
from candlemill.operators.instruments import validate_listings, create_listings
from candlemill.plans.catalog import all_queries
from candlemill.schemas import BAR_KEY
from candlemill.session import build_session
from candlemill.sources.bar_files import read_export_folder
from candlemill.sources.database import Database, read_database, sqlite_database
from candlemill.sources.inputs import read_input, read_stored_tables
from candlemill.sources.provider import fetch_bars
from candlemill.sources.store import Store
from candlemill.sources.table import DEFAULT_SHARDS
from candlemill.sources.watchlist import DEFAULT_WATCHLIST
from candlemill.streaming import alerts, averages, instruments, monitors, prices
from candlemill.streaming.landing import LandingZone

log = logging.getLogger("candlemill")

STREAMS = (
    "prices",
    "quotes",
    "alerts",
    "ingest-counts",
    "averages",
    "instruments",
    "request-traffic",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ConstraintError, InvalidRangeError, UnknownInstrumentError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def _run_collect(spark: SparkSession, args: Namespace) -> None:
    """Register the listed instruments and load their bars."""
    store = _open_store(spark, args)
    listings = _load_listings(spark, args)
    run_at = args.run_at or _utc_now()
    collector.collect(
        store, listings, _load_raw_bars(store, listings, args, run_at), run_at
    )
    _show_fetch_summary(store)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Process one scheduled run, or all pending runs, with retries."""
    store = _open_store(spark, args)
    listings = _load_listings(spark, args)
    run_at = args.run_at or _utc_now()
    retry_policy = refresh.RetryPolicy(args.retries, args.retry_delay)
    if args.provider:
        provider = pkgutil.resolve_name(args.provider)
        refresh.fetch_and_refresh(
            store, listings, lambda: provider, run_at, retry_policy, args.parallel_calls
        )
    elif args.run_at:
        refresh.refresh_run(
            store,
            listings,
            _load_raw_bars(store, listings, args, run_at),
            run_at,
            retry_policy,
        )
    else:
        refresh.refresh_pending_runs(
            store, listings, _load_raw_bars(store, listings, args, run_at), retry_policy
        )
    _show_fetch_summary(store)
    store.table(refresh.RUN_LEDGER).read().orderBy("run_at", ascending=False).show()


def _run_load_files(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports, accepting or rejecting each file as a whole."""
    store = _open_store(spark, args)
    files = (
        read_export_folder(spark, args.folder)
        if args.folder
        else read_input(spark, "bar_files", args.files)
    )
    collector.load_files(store, files)
    aggregations = {"*": "count", "stored_bars": "sum", "superseded_bars": "sum"}
    store.table(collector.FILE_REPORTS).read().groupBy("status").agg(
        aggregations
    ).show()


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy existing instrument and price tables into a store."""
    store = _open_store(spark, args)
    if args.jdbc_url:
        maintenance.migrate(store, *read_database(spark, args.jdbc_url))
    else:
        maintenance.migrate(store, *read_stored_tables(spark, args.data))
    quality.compute_totals_by_month(store.prices()).orderBy(
        "month", ascending=False
    ).show()


def _run_delist(spark: SparkSession, args: Namespace) -> None:
    """Delete instruments and their bars."""
    maintenance.cascade_delete(
        _open_store(spark, args), read_input(spark, "delistings", args.delistings)
    )


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine raw rows that fail validation."""
    quarantined = maintenance.quarantine_invalid_rows(
        _open_store(spark, args), read_input(spark, "raw_bars", args.raw_bars)
    )
    quarantined.selectExpr("explode(rules) AS rule").groupBy("rule").count().show()


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Refresh the snapshot table, moving averages and JSON documents."""
    publish.publish_all(_open_store(spark, args), args.documents, args.today, args.days)


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Upsert the stored instruments and bars into a serving database, and delete the delisted ones."""
    store = _open_store(spark, args)
    database = (
        sqlite_database(args.sqlite)
        if args.sqlite
        else Database(pkgutil.resolve_name(args.connect))
    )
    publish.sync_store(store, database, args.since).groupBy("status").count().show()


def _run_snapshot(spark: SparkSession, args: Namespace) -> None:
    """List every instrument with its latest quote."""
    store = _open_store(spark, args)
    _write_or_show(
        snapshot.market_snapshot(store.stocks(), store.prices()).orderBy("position"),
        args,
    )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """List trailing bars with their moving averages."""
    store = _open_store(spark, args)
    recent_prices = store.prices(since=history.get_history_start(args.today, args.days))
    _write_or_show(
        history.get_price_history(
            store.stocks(), recent_prices, args.today, args.days, args.code
        ).orderBy(*BAR_KEY),
        args,
    )


def _run_document(spark: SparkSession, args: Namespace) -> None:
    """Print one instrument's JSON history document for a date range."""
    print(
        publish.build_history_document(
            _open_store(spark, args), args.code, args.today, args.days
        )
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a landing folder."""
    store = _open_store(spark, args).ensure_tables()
    landing = LandingZone(args.landing, args.interval)
    match args.job:
        case "prices":
            query = prices.stream_price_refresh(
                store, landing, _load_listings(spark, args), _utc_now()
            )
        case "quotes":
            query = prices.stream_quotes(
                store, landing, _load_listings(spark, args), store.prices()
            )
        case "alerts":
            query = alerts.stream_price_alerts(store, landing)
        case "ingest-counts":
            query = monitors.stream_ingest_monitor(store, landing)
        case "averages":
            query = averages.stream_moving_averages(store, landing)
        case "instruments":
            query = instruments.stream_instrument_updates(store, landing)
        case "request-traffic":
            query = monitors.stream_request_traffic(store, landing)
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.shards)


def _load_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.listings:
        return read_input(spark, "listings", args.listings)
    return create_listings(spark, DEFAULT_WATCHLIST)


def _load_raw_bars(
    store: Store, listings: DataFrame, args: Namespace, run_at: datetime
) -> DataFrame:
    if args.raw_bars:
        return read_input(store.spark, "raw_bars", args.raw_bars)
    validate_listings(listings)
    folder = refresh.get_landing_folder(store, run_at)
    return fetch_bars(
        listings,
        pkgutil.resolve_name(args.provider),
        run_at,
        folder,
        args.parallel_calls,
    )


def _show_fetch_summary(store: Store) -> None:
    reports = store.table(collector.FETCH_REPORTS).read()
    reports.groupBy("run_at", "status").count().orderBy(
        "run_at", "status", ascending=False
    ).show()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "collect",
        _run_collect,
        _add_store_options,
        _add_listings_option,
        _add_raw_bar_options,
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        _add_store_options,
        _add_listings_option,
        _add_raw_bar_options,
    )
    refresh_parser.add_argument(
        "--retries",
        type=int,
        default=refresh.RetryPolicy.times,
        help="after the first attempt",
    )
    refresh_parser.add_argument(
        "--retry-delay",
        type=float,
        default=refresh.RetryPolicy.delay_seconds,
        help="in seconds",
    )

    files_group = add_command(
        "load-files", _run_load_files, _add_store_options
    ).add_mutually_exclusive_group(required=True)
    files_group.add_argument("--folder", help="a folder of <code>.csv files")
    files_group.add_argument("--files", help="a Parquet table with one row per file")

    source_group = add_command(
        "migrate", _run_migrate, _add_store_options
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="a folder with stocks.parquet and stock_prices.parquet"
    )
    source_group.add_argument(
        "--jdbc-url", help="a database with the tables stocks and stock_prices"
    )

    add_command("delist", _run_delist, _add_store_options).add_argument(
        "--delistings", required=True, help="a Parquet table"
    )
    add_command("quarantine", _run_quarantine, _add_store_options).add_argument(
        "--raw-bars", required=True, help="a Parquet table"
    )

    publish_parser = add_command(
        "publish", _run_publish, _add_store_options, _add_range_options
    )
    publish_parser.add_argument(
        "--documents", required=True, help="the folder for the JSON documents"
    )

    sync_parser = add_command("sync", _run_sync, _add_store_options)
    sync_parser.add_argument(
        "--since", type=date.fromisoformat, help="send only the bars from this day on"
    )
    target_group = sync_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--connect",
        metavar="MODULE:FUNCTION",
        help="opens a DB-API connection to PostgreSQL",
    )
    target_group.add_argument("--sqlite", help="a SQLite file")

    add_command("snapshot", _run_snapshot, _add_store_options, _add_output_options)

    history_parser = add_command(
        "history",
        _run_history,
        _add_store_options,
        _add_range_options,
        _add_output_options,
    )
    history_parser.add_argument(
        "--code", action="append", help="may be repeated; by default all instruments"
    )

    add_command(
        "document", _run_document, _add_store_options, _add_range_options
    ).add_argument("--code", required=True)

    stream_parser = add_command(
        "stream", _run_stream, _add_store_options, _add_listings_option
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="the folder that the drops land in"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running, such as '1 minute'; by default catch up and stop",
    )

    query_parser = add_command("query", _run_query, _add_output_options)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder with the input tables as <name>.parquet"
    )
    return parser


def _add_store_options(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the root folder of the store")
    parser.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SHARDS,
        help="partitions of a new table of instruments",
    )


def _add_listings_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--listings",
        help="a Parquet table of instruments; by default a small Korean watchlist",
    )


def _add_raw_bar_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--raw-bars", help="a Parquet table of answers that have already landed"
    )
    source_group.add_argument(
        "--provider",
        metavar="MODULE:FUNCTION",
        help="called with a code, a start and an end",
    )
    parser.add_argument(
        "--parallel-calls", type=int, help="the most calls to the provider at a time"
    )
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="when the run started; by default now, in UTC",
    )


def _add_range_options(parser: ArgumentParser) -> None:
    parser.add_argument("--today", type=date.fromisoformat, default=_utc_now().date())
    parser.add_argument(
        "--days",
        type=int,
        default=history.DEFAULT_DAYS,
        help="how far the history reaches back",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    parser.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
