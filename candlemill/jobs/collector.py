"""Ingestion jobs that register the listed instruments and load provider responses or CSV exports."""

import logging
from collections import Counter
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from candlemill.functions.time import timestamp_ntz_literal
from candlemill.operators import fetches, instruments
from candlemill.operators.merge import listing_rule
from candlemill.operators.partitions import estimate_partition_count
from candlemill.schemas import build_schema
from candlemill.scratch import staged, staging
from candlemill.session import run_concurrently
from candlemill.sources import bar_files
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_day, partition_by_month

log = logging.getLogger(__name__)

FETCH_REPORTS = TableSpec(
    "fetch_reports",
    build_schema(
        run_at=TimestampNTZType(),
        code=StringType(),
        status=StringType(),
        row_count=LongType(),
        reason=StringType(),
    ),
    ("run_at", "code"),
    partition_by_day("run_at"),
)

FILE_REPORTS = TableSpec(
    "file_reports",
    build_schema(
        file_id=LongType(),
        received_at=TimestampNTZType(),
        code=StringType(),
        line_count=LongType(),
        status=StringType(),
        stored_bars=LongType(),
        superseded_bars=LongType(),
    ),
    ("received_at", "file_id"),
    partition_by_month("received_at"),
)


def register_instruments(
    store: Store, listings: DataFrame, load_time: datetime
) -> dict[str, int]:
    """Upsert the listed instruments and return the instrument count per list.

    New instruments get ``load_time`` as their ``created_at``. If any entry violates a table constraint,
    `ConstraintError` is raised before anything is written. The write is skipped if nothing has changed.
    """
    store.ensure_tables()
    counts_by_list = instruments.validate_listings(listings)
    deduplicated = instruments.deduplicate_listings(listings)
    changed = deduplicated.join(store.stocks(), deduplicated.columns, "left_anti")
    upserts = changed.withColumn("created_at", timestamp_ntz_literal(load_time))
    store.instrument_table.merge(upserts, listing_rule())
    log.info("instruments per list: %s", counts_by_list)
    return counts_by_list


def load_bars(store: Store, listings: DataFrame, raw_bars: DataFrame) -> Counter[str]:
    """Upsert bars from accepted fetches and return counts by merge outcome. The listings must already be registered."""
    with staged(fetches.extract_daily_rows(raw_bars)) as daily_rows:
        return load_staged_days(store, listings, daily_rows)


def load_staged_days(
    store: Store, listings: DataFrame, daily_rows: DataFrame
) -> Counter[str]:
    """Upsert bars like `load_bars`, from the staged output of `fetches.extract_daily_rows`."""
    num_partitions = estimate_partition_count(store.spark, daily_rows.count())
    incoming_bars = fetches.get_latest_incoming_bars(
        fetches.get_accepted_daily_bars(daily_rows, listings, num_partitions)
    )
    with store.judging(
        incoming_bars, scope=daily_rows.withColumnRenamed("code", "stock_code")
    ) as classified_bars:
        return store.upsert_prices(classified_bars)


def write_fetch_reports(
    store: Store, listings: DataFrame, daily_rows: DataFrame, runs: Collection[datetime]
) -> None:
    """Record each fetch in ``runs`` as stored, empty or failed, using staged `fetches.extract_daily_rows` output."""
    store.table(FETCH_REPORTS).merge(
        fetches.build_ingest_report(daily_rows, listings, runs),
        touched={run.date() for run in runs},
    )


def collect(
    store: Store, listings: DataFrame, raw_bars: DataFrame, load_time: datetime
) -> None:
    """Create missing tables, register the listings and load the raw bars of any number of runs.

    ``raw_bars`` is read once. A failed fetch is reported in `FETCH_REPORTS` and does not fail the job.
    """
    with staging() as stage:
        register = partial(register_instruments, store, listings, load_time)
        _, daily_rows = run_concurrently(
            store.spark, register, lambda: stage(fetches.extract_daily_rows(raw_bars))
        )
        _, runs = run_concurrently(
            store.spark,
            lambda: load_staged_days(store, listings, daily_rows),
            lambda: fetches.list_runs(daily_rows),
        )
        write_fetch_reports(store, listings, daily_rows, runs)


def load_files(store: Store, files: DataFrame) -> None:
    """Upsert bars from valid CSV exports and record each file's status in `FILE_REPORTS`.

    A bar from a valid file is superseded if a file received later, or a run that started later, has the same bar key.
    """
    store.ensure_tables()
    with staging() as stage:
        lines = stage(bar_files.parse_and_validate_lines(files, store.stocks()))
        scope = lines.withColumnRenamed("code", "stock_code")
        with store.judging(
            bar_files.get_latest_file_bars(lines), scope
        ) as classified_bars:
            store.upsert_prices(classified_bars)
            store.table(FILE_REPORTS).merge(
                stage(bar_files.build_file_reports(lines, classified_bars))
            )
