"""Scheduled refresh job: applies collector runs sequentially, with retries, and records each completed run."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampNTZType

from candlemill.errors import ConstraintError, RetriesExhaustedError
from candlemill.functions.time import timestamp_ntz_literal
from candlemill.jobs.collector import (
    FETCH_REPORTS,
    load_staged_days,
    register_instruments,
    write_fetch_reports,
)
from candlemill.operators.fetches import (
    EMPTY,
    FAILED,
    STORED,
    extract_daily_rows,
    list_runs,
)
from candlemill.operators.merge import CHANGED, INSERTED, UNCHANGED
from candlemill.schemas import build_schema
from candlemill.scratch import staged, staging
from candlemill.sources.provider import Provider, fetch_bars
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_timestamp

log = logging.getLogger(__name__)

CHANGE_TYPES = (INSERTED, CHANGED, UNCHANGED)

RUN_LEDGER = TableSpec(
    "run_ledger",
    build_schema(
        run_at=TimestampNTZType(),
        **dict.fromkeys(CHANGE_TYPES, LongType()),
        table_rows=LongType(),
    ),
    ("run_at",),
    partition_by_timestamp("run_at"),
)

# Final status of each run that fetched from a provider.
RUN_OUTCOMES = TableSpec(
    "run_outcomes",
    build_schema(
        run_at=TimestampNTZType(),
        attempts=IntegerType(),
        succeeded=BooleanType(),
        **{f"{status}_codes": LongType() for status in (STORED, EMPTY, FAILED)},
        table_rows=LongType(),
    ),
    ("run_at",),
    partition_by_timestamp("run_at"),
)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step, and the delay between attempts."""

    times: int = 2
    delay_seconds: float = 300

    def run(self, step: Callable[[], object]) -> int:
        """Run ``step``, retrying on failure, and return the number of attempts.

        A `ConstraintError` is raised immediately, since retrying cannot fix invalid rows.
        """
        for attempt in count(1):
            try:
                step()
                return attempt
            except Exception as error:
                if attempt > self.times or isinstance(error, ConstraintError):
                    raise
                log.warning(
                    "attempt %d of %d failed: %s", attempt, self.times + 1, error
                )
                time.sleep(self.delay_seconds)


def get_landing_folder(store: Store, run_at: datetime) -> str:
    """Return the landing folder for a run's raw provider responses."""
    return f"{store.root}/landing/run-{run_at:%Y%m%dT%H%M%S%f}"


def fetch_and_refresh(
    store: Store,
    listings: DataFrame,
    provider_factory: Callable[[], Provider],
    run_at: datetime,
    retry: RetryPolicy = RetryPolicy(),
    parallel_calls: int | None = None,
) -> None:
    """Fetch and load one scheduled run, and record its outcome in `RUN_OUTCOMES`.

    Each attempt creates the tables, registers the listings, gets a provider from ``provider_factory``, fetches and
    upserts. A failure during the fetch lands no data, so the next attempt fetches again. Once retries are exhausted the
    run fails permanently: this call and any later one raise `RetriesExhaustedError`. Other runs are not blocked.
    """
    outcomes = store.table(RUN_OUTCOMES).create()
    run_filter = F.col("run_at") == timestamp_ntz_literal(run_at)
    if previous_outcome := outcomes.read(run_filter).first():
        if previous_outcome.succeeded:
            return
        raise RetriesExhaustedError(f"run {run_at} was given up before")

    def fetch_and_load() -> None:
        register_instruments(store, listings, run_at)
        raw = fetch_bars(
            listings,
            provider_factory(),
            run_at,
            get_landing_folder(store, run_at),
            parallel_calls,
        )
        with staged(extract_daily_rows(raw)) as daily_rows:
            _apply_run(store, listings, daily_rows, run_at)
            write_fetch_reports(store, listings, daily_rows, [run_at])

    def record_outcome(attempts: int, succeeded: bool) -> None:
        reports = (
            store.table(FETCH_REPORTS)
            .read_partitions([run_at.date()])
            .filter(run_filter & F.lit(succeeded))
        )
        count_exprs = [
            f"count_if(status = '{status}') AS {status}_codes"
            for status in (STORED, EMPTY, FAILED)
        ]
        metrics = {
            "attempts": attempts,
            "succeeded": succeeded,
            "table_rows": store.price_totals().bars,
        }
        outcomes.replace_partitions(
            _build_run_record(reports.selectExpr(*count_exprs), run_at, metrics)
        )

    try:
        attempts = retry.run(fetch_and_load)
    except ConstraintError:
        raise
    except Exception as error:
        record_outcome(retry.times + 1, succeeded=False)
        raise RetriesExhaustedError(
            f"run {run_at} was given up after {retry.times + 1} attempts"
        ) from error
    record_outcome(attempts, succeeded=True)


def refresh_run(
    store: Store,
    listings: DataFrame,
    raw: DataFrame,
    run_at: datetime,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Apply the run that started at ``run_at``, unless it is already applied, and return `RUN_LEDGER`.

    This is the scheduler's entry point, called once per run. The run is recorded even if it has no raw bars.
    """
    return _refresh_runs(store, listings, raw, {run_at}, retry)


def refresh_pending_runs(
    store: Store,
    listings: DataFrame,
    raw: DataFrame,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Apply every pending run in ``raw``, oldest first, and return `RUN_LEDGER`."""
    return _refresh_runs(store, listings, raw, list_runs(raw), retry)


def _refresh_runs(
    store: Store,
    listings: DataFrame,
    raw: DataFrame,
    runs: set[datetime],
    retry: RetryPolicy,
) -> DataFrame:
    ledger = store.table(RUN_LEDGER).create()
    pending = sorted(runs - list_runs(ledger.read()))
    unreported = runs - list_runs(store.table(FETCH_REPORTS).create().read())
    with staging() as stage:
        # Stage lazily so the responses for all these runs are read once, by the first step that needs them.
        responses = raw.filter(
            F.col("run_at").isin(
                [timestamp_ntz_literal(run) for run in {*pending, *unreported}]
            )
        )
        get_daily_rows = cache(lambda: stage(extract_daily_rows(responses), "run_at"))
        if pending:
            retry.run(lambda: register_instruments(store, listings, pending[0]))
        for run_at in pending:
            retry.run(
                lambda run_at=run_at: _apply_run(
                    store, listings, get_daily_rows(), run_at
                )
            )
        if unreported:
            retry.run(
                lambda: write_fetch_reports(
                    store, listings, get_daily_rows(), unreported
                )
            )
    return ledger.read()


def _apply_run(
    store: Store, listings: DataFrame, daily_rows: DataFrame, run_at: datetime
) -> None:
    """Load one run and record it in the ledger. Restarting an interrupted run produces the same counts."""
    changes = load_staged_days(
        store,
        listings,
        daily_rows.filter(F.col("run_at") == timestamp_ntz_literal(run_at)),
    )
    counts = {change_type: changes[change_type] for change_type in CHANGE_TYPES} | {
        "table_rows": store.price_totals().bars
    }
    store.table(RUN_LEDGER).replace_partitions(
        _build_run_record(store.spark.range(1, numPartitions=1), run_at, counts)
    )
    log.info("run %s is done: %s", run_at, counts)


def _build_run_record(
    df: DataFrame, run_at: datetime, values: dict[str, object]
) -> DataFrame:
    return df.withColumns(
        {"run_at": timestamp_ntz_literal(run_at)}
        | {name: F.lit(value) for name, value in values.items()}
    )
