"""Tests for loading bars into a store: upserts, rejected fetches, retries and restarts."""

import math
from datetime import date

import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from candlemill import schemas
from candlemill.errors import (
    ConstraintError,
    ProviderOutageError,
    RetriesExhaustedError,
)
from candlemill.jobs import collector, refresh
from candlemill.operators import fetches, joins
from candlemill.operators.instruments import split_orphans
from candlemill.plans.sandbox import create_empty_store
from candlemill.sources.bar_files import read_export_folder
from candlemill.sources.store import Store
from candlemill.sources.table import Table
from tests import builders
from tests.builders import (
    FEB,
    JAN,
    MAR,
    RUN_1,
    RUN_2,
    RUN_3,
    STORED_AT,
    read_closes,
    data_files,
    listings,
    raw_bars,
)

NO_DELAY_RETRY = refresh.RetryPolicy(delay_seconds=0)


def test_each_fetch_is_stored_atomically(spark, store):
    builders.insert_prices(
        store, {"A": {JAN: 10, FEB: 11}} | {code: {JAN: 10} for code in "BDEF"}
    )
    responses = {
        "A": [(FEB, 12), (MAR, 13)],
        "B": [(JAN, math.nan)],
        "C": [(JAN, 1), (JAN, 2)],
        "D": [(JAN, 11), (FEB, 1e10), (FEB, 12)],
        "F": "timed out",
        "UNLISTED": [(JAN, 1)],
    }
    collect_args = (
        store,
        listings(spark, "ABCDEF"),
        raw_bars(spark, RUN_1, responses),
        RUN_1,
    )

    collector.collect(*collect_args)

    unchanged = {code: {JAN: 10} for code in "DEF"}
    assert (
        read_closes(store)
        == {"A": {JAN: 10, FEB: 12, MAR: 13}, "B": {JAN: None}, "C": {JAN: 2}}
        | unchanged
    )
    bars = {(bar.stock_code, bar.date): bar for bar in store.prices().collect()}
    assert (bars["A", FEB].id, bars["A", FEB].created_at) == (2, STORED_AT)
    assert bars["A", MAR].created_at == RUN_1

    collector.collect(*collect_args)

    assert sorted(store.prices().collect()) == sorted(bars.values())
    assert sorted(
        store.table(collector.FETCH_REPORTS).read().drop("run_at").collect()
    ) == [
        ("A", "stored", 2, None),
        ("B", "stored", 1, None),
        ("C", "stored", 2, None),
        ("D", "failed", 0, "bad_open"),
        ("E", "empty", 0, None),
        ("F", "failed", 0, "provider_error: timed out"),
    ]


provider_responses = st.fixed_dictionaries(
    {
        code: st.lists(
            st.tuples(
                st.sampled_from([JAN, FEB, MAR]),
                st.sampled_from([1, 2, 3, 4, math.inf]),
            ),
            max_size=4,
        )
        for code in "ABCDEFGH"
    }
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    answers=st.tuples(provider_responses, provider_responses),
    order=st.permutations([0, 1, 0]),
)
def test_loading_runs_in_any_order_matches_sequential_upserts(spark, answers, order):
    store = create_empty_store(spark)
    run_times = [RUN_1, RUN_2]

    for run_index in order:
        collector.load_bars(
            store,
            listings(spark, answers[run_index]),
            raw_bars(spark, run_times[run_index], answers[run_index]),
        )

    expected = {}
    for code, bars in [*answers[0].items(), *answers[1].items()]:
        if bars and all(math.isfinite(close) for _, close in bars):
            expected.setdefault(code, {}).update(bars)
    assert read_closes(store) == expected


def test_corrections_respect_730_day_lookback_and_preserve_other_partitions(
    spark, store
):
    before_cutoff = date(2022, 3, 1)
    cutoff = date(2022, 3, 2)
    builders.insert_prices(store, {"A": {before_cutoff: 1, cutoff: 1, JAN: 1}})
    january_files = data_files(f"{store.price_table.path}/month=2024-01-01")

    collector.load_bars(
        store,
        listings(spark, "A"),
        raw_bars(spark, RUN_1, {"A": [(before_cutoff, math.inf), (cutoff, 2)]}),
    )

    assert read_closes(store) == {"A": {before_cutoff: 1, cutoff: 2, JAN: 1}}
    assert january_files and january_files <= data_files(store.root)


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["few changes", "many changes"]
)
def test_only_partitions_with_inserts_or_updates_are_rewritten(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}, "B": {FEB: 7}})
    january_files = data_files(f"{store.price_table.path}/month=2024-01-01")
    load_args = (
        store,
        listings(spark, "A"),
        raw_bars(spark, RUN_1, {"A": [(JAN, 1), (FEB, 3), (MAR, 4)]}),
    )

    upsert_counts = collector.load_bars(*load_args)
    files = data_files(store.root)

    assert (
        collector.load_bars(*load_args)
        == upsert_counts
        == {"unchanged": 1, "changed": 1, "inserted": 1}
    )
    assert january_files <= files == data_files(store.root)
    assert read_closes(store) == {"A": {JAN: 1, FEB: 3, MAR: 4}, "B": {FEB: 7}}


def test_unchanged_bar_values_are_not_staged(spark, store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    raw_df = raw_bars(spark, RUN_1, {"A": [(JAN, 1), (FEB, 3)]})
    incoming_df = fetches.get_latest_incoming_bars(
        fetches.get_accepted_bars(raw_df, listings(spark, "A"))
    )

    with store.judging(incoming_df, scope=incoming_df) as classified_df:
        staged = sorted(
            classified_df.select(
                "date", "effect", "id", "close", "volume", "source_at"
            ).collect()
        )

    assert staged == [
        (JAN, "unchanged", None, None, None, RUN_1),
        (FEB, "changed", 2, 3, 100, RUN_1),
    ]


def test_load_scans_raw_rows_once_for_both_bars_and_report(spark, store):
    raw_df = raw_bars(spark, RUN_1, {"A": [(JAN, 1)] * 5000, "B": "timed out"})
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    collector.collect(
        store,
        listings(spark, "AB"),
        raw_df.mapInArrow(count_rows, raw_df.schema),
        RUN_1,
    )

    assert rows_read.value == 5001


def test_registration_prefers_index_listing_and_is_idempotent(spark, store):
    builders.insert_prices(store, {"A": []})
    rows = [
        (1, "A", "as index", "index"),
        (2, "A", "as stock", "stock"),
        (3, "B", "untyped", None),
    ]
    listings_df = builders.make_df(spark, schemas.LISTINGS_SCHEMA, rows)

    assert collector.register_instruments(store, listings_df, RUN_1) == {
        "index": 1,
        "stock": 2,
    }
    files = data_files(store.root)
    collector.register_instruments(store, listings_df, RUN_2)

    assert sorted(store.stocks().collect()) == [
        ("A", "as index", "index", STORED_AT),
        ("B", "untyped", "stock", RUN_1),
    ]
    assert data_files(store.root) == files


def test_overlong_listing_name_fails_job_even_if_superseded(spark, store):
    listings_df = builders.make_df(
        spark,
        schemas.LISTINGS_SCHEMA,
        [(1, "A", "n" * 101, "stock"), (2, "A", "fine", "stock")],
    )

    with pytest.raises(ConstraintError, match="listing 1: long_name"):
        collector.collect(
            store, listings_df, raw_bars(spark, RUN_1, {"A": [(JAN, 1)]}), RUN_1
        )

    assert not data_files(store.root)


def test_split_orphans_assigns_each_row_to_exactly_one_output(spark):
    raw_df = raw_bars(
        spark, RUN_1, {code: [(JAN, 1), (FEB, 2)] for code in ["A", "B", "a", "B "]}
    )

    matched_df, orphans_df = split_orphans(
        raw_df, builders.stocks(spark, "A"), listings(spark, "BB")
    )

    assert sorted(matched_df.collect() + orphans_df.collect()) == raw_df.collect()
    assert {row.code for row in orphans_df.collect()} == {"a", "B "}


def test_csv_exports_are_parsed_by_header_and_reported(spark, store, tmp_path):
    builders.insert_prices(store, {"007": {JAN: 1}, "B": {JAN: 1}})
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "007.csv").write_text(
        "Close,Date,Volume,Low,High,Open\n2,2024-01-31,,,,\n3,2024-02-29 15:30:00,,,,\n"
    )
    # Synthetic data that simulates a truncated download.
    (export_dir / "B.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-31,2,2,2,2,2\n2024-02-29,3"
    )

    for _ in range(2):
        collector.load_files(store, read_export_folder(spark, str(export_dir)))

    assert read_closes(store) == {"007": {JAN: 2, FEB: 3}, "B": {JAN: 1}}
    assert store.prices().where("id = 1").select("close", "created_at").first() == (
        2,
        STORED_AT,
    )
    assert store.prices().where("created_at IS NULL").isEmpty()
    report_df = (
        store.table(collector.FILE_REPORTS)
        .read()
        .select("code", "line_count", "status")
    )
    assert sorted(report_df.collect()) == [("007", 2, "ok"), ("B", 2, "bad_line")]


def test_report_counts_superseded_bars_of_valid_file(spark, store):
    collector.collect(
        store, listings(spark, "A"), raw_bars(spark, RUN_2, {"A": [(JAN, 1)]}), RUN_2
    )
    header = "Date,Open,High,Low,Close,Volume\n"
    exports = [
        (1, RUN_1, "A", f"{header}{JAN},,,,9,\n{FEB},,,,8,\n{FEB},,,,9,\n{MAR},,,,9,"),
        (2, RUN_3, "A", f"{header}{MAR},,,,5,"),
        (3, RUN_3, "A", None),
    ]

    for _ in range(2):
        collector.load_files(
            store, builders.make_df(spark, schemas.BAR_FILES_SCHEMA, exports)
        )

    assert read_closes(store) == {"A": {JAN: 1, FEB: 9, MAR: 5}}
    report_df = (
        store.table(collector.FILE_REPORTS)
        .read()
        .select("file_id", "status", "stored_bars", "superseded_bars")
    )
    assert sorted(report_df.collect()) == [
        (1, "ok", 1, 2),
        (2, "ok", 1, 0),
        (3, "empty", 0, 0),
    ]


@pytest.fixture
def two_runs(spark, store):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})
    first_run_df = raw_bars(
        spark, RUN_1, {"A": [(JAN, 1), (FEB, 5), (MAR, 3)], "B": "timed out"}
    )
    return (
        store,
        listings(spark, "AB"),
        first_run_df.union(raw_bars(spark, RUN_2, {"A": [(MAR, 4)], "B": [(MAR, 9)]})),
    )


def fail_ledger_writes(monkeypatch, times: int) -> list[OSError]:
    """Inject failures between a run's upsert and its ledger write, and return the list of errors not yet raised."""
    pending_failures = [OSError("storage is down")] * times
    original_write = Table.replace_partitions

    def flaky_write(table, df):
        if table.spec is refresh.RUN_LEDGER and pending_failures:
            raise pending_failures.pop()
        original_write(table, df)

    monkeypatch.setattr(Table, "replace_partitions", flaky_write)
    return pending_failures


def test_run_is_retried_twice_and_restart_produces_same_ledger(
    two_runs, store, monkeypatch
):
    pending_failures = fail_ledger_writes(monkeypatch, times=4)

    with pytest.raises(OSError, match="storage is down"):
        refresh.refresh_pending_runs(*two_runs, NO_DELAY_RETRY)
    assert len(pending_failures) == 1
    assert "B" not in read_closes(store)

    ledger_df = refresh.refresh_pending_runs(*two_runs, NO_DELAY_RETRY)

    assert sorted(ledger_df.collect()) == [(RUN_1, 1, 1, 1, 3), (RUN_2, 1, 1, 0, 4)]
    assert read_closes(store) == {"A": {JAN: 1, FEB: 5, MAR: 4}, "B": {MAR: 9}}
    assert store.table(collector.FETCH_REPORTS).read().count() == 4


def test_empty_run_is_recorded_and_completed_run_is_skipped(two_runs, store):
    assert refresh.refresh_run(*two_runs, RUN_3, NO_DELAY_RETRY).collect() == [
        (RUN_3, 0, 0, 0, 2)
    ]
    files = data_files(store.root)

    refresh.refresh_run(*two_runs, RUN_3, NO_DELAY_RETRY)

    assert data_files(store.root) == files
    assert [
        row.status for row in store.table(collector.FETCH_REPORTS).read().collect()
    ] == ["empty", "empty"]


def test_run_does_not_scan_price_table_for_ids_or_row_count(
    two_runs, store, monkeypatch
):
    store.price_totals()

    with monkeypatch.context() as patch:
        patch.delattr(Store, "prices")
        ledger_df = refresh.refresh_pending_runs(*two_runs, NO_DELAY_RETRY)

    assert sorted(row.table_rows for row in ledger_df.collect()) == [3, 4]
    assert read_closes(store) == {"A": {JAN: 1, FEB: 5, MAR: 4}, "B": {MAR: 9}}


def test_provider_outage_is_retried_until_attempts_are_exhausted(spark, store):
    def failing_provider(code, start, end):
        raise ProviderOutageError("no route")

    def healthy_provider(code, start, end):
        return pd.DataFrame(
            {
                "Date": [end],
                "Open": 1,
                "High": 1,
                "Low": 1,
                "Close": {"A": 2}[code],
                "Volume": 1,
            }
        )

    providers = iter(
        [
            failing_provider,
            failing_provider,
            failing_provider,
            failing_provider,
            healthy_provider,
        ]
    )
    refresh_args = store, listings(spark, "AB"), lambda: next(providers)

    for _ in range(2):
        with pytest.raises(RetriesExhaustedError):
            refresh.fetch_and_refresh(*refresh_args, RUN_1, NO_DELAY_RETRY)
        refresh.fetch_and_refresh(*refresh_args, RUN_2, NO_DELAY_RETRY)

    assert read_closes(store) == {"A": {RUN_2.date(): 2}}
    outcomes = store.table(refresh.RUN_OUTCOMES).read().collect()
    assert sorted(outcomes) == [
        (RUN_1, 3, False, 0, 0, 0, 0),
        (RUN_2, 2, True, 1, 0, 1, 1),
    ]


def test_constraint_violations_are_not_retried():
    attempts = []

    def failing_step():
        attempts.append(1)
        raise ConstraintError("too long")

    with pytest.raises(ConstraintError):
        NO_DELAY_RETRY.run(failing_step)
    assert len(attempts) == 1
