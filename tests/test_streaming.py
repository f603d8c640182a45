"""Tests for streaming jobs with late-arriving data, duplicate batches and mid-batch failures."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from candlemill import schemas
from candlemill.jobs.collector import FETCH_REPORTS, load_bars, register_instruments
from candlemill.operators.history import compute_latest_averages
from candlemill.sources.store import Store
from candlemill.sources.table import Table
from candlemill.streaming import alerts, averages, instruments, monitors, prices
from candlemill.streaming.landing import LandingZone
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
    listings,
    raw_bars,
)
from tests.compare import assert_same_rows


class CrashingLandingZone(LandingZone):
    """Landing zone whose stream fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream_df, store, name, process_batch):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise OSError("power cut")

        return super().start(stream_df, store, name, process_and_crash)


@pytest.fixture
def feed(tmp_path) -> Callable:
    """Return a helper that restarts a stream for each input batch, injecting one crash on the last batch."""

    def run_batches(start_stream: Callable, *batches: DataFrame) -> None:
        landing = LandingZone(str(tmp_path / "landing"))
        for batch_num, batch_df in enumerate(batches, start=1):
            landing.deliver(batch_df, f"drop-{batch_num}")
            if batch_num == len(batches):
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_stream(CrashingLandingZone(landing.folder)).awaitTermination()
            start_stream(landing).awaitTermination()

    return run_batches


@pytest.fixture
def newer_run_first(spark) -> list[DataFrame]:
    newer_df = raw_bars(spark, RUN_2, {"A": [(FEB, 2), (MAR, 4)], "B": "timed out"})
    older_df = raw_bars(
        spark, RUN_1, {"A": [(JAN, 7), (FEB, 8), (MAR, 9)], "B": [(MAR, 5)]}
    )
    return [newer_df, older_df]


def test_older_run_fills_gaps_without_overwriting_newer_run(
    spark, store, feed, newer_run_first
):
    builders.insert_prices(store, {"A": {JAN: 1, FEB: 2}})

    feed(
        lambda landing: prices.stream_price_refresh(
            store, landing, listings(spark, "AB"), RUN_1
        ),
        *newer_run_first,
    )

    assert read_closes(store) == {"A": {JAN: 7, FEB: 2, MAR: 4}, "B": {MAR: 5}}
    assert sorted(store.prices().select("id", "created_at").collect())[:2] == [
        (1, STORED_AT),
        (2, STORED_AT),
    ]
    assert sorted(
        row.status for row in store.table(FETCH_REPORTS).read().collect()
    ) == ["failed", *["stored"] * 3]


def test_live_quotes_are_seeded_from_stored_prices_and_ignore_stale_updates(
    spark, store, feed, newer_run_first
):
    stored_df = builders.prices(
        spark, {"A": {JAN: 1, FEB: 2}, "QUIET": {JAN: 4, FEB: 3}}
    )

    feed(
        lambda landing: prices.stream_quotes(
            store, landing, listings(spark, "AB"), stored_df
        ),
        *newer_run_first,
    )

    assert sorted(prices.live_quotes(store).collect()) == [
        ("A", MAR, 4, 100, 2, 100),
        ("B", MAR, 5, 100, None, None),
        ("QUIET", FEB, 3, 100, 4, -25),
    ]


def test_alert_uses_earliest_triggering_bar_even_if_it_arrives_late(spark, store, feed):
    stored_df = builders.prices(spark, {"A": {JAN: 100, FEB: 0, MAR: 200}})
    earlier_day_df = raw_bars(spark, RUN_1, {"A": [(MAR, 105), (MAR, 94.99)]})
    later_day_df = raw_bars(
        spark, RUN_2, {"A": [(RUN_2.date(), close) for close in (210, 211, 300)]}
    )

    batches = later_day_df.filter("close = 300"), later_day_df.union(earlier_day_df)
    feed(
        lambda landing: alerts.stream_price_alerts(store, landing, stored_df), *batches
    )

    alerts_df = (
        store.table(alerts.PRICE_ALERT_TABLE)
        .read()
        .selectExpr("date", "double(close)", "base_close")
    )
    assert sorted(alerts_df.collect()) == [(MAR, 94.99, 100), (RUN_2.date(), 211, 200)]


def test_live_averages_match_batch_results_with_late_arriving_bars(spark, store, feed):
    bars_df = builders.prices(
        spark,
        {"LONG": [None if n % 7 == 0 else n / 3 for n in range(150)], "BLANK": [None]},
    )

    batches = bars_df.filter("id % 3 = 0 OR id > 140"), bars_df.filter(
        "id % 3 != 0 AND id <= 140"
    )
    feed(lambda landing: averages.stream_moving_averages(store, landing), *batches)

    assert_same_rows(averages.live_averages(store), compute_latest_averages(bars_df))


@pytest.mark.parametrize("job", ["live_averages", "live_quotes", "stocks"])
def test_duplicate_batch_is_noop_and_single_code_batch_rewrites_one_shard(
    spark, tmp_path, job
):
    codes = [f"C{n}" for n in range(100)]
    landing = LandingZone(str(tmp_path / "landing"))
    root = str(tmp_path / "store")

    def run_batch(
        name: str, store: Store, batch_codes: list[str], run_at: datetime
    ) -> set[Path]:
        if job == "live_averages":
            landing.deliver(
                builders.prices(
                    spark, {code: {run_at.date(): 5} for code in batch_codes}
                ),
                name,
            )
            averages.stream_moving_averages(store, landing).awaitTermination()
        elif job == "live_quotes":
            landing.deliver(
                raw_bars(spark, run_at, {code: [(MAR, 5)] for code in batch_codes}),
                name,
            )
            prices.stream_quotes(
                store, landing, listings(spark, codes), builders.prices(spark, {})
            ).awaitTermination()
        else:
            updates = [
                (n, run_at, code, "name", None) for n, code in enumerate(batch_codes)
            ]
            landing.deliver(
                builders.make_df(spark, schemas.LISTING_UPDATES_SCHEMA, updates), name
            )
            instruments.stream_instrument_updates(store, landing).awaitTermination()
        return builders.data_files(f"{root}/{job}")

    initial_files = run_batch("first", Store(spark, root, shards=7), codes, RUN_1)

    assert len({file.parent for file in initial_files}) == 7
    assert run_batch("again", Store(spark, root), codes, RUN_1) == initial_files
    assert (
        len(
            {
                file.parent
                for file in run_batch("one", Store(spark, root), ["C5"], RUN_2)
                ^ initial_files
            }
        )
        == 1
    )
    assert spark.read.parquet(f"{root}/{job}").count() == 100


def test_quotes_are_reseeded_after_partial_write_failure(
    spark, store, tmp_path, monkeypatch
):
    stored_df = builders.prices(spark, {f"C{n}": [1, 2] for n in range(40)})
    stream_args = (
        store,
        LandingZone(str(tmp_path / "landing")),
        listings(spark, []),
        stored_df,
    )
    original_write = Table.replace_partitions

    def write_partial_and_crash(table, df):
        original_write(table, df.filter("pmod(hash(stock_code), 4) = 0"))
        raise OSError("killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(Table, "replace_partitions", write_partial_and_crash)
        prices.stream_quotes(*stream_args)
    assert 0 < prices.live_quotes(store).count() < 40

    prices.stream_quotes(*stream_args).awaitTermination()

    assert prices.live_quotes(store).count() == 40


def test_running_streams_pick_up_table_updates_from_other_jobs(spark, store, tmp_path):
    builders.insert_prices(store, {"A": {JAN: 100}})
    request_zone, bar_zone = (
        LandingZone(str(tmp_path / name), interval="0 seconds")
        for name in ("requests", "answers")
    )
    queries = monitors.stream_request_traffic(
        store, request_zone
    ), alerts.stream_price_alerts(store, bar_zone)

    def run_batch(batch_num: int, run_at: datetime) -> None:
        request_zone.deliver(
            builders.make_df(
                spark, schemas.HISTORY_REQUESTS_SCHEMA, [(batch_num, run_at, "B", None)]
            ),
            f"d{batch_num}",
        )
        bar_zone.deliver(
            raw_bars(spark, run_at, {"A": [(run_at.date(), 300)]}), f"d{batch_num}"
        )
        for query in queries:
            query.processAllAvailable()

    try:
        run_batch(1, RUN_1)
        renamed_df = builders.make_df(
            spark,
            schemas.LISTINGS_SCHEMA,
            [(1, "A", "renamed", "stock"), (2, "B", "new", "stock")],
        )
        register_instruments(store, renamed_df, RUN_1)
        load_bars(store, renamed_df, raw_bars(spark, RUN_1, {"A": [(JAN, 200)]}))
        run_batch(2, RUN_2)
    finally:
        for query in queries:
            query.stop()

    assert sorted(monitors.REQUEST_TRAFFIC.read(store).collect()) == [
        (RUN_1, 404, 1),
        (RUN_2, 200, 1),
    ]
    assert sorted(
        row.base_close for row in store.table(alerts.PRICE_ALERT_TABLE).read().collect()
    ) == [100, 200]


def test_late_update_backdates_new_instrument_without_renaming_it(spark, store, feed):
    builders.insert_prices(store, {"OLD": []})
    old_timestamp = datetime(2020, 1, 1)
    null_name_update = (2, RUN_3, "NEW", None, "etf")
    first_batch = [
        (1, RUN_2, "NEW", "latest", None),
        null_name_update,
        (3, old_timestamp, "OLD", "edited", "etf"),
    ]
    second_batch = [(4, RUN_1, "NEW", "stale", "index"), null_name_update]

    batches = [
        builders.make_df(spark, schemas.LISTING_UPDATES_SCHEMA, rows)
        for rows in (first_batch, second_batch)
    ]
    feed(
        lambda landing: instruments.stream_instrument_updates(store, landing), *batches
    )

    assert sorted(store.stocks().collect()) == [
        ("NEW", "latest", "stock", RUN_1),
        ("OLD", "edited", "etf", STORED_AT),
    ]
    assert store.table(instruments.REJECTED_UPDATES).read().collect() == [
        (*null_name_update, "null_name")
    ]


def test_ingest_monitor_deduplicates_redelivered_rows(spark, store, feed):
    raw_df = raw_bars(
        spark,
        RUN_1,
        {"A": [(JAN, 1)] * 200 + [(RUN_2.date(), "nan")], "B": "timed out"},
    )

    batches = raw_df.filter("seq % 3 > 0"), raw_df.filter("seq % 3 < 2")
    feed(lambda landing: monitors.stream_ingest_monitor(store, landing), *batches)

    assert monitors.INGEST_COUNTS.read(store).collect() == [
        (RUN_1, 202, 1, 0, 1, 1, RUN_2.date())
    ]


def test_request_traffic_counts_late_and_duplicate_requests_once(spark, store, feed):
    # This hour falls in a daylight saving time gap in the session time zone.
    dst_gap_hour = datetime(2024, 3, 10, 2)
    first_batch = [
        (1, dst_gap_hour, "A", None),
        (2, dst_gap_hour.replace(minute=59), "A", "30"),
        (3, dst_gap_hour, "B", "29"),
    ]
    second_batch = [
        first_batch[0],
        (65, dst_gap_hour, "A", "730"),
        (-1, RUN_1, "B", "30"),
    ]

    batches = [
        builders.make_df(spark, schemas.HISTORY_REQUESTS_SCHEMA, rows)
        for rows in (first_batch, second_batch)
    ]
    feed(
        lambda landing: monitors.stream_request_traffic(
            store, landing, builders.stocks(spark, "A")
        ),
        *batches,
    )

    counts = monitors.REQUEST_TRAFFIC.read(store).collect()
    assert sorted(counts) == [
        (RUN_1, 404, 1),
        (dst_gap_hour, 200, 3),
        (dst_gap_hour, 422, 1),
    ]


def test_stream_ignores_in_progress_landing_files(spark, store, tmp_path):
    raw_bars(spark, RUN_1, {"A": [(JAN, 1)]}).write.parquet(
        str(tmp_path / "landing" / "_unfinished")
    )

    monitors.stream_ingest_monitor(
        store, LandingZone(str(tmp_path / "landing"))
    ).awaitTermination()

    assert monitors.INGEST_COUNTS.read(store).isEmpty()
