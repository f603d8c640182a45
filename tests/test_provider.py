"""Tests for calling providers from Spark executors and replaying recorded responses."""

import uuid
from datetime import date, datetime

import pandas as pd
import pytest

from candlemill.operators.fetches import ingest_report
from candlemill.sources import recorded
from candlemill.sources.provider import extract_call_results, fetch_bars
from tests import builders
from tests.builders import FEB, JAN, RUN_1, RUN_2


def test_fetches_each_code_once_and_isolates_failures(spark, tmp_path):
    call_log_dir = tmp_path / "calls"
    call_log_dir.mkdir()

    def provider(code, start, end):
        (call_log_dir / uuid.uuid4().hex).write_text(f"{code} {start} {end}")
        dates = pd.date_range("2024-02-28", periods=2, tz="Asia/Seoul")
        bars = pd.DataFrame(
            {
                "Open": 1,
                "High": 2,
                "Low": None,
                "Close": [3.5, 4.5],
                "Volume": 9,
                "Change": 0,
            },
            dates,
        )

        def fail_mid_stream():
            yield bars
            raise ConnectionError("reset by peer")

        return {
            "indexed": bars,
            "chunked": iter([bars.reset_index(names="Date")] * 2),
            "empty": pd.DataFrame(),
            "no_close": bars.drop(columns="Close"),
            "no_date": bars.reset_index(drop=True),
            "text": bars.assign(Open="n/a"),
            "cut_off": fail_mid_stream(),
        }[code]

    codes = [
        "indexed",
        "chunked",
        "empty",
        "no_close",
        "no_date",
        "text",
        "cut_off",
        "unknown",
    ]
    listings = builders.listings(spark, codes * 2)

    fetch_bars(listings, provider, RUN_1, str(tmp_path / "landing"), parallel_calls=3)
    raw_bars = fetch_bars(listings, provider, RUN_1, str(tmp_path / "landing"))

    results = extract_call_results(raw_bars)
    assert sorted(
        results.where("NOT failed")
        .select("code", "position", "date", "low", "close")
        .collect()
    ) == [
        (code, n + 1, datetime(2024, 2, 28 + n % 2), None, 3.5 + n % 2)
        for code, count in [("chunked", 4), ("indexed", 2)]
        for n in range(count)
    ]
    assert sorted(
        row.code for row in results.where("failed AND position = 0").collect()
    ) == sorted(codes[3:])
    statuses = dict(
        ingest_report(raw_bars, listings).select("code", "status").collect()
    )
    assert [statuses[code] for code in codes] == [
        "stored",
        "stored",
        "empty",
        *["failed"] * 5,
    ]
    logged_calls = sorted(file.read_text() for file in call_log_dir.iterdir())
    assert logged_calls == [f"{code} 2022-03-02 2024-03-01" for code in sorted(codes)]


def test_fetch_uses_configured_parallelism(spark, tmp_path):
    def provider(code, start, end):
        raise TimeoutError

    raw_bars = fetch_bars(
        builders.listings(spark, map(str, range(200))),
        provider,
        RUN_1,
        str(tmp_path / "landing"),
        8,
    )

    assert len(raw_bars.inputFiles()) == 8


def test_large_recorded_response_is_replayed_in_order_across_files(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(recorded, "ROWS_PER_BUCKET", 200)
    first_run_bars = builders.raw_bars(
        spark, RUN_1, {"BUSY": "timed out", "QUIET": [(JAN, 1), (FEB, 2)]}
    )
    raw_bars = first_run_bars.union(
        builders.raw_bars(spark, RUN_2, {"BUSY": [(FEB, n) for n in range(500)]})
    )

    provider = recorded.RecordedProvider.from_raw_bars(
        raw_bars.union(raw_bars), str(tmp_path / "a recording")
    )

    frames = list(provider("BUSY", JAN, FEB))
    assert len(frames) > 1 and pd.concat(frames)["Close"].tolist() == list(range(500))
    assert pd.concat(provider("QUIET", date(2024, 2, 1), FEB))["Close"].tolist() == [2]
    assert not any(len(frame) for frame in provider("ABSENT", JAN, FEB))


def test_recorded_provider_skips_files_of_other_responses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recorded, "ROWS_PER_FILE", 50)
    raw_bars = builders.raw_bars(
        spark, RUN_1, {"BUSY": [(FEB, n) for n in range(500)], "QUIET": [(JAN, 1)]}
    )
    raw_bars = raw_bars.union(builders.raw_bars(spark, RUN_2, {"QUIET": [(JAN, 2)]}))
    provider = recorded.RecordedProvider.from_raw_bars(raw_bars, str(tmp_path))

    # Deliberately corrupt the other response's files so that reading any of them would fail.
    unrelated_files = [
        file
        for file in builders.data_files(tmp_path / "answers")
        if set(pd.read_parquet(file).code) == {"BUSY"}
    ]
    for file in unrelated_files:
        file.write_bytes(b"not parquet")

    assert len(unrelated_files) >= 9
    assert pd.concat(provider("QUIET", JAN, FEB))["Close"].tolist() == [2]
    assert pd.concat(provider.of_run(RUN_1)("QUIET", JAN, FEB))["Close"].tolist() == [1]


def test_recorded_provider_reads_files_once_for_adjacent_codes(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    raw_bars = builders.raw_bars(
        spark, RUN_1, {f"{n:03}": [(JAN, n)] for n in range(100)}
    )
    provider = recorded.RecordedProvider.from_raw_bars(raw_bars, str(tmp_path))
    list(provider("000", JAN, FEB))

    # Deliberately corrupt every file so that re-reading any of them would fail.
    for file in builders.data_files(tmp_path):
        file.write_bytes(b"not parquet")

    assert [
        pd.concat(provider(f"{n:03}", JAN, FEB))["Close"].item() for n in range(100)
    ] == list(range(100))


def test_recorded_responses_are_independent_of_call_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recorded, "CODES_AHEAD", 2)
    codes = ["", "A", "A ", "B", "a", "한", "\uffee", "😀"]
    responses = {code: [(JAN, n), (FEB, -n)] for n, code in enumerate(codes)} | {
        "C": "timed out"
    }
    provider = recorded.RecordedProvider.from_raw_bars(
        builders.raw_bars(spark, RUN_1, responses), str(tmp_path)
    )

    for code in [*codes, *reversed(codes), *codes[::3]]:
        assert pd.concat(provider(code, JAN, FEB))["Close"].tolist() == [
            close for _, close in responses[code]
        ]
        assert not list(provider(f"{code}?", JAN, FEB))
    with pytest.raises(recorded.RecordedFailure, match="timed out"):
        list(provider("C", JAN, FEB))


def test_tasks_fetch_codes_in_order_and_allow_provider_to_reuse_dataframe(
    spark, tmp_path
):
    bar = pd.DataFrame(
        {
            "Date": [RUN_1],
            "Open": 1.0,
            "High": 1.0,
            "Low": 1.0,
            "Close": 1.0,
            "Volume": 1.0,
        }
    )

    def provider(code, start, end):
        bar.loc[0, "Close"] = float(code)
        return bar

    listings = builders.listings(spark, [f"{n:03}" for n in reversed(range(60))])
    raw_bars = fetch_bars(listings, provider, RUN_1, str(tmp_path / "landing"), 3)

    assert [row.close for row in raw_bars.orderBy("seq").collect()] == list(range(60))
