"""The command line, from arguments to exit status."""

import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest
from pyspark import cloudpickle

from candlemill import cli, schemas
from candlemill.jobs.publish import MOVING_AVERAGES, SNAPSHOT
from tests import builders
from tests.builders import FEB, JAN, MAR, RUN_1, RUN_2, read_closes

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def indices_only(code, start, end) -> pd.DataFrame:
    """A provider that knows one bar of each index and fails for stocks."""
    if code.isdigit():
        raise LookupError(code)
    return pd.DataFrame(
        {"Date": [end], "Open": 1, "High": 1, "Low": 1, "Close": 2650.125, "Volume": 1}
    )


def run(*arguments) -> int:
    return cli.main([str(argument) for argument in arguments])


@pytest.fixture
def saved(tmp_path):
    def save(name, rows) -> Path:
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
        return tmp_path / f"{name}.parquet"

    return save


@pytest.mark.parametrize("command", ["collect", "refresh"])
def test_collecting_the_watchlist_succeeds_although_most_fetches_fail(
    store, capsys, command
):
    assert (
        run(
            command,
            "--store",
            store.root,
            "--provider",
            f"{__name__}:indices_only",
            "--run-at",
            RUN_1,
        )
        == 0
    )

    assert read_closes(store) == {"KS11": {MAR: 2650.12}, "KQ11": {MAR: 2650.12}}
    assert "failed|   10" in capsys.readouterr().out
    assert run("snapshot", "--store", store.root, "--rows", 1) == 0
    assert "KOSDAQ" in capsys.readouterr().out


def test_a_fatal_error_gives_a_failing_status(spark, store, saved):
    listings = saved("listings", builders.listings(spark, ["x" * 21]))
    raw = saved("raw_bars", builders.raw_bars(spark, RUN_1, {}))

    assert (
        run("collect", "--store", store.root, "--listings", listings, "--raw-bars", raw)
        == 1
    )
    assert run("history", "--store", store.root, "--code", "UNKNOWN") == 1
    assert run("history", "--store", store.root, "--days", 29) == 1


def test_a_store_is_migrated_refreshed_thinned_and_published(
    spark, store, saved, tmp_path
):
    saved("stocks", builders.stocks(spark, "AB"))
    saved("stock_prices", builders.prices(spark, {"A": {JAN: 1}, "B": {JAN: 1}}))
    listings = saved("listings", builders.listings(spark, "AB"))
    raw = saved(
        "raw_bars", builders.raw_bars(spark, RUN_1, {"A": [(FEB, 2)], "B": "timed out"})
    )
    delistings = saved(
        "delistings", builders.make_df(spark, schemas.DELISTINGS_SCHEMA, [("B", RUN_1)])
    )
    builders.raw_bars(spark, RUN_2, {"A": [(MAR, 6)]}).write.parquet(
        str(tmp_path / "landing" / "drop")
    )
    commands = [
        ("migrate", "--data", tmp_path),
        ("refresh", "--listings", listings, "--raw-bars", raw, "--retry-delay", 0),
        ("quarantine", "--raw-bars", raw),
        ("stream", "prices", "--listings", listings, "--landing", tmp_path / "landing"),
        ("publish", "--documents", tmp_path / "site", "--today", MAR),
        ("delist", "--delistings", delistings),
        ("publish", "--documents", tmp_path / "site", "--today", MAR),
        ("sync", "--sqlite", tmp_path / "market.db"),
        ("document", "--code", "A", "--today", MAR, "--days", 30),
        ("history", "--code", "A", "--today", MAR, "--output", tmp_path / "history"),
    ]

    for command in commands:
        assert run(*command, "--store", store.root) == 0, command

    assert read_closes(store) == {"A": {JAN: 1, FEB: 2, MAR: 6}}
    assert pd.read_parquet(tmp_path / "history").sma_5.tolist() == [1, 1.5, 3]
    assert len(builders.data_files(tmp_path / "site")) >= 2
    assert {
        row[0]
        for spec in (SNAPSHOT, MOVING_AVERAGES)
        for row in store.table(spec).read().collect()
    } == {"A"}
    assert (
        run(
            "query",
            "ingest_report",
            "--data",
            tmp_path,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert sorted(pd.read_parquet(tmp_path / "report").status) == ["failed", "stored"]


@pytest.mark.parametrize("job", cli.STREAMS)
def test_a_stream_with_nothing_to_read_stops_cleanly(store, tmp_path, job):
    assert (
        run("stream", job, "--store", store.root, "--landing", tmp_path / "landing")
        == 0
    )


def test_a_rejected_file_is_reported_and_is_no_error(store, tmp_path, capsys):
    (tmp_path / "UNKNOWN.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2024-01-31,1,1,1,1,1\n"
    )

    assert run("load-files", "--store", store.root, "--folder", tmp_path) == 0
    assert "unknown_code" in capsys.readouterr().out


def test_the_package_runs_as_a_program():
    command = [sys.executable, "-m", "candlemill", "query", "--help"]

    usage = subprocess.run(
        command, cwd=Path(cli.__file__).parents[1], capture_output=True, text=True
    )

    assert usage.returncode == 0 and "market_snapshot" in usage.stdout
