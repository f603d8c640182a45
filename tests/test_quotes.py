"""Example-based tests for market snapshots, price histories and dashboard output."""

import json
from datetime import date
from pathlib import Path

import pytest

from candlemill.errors import InvalidRangeError, UnknownInstrumentError
from candlemill.jobs import publish
from candlemill.operators import dashboard, history, snapshot
from candlemill.operators.instruments import create_listings, deduplicate_listings
from candlemill.sources import documents
from candlemill.sources.watchlist import DEFAULT_WATCHLIST
from tests import builders
from tests.builders import FEB, MAR, as_float
from tests.compare import assert_same_rows

CLOSES = {
    "UP": [69000, 70000, 71400],
    "TIE": [800, 799],
    "FLAT": [50, 50],
    "TINY": [100000, 100001],
    "ONE": [10],
    "NONE": [],
    "ZPREV": [0, 5],
    "ZLAST": [5, 0],
    "NPREV": [7, None, 9],
    "NLAST": [7, None],
}


@pytest.fixture(scope="module")
def tables(spark):
    return builders.stocks(spark, CLOSES), builders.prices(spark, CLOSES)


def codes_in_order(df) -> list[str]:
    return [row.code for row in df.orderBy("position").collect()]


def read_documents(export_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(export_dir.rglob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_snapshot_uses_latest_two_bars_even_with_null_or_zero_closes(tables):
    columns = ("latest_close", "prev_close", "change_amount", "change_percent")

    quotes = snapshot.attach_quotes(*tables).collect()

    assert {
        row.code: tuple(as_float(row[name]) for name in columns) for row in quotes
    } == {
        "UP": (71400, 70000, 1400, 2),
        "TIE": (799, 800, -1, -0.13),
        "FLAT": (50, 50, 0, 0),
        "TINY": (100001, 100000, 1, 0),
        "ONE": (10, None, None, None),
        "NONE": (None, None, None, None),
        "ZPREV": (5, 0, None, None),
        "ZLAST": (0, 5, -5, -100),
        "NPREV": (9, None, None, None),
        "NLAST": (None, 7, None, None),
    }


def test_moving_averages_use_only_bars_in_date_range(spark):
    bars = {
        date(2024, 1, 30): (1000, None, None),
        date(2024, 1, 31): (10, 10, 10),
        date(2024, 2, 1): (10.01, 10.01, 10.01),
        date(2024, 2, 2): (None, 10.01, 10.01),
        date(2024, 2, 5): (0, 6.67, 6.67),
        date(2024, 2, 6): (20, 10, 10),
        date(2024, 2, 20): (30, 15, 14),
        date(2024, 3, 4): (40, 22.5, 18.34),
    }
    prices = builders.prices(
        spark, {"A": {day: values[0] for day, values in bars.items()}, "B": [1]}
    )

    rows = history.get_price_history(
        builders.stocks(spark, "AB"), prices, MAR, days=30, codes=["A"]
    ).collect()

    del bars[date(2024, 1, 30)]
    assert {
        row.date: tuple(map(as_float, (row.close, row.sma_5, row.sma_20)))
        for row in rows
    } == bars


@pytest.mark.parametrize("days", [29, 731])
def test_price_history_rejects_out_of_range_days(tables, days):
    with pytest.raises(ValueError, match="from 30 to 730"):
        history.get_price_history(*tables, MAR, days)


def test_price_history_raises_for_unknown_code_and_is_empty_for_code_without_bars(
    tables,
):
    assert history.get_price_history(*tables, MAR, codes=["NONE"]).isEmpty()
    with pytest.raises(UnknownInstrumentError, match="up"):
        history.get_price_history(*tables, MAR, codes=["UP", "up"])


def test_instrument_names_sort_case_insensitively(spark):
    instruments = deduplicate_listings(create_listings(spark, DEFAULT_WATCHLIST))

    names = [
        row.name
        for row in snapshot.order_instruments(instruments).orderBy("position").collect()
    ]

    assert names[:3] == ["KOSDAQ", "KOSPI", "Celltrion"]
    assert names[-3:] == ["Samsung Biologics", "Samsung Electronics", "SK Hynix"]
    assert dashboard.get_default_instrument(instruments).first() == ("068270", "068270")
    assert dashboard.get_default_instrument(instruments, "KS11").first() == (
        "KS11",
        "068270",
    )


def test_null_changes_sort_between_gainers_and_losers(tables):
    sorted_quotes = dashboard.sort_quotes(
        snapshot.attach_quotes(*tables), "change_percent", "desc"
    )

    assert (
        codes_in_order(sorted_quotes)
        == "UP FLAT NLAST NONE NPREV ONE TINY ZPREV TIE ZLAST".split()
    )
    with pytest.raises(ValueError, match="cannot sort"):
        dashboard.sort_quotes(sorted_quotes, "colour")


@pytest.mark.parametrize(("column", "direction"), [("name", "desc"), ("date", "asc")])
def test_sort_quotes_matches_precomputed_sort_positions(tables, column, direction):
    positions = dashboard.compute_sort_positions(snapshot.market_snapshot(*tables))
    sorted_quotes = dashboard.sort_quotes(
        snapshot.attach_quotes(*tables), column, direction
    )

    assert codes_in_order(sorted_quotes) == codes_in_order(
        positions.filter(f"sort_column = '{column}' AND direction = '{direction}'")
    )


def test_plus_sign_depends_on_change_percent_not_amount(tables):
    rows = dashboard.format_quotes(snapshot.attach_quotes(*tables)).collect()
    formatted = {
        row.code: (row.price_text, row.change_text, row.percent_text, row.direction)
        for row in rows
    }

    assert formatted["UP"] == ("71,400", "+1,400", "+2%", "positive")
    assert formatted["TINY"] == ("100,001", "1", "-", "neutral")
    assert formatted["ZLAST"] == ("-", "-5", "-100%", "negative")


def test_snapshot_document_serializes_zeros_as_null_fields(tables, tmp_path):
    publish.export_snapshot(*tables, str(tmp_path))

    (document,) = read_documents(tmp_path)
    assert list(document) == ["stocks", "count"]
    assert [quote["code"] for quote in document["stocks"]] == sorted(CLOSES)
    assert document["stocks"][0] == {
        "code": "FLAT",
        "name": "FLAT",
        "type": "stock",
        "latest_date": "2024-02-01",
        "latest_close": 50,
        "latest_volume": 100,
        "prev_close": 50,
        "change_amount": None,
        "change_percent": None,
    }


def test_large_snapshot_is_paginated_and_round_trips(spark, tables, tmp_path):
    quotes = snapshot.market_snapshot(*tables)

    documents.write_snapshot(
        documents.build_snapshot_documents(quotes, page_size=4), str(tmp_path)
    )

    pages = sorted(
        (page.get("offset", 0), len(page["stocks"]), page["count"])
        for page in read_documents(tmp_path)
    )
    assert pages == [(0, 4, 10), (4, 4, 10), (8, 2, 10)]
    assert {file.parent.name for file in builders.data_files(tmp_path)} == {
        "snapshot_json"
    }
    actual = documents.read_snapshot(spark, str(tmp_path)).drop("instrument_count")
    assert_same_rows(actual, dashboard.to_wire_format(quotes))


def test_export_overwrites_previous_export(tables, tmp_path):
    stocks, prices = tables
    publish.export_snapshot(stocks, prices, str(tmp_path))
    publish.export_histories(stocks, prices, str(tmp_path), MAR)

    publish.export_snapshot(stocks.filter("false"), prices, str(tmp_path))
    publish.export_histories(stocks.filter("code = 'NONE'"), prices, str(tmp_path), MAR)

    assert read_documents(tmp_path) == [
        {
            "stock": {"code": "NONE", "name": "NONE", "type": "stock"},
            "count": 0,
            "data": [],
        },
        {"stocks": [], "count": 0},
    ]


def test_export_does_not_overwrite_unmanaged_directory(tables, tmp_path):
    (tmp_path / "history_json").mkdir()
    (tmp_path / "history_json" / "notes.txt").write_text("keep")

    with pytest.raises(FileExistsError):
        publish.export_histories(*tables, str(tmp_path), MAR)

    assert (tmp_path / "history_json" / "notes.txt").read_text() == "keep"


def test_history_document_prunes_earlier_month_partitions(store):
    builders.insert_prices(
        store, {"A": {date(2023, 12, 1): 9, FEB: 4, MAR: 0}, "B": {MAR: 7}, "NONE": {}}
    )
    # Deliberately corrupt the December partition so that reading it would fail.
    for file in builders.data_files(f"{store.price_table.path}/month=2023-12-01"):
        file.write_bytes(b"not parquet")

    document = json.loads(publish.build_history_document(store, "A", MAR, days=30))

    assert (document["stock"]["code"], document["count"]) == ("A", 2)
    assert [(bar["close"], bar["sma_5"]) for bar in document["data"]] == [
        (4, 4),
        (None, 2),
    ]
    assert (
        json.loads(publish.build_history_document(store, "NONE", MAR, days=30))["data"]
        == []
    )
    with pytest.raises(InvalidRangeError):
        publish.build_history_document(store, "UNKNOWN", MAR, days=29)
    with pytest.raises(UnknownInstrumentError):
        publish.build_history_document(store, "UNKNOWN", MAR)


def test_bars_are_back_adjusted_for_later_splits(spark):
    prices = builders.prices(spark, {"A": [100, None, 40, 22.23, 0, 40.02, 8]})

    adjusted = history.adjust_for_splits(prices).orderBy("date").collect()

    assert [bar.is_split for bar in adjusted] == [
        False,
        False,
        True,
        False,
        False,
        True,
        True,
    ]
    assert [bar.factor for bar in adjusted] == pytest.approx(
        [2 / 15, 2 / 15, 0.4, 0.4, 0.4, 0.2, 1]
    )
    assert (adjusted[2].close, adjusted[2].volume) == pytest.approx((16, 250))
