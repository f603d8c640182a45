"""Tests for serving database reads and writes, using embedded databases."""

from collections import Counter
from contextlib import closing
from dataclasses import replace

import pytest
from pyspark import TaskContext

from candlemill.jobs import maintenance, publish
from candlemill.plans import loading, streams_sql
from candlemill.sources.database import (
    Database,
    read_database,
    sqlite_database,
    upsert_into_database,
)
from candlemill.sources.inputs import read_tables
from tests import builders
from tests.builders import FEB, JAN, RUN_1, as_float
from tests.compare import assert_same_rows


@pytest.fixture
def database(tmp_path) -> Database:
    return sqlite_database(str(tmp_path / "market.db"))


def query(database: Database, statement: str) -> list[tuple]:
    with closing(database.connect()) as connection:
        return sorted(connection.execute(statement))


def test_sync_writes_refreshed_prices_to_database(spark, data, database):
    upsert_into_database(
        database, *read_tables(spark, data.folder, "stocks", "stock_prices")
    )

    loading.sync_serving_database(spark, data.folder, database)

    expected = [
        tuple(row.values())
        for row in data.sql(streams_sql.REFRESHED_PRICES).to_pylist()
    ]
    assert query(
        database,
        "SELECT stock_code, date, open, high, low, close, volume FROM stock_prices",
    ) == sorted(
        (code, str(day), *map(as_float, prices), volume)
        for code, day, *prices, volume in expected
    )


def test_jdbc_read_is_partitioned_by_id_range(spark):
    url = "jdbc:derby:memory:market;create=true"
    tables = builders.stocks(spark, ["007", "한"]), builders.prices(
        spark, {"007": [1.25, None], "한": range(30)}
    )
    for name, df in zip(("stocks", "stock_prices"), tables):
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, name)

    stocks_df, prices_df = read_database(spark, url, connections=4)

    assert_same_rows(stocks_df, tables[0])
    assert_same_rows(prices_df, tables[1])
    assert prices_df.selectExpr("spark_partition_id()").distinct().count() == 4


def test_rejected_bar_rolls_back_only_its_instrument(spark, database):
    existing_df = builders.prices(spark, {"A": {JAN: 1}, "B": {JAN: 1}})
    upsert_into_database(database, builders.stocks(spark, "AB"), existing_df)
    original_metadata = query(database, "SELECT id, created_at FROM stock_prices")
    abort_sql = "SELECT RAISE(ABORT, 'unlucky')"
    query(
        database,
        f"CREATE TRIGGER guard BEFORE INSERT ON stock_prices WHEN new.close = 13 BEGIN {abort_sql}; END",
    )
    raw_df = builders.raw_bars(
        spark, RUN_1, {"A": [(JAN, 2), (FEB, 3)], "B": [(JAN, 2), (FEB, 13)]}
    )

    outcomes_df = publish.sync_changes(
        database, existing_df, builders.listings(spark, "ABC"), raw_df
    )

    assert sorted(outcomes_df.collect()) == [
        ("A", "stored", 2, None),
        ("B", "failed", 0, "unlucky"),
        ("C", "stored", 0, None),
    ]
    assert query(database, "SELECT stock_code, close FROM stock_prices") == [
        ("A", 2),
        ("A", 3),
        ("B", 1),
    ]
    assert (
        query(database, "SELECT id, created_at FROM stock_prices")[:2]
        == original_metadata
    )
    assert query(database, "SELECT code FROM stocks") == [("A",), ("B",), ("C",)]


def test_sync_deletes_delisted_instruments_unless_relisted(spark, store, database):
    builders.insert_prices(store, {code: {JAN: 1} for code in ("BACK", "GONE", "KEPT")})
    upsert_into_database(
        database, builders.stocks(spark, ["FOREIGN"]), builders.prices(spark, {})
    )
    publish.sync_store(store, database)

    maintenance.cascade_delete(
        store, builders.stocks(spark, ["BACK", "GONE", "FOREIGN"])
    )
    builders.insert_prices(store, {"BACK": {JAN: 2}})
    publish.sync_store(store, database)

    assert query(database, "SELECT code FROM stocks") == [
        ("BACK",),
        ("FOREIGN",),
        ("KEPT",),
    ]
    assert query(database, "SELECT stock_code, close FROM stock_prices") == [
        ("BACK", 2),
        ("KEPT", 1),
    ]


def test_large_load_adds_tasks_without_exceeding_max_connections(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr("candlemill.sources.database.ROWS_PER_CONNECTION", 50)
    histories = {str(n): range(4) for n in range(60)}

    def connect_and_record_task():
        if task_context := TaskContext.get():
            (
                tmp_path / f"{task_context.stageId()}.task{task_context.partitionId()}"
            ).touch()
        return database.connect()

    spy_database = replace(database, connect=connect_and_record_task, max_connections=2)
    outcomes_df = upsert_into_database(
        spy_database,
        builders.stocks(spark, histories),
        builders.prices(spark, histories),
    )

    assert sorted(outcomes_df.collect()) == [
        (code, "stored", 4, None) for code in sorted(histories)
    ]
    assert list(Counter(file.stem for file in tmp_path.glob("*.task*")).values()) == [
        2,
        2,
        2,
    ]
    assert query(database, "SELECT count(*) FROM stock_prices") == [(240,)]
