"""Helpers for building test input DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.store import Store

STORED_AT = datetime(2024, 1, 1, 7)
RUN_1, RUN_2, RUN_3 = (datetime(2024, 3, day, 7) for day in (1, 4, 5))
JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 1)

Closes = Mapping[date, float | None] | Sequence[float | None]


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stocks(spark: SparkSession, codes: Iterable[str]) -> DataFrame:
    """Build a stocks DataFrame, using each code as the stock name."""
    return make_df(
        spark,
        schemas.STOCKS_SCHEMA,
        [(code, code, "stock", STORED_AT) for code in codes],
    )


def listings(spark: SparkSession, codes: Iterable[str]) -> DataFrame:
    return make_df(
        spark,
        schemas.LISTINGS_SCHEMA,
        [(n, code, code, "stock") for n, code in enumerate(codes)],
    )


def price(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.2f}")


def prices(
    spark: SparkSession, histories: Mapping[str, Closes], first_day: date = JAN
) -> DataFrame:
    """Build stored bars with equal OHLC prices. Undated closes get consecutive dates from ``first_day``."""
    bars = []
    for code, closes in histories.items():
        if not isinstance(closes, Mapping):
            closes = {first_day + timedelta(n): close for n, close in enumerate(closes)}
        for day, close in closes.items():
            bars.append((len(bars) + 1, code, day, *[price(close)] * 4, 100, STORED_AT))
    return make_df(spark, schemas.STOCK_PRICES_SCHEMA, bars)


def raw_bars(
    spark: SparkSession,
    run_at: datetime,
    responses: Mapping[str, Sequence[tuple] | str],
) -> DataFrame:
    """Build raw bars for one run. Each code maps to ``(day, close)`` pairs in arrival order, or an error message."""
    rows = []
    for code, response in responses.items():
        if isinstance(response, str):
            rows.append((code, *[None] * 6, response))
        else:
            rows += [
                (
                    code,
                    datetime.combine(day, time.min),
                    *[float(close)] * 4,
                    100.0,
                    None,
                )
                for day, close in response
            ]
    first_seq = run_at.toordinal() * 10**6
    return make_df(
        spark,
        schemas.RAW_BARS_SCHEMA,
        [(first_seq + n, run_at, *row) for n, row in enumerate(rows)],
    )


def insert_prices(store: Store, histories: Mapping[str, Closes]) -> None:
    store.instrument_table.insert(stocks(store.spark, histories))
    store.price_table.insert(prices(store.spark, histories))


def as_float(value: Decimal | None) -> float | None:
    return None if value is None else float(value)


def read_closes(store: Store) -> dict[str, dict[date, float | None]]:
    """Return stored closes by code and date, asserting that ids and (code, date) keys are unique."""
    bars = store.prices().collect()
    assert (
        len({bar.id for bar in bars})
        == len({(bar.stock_code, bar.date) for bar in bars})
        == len(bars)
    )
    closes_by_code = {}
    for bar in bars:
        closes_by_code.setdefault(bar.stock_code, {})[bar.date] = as_float(bar.close)
    return closes_by_code


def data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
