"""Read from and write to the dashboard's relational serving database.

Spark's JDBC writer can neither upsert nor commit per instrument, so the executors write through their own DB-API
connections. The SQL is compatible with both PostgreSQL and SQLite.
"""

import math
import sqlite3
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from candlemill.operators.fetches import FAILED, STORED
from candlemill.schemas import (
    BAR_KEY,
    MAX_LENGTHS,
    MEASURE_COLUMNS,
    PRICE_TYPE,
    PRICE_COLUMNS,
    STOCK,
    STOCK_PRICES_SCHEMA,
    STOCKS_SCHEMA,
)
from candlemill.scratch import freeze, staging

ROWS_PER_STATEMENT = 100
ROWS_PER_CONNECTION = 1_000_000

_OUTCOME_SCHEMA = pa.schema(
    {
        "code": pa.string(),
        "status": pa.string(),
        "bar_count": pa.int64(),
        "reason": pa.string(),
    }
)


@dataclass(frozen=True)
class Database:
    """Database connection and dialect settings. ``connect`` is pickled and called on the executors."""

    connect: Callable[[], Any]
    placeholder: str = "%s"
    serial_type: str = "BIGSERIAL"
    max_connections: int = 8


def sqlite_database(path: str) -> Database:
    """Configure a SQLite database for testing. Every executor must have ``path`` mounted, with working file locks."""
    return Database(partial(_open_sqlite, path), "?", "INTEGER", max_connections=4)


def _open_sqlite(path: str) -> sqlite3.Connection:
    connection = sqlite3.connect(path, timeout=3600, isolation_level="IMMEDIATE")
    for pragma in ("foreign_keys = ON", "journal_mode = WAL", "synchronous = NORMAL"):
        connection.execute(f"PRAGMA {pragma}")
    return connection


def ensure_serving_tables(database: Database) -> None:
    """Create the instrument and price tables if they do not exist."""
    varchar_ddl = {
        name: f"VARCHAR({length}) NOT NULL" for name, length in MAX_LENGTHS.items()
    }
    created_at_ddl = "created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP"
    tables = {
        "stocks": [
            f"code {varchar_ddl['code']} PRIMARY KEY",
            f"name {varchar_ddl['name']}",
            f"type {varchar_ddl['type']} DEFAULT '{STOCK}'",
            created_at_ddl,
        ],
        "stock_prices": [
            f"id {database.serial_type} PRIMARY KEY",
            f"stock_code {varchar_ddl['code']} REFERENCES stocks ON DELETE CASCADE",
            "date DATE NOT NULL",
            *[f"{price} {PRICE_TYPE.simpleString()}" for price in PRICE_COLUMNS],
            "volume BIGINT",
            created_at_ddl,
            f"UNIQUE ({', '.join(BAR_KEY)})",
        ],
    }
    with closing(database.connect()) as connection, closing(
        connection.cursor()
    ) as cursor:
        for name, columns in tables.items():
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)})")
        connection.commit()


def upsert_into_database(
    database: Database, stocks: DataFrame, bars: DataFrame
) -> DataFrame:
    """Upsert each instrument and its bars in one transaction, and return the outcome per instrument.

    A data or integrity error rolls back only the affected instrument. Any other error, such as a lost connection,
    fails the task; Spark can retry it safely because upserts are idempotent. ``bars`` has one row per instrument and
    day, so transaction size is bounded by the number of days.

    Instruments are written in sequential batches of ``max_connections`` tasks, with up to roughly
    `ROWS_PER_CONNECTION` rows per task. ``bars`` is evaluated twice, so stage it first if it is expensive to compute.
    """
    ensure_serving_tables(database)
    num_batches = max(
        1,
        math.ceil(
            (stocks.count() + bars.count())
            / (ROWS_PER_CONNECTION * database.max_connections)
        ),
    )
    with staging() as stage:

        def split_into_batches(
            df: DataFrame, code_col: str, *other_cols: str
        ) -> list[DataFrame]:
            partitioned = stage(
                df.selectExpr(
                    code_col,
                    *other_cols,
                    f"pmod(xxhash64({code_col}), {num_batches}) AS turn",
                ),
                "turn",
            )
            return [
                partitioned.where(f"turn = {batch_id}")
                for batch_id in range(num_batches)
            ]

        batches = zip(
            split_into_batches(stocks, "code", "name", "type"),
            split_into_batches(bars, *BAR_KEY, *MEASURE_COLUMNS),
        )
        return freeze(
            reduce(
                DataFrame.unionByName,
                [stage(_upsert_batch(database, *batch)) for batch in batches],
            )
        )


def _upsert_batch(database: Database, stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the upsert outcome per instrument. The writes run lazily, when the result is evaluated."""
    # Pass dates and prices as strings, which every database parses without losing precision.
    values_sql = ", ".join(f"string({name})" for name in (*BAR_KEY, *MEASURE_COLUMNS))
    histories = bars.groupBy(F.expr("stock_code AS code")).agg(
        F.expr(f"flatten(sort_array(collect_list(array({values_sql})))) AS cells")
    )
    return (
        stocks.select("code", "name", "type")
        .join(histories, "code", "left")
        .withColumn("cells", F.expr("coalesce(cells, array())"))
        .repartition(database.max_connections, F.xxhash64("code"))
        .mapInArrow(
            partial(_write_partition, database), from_arrow_schema(_OUTCOME_SCHEMA)
        )
    )


def delete_from_database(database: Database, codes: DataFrame) -> int:
    """Delete the instruments in the ``code`` column and return the number deleted. Deletes cascade to their bars."""
    ensure_serving_tables(database)

    def delete_instruments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(database.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            for chunk in batched(
                (code for batch in batches for code in batch["code"].to_pylist()),
                ROWS_PER_STATEMENT,
            ):
                placeholders = ", ".join([database.placeholder] * len(chunk))
                cursor.execute(
                    f"DELETE FROM stocks WHERE code IN ({placeholders})", chunk
                )
                connection.commit()
                yield pa.record_batch({"deleted": [cursor.rowcount]})

    counts = (
        codes.select("code")
        .repartition(database.max_connections)
        .mapInArrow(delete_instruments, "deleted long")
    )
    return counts.agg(F.sum("deleted")).first()[0] or 0


def _write_partition(
    database: Database, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(database.connect()) as connection, closing(
        connection.cursor()
    ) as cursor:
        upsert = partial(_upsert, cursor, database.placeholder)

        def write_instrument(instrument: dict[str, str], cells: pa.ListScalar) -> dict:
            bar_values = cells.values.to_numpy(zero_copy_only=False).tolist()
            try:
                upsert("stocks", ["code"], ["name", "type"], list(instrument.values()))
                bar_count = upsert("stock_prices", BAR_KEY, MEASURE_COLUMNS, bar_values)
                connection.commit()
            except (connection.DataError, connection.IntegrityError) as error:
                connection.rollback()
                return instrument | {
                    "status": FAILED,
                    "bar_count": 0,
                    "reason": str(error),
                }
            return instrument | {"status": STORED, "bar_count": bar_count}

        for batch in batches:
            outcomes = map(
                write_instrument,
                batch.drop_columns("cells").to_pylist(),
                batch["cells"],
            )
            yield pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME_SCHEMA)


def _upsert(
    cursor: Any,
    placeholder: str,
    table: str,
    key: Sequence[str],
    value_cols: Sequence[str],
    cells: list,
) -> int:
    """Upsert rows from ``cells``, a flat list of values in row-major order, and return the row count.

    Uses multi-row statements because ``executemany`` may make one server round trip per row.
    """
    columns = [*key, *value_cols]
    row_sql = f"({', '.join([placeholder] * len(columns))})"
    updates_sql = ", ".join(f"{name} = excluded.{name}" for name in value_cols)
    for chunk in batched(cells, ROWS_PER_STATEMENT * len(columns)):
        values_sql = ", ".join([row_sql] * (len(chunk) // len(columns)))
        insert_sql = f"INSERT INTO {table} ({', '.join(columns)}) VALUES {values_sql}"
        cursor.execute(
            f"{insert_sql} ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates_sql}",
            chunk,
        )
    return len(cells) // len(columns)


def read_database(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str] | None = None,
    connections: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Read the instrument and price tables from an existing database over JDBC.

    Prices are read in ``connections`` partitions by id range. ``options`` are passed to Spark's JDBC source.
    """

    def read_jdbc(**source_options: Any) -> DataFrame:
        jdbc_options = {
            "url": url,
            "preferTimestampNTZ": "true",
            **(options or {}),
            **source_options,
        }
        return spark.read.format("jdbc").options(**jdbc_options).load()

    def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    min_id, max_id = read_jdbc(
        query="SELECT min(id) AS low, max(id) AS high FROM stock_prices"
    ).first()
    partition_options = {
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
        "numPartitions": connections,
    }
    prices = read_jdbc(
        dbtable="stock_prices", partitionColumn="id", **partition_options
    )
    return cast_to_schema(read_jdbc(dbtable="stocks"), STOCKS_SCHEMA), cast_to_schema(
        prices, STOCK_PRICES_SCHEMA
    )
