"""Build, write and read dashboard documents in JSON Lines format.

Each export overwrites its own subfolder of the given output folder.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from candlemill.filesystem import ensure_managed_folder
from candlemill.operators.dashboard import collect_by_position, to_wire_format
from candlemill.operators.history import SMA_COLUMNS
from candlemill.operators.partitions import repartition_by_key
from candlemill.schemas import PRICE_COLUMNS

INSTRUMENT_FIELDS = {"code": "string", "name": "string", "type": "string"}

QUOTE_FIELDS = {
    **INSTRUMENT_FIELDS,
    "latest_date": "string",
    "latest_close": "double",
    "latest_volume": "bigint",
    "prev_close": "double",
    "change_amount": "double",
    "change_percent": "double",
}

BAR_FIELDS = {
    "date": "string",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    **dict.fromkeys(SMA_COLUMNS, "double"),
}


def _struct_ddl(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


SNAPSHOT_SCHEMA = (
    f"stocks array<{_struct_ddl(QUOTE_FIELDS)}>, count bigint, offset bigint"
)
HISTORY_SCHEMA = f"stock {_struct_ddl(INSTRUMENT_FIELDS)}, count bigint, data array<{_struct_ddl(BAR_FIELDS)}>"


def build_snapshot_documents(snapshot: DataFrame, page_size: int = 5_000) -> DataFrame:
    """Paginate the market snapshot into ``{stocks, count}`` documents of up to ``page_size`` instruments.

    ``count`` is the total number of instruments, and ``offset`` is the number on earlier pages. An empty snapshot
    produces one page with an empty list.
    """
    total_count = snapshot.count()
    if total_count == 0:
        return snapshot.sparkSession.createDataFrame([([], 0, 0)], SNAPSHOT_SCHEMA)
    return (
        to_wire_format(snapshot)
        .groupBy(F.expr(f"(position - 1) DIV {page_size} * {page_size} AS offset"))
        .agg(collect_by_position(*QUOTE_FIELDS).alias("stocks"))
        .selectExpr("stocks", f"{total_count}L AS count", "offset")
    )


def build_history_documents(
    stocks: DataFrame, history: DataFrame, *group_cols: str, tasks: int | None = None
) -> DataFrame:
    """Build one ``{stock, count, data}`` document per instrument. ``data`` is empty if there are no bars.

    To build several documents per instrument, pass additional keys present in both tables as ``group_cols``. If
    ``history`` is already partitioned by instrument into ``tasks`` partitions, it is not shuffled again.
    """
    bar_lists = (
        to_wire_format(history)
        .groupBy(F.expr("stock_code AS code"), *group_cols)
        .agg(collect_by_position(*BAR_FIELDS).alias("data"))
    )
    # Use BETWEEN because equality would make these columns join keys and reshuffle the aggregated lists.
    join_conditions = [
        "asked.code = lists.code",
        *[f"asked.{name} BETWEEN lists.{name} AND lists.{name}" for name in group_cols],
    ]
    requested_stocks = repartition_by_key(stocks, "code", tasks) if tasks else stocks
    return (
        requested_stocks.alias("asked")
        .join(bar_lists.alias("lists"), F.expr(" AND ".join(join_conditions)), "left")
        .selectExpr(
            *[f"asked.{name}" for name in group_cols],
            f"struct({', '.join(f'asked.{name}' for name in INSTRUMENT_FIELDS)}) AS stock",
            "coalesce(array_size(data), 0L) AS count",
            "coalesce(data, array()) AS data",
        )
    )


def history_json() -> Column:
    """Return a column that serializes a `build_history_documents` row to JSON, including null fields."""
    return _to_json("stock", "count", "data")


def _to_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _overwrite_writer(documents: DataFrame) -> DataFrameWriter:
    options = {"ignoreNullFields": "false", "partitionOverwriteMode": "static"}
    return documents.write.mode("overwrite").options(**options)


def write_snapshot(documents: DataFrame, folder: str) -> None:
    """Write the output of `build_snapshot_documents` to ``<folder>/snapshot_json/``, with multiple pages per file.

    The first page omits ``offset``, so a single-page snapshot is a plain ``{stocks, count}`` document.
    """
    page_json = F.when(F.col("offset") == 0, _to_json("stocks", "count")).otherwise(
        _to_json("stocks", "count", "offset")
    )
    output_path = ensure_managed_folder(
        documents.sparkSession, f"{folder}/snapshot_json"
    )
    _overwrite_writer(documents.select(page_json)).text(output_path)


def write_histories(documents: DataFrame, folder: str) -> None:
    """Write the output of `build_history_documents` to ``<folder>/history_json/``."""
    output_path = ensure_managed_folder(
        documents.sparkSession, f"{folder}/history_json"
    )
    _overwrite_writer(documents).json(output_path)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported snapshot as one row per instrument, with its ``position`` in the full list."""
    return (
        spark.read.json(f"{folder}/snapshot_json", SNAPSHOT_SCHEMA, mode="FAILFAST")
        .selectExpr("posexplode(stocks) AS (place, quote)", "count", "offset")
        .selectExpr(
            "quote.*",
            "coalesce(offset, 0) + place + 1 AS position",
            "count AS instrument_count",
        )
    )


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported histories as one row per bar. An empty history produces a single row at position 0."""
    return (
        spark.read.json(f"{folder}/history_json", HISTORY_SCHEMA, mode="FAILFAST")
        .selectExpr("stock", "count", "posexplode_outer(data) AS (place, bar)")
        .selectExpr(
            "stock.*",
            "count AS bar_count",
            "coalesce(place + 1L, 0) AS position",
            "bar.*",
        )
    )
