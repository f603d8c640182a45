"""Datasets for the market dashboard: header, instrument picker, quote table and chart."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField

from candlemill.functions import display
from candlemill.operators.history import SMA_COLUMNS
from candlemill.operators.ranking import number_rows
from candlemill.operators.snapshot import instrument_order
from candlemill.schemas import BAR_KEY, INDEX, PRICE_COLUMNS, STOCK

NO_DATA = "No data"
PICKER_GROUPS = {STOCK: "Stocks", INDEX: "Indices"}

# Sort keys for the quote table. Null numbers sort as zero, between losers and gainers, and
# null dates sort as the earliest.
TEXT_SORT_COLUMNS = ("name", "code", "type")
NUMERIC_SORT_EXPRESSIONS = {
    "price": "coalesce(latest_close, 0)",
    "change": "coalesce(change_amount, 0)",
    "change_percent": "coalesce(change_percent, 0)",
    "volume": "coalesce(latest_volume, 0)",
    "date": f"coalesce(unix_date(latest_date), {-(2**31)})",
}
SORT_COLUMNS = (*TEXT_SORT_COLUMNS, *NUMERIC_SORT_EXPRESSIONS)
SORT_DIRECTIONS = ("asc", "desc")

_VOLUME_COLUMNS = ("volume", "latest_volume")


def to_wire_format(df: DataFrame) -> DataFrame:
    """Convert rows for the browser: dates to ISO strings, decimals to doubles, and zero prices or volumes to null."""

    def to_wire_expr(field: StructField) -> str:
        if isinstance(field.dataType, DateType):
            return f"CAST({field.name} AS STRING)"
        if isinstance(field.dataType, DecimalType):
            return f"CAST(nullif({field.name}, 0) AS DOUBLE)"
        return (
            f"nullif({field.name}, 0)" if field.name in _VOLUME_COLUMNS else field.name
        )

    return df.selectExpr(
        *[f"{to_wire_expr(field)} AS {field.name}" for field in df.schema]
    )


def get_data_freshness(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row with the latest bar date across all instruments and the instrument count."""
    latest_dates = prices.groupBy(F.expr("stock_code AS code")).agg(
        F.expr("max(date) AS date")
    )
    return stocks.join(latest_dates, "code", "left").selectExpr(
        f"coalesce(CAST(max(date) AS STRING), '{NO_DATA}') AS last_updated",
        "count(*) AS instrument_count",
    )


def get_default_instrument(
    stocks: DataFrame, preferred_code: str | None = None
) -> DataFrame:
    """Return one row identifying the instrument to chart by default.

    ``fallback_code`` is the first stock in the standard order, or the first instrument if there are no stocks.
    ``default_code`` is the preferred code if it is in the picker, otherwise the fallback.
    """
    fallback = stocks.orderBy(F.expr(f"type != '{STOCK}'"), *instrument_order()).limit(
        1
    )
    preferred = with_type_group(stocks).filter(F.col("code") == F.lit(preferred_code))
    return (
        fallback.selectExpr("code AS fallback")
        .unionByName(
            preferred.selectExpr("code AS preferred"), allowMissingColumns=True
        )
        .selectExpr(
            "coalesce(max(preferred), max(fallback)) AS default_code",
            "max(fallback) AS fallback_code",
        )
    )


def build_header(
    stocks: DataFrame, prices: DataFrame, preferred_code: str | None = None
) -> DataFrame:
    """Return the dashboard's initial state as one row, combining `get_data_freshness` and `get_default_instrument`."""
    default_instrument = (
        get_default_instrument(stocks, preferred_code).select(F.struct("*")).scalar()
    )
    freshness = get_data_freshness(stocks, prices)
    return freshness.withColumn("opening", default_instrument).select(
        *freshness.columns, "opening.*"
    )


def with_type_group(instruments: DataFrame) -> DataFrame:
    """Add ``group_name`` to stocks and indices, and filter out all other instrument types."""
    when_clauses = " ".join(
        f"WHEN '{instrument_type}' THEN '{name}'"
        for instrument_type, name in PICKER_GROUPS.items()
    )
    picker_instruments = instruments.filter(F.col("type").isin(*PICKER_GROUPS))
    return picker_instruments.withColumn(
        "group_name", F.expr(f"CASE type {when_clauses} END")
    )


def with_display_labels(instruments: DataFrame) -> DataFrame:
    """Add the picker's ``label``, and the quote table's ``code_text`` and type ``badge``."""
    is_index = F.expr(f"type = '{INDEX}'")
    return instruments.withColumns(
        {
            "label": F.when(is_index, F.col("name")).otherwise(
                display.format_title("name", "code")
            ),
            "code_text": display.strip_code_suffixes("code", display.TABLE_SUFFIXES),
            "badge": F.when(is_index, INDEX).otherwise(STOCK),
        }
    )


def build_picker(stocks: DataFrame) -> DataFrame:
    """Build the instrument picker entries, numbered in name order within each group."""
    entries = with_display_labels(with_type_group(stocks)).select(
        "code", "group_name", "label", "name"
    )
    return number_rows(
        entries, [display.collation_key("name"), "code"], ["group_name"]
    ).drop("name")


def sort_quotes(
    quotes: DataFrame, column: str = "price", direction: str = "desc"
) -> DataFrame:
    """Add each quote's ``position`` when sorted by ``column``. Ties use the standard order in either direction."""
    if column not in SORT_COLUMNS or direction not in SORT_DIRECTIONS:
        raise ValueError(f"cannot sort by {column!r} {direction!r}")
    key = (
        display.collation_key(column)
        if column in TEXT_SORT_COLUMNS
        else F.expr(NUMERIC_SORT_EXPRESSIONS[column])
    )
    return number_rows(
        quotes, [key if direction == "asc" else key.desc(), *instrument_order()]
    )


def compute_sort_positions(snapshot: DataFrame) -> DataFrame:
    """Compute the `sort_quotes` positions for every column and direction in a single sort.

    Each instrument is expanded to one row per sort order, with only that order's key populated. Its snapshot
    ``position`` replaces the three string columns used as tiebreakers.
    """

    def build_stack_row(column: str, direction: str) -> str:
        sign = "" if direction == "asc" else "-"
        text_key = column if column in TEXT_SORT_COLUMNS else "''"
        asc_key, desc_key = (text_key, "''") if direction == "asc" else ("''", text_key)
        numeric_key = (
            f"{sign}CAST({NUMERIC_SORT_EXPRESSIONS.get(column, 0)} AS DECIMAL(22, 2))"
        )
        return f"'{column}', '{direction}', {numeric_key}, {asc_key}, {desc_key}"

    stack_rows = [
        build_stack_row(column, direction)
        for column, direction in product(SORT_COLUMNS, SORT_DIRECTIONS)
    ]
    keyed = snapshot.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
        " AS (sort_column, direction, number, rising, falling)",
        "code",
        "position AS tie",
    )
    sort_keys = [
        "number",
        display.collation_key("rising"),
        display.collation_key("falling").desc(),
        "tie",
    ]
    ranked = number_rows(keyed, sort_keys, ["sort_column", "direction"])
    return ranked.select("sort_column", "direction", "code", "position")


def format_quotes(quotes: DataFrame, keep: Sequence[str] = ("code",)) -> DataFrame:
    """Return the ``keep`` columns followed by the quote table's columns formatted as text."""
    gain_condition = "change_percent > 0"
    return with_display_labels(quotes).select(
        *keep,
        display.format_text("name").alias("name_text"),
        "code_text",
        display.format_text("type").alias("type_text"),
        "badge",
        display.format_number("latest_close", display.GROUPED_NUMBER_FORMAT).alias(
            "price_text"
        ),
        display.format_number(
            "change_amount", display.GROUPED_NUMBER_FORMAT, gain_condition
        ).alias("change_text"),
        display.format_number(
            "change_percent", display.PLAIN_NUMBER_FORMAT, gain_condition, "%"
        ).alias("percent_text"),
        display.format_number("latest_volume", display.GROUPED_NUMBER_FORMAT).alias(
            "volume_text"
        ),
        display.format_text("latest_date").alias("date_text"),
        display.change_direction("change_percent").alias("direction"),
    )


def build_quote_table(
    quotes: DataFrame, column: str = "price", direction: str = "desc"
) -> DataFrame:
    """Build the formatted quote table, sorted by one of `SORT_COLUMNS`."""
    return format_quotes(
        sort_quotes(quotes, column, direction), keep=("code", "position")
    )


def collect_by_position(*columns: str) -> Column:
    """Return an aggregate that collects ``columns`` into an array of structs ordered by ``position``.

    The group size must be bounded, for example by a page size or a date range.
    """
    struct_expr = f"struct({', '.join(columns)}) AS item"
    return F.expr(f"sort_array(collect_list(struct(position, {struct_expr}))).item")


def build_chart_series(history: DataFrame) -> DataFrame:
    """Collect each price history into aligned arrays for a candlestick chart, preserving nulls."""
    fields = {f"{name}s": name for name in ("date", *PRICE_COLUMNS)} | {
        name: name for name in SMA_COLUMNS
    }
    return (
        to_wire_format(history)
        .groupBy(F.expr("stock_code AS code"))
        .agg(collect_by_position(*fields.values()).alias("bars"))
        .selectExpr(
            "code", *[f"bars.{field} AS {alias}" for alias, field in fields.items()]
        )
    )


def with_indicator_flags(series: DataFrame) -> DataFrame:
    """Add ``has_sma_N`` flags indicating whether each moving average series has any non-null values."""
    return series.selectExpr(
        "*",
        *[
            f"exists({name}, point -> point IS NOT NULL) AS has_{name}"
            for name in SMA_COLUMNS
        ],
    )


def compute_candle_direction(prices: DataFrame) -> DataFrame:
    """Compute each bar's ``direction`` and ``body``. Both are null if the open or close is null or zero."""
    candles = prices.withColumn("body", F.expr("nullif(close, 0) - nullif(open, 0)"))
    return candles.selectExpr(
        *BAR_KEY,
        """CASE WHEN body > 0 THEN 'increasing' WHEN body < 0 THEN 'decreasing'
                WHEN body = 0 THEN 'flat' END AS direction""",
        "body",
    )
