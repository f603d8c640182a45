"""Schema definitions for the stored tables and their inputs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("stock_code", "date")

STOCK = "stock"
INDEX = "index"

# Maximum length, in characters, of each string column in the instrument table.
MAX_LENGTHS = {"code": 20, "name": 100, "type": 20}

PRICE_TYPE = DecimalType(12, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


STOCKS_SCHEMA = build_schema(
    code=StringType(),
    name=StringType(),
    type=StringType(),
    created_at=TimestampNTZType(),
)

STOCK_PRICES_SCHEMA = build_schema(
    id=LongType(),
    stock_code=StringType(),
    date=DateType(),
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
    volume=LongType(),
    created_at=TimestampNTZType(),
)

LISTINGS_SCHEMA = build_schema(
    entry_id=LongType(), code=StringType(), name=StringType(), type=StringType()
)

RAW_BARS_SCHEMA = build_schema(
    seq=LongType(),
    run_at=TimestampNTZType(),
    code=StringType(),
    date=TimestampNTZType(),
    **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
    error=StringType(),
)

BAR_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    received_at=TimestampNTZType(),
    code=StringType(),
    body=StringType(),
)

HISTORY_REQUESTS_SCHEMA = build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    code=StringType(),
    days=StringType(),
)

LISTING_UPDATES_SCHEMA = build_schema(
    update_id=LongType(),
    updated_at=TimestampNTZType(),
    code=StringType(),
    name=StringType(),
    type=StringType(),
)

DELISTINGS_SCHEMA = build_schema(code=StringType(), requested_at=TimestampNTZType())

INPUT_SCHEMAS = {
    "stocks": STOCKS_SCHEMA,
    "stock_prices": STOCK_PRICES_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "raw_bars": RAW_BARS_SCHEMA,
    "bar_files": BAR_FILES_SCHEMA,
    "history_requests": HISTORY_REQUESTS_SCHEMA,
    "listing_updates": LISTING_UPDATES_SCHEMA,
    "delistings": DELISTINGS_SCHEMA,
}
