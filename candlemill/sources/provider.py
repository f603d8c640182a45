"""Fetch bars from a market-data provider on the executors.

A provider is any picklable callable ``provider(code, start, end)`` that returns a pandas DataFrame with ``Open``,
``High``, ``Low``, ``Close`` and ``Volume`` columns, and dates in a ``Date`` column or the index. ``start`` and ``end``
are inclusive. It may also yield several DataFrames so that a large response does not have to fit in memory. During a
complete outage it raises `candlemill.errors.ProviderOutageError`, and nothing is written.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType

from candlemill.filesystem import exists, write_parquet_atomic
from candlemill.functions.cleaning import LOOKBACK_DAYS
from candlemill.functions.time import timestamp_ntz_literal
from candlemill.operators.joins import skew_join
from candlemill.schemas import MEASURE_COLUMNS, RAW_BARS_SCHEMA, extend_schema

Provider = Callable[[str, date, date], pd.DataFrame | Iterable[pd.DataFrame]]

LANDED_BARS_SCHEMA = extend_schema(RAW_BARS_SCHEMA, position=LongType())

ROWS_PER_BATCH = 10_000

_RESPONSE_SCHEMA = pa.schema(
    {
        "code": pa.string(),
        "position": pa.int64(),
        "date": pa.timestamp("us"),
        **dict.fromkeys(MEASURE_COLUMNS, pa.float64()),
        "error": pa.string(),
    }
)


def fetch_bars(
    listings: DataFrame,
    provider: Provider,
    run_at: datetime,
    landing_dir: str,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Fetch the lookback window once per listed code, write the responses to ``landing_dir`` and return them.

    Each row is a raw bar with its ``position`` in the response. A failed call produces an error row without affecting
    other calls. ``parallel_calls`` limits the load on the provider and defaults to one call per core. A task retry
    refetches only that task's codes, and nothing is fetched if ``landing_dir`` already exists. Each task requests a
    contiguous range of codes in ascending order so that the provider can prefetch.
    """
    spark = listings.sparkSession
    end = run_at.date()
    start = end - timedelta(days=LOOKBACK_DAYS)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = (code for batch in batches for code in batch["code"].to_pylist())
        return _coalesce_batches(
            batch
            for code in codes
            for batch in _call_provider(provider, code, start, end)
        )

    responses = (
        listings.select("code")
        .distinct()
        .repartitionByRange(
            parallel_calls or spark.sparkContext.defaultParallelism, "code"
        )
        .sortWithinPartitions("code")
        .mapInArrow(
            fetch_partition,
            from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
        )
        .withColumns(
            {
                "seq": F.monotonically_increasing_id(),
                "run_at": timestamp_ntz_literal(run_at),
            }
        )
    )
    if not exists(spark, landing_dir):
        write_parquet_atomic(responses.select(*LANDED_BARS_SCHEMA.names), landing_dir)
    return spark.read.schema(LANDED_BARS_SCHEMA).parquet(landing_dir)


def extract_call_results(landed_bars: DataFrame) -> DataFrame:
    """Return the bars from successful calls, with NaN replaced by null, and one row per failed call."""
    failed_codes = landed_bars.where("error IS NOT NULL").selectExpr(
        "code", "true AS failed"
    )
    return (
        skew_join(landed_bars, failed_codes, ["code"])
        .where("failed IS NULL OR error IS NOT NULL")
        .selectExpr(
            "code",
            "position",
            "date",
            *[f"nanvl({measure}, NULL) AS {measure}" for measure in MEASURE_COLUMNS],
            "error IS NOT NULL AS failed",
            "error AS message",
        )
    )


def _call_provider(
    provider: Provider, code: str, start: date, end: date
) -> Iterator[pa.RecordBatch]:
    """Yield one provider response as Arrow batches. Outages are re-raised; other errors yield a final error row."""
    try:
        response = provider(code, start, end)
        row_offset = 0
        for pdf in [response] if isinstance(response, pd.DataFrame) else response:
            if len(pdf):
                yield _to_record_batch(code, pdf, row_offset)
                row_offset += len(pdf)
    except Exception as error:
        if getattr(error, "fails_every_call", False):
            raise
        error_row = {"code": code, "position": 0, "error": repr(error)}
        yield pa.RecordBatch.from_pylist([error_row], _RESPONSE_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches into batches of about `ROWS_PER_BATCH` rows to reduce Spark's per-batch overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(code: str, pdf: pd.DataFrame, row_offset: int) -> pa.RecordBatch:
    """Convert a pandas DataFrame to an Arrow batch, copying the data because the provider may reuse it."""
    dates = pdf["Date"] if "Date" in pdf else pdf.index
    if pd.api.types.is_numeric_dtype(dates):
        raise KeyError("Date")
    row_count = len(pdf)
    columns = [
        pa.repeat(code, row_count),
        np.arange(row_offset + 1, row_offset + row_count + 1),
        pa.array(
            pd.DatetimeIndex(dates).tz_localize(None).as_unit("us").to_numpy(copy=True)
        ),
        *[
            pdf[name.capitalize()].to_numpy("float64", copy=True, na_value=np.nan)
            for name in MEASURE_COLUMNS
        ],
        pa.nulls(row_count, pa.string()),
    ]
    return pa.record_batch(columns, schema=_RESPONSE_SCHEMA)
