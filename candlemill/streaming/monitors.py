"""Running distinct counts over logs with duplicate and arbitrarily late rows.

Counting each row exactly once requires tracking every ID. Without a watermark, ``dropDuplicates`` would keep one state
entry per row indefinitely and shuffle all copies of a row to one task. Instead, IDs are stored in a table as a bitmap
of 64-bit words. Words are combined with bitwise OR, which is idempotent on replay and allows map-side aggregation.
Each batch reads only the day partitions it has rows for.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from candlemill.functions.cleaning import in_lookback
from candlemill.functions.time import truncate_to_hour
from candlemill.operators.requests import with_status
from candlemill.schemas import (
    HISTORY_REQUESTS_SCHEMA,
    RAW_BARS_SCHEMA,
    extend_schema,
    build_schema,
)
from candlemill.scratch import staged
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_day
from candlemill.streaming.landing import LandingZone


@dataclass(frozen=True)
class DistinctCountMonitor:
    """Counts distinct ``row_id`` values per ``group``, whose first column must be a timestamp.

    ``counters`` maps output columns to the SQL predicates to count. ``newest`` maps output columns to date expressions
    whose maximum is tracked.
    """

    name: str
    row_id: str
    group: StructType
    counters: Mapping[str, str]
    newest: Mapping[str, str] = field(default_factory=dict)

    def read(self, store: Store) -> DataFrame:
        """Read the current counts."""
        return store.table(self._spec(self.name, self.group)).read()

    def add(self, store: Store, batch: DataFrame) -> None:
        """Merge the IDs in ``batch`` into the bitmap table, then recompute the counts for the affected days."""
        bitmap_table = store.table(
            self._spec(f"{self.name}_seen", extend_schema(self.group, word=LongType()))
        )
        merge_exprs = [
            f"coalesce(old.{name}, 0) | coalesce(new.{name}, 0) AS {name}"
            for name in self.counters
        ]
        merge_exprs += [
            f"greatest(old.{name}, new.{name}) AS {name}" for name in self.newest
        ]
        with staged(self._words(batch)) as bitmaps:
            affected_days = bitmap_table.merge(
                bitmaps, F.struct(*map(F.expr, merge_exprs))
            )
        if affected_days:
            counts = self._counts(bitmap_table.read_partitions(affected_days))
            store.table(self._spec(self.name, self.group)).replace_partitions(counts)

    def _spec(self, name: str, key: StructType) -> TableSpec:
        metric_types = dict.fromkeys(self.counters, LongType()) | dict.fromkeys(
            self.newest, DateType()
        )
        return TableSpec(
            name,
            extend_schema(key, **metric_types),
            tuple(key.names),
            partition_by_day(key.names[0]),
        )

    def _words(self, batch: DataFrame) -> DataFrame:
        bitmask = f"shiftleft(1L, int({self.row_id} & 63))"
        return batch.groupBy(
            *self.group.names, F.shiftright(self.row_id, 6).alias("word")
        ).agg(
            *[
                F.expr(f"bit_or(IF({condition}, {bitmask}, 0)) AS {name}")
                for name, condition in self.counters.items()
            ],
            *[
                F.expr(f"max({date_expr}) AS {name}")
                for name, date_expr in self.newest.items()
            ],
        )

    def _counts(self, bitmaps: DataFrame) -> DataFrame:
        return bitmaps.groupBy(*self.group.names).agg(
            *[F.expr(f"sum(bit_count({name})) AS {name}") for name in self.counters],
            *[F.expr(f"max({name}) AS {name}") for name in self.newest],
        )


INGEST_COUNTS = DistinctCountMonitor(
    name="ingest_counts",
    row_id="seq",
    group=build_schema(run_at=TimestampNTZType()),
    counters={
        "row_count": "true",
        "error_rows": "error IS NOT NULL",
        "undated_rows": "error IS NULL AND date IS NULL",
        "missing_closes": "error IS NULL AND (close IS NULL OR isnan(close))",
        "outside_lookback": "error IS NULL AND NOT in_lookback",
    },
    newest={"newest_day": "IF(error IS NULL, CAST(date AS DATE), NULL)"},
)

REQUEST_TRAFFIC = DistinctCountMonitor(
    name="request_traffic",
    row_id="request_id",
    group=build_schema(hour_start=TimestampNTZType(), status=IntegerType()),
    counters={"request_count": "true"},
)


def stream_ingest_monitor(store: Store, landing: LandingZone) -> StreamingQuery:
    """Start a stream that maintains `INGEST_COUNTS`: row, error and missing-value counts per collector run."""
    raw_bars = landing.read(store.spark, RAW_BARS_SCHEMA).withColumn(
        "in_lookback", in_lookback()
    )
    return landing.start(
        raw_bars,
        store,
        INGEST_COUNTS.name,
        lambda batch: INGEST_COUNTS.add(store, batch),
    )


def stream_request_traffic(
    store: Store, landing: LandingZone, stocks: DataFrame | None = None
) -> StreamingQuery:
    """Start a stream that maintains `REQUEST_TRAFFIC`: history request counts per clock hour and status.

    Codes are looked up in ``stocks``, which defaults to the store's instruments as of each micro-batch.
    """

    def process_batch(requests: DataFrame) -> None:
        requests_with_status = with_status(
            requests, store.stocks() if stocks is None else stocks
        )
        REQUEST_TRAFFIC.add(
            store,
            requests_with_status.withColumn(
                "hour_start", truncate_to_hour("requested_at")
            ),
        )

    return landing.start(
        landing.read(store.spark, HISTORY_REQUESTS_SCHEMA),
        store,
        REQUEST_TRAFFIC.name,
        process_batch,
    )
