"""The store: a root directory holding the instrument table, the price table and auxiliary job data."""

from collections import Counter
from contextlib import AbstractContextManager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampNTZType,
)

from candlemill.filesystem import exists, read_marker, write_marker
from candlemill.operators import joins, merge
from candlemill.operators.partitions import estimate_partition_count
from candlemill.schemas import (
    BAR_KEY,
    STOCK_PRICES_SCHEMA,
    STOCKS_SCHEMA,
    extend_schema,
    build_schema,
)
from candlemill.scratch import staged
from candlemill.session import run_concurrently
from candlemill.sources.table import (
    DEFAULT_SHARDS,
    Table,
    TableSpec,
    partition_by_hash,
    partition_by_month,
)

# Source version of a row: the timestamp of the record that last wrote it, and a sequence number to break ties.
SOURCE_COLUMNS = {"source_at": TimestampNTZType(), "source_seq": LongType()}

INSTRUMENT_TABLE = TableSpec(
    "stocks",
    extend_schema(STOCKS_SCHEMA, **SOURCE_COLUMNS, added_by_edit=BooleanType()),
    ("code",),
    partition_by_hash("code"),
)

PRICE_TABLE = TableSpec(
    "stock_prices",
    extend_schema(STOCK_PRICES_SCHEMA, **SOURCE_COLUMNS, effect=StringType()),
    BAR_KEY,
    partition_by_month("date"),
)

# For each day, the latest source version that redelivered the bar unchanged. Older, late-arriving records must not
# override it, and tracking it separately avoids rewriting the price table.
CONFIRMATION_TABLE = TableSpec(
    "price_confirmations",
    build_schema(
        stock_code=StringType(),
        first_day=DateType(),
        sources=ArrayType(build_schema(**SOURCE_COLUMNS)),
    ),
    ("stock_code", "first_day"),
    partition_by_month("first_day"),
)


class PriceTotals(NamedTuple):
    """The number of stored bars and an upper bound on their IDs."""

    bars: int
    last_id: int


class Store:
    """The tables under one root directory, on any file system that Spark can write to.

    Tables with one row per instrument are created with ``shards`` hash partitions. A write rewrites only the affected
    shards, so use roughly one shard per million instruments.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS):
        if shards < 1:
            raise ValueError("a store has at least one shard")
        self.spark = spark
        self.root = root.rstrip("/")
        self.shards = shards
        self.instrument_table = self.table(INSTRUMENT_TABLE)
        self.price_table = self.table(PRICE_TABLE)

    def ensure_tables(self) -> "Store":
        """Create the instrument and price tables if they do not exist, preserving any existing data."""
        self.instrument_table.create()
        self.price_table.create()
        return self

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table in this store. The table is created on first write."""
        return Table(self.spark, self.root, spec, self.shards)

    def stocks(self) -> DataFrame:
        """Read the stored instruments."""
        return (
            self._existing(self.instrument_table)
            .read()
            .selectExpr(*STOCKS_SCHEMA.names)
        )

    def prices(self, since: date | None = None) -> DataFrame:
        """Read the stored bars, optionally only those on or after ``since``, pruning earlier month partitions."""
        date_filter = (
            f"month >= DATE '{since.replace(day=1)}' AND date >= DATE '{since}'"
            if since
            else ""
        )
        return (
            self._existing(self.price_table)
            .read(date_filter or "true")
            .selectExpr(*STOCK_PRICES_SCHEMA.names)
        )

    def judging(
        self, incoming: DataFrame, scope: DataFrame
    ) -> AbstractContextManager[DataFrame]:
        """Classify ``incoming`` bars against the price table, staging them for `upsert_prices` in a ``with`` block.

        ``incoming`` has one row per bar, with its measures, the ``created_at`` to use on insert, and `SOURCE_COLUMNS`.
        ``scope`` must be cheap to read and cover all incoming ``stock_code`` and ``date`` values. It is used to prune
        month partitions and to build a Bloom filter on (instrument, month), so few unrelated stored bars are shuffled.
        Input already partitioned by instrument, using `estimate_partition_count` of the ``scope`` row count, is not
        shuffled again.
        """
        month = F.trunc("date", "month").alias("month")
        stats = (
            scope.groupBy(month)
            .agg(F.count("*"), F.approx_count_distinct("stock_code"))
            .collect()
        )
        months = [month_start for month_start, _, _ in stats if month_start is not None]
        bloom = joins.build_bloom_filter(
            scope.select("stock_code", month),
            sum(num_codes for _, _, num_codes in stats),
        )

        def read_scoped(table: Table, date_col: str) -> DataFrame:
            flagged = bloom(
                table.create().read_partitions(months),
                "stock_code",
                F.trunc(date_col, "month"),
            )
            return flagged.filter("candidate").drop("candidate")

        stored = read_scoped(self.price_table, "date")
        confirmations = read_scoped(self.table(CONFIRMATION_TABLE), "first_day")
        num_partitions = estimate_partition_count(
            self.spark, sum(num_rows for _, num_rows, _ in stats)
        )
        classified = merge.classify_incoming_bars(
            incoming, stored, confirmations, num_partitions
        )
        return staged(merge.with_partition_offsets(classified), "effect")

    def upsert_prices(self, classified: DataFrame) -> Counter[str]:
        """Upsert the bars that `judging` flagged as pending, and return bar counts by ``effect``.

        Only months with inserted or updated bars are rewritten. After an interruption, rerunning classification and
        the upsert completes the write and returns the same counts.
        """
        stats = (
            classified.groupBy(
                "effect", "pending", F.trunc("date", "month").alias("month")
            )
            .agg(
                F.expr("count(*) AS bars"),
                F.expr("max(task) + 1 AS tasks"),
                F.expr("max(place) + 1 AS places"),
            )
            .collect()
        )
        unchanged_stats = [
            row for row in stats if row.pending and row.effect == merge.UNCHANGED
        ]
        changed_stats = [
            row for row in stats if row.pending and row.effect != merge.UNCHANGED
        ]
        pending = classified.filter("pending")
        is_unchanged = F.col("effect") == merge.UNCHANGED
        run_concurrently(
            self.spark,
            lambda: self._write_changes(pending.filter(~is_unchanged), changed_stats),
            lambda: self._confirm(
                pending.filter(is_unchanged), {row.month for row in unchanged_stats}
            ),
        )
        return sum((Counter({row.effect: row.bars}) for row in stats), Counter())

    def price_totals(self) -> PriceTotals:
        """Return the totals cached by the last write, recomputing them only if the table's files have changed."""
        match (read_marker(self.spark, f"{self.root}/price_totals") or "").split():
            case [bar_count, last_id, version] if version == self.price_table.version():
                return PriceTotals(int(bar_count), int(last_id))
        return self._note_totals(
            PriceTotals(
                *self.prices().selectExpr("count(*)", "greatest(max(id), 0)").first()
            )
        )

    def _write_changes(self, changes: DataFrame, stats: list[Row]) -> None:
        if stats:
            prev_totals = self.price_totals()
            num_partitions = max(row.tasks for row in stats)
            changes_with_ids = merge.assign_surrogate_ids(
                changes, prev_totals.last_id, num_partitions
            )
            self.price_table.put(changes_with_ids, {row.month for row in stats})
            num_inserted = sum(
                row.bars for row in stats if row.effect == merge.INSERTED
            )
            num_reserved_ids = num_partitions * max(row.places for row in stats)
            self._note_totals(
                PriceTotals(
                    prev_totals.bars + num_inserted,
                    prev_totals.last_id + num_reserved_ids,
                )
            )

    def _confirm(self, unchanged: DataFrame, months: set[date]) -> None:
        self.table(CONFIRMATION_TABLE).merge(
            merge.aggregate_monthly_confirmations(unchanged),
            merge.confirmation_rule(),
            months,
        )

    def _existing(self, table: Table) -> Table:
        """Return the table, or raise if it is missing so that a mistyped root is not read as an empty dataset."""
        if not exists(self.spark, table.path):
            raise FileNotFoundError(f"{self.root} has no table {table.spec.name}")
        return table

    def _note_totals(self, totals: PriceTotals) -> PriceTotals:
        marker_text = f"{totals.bars} {totals.last_id} {self.price_table.version()}"
        write_marker(self.spark, f"{self.root}/price_totals", marker_text)
        return totals
