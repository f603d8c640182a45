"""Partitioned Parquet tables with upsert support.

Every change is a regular Spark write. Dynamic partition overwrite modifies the table only after all tasks succeed, so a
lost executor or failed job leaves it unchanged. The final commit swaps partitions one at a time: a writer killed
mid-commit leaves a mix of old and new partitions, and rerunning it completes the change. Each table supports one writer
at a time. Reads never modify files.

Rows are range-partitioned by key on write. This avoids task skew regardless of table partition size, and lets key
filters skip most files using Parquet statistics.
"""

import hashlib
import math
import posixpath
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StringType, StructType

from candlemill.filesystem import (
    PARQUET_WRITE_OPTIONS,
    ensure_managed_folder,
    exists,
    find,
    get_folder_size,
    read_marker,
    rename,
)
from candlemill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    build_bloom_filter,
)
from candlemill.operators.merge import (
    overwrite_rule,
    merge_by_key,
    union_stored_and_incoming,
)
from candlemill.schemas import extend_schema
from candlemill.scratch import staged, staging

DEFAULT_SHARDS = 4

# Target on-disk bytes per copy task. The rows take over ten times as much space during the sort.
BYTES_PER_COPY = 32 << 20
ROW_GROUP_BYTES = 8 << 20

# Default spark.sql.files.openCostInBytes, which Spark adds to each file's size when splitting a scan into tasks.
_OPEN_COST_BYTES = 4 << 20


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from the key. Its cardinality does not grow with the row count."""

    name: str
    type: DataType
    expression: str


def partition_by_month(column: str) -> Partitioning:
    """Partition by the calendar month of a date or timestamp column."""
    return Partitioning("month", DateType(), f"trunc(CAST({column} AS DATE), 'month')")


def partition_by_day(column: str) -> Partitioning:
    """Partition by the calendar day of a date or timestamp column."""
    return Partitioning("day", DateType(), f"CAST({column} AS DATE)")


def partition_by_timestamp(column: str) -> Partitioning:
    """Partition by exact timestamp. Intended for scheduled times, such as the start of a run."""
    return Partitioning(
        "moment", StringType(), f"translate(string({column}), ' :', 'T')"
    )


def partition_by_hash(column: str) -> Partitioning:
    """Hash-partition a table that has no time dimension, using the shard count it was created with."""
    return Partitioning("shard", IntegerType(), f"pmod(hash({column}), {{shards}})")


@dataclass(frozen=True)
class TableSpec:
    """The name, schema, unique key and partitioning of a table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    partitioning: Partitioning


class Table:
    """A table that exclusively owns the directory ``<root>/<name>``. It reads as empty until it is created.

    A table that uses `partition_by_hash` has ``shards`` partitions, fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        shards: int = DEFAULT_SHARDS,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._shards = shards
        self._partition = spec.partitioning.name
        self._layout = (self._partition, *spec.key)

    def create(self) -> "Table":
        """Prepare the table for writing: create it, or recover from an interrupted commit.

        Fails if the directory already exists and is not managed by this library.
        """
        ensure_managed_folder(self.spark, self.path, note=str(self._shards))
        self._finish_interrupted_swap()
        return self

    def read(self, where: str | Column = "true") -> DataFrame:
        """Read the rows matching ``where``. A predicate on the partition column enables partition pruning."""
        return self._scan().filter(where).drop(self._partition)

    def read_partitions(self, partition_values: Collection) -> DataFrame:
        """Read the rows in the given partitions."""
        return self._scan_partitions(partition_values).drop(self._partition)

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        df = self._scan()
        return not df.inputFiles() or df.isEmpty()

    def version(self) -> str:
        """Return a hash of the table's file names, which changes on every write."""
        file_names = sorted(
            file.rsplit("/", 2)[1:] for file in self._scan().inputFiles()
        )
        return hashlib.sha256(repr(file_names).encode()).hexdigest()

    def insert(self, rows: DataFrame) -> None:
        """Insert rows whose keys are not yet in the table.

        Avoids Spark's append mode, which would also commit orphaned task output from a killed job.
        """
        if self.create().is_empty():
            self.replace_partitions(rows)
        else:
            self.merge(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        self.create()
        self._overwrite(self._with_partition(rows).orderBy(*self._layout))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        self.create()
        existing_partitions = set(self._partitions_of(self._scan()))
        if not existing_partitions:
            self.replace_partitions(rows)
            return
        with staged(rows) as staged_rows:
            self.replace_partitions(staged_rows)
            self._clear(
                existing_partitions
                - set(self._partitions_of(self._with_partition(staged_rows)))
            )

    def merge(
        self,
        incoming: DataFrame,
        rule: Column | None = None,
        touched: Collection | None = None,
    ) -> Collection:
        """Upsert rows with unique keys, using a merge rule from `candlemill.operators.merge`.

        Reads and rewrites only the ``touched`` partitions (derived from ``incoming`` by default) and returns their
        values. A single range shuffle both co-locates equal keys and clusters the output files by key. ``incoming`` is
        evaluated more than once, so stage it first if it is expensive to compute.
        """
        self.create()
        incoming = self._with_partition(incoming)
        touched = self._partitions_of(incoming) if touched is None else touched
        if touched:
            unioned = union_stored_and_incoming(
                self._scan_partitions(touched), incoming, self._layout
            )
            rule = overwrite_rule() if rule is None else rule
            merged = merge_by_key(
                unioned.repartitionByRange(*self._layout), self._layout, rule
            )
            self._overwrite(merged.sortWithinPartitions(*self._layout))
        return touched

    def put(self, changes: DataFrame, touched: Collection | None = None) -> None:
        """Upsert like `merge` with its default rule, for staged changes that are small relative to their partitions.

        Stored rows are copied without a shuffle. If the keys are too large to broadcast, only stored rows that pass a
        Bloom filter on those keys are shuffled.
        """
        self.create()
        changes = self._with_partition(changes)
        key_cols = list(self.spec.key)
        keys = changes.select(key_cols)
        touched = self._partitions_of(changes) if touched is None else touched
        if not touched:
            return
        stored = self._scan_in_slices(touched)
        if fits_broadcast(keys):
            passthrough = stored.join(F.broadcast(keys), key_cols, "left_anti")
            to_shuffle = changes
        else:
            flagged = build_bloom_filter(keys, keys.count())(stored, *key_cols)
            # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
            candidates = flagged.filter("candidate").join(
                keys.selectExpr("*", "true AS replaced"), key_cols, "left"
            )
            passthrough = flagged.filter("NOT candidate").drop("candidate")
            to_shuffle = changes.unionByName(
                candidates.filter("replaced IS NULL").select(stored.columns)
            )
        combined = passthrough.unionByName(to_shuffle.repartitionByRange(*self._layout))
        self._overwrite(combined.sortWithinPartitions(*self._layout))

    def revise(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Upsert the result of ``merge_fn(stored, batch)``, where ``stored`` holds the rows with a key in ``batch``.

        Only the partitions for those keys are read, and only partitions with changed rows are rewritten.
        """
        self.create()
        with staging() as stage:
            batch = stage(batch)
            keys = batch.select(*self.spec.key).distinct()
            partition_rows = self.read_partitions(
                self._partitions_of(self._with_partition(keys))
            )
            stored = stage(
                partition_rows.join(broadcast_if_small(keys), keys.columns, "left_semi")
            )
            merged = merge_fn(stored, batch)
            self.put(
                stage(
                    merged.selectExpr(*self._declared(merged)).subtract(
                        stored.select(*self.spec.schema.names)
                    )
                )
            )

    def delete(self, matching: DataFrame) -> None:
        """Delete the rows that match a row of ``matching`` on all of its columns."""
        self.create()
        join_cols = matching.columns
        delete_keys = matching.distinct().withColumn("_doomed", F.lit(True))
        delete_counts = (
            self._scan()
            .join(delete_keys, join_cols, "left")
            .groupBy(self._partition)
            .agg(F.expr("count(_doomed) AS doomed"), F.expr("count(*) AS total"))
            .filter("doomed > 0")
            .collect()
        )
        partitions_to_rewrite = [
            row[self._partition] for row in delete_counts if row.doomed < row.total
        ]
        partitions_to_clear = [
            row[self._partition] for row in delete_counts if row.doomed == row.total
        ]
        if partitions_to_rewrite:
            remaining_rows = self._scan_partitions(partitions_to_rewrite).join(
                delete_keys, join_cols, "left_anti"
            )
            self._overwrite(remaining_rows.orderBy(*self._layout))
        self._clear(partitions_to_clear)

    def _finish_interrupted_swap(self) -> None:
        """Recover from staging any partition that an interrupted commit deleted but did not replace.

        Jobs with task output under ``_temporary`` are skipped: they had not started swapping partitions, so their
        staged data may be incomplete.
        """
        for staged_path in find(
            self.spark, self.path, f".spark-staging-*/{self._partition}=*"
        ):
            job_dir, partition_dir = posixpath.split(staged_path)
            if not (
                exists(self.spark, f"{self.path}/{partition_dir}")
                or exists(self.spark, f"{job_dir}/_temporary")
            ):
                rename(self.spark, staged_path, f"{self.path}/{partition_dir}")

    def _clear(self, partition_values: Collection) -> None:
        """Truncate the given partitions explicitly, since dynamic overwrite skips partitions that receive no rows."""
        for value in partition_values:
            empty_df = self.spark.createDataFrame([], self.spec.schema).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._partition}={value}"
            )

    def _scan(self) -> DataFrame:
        schema = extend_schema(
            self.spec.schema, **{self._partition: self.spec.partitioning.type}
        )
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)

    def _scan_partitions(self, partition_values: Collection) -> DataFrame:
        sql_type = self.spec.partitioning.type.simpleString()
        literals = ", ".join(
            f"CAST('{value}' AS {sql_type})" for value in partition_values
        )
        return self._scan().filter(
            f"{self._partition} IN ({literals})" if partition_values else "false"
        )

    def _scan_in_slices(self, partition_values: Collection) -> DataFrame:
        """Union several `_scan_partitions` scans to get smaller tasks, as Spark splits each scan across all cores."""
        partitions, (num_files, size) = list(partition_values), get_folder_size(
            self.spark, self.path
        )
        bytes_per_task = min(
            size,
            (size + num_files * _OPEN_COST_BYTES)
            / self.spark.sparkContext.defaultParallelism,
        )
        num_scans = max(
            1, min(len(partitions), math.ceil(bytes_per_task / BYTES_PER_COPY))
        )
        return reduce(
            DataFrame.unionByName,
            [self._scan_partitions(partitions[i::num_scans]) for i in range(num_scans)],
        )

    def _declared(self, rows: DataFrame) -> list[str]:
        """Build SQL expressions that cast ``rows`` to the table schema, filling missing columns with nulls."""
        input_cols = set(rows.columns)
        return [
            f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.spec.schema
        ]

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        expr = self.spec.partitioning.expression.format(
            shards=read_marker(self.spark, self.path) or DEFAULT_SHARDS
        )
        return rows.selectExpr(*self._declared(rows), f"{expr} AS {self._partition}")

    def _partitions_of(self, rows: DataFrame) -> list:
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def _overwrite(self, sorted_df: DataFrame) -> None:
        writer = sorted_df.selectExpr(
            *self._declared(sorted_df), self._partition
        ).write.partitionBy(self._partition)
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **PARQUET_WRITE_OPTIONS
        ).parquet(self.path)
