"""Landing zones and helpers for running streaming queries over them.

A producer delivers a *file drop*: a subdirectory of Parquet files. It writes the drop elsewhere, or under a name that
starts with an underscore, and then renames it into place. Each micro-batch consumes all available files, so it never
reads a partial drop.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.filesystem import (
    PARQUET_WRITE_OPTIONS,
    ensure_folder,
    exists,
    rename,
    write_parquet_atomic,
)
from candlemill.scratch import new_scratch_path
from candlemill.sources.store import Store


@dataclass(frozen=True)
class LandingZone:
    """A directory used as a streaming file source.

    With an ``interval`` such as ``"1 minute"``, queries poll it on a processing-time trigger. Without one they process
    the available files and stop (``availableNow``), which suits scheduled jobs.
    """

    folder: str
    interval: str | None = None

    def deliver(self, df: DataFrame, name: str) -> None:
        """Atomically write ``df`` as one file drop. ``name`` must not already be in use."""
        write_parquet_atomic(df, f"{self.folder}/{name}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all file drops as a streaming DataFrame."""
        ensure_folder(spark, self.folder)
        return spark.readStream.schema(schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def start(
        self,
        df: DataFrame,
        store: Store,
        name: str,
        batch_fn: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch of ``df``, checkpointing in the store.

        The last batch may be reprocessed after a restart, so ``batch_fn`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: batch_fn(batch))
            .option("checkpointLocation", f"{store.root}/_streams/{name}")
            .trigger(**trigger)
            .start()
        )


def replay(
    df: DataFrame,
    group_cols: Sequence[str],
    num_batches: int,
    start_stream: Callable[[LandingZone], StreamingQuery],
) -> None:
    """Replay an archived table through a streaming job, for example to backfill a store.

    The unmodified rows are hash-partitioned into ``num_batches`` file drops, one per micro-batch. Rows with the same
    ``group_cols`` values go in the same drop.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "replay")
    staging_dir = f"{root}/waiting"
    landing = LandingZone(f"{root}/landing", interval="0 seconds")
    batched_df = df.withColumn(
        "drop", F.pmod(F.xxhash64(*group_cols), F.lit(num_batches))
    )
    batched_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
        staging_dir, partitionBy="drop"
    )
    query = start_stream(landing)
    try:
        for batch_index in range(num_batches):
            if exists(spark, f"{staging_dir}/drop={batch_index}"):
                rename(
                    spark,
                    f"{staging_dir}/drop={batch_index}",
                    f"{landing.folder}/drop-{batch_index}",
                )
                query.processAllAvailable()
    finally:
        query.stop()
