"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.filesystem import get_fs_and_path

# Writes a DataFrame and reads it back: either `freeze` or the function yielded by `staging`.
Materializer = Callable[..., DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory. Non-local sessions must configure a checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/candlemill-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet so that all later actions see the same data.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "frozen"))


@contextmanager
def staged(rows: DataFrame, *partition_cols: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like `freeze`, and delete the files when the ``with`` block exits.

    ``partition_cols`` must have low cardinality. Filters on them benefit from partition pruning.
    """
    folder = new_scratch_path(rows.sparkSession, "staged")
    try:
        yield _write_and_read(rows, folder, *partition_cols)
    finally:
        _delete_dir(rows.sparkSession, folder)


@contextmanager
def staging() -> Iterator[Materializer]:
    """Yield a function that stages DataFrames. All staged data is deleted when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows, *partition_cols: stack.enter_context(
            staged(rows, *partition_cols)
        )


class LatestResultCache:
    """Single-entry cache for a result that a long-running job recomputes repeatedly."""

    def __init__(self):
        self._folder: str | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like `freeze`, then delete the previously cached result."""
        folder = new_scratch_path(rows.sparkSession, "latest")
        materialized = _write_and_read(rows, folder)
        if self._folder:
            _delete_dir(rows.sparkSession, self._folder)
        self._folder = folder
        return materialized


def _delete_dir(spark: SparkSession, folder: str) -> None:
    fs, path = get_fs_and_path(spark, folder)
    fs.delete(path, True)


def _write_and_read(rows: DataFrame, folder: str, *partition_cols: str) -> DataFrame:
    rows.write.parquet(folder, partitionBy=list(partition_cols) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
