"""A provider that replays recorded raw bars, for running the collector without a live feed."""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.filesystem import qualify_path
from candlemill.operators.joins import shuffle_partitions
from candlemill.operators.partitions import estimate_partition_count
from candlemill.schemas import MEASURE_COLUMNS

# Approximate number of recorded rows covered by each index bucket.
ROWS_PER_BUCKET = 100_000_000
ROWS_PER_FILE = 200_000
ROW_GROUP_BYTES = 256 * 1024

# Cache limits per provider: codes with prefetched index entries, and recently used data files.
CODES_AHEAD = 2_000
MAX_CACHED_FILES = 8


class RecordedFailure(RuntimeError):
    """Raised when replaying a call that originally failed."""


@dataclass(frozen=True)
class RecordedProvider:
    """Replays each code's response from the run at ``run_at``, defaulting to the latest run that requested the code.

    Spark sorts the responses and writes an index of the files that contain each one. A call reads only its index
    bucket and its own data files, regardless of the size of other responses. Reads are cached, so requesting codes in
    ascending order opens each file once.
    """

    uri: str
    buckets: int
    run_at: datetime | None = None

    @classmethod
    def from_raw_bars(cls, raw_bars: DataFrame, folder: str) -> "RecordedProvider":
        """Write the recording to a new folder that the executors can read with Arrow, and return its provider."""
        spark = raw_bars.sparkSession
        row_group_options = {"parquet.block.size": ROW_GROUP_BYTES}
        # Sort error rows first so that a failed call yields no bars.
        sort_cols = ["run_at", "code", "sound", "seq"]
        num_partitions = max(
            estimate_partition_count(spark, raw_bars.count()), shuffle_partitions(spark)
        )
        partitioned = raw_bars.withColumn(
            "sound", F.isnull("error")
        ).repartitionByRange(num_partitions, *sort_cols)
        writer = (
            partitioned.distinct().sortWithinPartitions(*sort_cols).drop("sound").write
        )
        writer.options(maxRecordsPerFile=ROWS_PER_FILE, **row_group_options).parquet(
            f"{folder}/answers"
        )
        responses = spark.read.schema(raw_bars.schema).parquet(f"{folder}/answers")
        num_buckets = max(1, math.ceil(responses.count() / ROWS_PER_BUCKET))
        (
            responses.selectExpr(
                "*", "_metadata.file_name AS file", "_metadata.row_index"
            )
            .groupBy("code", "run_at", "file")
            .agg(
                F.expr("min(seq) AS seq"),
                F.expr("count(error) = 0 AS sound"),
                F.expr("min(row_index) AS first_row"),
                F.expr("max(row_index) AS last_row"),
            )
            .withColumn("bucket", F.crc32("code") % num_buckets)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "code", "sound", "seq")
            .write.options(**row_group_options)
            .parquet(f"{folder}/index", partitionBy="bucket")
        )
        return cls(
            qualify_path(spark, folder).replace("s3a://", "s3://", 1), num_buckets
        )

    def of_run(self, run_at: datetime) -> "RecordedProvider":
        """Return a copy of this provider that replays the run at ``run_at``."""
        return replace(self, run_at=run_at)

    def __call__(self, code: str, start: date, end: date) -> Iterator[pd.DataFrame]:
        entries = self._reader.entries(code)
        run_at = self.run_at or max(
            (entry["run_at"] for entry in entries), default=None
        )
        for entry in (entry for entry in entries if entry["run_at"] == run_at):
            columns, errors = self._reader.answers(entry["file"])
            if not entry["sound"]:
                raise RecordedFailure(errors[entry["first_row"]].as_py())
            row_slice = slice(entry["first_row"], entry["last_row"] + 1)
            dates = columns["Date"][row_slice].astype("datetime64[D]")
            date_mask = np.isnat(dates) | (dates >= np.datetime64(start)) & (
                dates <= np.datetime64(end)
            )
            yield pd.DataFrame(
                {
                    name: values[row_slice][date_mask]
                    for name, values in columns.items()
                },
                copy=False,
            )

    def __reduce__(self) -> tuple[Callable, tuple]:
        """Exclude the reader's cache when pickling the provider for the executors."""
        return type(self), (self.uri, self.buckets, self.run_at)

    @cached_property
    def _reader(self) -> "_Reader":
        return _Reader(self.uri, self.buckets)


class _Reader:
    """Reads a recording, with bounded caches of index pages and data files."""

    def __init__(self, uri: str, num_buckets: int):
        self._system, self._root = fs.FileSystem.from_uri(uri)
        self._buckets = num_buckets
        # Cached index page per bucket: (first code, exclusive end code or None if unbounded, entries by code).
        self._pages: dict[int, tuple[str, str | None, dict[str, list[dict]]]] = {}
        self.answers = lru_cache(MAX_CACHED_FILES)(self._read_answers)

    def entries(self, code: str) -> list[dict]:
        """Return the index entries that locate the rows for ``code``, in recorded order."""
        bucket = zlib.crc32(code.encode()) % self._buckets
        first_code, end_code, page = self._pages.get(bucket, (code, code, {}))
        if code < first_code or (end_code is not None and code >= end_code):
            end_code, page = self._read_page(bucket, code)
            self._pages[bucket] = code, end_code, page
        return page.get(code, [])

    def _read_page(
        self, bucket: int, first: str
    ) -> tuple[str | None, dict[str, list[dict]]]:
        bucket_dir = f"{self._root}/index/bucket={bucket}"
        page = {}
        if self._system.get_file_info(bucket_dir).type == fs.FileType.NotFound:
            return None, page
        code_filter = ds.field("code") >= first
        for fragment in ds.dataset(bucket_dir, filesystem=self._system).get_fragments():
            for row_group in fragment.split_by_row_group(code_filter):
                for batch in row_group.to_table(
                    filter=code_filter, use_threads=False
                ).to_batches(CODES_AHEAD):
                    for entry in batch.to_pylist():
                        if (
                            entry["code"] not in page
                            and len(page) * self._buckets >= CODES_AHEAD
                        ):
                            return entry["code"], page
                        page.setdefault(entry["code"], []).append(entry)
        return None, page

    def _read_answers(
        self, file_name: str
    ) -> tuple[dict[str, np.ndarray], pa.ChunkedArray]:
        columns = ["date", *MEASURE_COLUMNS]
        with pq.ParquetFile(
            f"{self._root}/answers/{file_name}",
            filesystem=self._system,
            read_dictionary=["error"],
        ) as parquet_file:
            table = parquet_file.read([*columns, "error"], use_threads=False)
        return {name.capitalize(): table[name].to_numpy() for name in columns}, table[
            "error"
        ]
