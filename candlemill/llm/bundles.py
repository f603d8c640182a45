"""Corpus-wide per-word lookups that avoid shuffling one row per word.

Documents are hash-partitioned into *bundles* of bounded size, and keys (words, windows, counters) into *shards*. Each
bundle pre-aggregates its keys and sends each shard one request row, with that shard's keys packed into arrays. Each
shard merges its requests and responds to each bundle in request order. A hot key therefore costs one entry per bundle,
and memory use per bundle and per shard stays constant as the corpus grows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.operators.joins import shuffle_partitions

BUNDLE_BYTES = 4 << 20


@dataclass(frozen=True)
class Bundles:
    """Documents with a ``bundle`` column, the number of bundles, and the total text size in bytes."""

    docs: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> "Bundles":
        """Hash-partition documents into bundles by ``doc_id``. All passes of a query reuse one shuffle of the text."""
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
        num_bundles = math.ceil(total_bytes / bundle_bytes)
        bundled = docs.withColumn(
            "bundle", F.pmod(F.xxhash64("doc_id"), F.lit(num_bundles)).cast("int")
        )
        return cls(
            bundled.repartition(shuffle_partitions(docs.sparkSession), "bundle"),
            num_bundles,
            total_bytes,
        )

    def grouped(self) -> GroupedData:
        """Group the documents by bundle."""
        return self.docs.groupBy("bundle")


def group_by_shard(requests: DataFrame) -> GroupedData:
    """Group requests by shard. The rows are few but expensive, so repartition to prevent partition coalescing."""
    return requests.repartition(
        shuffle_partitions(requests.sparkSession), "shard"
    ).groupBy("shard")


def deduplicate_and_sort(docs: pa.Table) -> pa.Table:
    """Return a bundle's distinct rows, sorted so that every pass sees the same order."""
    rows = docs.sort_by([(name, "ascending") for name in docs.column_names])
    ids = rows["doc_id"].to_numpy()
    duplicates = [
        i
        for i in np.flatnonzero(ids[1:] == ids[:-1])
        if rows.slice(i, 1) == rows.slice(i + 1, 1)
    ]
    return rows.take(np.delete(np.arange(len(ids)), duplicates)) if duplicates else rows


def route_to_shards(
    docs: pa.Table, shards: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each request row's ``bundle``, ``shard`` and offsets, for a bundle's entries sorted by ``shards``."""
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    bundle = np.full(len(starts), docs["bundle"][0].as_py(), np.int32)
    return {"bundle": bundle, "shard": shards[starts].astype(np.int32)}, np.append(
        starts, len(shards)
    )
