"""Bin packing of document pieces into as few training sequences as possible, with a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. Dual-feasible
functions give a lower bound for each partition, and a packing that meets its bound is provably optimal. Partitions with
an optimality gap keep their full sequences, then reshuffle and repack the rest.

Packing uses only the lengths. Any other columns, such as token ids, are joined back at the end.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.scratch import freeze, staging

log = logging.getLogger(__name__)

_PIECE_KEY = ["doc_id", "piece"]
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, sequence_id long, offset long, loose boolean, gap long"
_REPACK_CONDITION = "loose AND gap > 0"


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 50_000, exchanges: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` must have the columns ``doc_id``, ``piece`` and ``length``. A sequence holds at most ``capacity`` tokens,
    and a longer piece raises `ValueError`. Partitions hold about ``partition_pieces`` pieces. Repacking runs for up to
    ``exchanges`` rounds and stops once all partitions are provably optimal or a round saves no sequences. Every piece
    is assigned either way.

    Rows are deduplicated on ``doc_id`` and ``piece``, keeping the longest. Rows with a null in a required column or
    with no tokens are dropped. Ties are broken by id, so the result does not depend on the input partitioning. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and empty input gives empty output.
    """
    extra_cols = [
        col
        for col in pieces.columns
        if col.lower() not in (*_PIECE_KEY, "length", "sequence_id", "offset")
    ]
    longest = F.max(
        F.struct(
            F.col("length").cast("long").alias("length"),
            *[f"`{col}`" for col in extra_cols],
        )
    )
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), F.col("piece").cast(
        "int"
    ).alias("piece")
    deduped = freeze(
        pieces.dropna(subset=_PIECE_KEY)
        .filter("length > 0")
        .groupBy(*key_cols)
        .agg(longest.alias("row"))
    )
    n_pieces, max_length = deduped.selectExpr(
        "count(*)", "coalesce(max(row.length), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )

    # Pieces start unassigned, each with its own placeholder sequence id so that it is partitioned independently.
    pending = deduped.selectExpr(
        *_PIECE_KEY,
        "row.length",
        "xxhash64(doc_id, piece) AS sequence_id",
        "-1L AS offset",
    )
    with staging() as stage:
        completed, next_id, prev_sequence_count = [], 0, math.inf
        for _ in range(exchanges + 1):
            packed = stage(
                _pack_partitions(
                    pending,
                    max(1, math.ceil(n_pieces / partition_pieces)),
                    next_id,
                    capacity,
                )
            )
            completed.append(packed.filter(f"NOT ({_REPACK_CONDITION})"))
            pending = packed.filter(_REPACK_CONDITION)
            stats = packed.selectExpr(
                "count_if(offset = 0) AS sequences",
                f"count_if(offset = 0 AND {_REPACK_CONDITION}) AS open_sequences",
                f"count_if({_REPACK_CONDITION}) AS open_pieces",
                "max(sequence_id) + 1 AS next_id",
            ).first()
            log.info("packed %d pieces: %s", n_pieces, stats)
            if not stats.open_pieces or stats.sequences >= prev_sequence_count:
                break
            n_pieces, next_id, prev_sequence_count = (
                stats.open_pieces,
                stats.next_id,
                stats.open_sequences,
            )
        placements = freeze(
            reduce(DataFrame.union, completed, pending).select(
                *_PIECE_KEY, "sequence_id", "offset"
            )
        )
    return deduped.join(placements, _PIECE_KEY).select(
        *_PIECE_KEY, "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the fullest bin it fits in, and return the bin indices and offsets."""
    residuals = []
    bins_by_residual = defaultdict(list)
    n_bins = 0
    placements = []
    for length in lengths.tolist():
        best_fit_index = bisect_left(residuals, length)
        if best_fit_index == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_index]
        placements.append((bin_id, capacity - residual))
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function maps lengths so that any set that fits in one bin still fits, so the sum of the mapped
    lengths gives a bound. Two families from Fekete and Schepers (2001) are evaluated using integer arithmetic.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    bounds = [-(-(sizes @ counts) // capacity)]
    # Round each length down to a multiple of 1/k of a bin, unless it is an exact multiple of 1/(k + 1).
    for k in range(1, 21):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        bounds.append(
            -(
                -(np.where(remainder == 0, k * sizes, quotient * capacity) @ counts)
                // (k * capacity)
            )
        )
    # Ignore lengths below the threshold, and count lengths above capacity - threshold as a full bin.
    for threshold in sizes[2 * sizes <= capacity]:
        mapped_sizes = np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        )
        bounds.append(-(-(mapped_sizes @ counts) // capacity))
    return int(max(bounds))


def _pack_partitions(
    pending: DataFrame, n_partitions: int, first_id: int, capacity: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition, keeping its previous packing if that uses fewer bins."""

    def pack(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = pieces["length"].to_numpy()
        old_offsets = pieces["offset"].to_numpy()
        old_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins, offsets = pack_best_fit(lengths, capacity)
        if old_offsets.min() >= 0 and old_bins.max() < bins.max():
            bins, offsets = old_bins, old_offsets
        columns = {
            "sequence_id": first_id + bins * n_partitions + key[0].as_py(),
            "offset": offsets,
            "loose": np.bincount(bins, lengths)[bins] < capacity,
            "gap": np.full(
                len(bins), bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
            ),
        }
        return pa.table({col: pieces[col] for col in (*_PIECE_KEY, "length")} | columns)

    keyed = pending.withColumn(
        "partition", F.pmod(F.xxhash64("sequence_id"), F.lit(n_partitions))
    )
    return (
        keyed.repartition(n_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(pack, _PLACEMENT_SCHEMA)
    )
