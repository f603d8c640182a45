"""Finding the instruments that move almost alike.

Series are compared in *tiles*: pairs of bounded blocks, whose true correlations come from a matrix product. So there
are no false pairs. The tiles are chosen in one of two ways, by the caller and never by the size of the data:

- **By a bound.** Series have length 1, so correlated ones lie close together, along the market's direction too. Blocks
  that lie too far apart along it are skipped. That loses nothing, and its worst case is quadratic.
- **By `Hashing`.** Series that fall on the same sides of random hyperplanes share a bucket (Charikar, 2002). That
  misses a chosen share of the pairs, and compares a small part of all.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.models.series import ReturnSeries, to_list_array, to_matrix, dot
from candlemill.operators.components import connected_components, find_component_roots
from candlemill.operators.joins import (
    detect_hot_keys,
    join_with_hot_keys,
    shuffle_partitions,
    skew_join,
)
from candlemill.scratch import Materializer, freeze, staging

BLOCK_SIZE = 16_384

# A tile's matrix product is computed for this many rows at a time.
_ROWS_PER_BATCH = 128
# Series are sorted into slabs along the market's direction. Correlated ones are at most this many slabs apart.
_REACH = 8
_SEED = 0


@dataclass(frozen=True)
class CorrelationSearch:
    """The correlation to look for, and the number of series in a block."""

    threshold: float = 0.9
    block_size: int = BLOCK_SIZE


@dataclass(frozen=True)
class HyperplaneLSH:
    """The hyperplanes per table, and the accepted chance of missing a pair that just reaches the threshold.

    Each further plane makes the buckets about 40% smaller, and needs about 17% more tables.
    """

    planes: int = 14
    miss_rate: float = 0.01

    def tables(self, threshold: float) -> int:
        """The number of hash tables that keeps the miss rate."""
        together = (1 - math.acos(threshold) / math.pi) ** self.planes
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-together))
            if together < 1
            else 1
        )


def correlated_pairs(
    series: ReturnSeries,
    search: CorrelationSearch = CorrelationSearch(),
    hashing: HyperplaneLSH = HyperplaneLSH(),
) -> DataFrame:
    """Nearly all pairs that reach the threshold: ``code_a``, a greater ``code_b`` and their ``correlation``.

    A pair is reported only by the first table in which it shares a bucket, so pairs are never shuffled.
    """
    days = series.days
    tables = hashing.tables(search.threshold)

    def pairs_in(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("stock_code")
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        buckets = to_matrix(tile["buckets"], tables)
        table = tile["bucket"][0].as_py() >> hashing.planes
        for first, second, correlations in _find_correlated_pairs(
            tile, days, search.threshold
        ):
            new = (buckets[first, :table] != buckets[second, :table]).all(axis=1)
            found.append((first[new], second[new], correlations[new]))
        codes, (first, second, correlations) = tile["stock_code"], map(
            np.concatenate, zip(*found)
        )
        return pa.table(
            {
                "code_a": codes.take(first),
                "code_b": codes.take(second),
                "correlation": correlations,
            }
        )

    with staging() as stage:
        tiles = _hashed_tiles(series, search, hashing, stage)
        return freeze(
            tiles.applyInArrow(
                pairs_in, "code_a string, code_b string, correlation double"
            )
        )


def comovement_groups(
    series: ReturnSeries,
    search: CorrelationSearch = CorrelationSearch(),
    hashing: HyperplaneLSH | None = None,
) -> DataFrame:
    """Each instrument's group of those linked to it by any chain of correlated pairs.

    No link is lost unless ``hashing`` is asked for. A group is named after its least code. Its pairs are never listed:
    each task reports only enough links to connect what it saw.
    """
    days = series.days

    def links_in(tile: pa.Table) -> pa.Table:
        roots = np.arange(len(tile))
        for first, second, _ in _find_correlated_pairs(tile, days, search.threshold):
            apart = roots[first] != roots[second]
            roots = find_component_roots(
                len(tile), roots[first[apart]], roots[second[apart]]
            )[roots]
        joined = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {
                "code_a": tile["stock_code"].take(roots[joined]),
                "code_b": tile["stock_code"].take(joined),
            }
        )

    with staging() as stage:
        tiles = (
            _hashed_tiles(series, search, hashing, stage)
            if hashing
            else _nearby_tiles(series, search, stage)
        )
        roots = connected_components(
            tiles.applyInArrow(links_in, "code_a string, code_b string")
        )
    grouped = series.rows.join(roots.toDF("stock_code", "root"), "stock_code", "left")
    grouped = grouped.selectExpr(
        "stock_code", "coalesce(root, stock_code) AS group_code"
    )
    sizes = grouped.groupBy("group_code").agg(F.expr("count(*) AS group_size"))
    return skew_join(grouped, sizes, ["group_code"]).select(
        "stock_code", "group_code", "group_size"
    )


def _nearby_tiles(
    series: ReturnSeries, search: CorrelationSearch, stage: Materializer
) -> GroupedData:
    """All tiles but those whose blocks lie further apart along the mean of all series than a close pair can."""
    sums = dict(
        series.rows.select(F.posexplode("series")).groupBy("pos").sum("col").collect()
    )
    market = np.array([sums.get(day, 0.0) for day in range(series.days)])
    slab_width = (math.sqrt(2 - 2 * search.threshold) + 1e-6) / _REACH
    scaled = market / (np.linalg.norm(market) or 1) / slab_width
    along = series.rows.withColumn(
        "market", F.lit(scaled.tolist()).cast("array<double>")
    )
    members = stage(
        along.select(
            "stock_code", "series", F.floor(dot("series", "market")).alias("slab")
        )
    )

    # Positions lie between -1 and 1, so the threshold alone bounds the number of slabs.
    sizes = dict(members.groupBy("slab").count().collect())
    slabs = range(min(sizes, default=0) - _REACH, max(sizes, default=0) + _REACH + 1)
    firsts = list(
        accumulate(
            (math.ceil(sizes.get(slab, 0) / search.block_size) for slab in slabs),
            initial=0,
        )
    )

    def first_block(slabs_further: int) -> Column:
        return F.get(
            F.lit(firsts), (F.col("slab") - slabs.start + slabs_further).cast("int")
        )

    block = first_block(0) + F.pmod(
        F.hash("stock_code"), first_block(1) - first_block(0)
    )
    return _group_by_tile(
        members.withColumn("bucket", F.lit(0)),
        block,
        first_block(-_REACH),
        first_block(_REACH + 1),
    )


def _hashed_tiles(
    series: ReturnSeries,
    search: CorrelationSearch,
    hashing: HyperplaneLSH,
    stage: Materializer,
) -> GroupedData:
    """The tiles of each ``bucket`` with several members. A bucket's number begins with that of its table."""
    days = series.days
    tables = hashing.tables(search.threshold)

    def with_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = np.random.default_rng(_SEED).standard_normal(
            (tables, days, hashing.planes)
        )
        for batch in batches:
            sides = (to_matrix(batch["series"], days) @ normals > 0) @ (
                1 << np.arange(hashing.planes)
            )
            yield batch.append_column(
                "buckets",
                to_list_array(sides.T + (np.arange(tables) << hashing.planes)),
            )

    hashed = series.rows.mapInArrow(
        with_buckets, "stock_code string, series array<double>, buckets array<bigint>"
    )
    members = stage(hashed).withColumn("bucket", F.explode("buckets"))
    shared = stage(members.groupBy("bucket").count().filter("count > 1"))
    members = join_with_hot_keys(
        detect_hot_keys(shared, ["bucket"], weight="count"),
        members,
        shared,
        ["bucket"],
        "inner",
    )
    blocks = F.ceil(F.col("count") / search.block_size)
    return _group_by_tile(
        members, F.pmod(F.xxhash64("bucket", "stock_code"), blocks), F.lit(0), blocks
    )


def _group_by_tile(
    members: DataFrame, block: Column, first_partner: Column, partners_end: Column
) -> GroupedData:
    """Send each member to the tiles of its block with a range of others. They are much work, so no tasks are merged."""
    partner = F.explode(F.sequence(first_partner, partners_end - 1)).alias("partner")
    corner = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    seated = members.select("*", block.alias("block"), partner).withColumns(corner)
    tile = ("bucket", *corner)
    return seated.repartition(shuffle_partitions(members.sparkSession), *tile).groupBy(
        *tile
    )


def _find_correlated_pairs(
    tile: pa.Table, days: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The lesser and the greater row number, and the correlation, of a tile's close pairs, some at a time."""
    series = to_matrix(tile["series"], days)
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    lefts = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    others = series[right].T
    for start in range(0, len(lefts), _ROWS_PER_BATCH):
        left = lefts[start : start + _ROWS_PER_BATCH]
        correlations = series[left] @ others
        rows, columns = np.nonzero(
            (correlations >= threshold) & (low != high or left[:, None] < right)
        )
        first, second = np.sort([left[rows], right[columns]], axis=0)
        yield first, second, np.minimum(correlations[rows, columns], 1.0)
