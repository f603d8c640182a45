"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom 2013).

Linked documents start in random shards. Each pass joins documents to their neighbours' shards and proposes a move to
the most common one. Each shard accepts the highest-gain moves up to its quota. Quotas allow oversubscription, since
full shards could otherwise accept no moves. An overloaded shard then evicts its least connected documents to shards
with spare capacity, so every pass ends within capacity. Unlinked documents can go anywhere at no cost, so they are
assigned last to even out the load.

Only ids and weights are shuffled, and all logic uses DataFrame expressions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.time import cumulative_window
from candlemill.llm.corpus import select_valid_docs, with_group_representative
from candlemill.operators.joins import detect_hot_keys, join_with_hot_keys
from candlemill.scratch import Materializer, freeze, staging

# Number of hash buckets used to compute a running total in parallel.
NUM_STRIPES = 4096

# Propagation stops when two consecutive passes together move at most this fraction of the linked documents.
CONVERGENCE_THRESHOLD = 0.01

# Within a pass, a shard accepts documents up to this multiple of its capacity.
OVERSUBSCRIPTION_FACTOR = 2

_NODE_COLUMNS = ["doc_id", "weight"]


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Link each ``doc_id`` to the first ``neighbour`` with the same text: one edge per duplicate, not per pair."""
    digests = freeze(
        select_valid_docs(docs).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    with_representative = with_group_representative(
        digests, ["digest"], F.col("doc_id")
    )
    return with_representative.filter("doc_id != leader").selectExpr(
        "doc_id", "leader AS neighbour"
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, weight: Column, passes: int = 16
) -> DataFrame:
    """Assign each ``doc_id`` a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    A shard's total ``weight`` differs from an even share by at most the largest document weight. With a weight of 1,
    document counts differ by at most one. A connected component larger than a shard is split.

    ``links`` has the columns ``doc_id`` and ``neighbour``. Links are undirected and deduplicated, and those with an
    unknown or null endpoint are ignored. A weight that is null or below 1 counts as 1. Rows with the same id are merged
    into one document with their maximum weight, and rows with a null id are dropped. Ties are broken by ids and their
    hashes, so the result does not depend on input order or partitioning. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weights = docs.select(
        F.col("doc_id").cast("long"),
        F.greatest(weight.cast("long"), F.lit(1)).alias("weight"),
    )
    with staging() as stage:
        nodes = stage(
            weights.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max("weight").alias("weight"))
        )
        total = nodes.agg(F.sum("weight")).first()[0] or 0
        capacities = [
            total * (shard + 1) // num_shards - total * shard // num_shards
            for shard in range(num_shards)
        ]
        symmetric_expr = "stack(2, bigint(doc_id), bigint(neighbour), bigint(neighbour), bigint(doc_id))"
        edges = stage(
            links.selectExpr(f"{symmetric_expr} AS (doc_id, neighbour)")
            .filter("doc_id != neighbour")
            .distinct()
        )
        initial_columns = {
            "shard": F.pmod(F.hash("doc_id"), F.lit(num_shards)),
            "new": F.lit(False),
        }
        labels = stage(
            nodes.join(edges.select("doc_id").distinct(), "doc_id").withColumns(
                initial_columns
            )
        )
        labels = _propagate_labels(labels, edges, capacities, passes, stage)
        unlinked = nodes.join(labels, "doc_id", "left_anti")
        assignments = freeze(
            _rebalance_shards(labels, capacities, stage, unlinked).select(
                "doc_id", "shard"
            )
        )
    return _with_preceding_weight(assignments, F.lit(1), ["shard"]).selectExpr(
        "doc_id", "shard", "before AS slot"
    )


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    passes: int,
    stage: Materializer,
) -> DataFrame:
    hot_keys = detect_hot_keys(edges, ["neighbour"])
    num_linked = labels.count()
    move_counts = []
    for iteration in range(passes):
        proposals = stage(
            _propose_moves(
                labels,
                _join_neighbour_shards(labels, edges, hot_keys),
                follow_smaller_ids=iteration % 2 == 0,
            )
        )
        if proposals.isEmpty():
            move_counts.append(0)
        else:
            quotas = _get_remaining_capacity(
                labels, [OVERSUBSCRIPTION_FACTOR * capacity for capacity in capacities]
            )
            updated = labels.join(
                _accept_moves_within_quota(proposals, quotas), "doc_id", "left"
            )
            labels = stage(
                updated.selectExpr(
                    *_NODE_COLUMNS,
                    "coalesce(target, shard) AS shard",
                    "isnotnull(target) AS new",
                )
            )
            if min(_get_remaining_capacity(labels, capacities)) < 0:
                with_degree = stage(
                    _with_internal_degree(
                        labels, _join_neighbour_shards(labels, edges, hot_keys)
                    )
                )
                labels = stage(
                    _rebalance_shards(
                        with_degree,
                        capacities,
                        stage,
                        greatest_first=["attachment", "resident"],
                    )
                )
            move_counts.append(labels.filter("new").count())
        if iteration and sum(move_counts[-2:]) <= CONVERGENCE_THRESHOLD * num_linked:
            break
    return labels


def _join_neighbour_shards(
    labels: DataFrame, edges: DataFrame, hot_keys: Column | None
) -> DataFrame:
    """Add the shard of each edge's ``neighbour`` as ``target``."""
    return join_with_hot_keys(
        hot_keys,
        edges,
        labels.selectExpr("doc_id AS neighbour", "shard AS target"),
        ["neighbour"],
        "inner",
    )


def _propose_moves(
    labels: DataFrame, neighbour_shards: DataFrame, follow_smaller_ids: bool
) -> DataFrame:
    """Return documents with more neighbours in a ``target`` shard than in their own, with the ``gain`` in uncut edges.

    To keep two neighbours from swapping shards to reach each other, a document follows only neighbours with a smaller
    id in one pass, and only those with a larger id in the next.
    """
    can_follow = (F.col("neighbour") < F.col("doc_id")) == follow_smaller_ids
    return (
        neighbour_shards.groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.bool_or(can_follow).alias("allowed"))
        .join(labels, "doc_id")
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.expr("max(IF(target = shard, votes, 0)) AS at_home"),
            F.expr(
                "max(struct(votes, hash(doc_id, target) AS tie, target)) FILTER (WHERE allowed) AS best"
            ),
        )
        .selectExpr(*_NODE_COLUMNS, "best.target", "best.votes - at_home AS gain")
        .filter("gain > 0")
    )


def _accept_moves_within_quota(proposals: DataFrame, quotas: list[int]) -> DataFrame:
    """Accept the proposed moves that fit their target shard's quota, highest gain first."""
    moves = proposals.withColumnRenamed("target", "shard")
    if min(_get_remaining_capacity(moves, quotas)) < 0:
        moves = _with_capacity_check(moves, quotas, greatest_first=["gain"]).filter(
            "fits"
        )
    return moves.selectExpr("doc_id", "shard AS target")


def _with_internal_degree(labels: DataFrame, neighbour_shards: DataFrame) -> DataFrame:
    """Add each document's number of neighbours in its own shard, and whether it was ``resident`` before this pass."""
    degrees = neighbour_shards.groupBy("doc_id", F.col("target").alias("shard")).agg(
        F.count("*").alias("attachment")
    )
    with_degree = labels.join(degrees, ["doc_id", "shard"], "left").fillna(
        0, "attachment"
    )
    return with_degree.withColumn("resident", ~F.col("new"))


def _rebalance_shards(
    labels: DataFrame,
    capacities: list[int],
    stage: Materializer,
    unlinked: DataFrame | None = None,
    greatest_first: Sequence[str] = (),
) -> DataFrame:
    """Keep documents that fit their shard, and assign the overflow and any ``unlinked`` documents to spare capacity."""
    checked = stage(_with_capacity_check(labels, capacities, greatest_first))
    retained = checked.filter("fits").select(*_NODE_COLUMNS, "shard", "new")
    overflow = checked.filter("NOT fits").select(*_NODE_COLUMNS)
    upper_bounds = _long_array_literal(
        list(accumulate(_get_remaining_capacity(retained, capacities)))
    )
    unassigned = _with_preceding_weight(
        overflow if unlinked is None else overflow.union(unlinked), F.col("weight"), []
    )
    shard = F.size(
        F.filter(upper_bounds, lambda bound: bound <= F.expr("before + weight DIV 2"))
    )
    return retained.union(unassigned.select(*_NODE_COLUMNS, shard, F.lit(False)))


def _with_capacity_check(
    df: DataFrame, capacities: list[int], greatest_first: Sequence[str]
) -> DataFrame:
    """Order documents within each ``shard`` and add ``fits``: whether the cumulative weight is within capacity."""
    cumulative = _with_preceding_weight(df, F.col("weight"), ["shard"], greatest_first)
    return cumulative.withColumn(
        "fits",
        F.expr("before + weight") <= F.get(_long_array_literal(capacities), "shard"),
    ).drop("before")


def _get_remaining_capacity(labels: DataFrame, capacities: list[int]) -> list[int]:
    """Return each shard's remaining weight capacity, which is negative if the shard is overloaded."""
    loads = dict(labels.groupBy("shard").sum("weight").coalesce(1).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _long_array_literal(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _with_preceding_weight(
    df: DataFrame,
    weight: Column,
    partition_cols: Sequence[str],
    greatest_first: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the total weight of the preceding rows within each ``partition_cols`` group.

    Rows are ordered by ``greatest_first`` descending, with ties broken by a hash of the id. This splits each group into
    `NUM_STRIPES` stripes that are summed in parallel, so no single task processes a whole shard.
    """
    striped = df.withColumn("stripe", F.pmod(F.xxhash64("doc_id"), F.lit(NUM_STRIPES)))
    stripe_keys = [*partition_cols, *greatest_first, "stripe"]
    window = cumulative_window(
        Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc, greatest_first), "stripe"
        )
    )
    stripe_totals = striped.groupBy(*stripe_keys).agg(F.sum(weight).alias("sum"))
    stripe_offsets = stripe_totals.select(
        *stripe_keys, (F.sum("sum").over(window) - F.col("sum")).alias("base")
    )
    local_offset = (
        F.sum(weight).over(
            cumulative_window(Window.partitionBy(*stripe_keys).orderBy("doc_id"))
        )
        - weight
    )
    return striped.join(stripe_offsets, stripe_keys).select(
        *df.columns, (F.col("base") + local_offset).alias("before")
    )
