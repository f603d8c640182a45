"""Near-duplicate document detection using b-bit MinHash and locality-sensitive hashing (LSH).

Documents that match in an LSH band share a *bucket* and become candidates. Popcounts over their packed signatures prune
most candidates without reading any text, and the rest are verified against their full shingle sets.

Bucket sizes are not capped, and only pairs that merge two groups are emitted:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is compared with the representative (``leader``) of each of its buckets. This merges a group of
   near-duplicates of any size in linear time.
3. In buckets that still contain multiple groups, every cross-group pair is compared.

Both comparison passes run in *tiles*, each a pair of bounded document blocks, to spread large buckets over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    select_valid_docs,
    with_group_representative,
    exclude_docs,
)
from candlemill.llm.minhash import SKETCH_SCHEMA, MinHash
from candlemill.llm.text import release_memory, text_udf
from candlemill.operators.components import connected_components
from candlemill.operators.joins import (
    broadcast_if_small,
    detect_hot_keys,
    join_with_hot_keys,
)
from candlemill.scratch import Materializer, freeze, staging

# Target block size, in shingles. Each document adds a fixed overhead to its shingle count, which bounds both the
# number of documents and the amount of text in a block.
BLOCK_WEIGHT = 1 << 20
DOCUMENT_WEIGHT = 1 << 10


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each ``doc_id`` with its distinct shingle count ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are split on whitespace and ASCII-lowercased. Similar documents, including pairs exactly at the threshold,
    share an edge. Each connected component is identified by its smallest ``doc_id``, and that document is kept. Every
    edge is verified, and `MinHash.miss_rate` bounds the probability of missing one.

    A text that is null or has no words has an empty shingle set and matches nothing. Duplicate rows are returned once.
    Different texts with the same id each get a row, but only one of them is used in the search. Rows with a null id are
    dropped, other columns are ignored, and empty input gives empty output.
    """
    docs = select_valid_docs(docs)
    with staging() as stage:
        sketch = text_udf(minhash.sketch, SKETCH_SCHEMA)("text")
        sketches = stage(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        grouped = with_group_representative(
            sketches.select("doc_id", "n_shingles", "digest").distinct(),
            ["digest"],
            F.col("doc_id"),
        )
        doc_nodes = stage(
            grouped.selectExpr(
                "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, leader) AS node"
            )
        )
        dup_ids = broadcast_if_small(
            doc_nodes.filter("doc_id != node").select("doc_id")
        )
        members = _find_candidate_buckets(
            sketches.filter("n_shingles > 0").join(dup_ids, "doc_id", "left_anti"),
            stage,
        )
        roots = _find_duplicate_components(
            members, stage(_select_unique_docs(sketches, members)), docs, minhash, stage
        )
        doc_roots = join_with_hot_keys(
            detect_hot_keys(doc_nodes, ["node"]), doc_nodes, roots, ["node"], "left"
        )
        components = freeze(
            doc_roots.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
            )
        )
    return components.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Remove the duplicates flagged by `find_near_duplicates` from ``docs``, preserving all columns."""
    return exclude_docs(docs, find_near_duplicates(docs, minhash).filter("NOT kept"))


def _select_unique_docs(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Select one row per ``doc_id`` in ``wanted``. If the ids can be broadcast, unmatched rows are not shuffled."""
    doc_ids = broadcast_if_small(wanted.select("doc_id").distinct())
    return rows.join(doc_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _find_candidate_buckets(sketches: DataFrame, stage: Materializer) -> DataFrame:
    """Return ``doc_id``, ``weight``, ``band`` and ``leader`` for each member of a ``bucket`` with multiple members.

    The representative (``leader``) is chosen by hash, so a large group represents most of its buckets whatever its ids.
    """
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    members = sketches.select(
        "doc_id", weight, F.posexplode("bands").alias("band", "bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*"), F.expr("min_by(doc_id, xxhash64(doc_id))")
    )
    buckets = stage(bucket_stats.toDF("bucket", "size", "leader").filter("size > 1"))
    hot_keys = detect_hot_keys(buckets, ["bucket"], weight="size")
    return stage(
        join_with_hot_keys(hot_keys, members, buckets.drop("size"), ["bucket"], "inner")
    )


def _find_duplicate_components(
    members: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    minhash: MinHash,
    stage: Materializer,
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    # Use band 0, which has no earlier bands, so no comparison with a representative is deferred to another bucket.
    by_leader = members.selectExpr(
        "leader AS bucket", "0 AS band", "doc_id", "weight", "doc_id AS group"
    ).distinct()
    by_leader = stage(
        by_leader.withColumn("party", F.expr("IF(doc_id = bucket, 0L, 1L)"))
    )
    tiles = _assign_tiles(by_leader, idlest="party", stage=stage)
    roots = connected_components(
        _find_verified_edges(tiles, sketches, docs, minhash, stage), stage
    )

    grouped = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = stage(
        grouped.selectExpr(
            "bucket", "band", "doc_id", "weight", "coalesce(root, doc_id) AS group"
        )
    )
    tiles = _assign_tiles(
        grouped.withColumn("party", F.col("group")), idlest="weight", stage=stage
    )
    return connected_components(
        roots.union(_find_verified_edges(tiles, sketches, docs, minhash, stage)), stage
    )


def _assign_tiles(members: DataFrame, idlest: str, stage: Materializer) -> DataFrame:
    """Assign bucket members to tiles so that each pair with different ``party`` values shares exactly one tile.

    Buckets with a single ``party`` are skipped. In the rest, the ``party`` with the highest ``idlest`` value is marked
    ``idle``: its blocks are paired with the remaining blocks, but not with each other. The two blocks of a tile have
    ``side`` -1 and 1, and a block paired with itself has ``side`` 0.
    """
    buckets = stage(
        members.groupBy("bucket", "party")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr(f"max(struct({idlest} AS rank, party, weight)) AS idle"),
            F.sum("weight").alias("total"),
        )
        .filter("idle.weight < total")
        .selectExpr(
            "bucket",
            "idle.party AS idle",
            f"total DIV {DOCUMENT_WEIGHT} AS size",
            f"ceil((total - idle.weight) / {BLOCK_WEIGHT}) AS busy_blocks",
            f"ceil(idle.weight / {BLOCK_WEIGHT}) AS idle_blocks",
        )
    )
    salt = "xxhash64(bucket, doc_id)"
    return stage(
        join_with_hot_keys(
            detect_hot_keys(buckets, ["bucket"], weight="size"),
            members,
            buckets,
            ["bucket"],
            "inner",
        )
        .selectExpr(
            "*",
            f"IF(party = idle, busy_blocks + pmod({salt}, idle_blocks), pmod({salt}, busy_blocks)) AS own",
        )
        .selectExpr(
            "*",
            "explode(sequence(0L, busy_blocks + IF(party = idle, 0, idle_blocks) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
            "band",
            "doc_id",
            "group",
        )
    )


def _find_verified_edges(
    assignments: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    minhash: MinHash,
    stage: Materializer,
) -> DataFrame:
    """Return verified edges between groups. Text is joined only for documents in a candidate pair within a tile."""
    min_estimate = minhash.least_estimate()

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in _generate_candidate_pairs(batch, minhash, min_estimate):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield _verify_candidate_pairs(batch, minhash, min_estimate)

    # A large group's representative is replicated for each of the group's blocks, which skews the join on doc_id.
    hot_keys = detect_hot_keys(assignments, ["doc_id"])

    def join_and_partition(tile_rows: DataFrame, doc_data: DataFrame) -> DataFrame:
        joined = join_with_hot_keys(hot_keys, tile_rows, doc_data, ["doc_id"], "inner")
        return joined.repartition("tile").sortWithinPartitions("tile")

    tile_sketches = join_and_partition(assignments, sketches.drop("digest"))
    candidates = stage(
        tile_sketches.mapInArrow(filter_candidates, tile_sketches.schema)
    )
    return join_and_partition(
        candidates, _select_unique_docs(docs, candidates)
    ).mapInArrow(verify_pairs, "a long, b long")


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending
    release_memory()


def _generate_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash, min_estimate: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of cross-group pairs with similar sketches within each tile, one row offset at a time.

    A pair that matches in multiple bands is a candidate only in the first matching band's bucket.
    """
    columns = "tile", "side", "band", "group", "n_shingles"
    tile, side, band, group, n_shingles = (batch[name].to_numpy() for name in columns)
    bands, signature = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("bands", "signature")
    )
    rows = np.arange(len(batch))
    tile_ends = np.searchsorted(tile, tile, "right")
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        left = rows[
            (side[rows] + side[rows + offset] == 0)
            & (group[rows] != group[rows + offset])
        ]
        sizes = n_shingles[left], n_shingles[left + offset]
        left = left[np.minimum(*sizes) + 1 >= minhash.threshold * np.maximum(*sizes)]
        left = left[
            minhash.estimate(signature[left], signature[left + offset]) >= min_estimate
        ]
        left = left[(bands[left] == bands[left + offset]).argmax(axis=1) >= band[left]]
        yield left, left + offset
        offset += 1


def _verify_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash, min_estimate: float
) -> pa.RecordBatch:
    """Return a spanning forest of the batch's verified edges, skipping candidates that are already connected."""
    shingle_sets = minhash.sets(batch["text"])
    groups = batch["group"].to_numpy()
    components, edges = groups.copy(), []
    for left, right in _generate_candidate_pairs(batch, minhash, min_estimate):
        disconnected = components[left] != components[right]
        for a, b in zip(left[disconnected].tolist(), right[disconnected].tolist()):
            if components[a] != components[b] and minhash.similar(
                shingle_sets[a], shingle_sets[b]
            ):
                components[components == components[b]] = components[a]
                edges.append((groups[a], groups[b]))
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
