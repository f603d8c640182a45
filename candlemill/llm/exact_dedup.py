"""Exact deduplication using content-defined chunking.

Each text is split at boundaries determined by its content. The chunks are deduplicated once, byte for byte, which
guarantees that each chunk id maps to exactly one value. A document is then represented by its ordered sequence of chunk
ids (the ``recipe`` column), and two texts are equal if and only if their sequences are. No shuffled row holds more than
one chunk of text, and everything is a DataFrame expression.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    select_valid_docs,
    with_group_representative,
    exclude_docs,
)
from candlemill.llm.text import WHITE_SPACE
from candlemill.operators.joins import broadcast_if_small
from candlemill.scratch import freeze, staged


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings, in UTF-8 bytes, and the ``digest`` function used to derive chunk ids.

    After ``shortest`` bytes, a chunk ends at the first *anchor*: ``anchor_bytes`` bytes that each fall in a fixed
    random half of all byte values. This is equivalent to a rolling hash of that many bits being zero, so an insertion
    only moves nearby boundaries. A weak digest affects performance but not correctness.
    """

    shortest: int = 512
    longest: int = 8192
    anchor_bytes: int = 8
    digest: Callable[[Column], Column] = F.xxhash64

    def __post_init__(self):
        if not 0 < self.shortest <= self.longest - self.anchor_bytes:
            raise ValueError(
                "the longest chunk must have room for the shortest and an anchor"
            )

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into an array of chunks, decoded as one character per byte."""
        anchor = "".join(map(_random_byte_class, range(self.anchor_bytes)))
        max_extra = self.longest - self.shortest
        pattern = f"(?s).{{1,{self.shortest}}}+(?:.{{0,{max_extra - self.anchor_bytes}}}?{anchor}|.{{0,{max_extra}}}+)"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
        )


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns from ``text``."""
    for space in WHITE_SPACE.decode():
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    chunking: ChunkingConfig = ChunkingConfig(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are compared after ``normalize``. Each group keeps the text with the most code points before normalization,
    breaking ties by smallest id. ``carry`` defines small pass-through columns, which avoids a join back to the texts.

    Null and empty texts are equal. Rows with the same id and text count as one document and are returned once.
    Different texts with the same id get one row each. Rows with a null id are dropped, other columns are ignored, and
    empty input gives an empty result.
    """
    carry = carry or {}
    metadata = F.struct(
        F.xxhash64(F.coalesce("text", F.lit(""))),
        *[value.alias(name) for name, value in carry.items()],
    )
    chunk_array = chunking.chunks(normalize(F.col("text"))).alias("chunks")
    chunks = (
        select_valid_docs(docs, metadata.alias("facts"))
        .select("doc_id", "facts", F.length("text").alias("length"), chunk_array)
        .select(
            "doc_id",
            "facts",
            "length",
            F.posexplode_outer("chunks").alias("place", "chunk"),
        )
    )
    digest = chunking.digest(F.col("chunk"))
    with staged(_deduplicate_chunks(chunks, digest)) as collisions:
        sequences = freeze(
            _build_chunk_id_sequences(
                chunks.join(broadcast_if_small(collisions), "chunk", "left"), digest
            )
        )
    return with_group_representative(
        sequences, ["recipe"], F.expr("struct(-length AS shortness, doc_id)")
    ).select(
        "doc_id",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        F.expr("doc_id = leader.doc_id AS kept"),
        *[F.col("facts")[name].alias(name) for name in carry],
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates identified by `find_exact_duplicates`, preserving all columns of ``docs``."""
    return exclude_docs(docs, find_exact_duplicates(docs).filter("NOT kept"))


def _deduplicate_chunks(chunks: DataFrame, digest: Column) -> DataFrame:
    """Deduplicate chunks by content and return those with colliding digests, each with a ``variant`` number.

    Map-side aggregation means each task emits a given chunk only once. This is the only shuffle of text.
    """
    by_digest = chunks.groupBy(digest).agg(F.collect_set("chunk").alias("contents"))
    return by_digest.filter("size(contents) > 1").select(
        F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
    )


def _build_chunk_id_sequences(chunks: DataFrame, digest: Column) -> DataFrame:
    """Collect each document's chunk ids in order. A chunk id is a digest plus its variant number."""
    entry = F.struct(
        "place",
        digest.alias("digest"),
        F.coalesce("variant", F.lit(0)).alias("variant"),
    )
    entries = F.collect_set(F.when(F.isnotnull("chunk"), entry))
    return chunks.groupBy("doc_id", "facts", "length").agg(
        F.sort_array(entries).alias("recipe")
    )


def _random_byte_class(seed: int) -> str:
    bitmask = int.from_bytes(hashlib.sha256(bytes([seed])).digest())
    return (
        "["
        + "".join(f"\\x{value:02x}" for value in range(256) if bitmask >> value & 1)
        + "]"
    )
