"""Predefined queries over a directory containing the ``documents``, ``pages`` and ``benchmark`` tables.

Each query applies one operator to a full table and returns results for every row. Long values are output as checksums.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.corpus import select_valid_docs, in_fold
from candlemill.llm.decontamination import find_contamination
from candlemill.llm.exact_dedup import find_exact_duplicates, without_white_space
from candlemill.llm.html_text import extract_main_text
from candlemill.llm.language import identify_language, train_language_model
from candlemill.llm.minhash import MinHash
from candlemill.llm.near_dedup import find_near_duplicates
from candlemill.llm.packing import pack_pieces
from candlemill.llm.scoring import score_documents
from candlemill.llm.sharding import assign_shards, build_duplicate_edges
from candlemill.llm.substring_dedup import remove_repeated_passages
from candlemill.llm.tokens import tokenize_into_pieces
from candlemill.llm.url_filter import filter_urls
from candlemill.scratch import freeze

NUM_SHARDS = 16
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = """
VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `NUM_SHARDS` shards balanced by byte size, co-locating identical texts where they fit."""
    docs = select_valid_docs(read_corpus(spark, data_dir))
    sizes = freeze(
        docs.selectExpr(
            "doc_id", "octet_length(text) + 1L AS size", "crc32(text) AS text_crc32"
        ).distinct()
    )
    assignments = assign_shards(
        sizes, build_duplicate_edges(docs), NUM_SHARDS, weight=F.col("size")
    )
    return sizes.join(assignments, "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as ``held_out``."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace."""
    digest = F.sha2(without_white_space(F.coalesce("text", F.lit(""))), 256)
    return find_exact_duplicates(
        read_corpus(spark, data_dir), carry={"text_sha256": digest}
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of up to `SEQUENCE_TOKENS` tokens."""
    return packing_plan(read_corpus(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute `packed_sequences` for any documents. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. Pages that match no rule are allowed."""
    verdicts = filter_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"),
        spark.sql(URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_corpus(spark, data_dir), MinHash(shingle_words=4))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and report the matched items."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. One of seven folds is excluded from training as ``held_out``."""
    return score_documents(read_corpus(spark, data_dir), held_out=in_fold(7, 2))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and report on each document's remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
