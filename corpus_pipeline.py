"""Build packed training sequences from raw documents: filter by language, deduplicate, decontaminate and pack.

Each stage takes the previous stage's output and the data directory, from which it reads any other tables it needs. All
stages but the last are filters that preserve the input schema and values. Empty input produces empty output. Identical
rows are kept or dropped together and are packed once. Rows with a null ID are neither deduplicated nor packed.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.decontamination import find_contamination
from candlemill.llm.exact_dedup import drop_exact_duplicates
from candlemill.llm.language import identify_language, train_language_model
from candlemill.llm.near_dedup import drop_near_duplicates
from candlemill.llm.queries import packing_plan, read_corpus
from candlemill.scratch import freeze, staging
from candlemill.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop documents it cannot classify confidently.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can pass, but if no document has a
    label, all are dropped.
    """
    classified = identify_language(
        _nest_row_with_text(docs), train_language_model(docs)
    )
    return classified.filter("NOT rejected").select("row.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the longest (the first on ties). Null counts as empty."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each near-duplicate cluster (80% five-word shingle overlap). Texts without words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    flagged = find_contamination(
        _nest_row_with_text(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a training sequence. Null text yields only an EOS token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    *filter_stages, (_, final_stage_fn) = STAGES
    docs = read_corpus(spark, sf_dir)
    with staging() as materialize:
        for _, filter_fn in filter_stages:
            docs = materialize(filter_fn(spark, docs, sf_dir))
        return freeze(final_stage_fn(spark, docs, sf_dir))


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct, so that operators cannot overwrite the originals."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the place of each piece"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
