"""Test documents and helpers. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": ["sk", "jor", "hei", "m", "vik", "ø", "ul"],
    "south": ["la", "mi", "ño", "ra", "ti", "zo", "á"],
    "east": ["ка", "ро", "ми", "ст", "ен", "до", "я"],
}

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "band best bucket bundle chunk component_id contaminated digest doc found group group_size held_out host kept "
    "keep_id lang_pred leader length lot n_words node offset page path place rank rejected row rule score shard slot "
    "stripe target token verdict weight _salt a.b"
).split()


def generate_text(seed: int, num_words: int, language: str = "south") -> str:
    """Generate random text whose word n-grams are effectively unique to the seed."""
    choices = random.Random(seed).choices
    return " ".join(
        "".join(choices(SYLLABLES[language], k=5)) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "other") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"{word}{position}" if position in positions else original
        for position, original in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, ties, duplicates, extreme ids and unusual characters."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    texts = [
        *(
            None,
            None,
            "",
            " \t\r\n\v\f",
            "12 + 34",
            "one",
            "ONE",
            "o n e",
            "É é\u00a0\u2003𝔘 \x00\x01 İ",
        ),
        *(
            passage,
            passage,
            passage.upper(),
            passage.replace(" ", "\n "),
            f"{generate_text(3, 40)} {passage} end",
        ),
        *(
            long_text,
            replace_words(long_text, 29_990),
            "x" * 100_000,
            "la " * 500,
            "la " * 60,
        ),
    ]
    return [
        *enumerate(texts),
        (9, passage),
        (0, None),
        (None, passage),
        (2**63 - 1, passage),
        (-(2**63), generate_text(3, 60)),
    ]


def distinct_documents(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its text, treating null text as empty, as the document comparison operators do."""
    return {doc_id: text or "" for doc_id, text in rows if doc_id is not None}


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS` that is not already present."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
