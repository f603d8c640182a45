"""Display formatting and sort keys for codes, numbers and price changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_PLACEHOLDER = "-"

# Exchange suffixes stripped from labels and from the quote table, respectively.
LABEL_SUFFIXES = (".KS",)
TABLE_SUFFIXES = (".KS", ".KQ")

# Number formats with and without thousands separators; neither keeps trailing zeros.
GROUPED_NUMBER_FORMAT = "#,##0.##"
PLAIN_NUMBER_FORMAT = "0.##"


def collation_key(text: str | Column) -> Column:
    """Apply Unicode collation, which sorts by base letter, then accent, then case."""
    return F.collate(text, "UNICODE")


def strip_code_suffixes(code: str, suffixes: tuple[str, ...]) -> Column:
    """Remove the first occurrence of each suffix from a code."""
    stripped = F.col(code)
    for suffix in suffixes:
        stripped = F.regexp_replace(stripped, rf"(?s)\A(.*?)\Q{suffix}\E", "$1")
    return stripped


def format_title(name: str, code: str) -> Column:
    """Format an instrument's title as ``name (code)``."""
    return F.concat(
        name, F.lit(" ("), strip_code_suffixes(code, LABEL_SUFFIXES), F.lit(")")
    )


def format_text(text: str) -> Column:
    """Cast a value to a string, using a dash if it is null or empty."""
    return F.expr(
        f"coalesce(nullif(CAST({text} AS STRING), ''), '{MISSING_PLACEHOLDER}')"
    )


def format_number(
    number: str, pattern: str, plus_if: str = "false", unit: str = ""
) -> Column:
    """Format a number, using a dash if it is null or zero. Prefix a plus sign when ``plus_if`` is true."""
    formatted = f"concat(IF({plus_if}, '+', ''), format_number({number}, '{pattern}'), '{unit}')"
    return F.expr(f"IF({number} != 0, {formatted}, '{MISSING_PLACEHOLDER}')")


def change_direction(percent: str) -> Column:
    """Classify a change as ``positive``, ``negative`` or ``neutral`` (zero or null)."""
    return F.expr(
        f"CASE WHEN {percent} > 0 THEN 'positive' WHEN {percent} < 0 THEN 'negative' "
        "ELSE 'neutral' END"
    )
