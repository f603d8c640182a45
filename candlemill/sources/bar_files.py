"""Parse and validate provider exports: one CSV file of daily bars per instrument, accepted or rejected as a whole.

Each file is parsed using its own header. Spark's CSV reader applies one column order to all files and cannot reject a
whole file because of one invalid line, so the text is split with column expressions instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.cleaning import (
    RANGE_RULES,
    violates_any_rule,
    first_violated_rule,
)
from candlemill.operators.fetches import normalize_bars
from candlemill.operators.joins import skew_join
from candlemill.operators.merge import SUPERSEDED
from candlemill.schemas import MEASURE_COLUMNS

# Maps each target column to its required CSV header name.
HEADERS = {name: name.capitalize() for name in ("date", *MEASURE_COLUMNS)}

DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|)\z"

OK = "ok"
LINE_ERRORS = ("bad_line", "bad_date", "bad_number", "overflow")

# Validation rules in priority order. The first violated rule determines the file's status.
FILE_RULES = {
    "empty": "line_count = 0",
    "unknown_code": "NOT known",
    "missing_column": "missing_column",
    **{error: error for error in LINE_ERRORS},
}


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``<code>.csv`` files under ``folder``, one row per file."""
    options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "regexp_extract(path, '([^/]*)[.]csv$', 1) AS code",
        "make_valid_utf8(CAST(content AS STRING)) AS body",
    )


def _parse_lines(files: DataFrame, stocks: DataFrame) -> DataFrame:
    """Parse each data line into a row of values and error flags. A file with no data lines produces one row.

    Files are repartitioned by ``file_id`` before being exploded, while they are still compact text. A file's lines
    then share a partition, so validation does not need to shuffle them.
    """
    known_codes = stocks.selectExpr("code", "true AS known")
    file_codes = skew_join(
        files.select("file_id", "code"), known_codes, ["code"]
    ).fillna({"known": False})
    return _parse_values(
        _split_lines(
            files.repartition("file_id").join(file_codes.drop("code"), "file_id")
        )
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines, with the header ``width`` and 1-based ``<column>_at`` indexes (0 if missing)."""
    layout_cols = {
        "line_count": F.expr("greatest(size(lines) - 1L, 0)"),
        "width": F.size("header"),
        **{
            f"{name}_at": F.expr(f"int(array_position(header, '{header}'))")
            for name, header in HEADERS.items()
        },
    }
    return (
        files.withColumn(
            "lines", F.expr(r"array_remove(split(coalesce(body, ''), '\r?\n'), '')")
        )
        .withColumn("header", F.expr("split(get(lines, 0), ',')"))
        .withColumns(layout_cols)
        .selectExpr(
            "*", "posexplode_outer(slice(lines, 2, int(line_count))) AS (line_no, line)"
        )
        .drop("body", "lines", "header")
    )


def _parse_values(lines: DataFrame) -> DataFrame:
    """Parse each line's date and measures, and add ``missing_column`` and a flag for each of `LINE_ERRORS`."""
    field_sql = {name: f"get(fields, {name}_at - 1)" for name in HEADERS}
    valid_numbers_sql = " AND ".join(
        f"{field_sql[name]} RLIKE r'{NUMBER_PATTERN}'" for name in MEASURE_COLUMNS
    )
    parsed = lines.withColumn("fields", F.split("line", ",")).selectExpr(
        "*",
        f"IF({field_sql['date']} RLIKE r'{DATE_PATTERN}', try_cast({field_sql['date']} AS DATE), NULL) AS date",
        *[
            f"try_cast(nullif({field_sql[name]}, '') AS DOUBLE) AS {name}"
            for name in MEASURE_COLUMNS
        ],
    )
    return parsed.withColumn("overflow", violates_any_rule(RANGE_RULES)).selectExpr(
        "*",
        f"least({', '.join(f'{name}_at' for name in HEADERS)}) = 0 AS missing_column",
        "size(fields) != width AS bad_line",
        "date IS NULL AS bad_date",
        f"NOT ({valid_numbers_sql}) AS bad_number",
    )


def _status_column() -> Column:
    return F.coalesce(first_violated_rule(FILE_RULES), F.lit(OK))


def validate_files(files: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each file's data line count and ``status``: ok, or the first violated rule in `FILE_RULES`."""
    return (
        _parse_lines(files, stocks)
        .groupBy("file_id", "code", "line_count", "known", "missing_column")
        .agg(*[F.bool_or(error).alias(error) for error in LINE_ERRORS])
        .select("file_id", "code", "line_count", _status_column().alias("status"))
    )


def parse_and_validate_lines(files: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the parsed lines of valid files and one row per rejected file, with the file's ``status``.

    Materialize the result so that `build_file_reports` and `get_latest_file_bars` share one parsing pass.
    """
    file_window = Window.partitionBy("file_id")
    return (
        _parse_lines(files, stocks)
        .withColumns(
            {error: F.bool_or(error).over(file_window) for error in LINE_ERRORS}
        )
        .withColumn("status", _status_column())
        .fillna({"line_no": 0})
        .filter(f"status = '{OK}' OR line_no = 0")
        .select(
            "file_id",
            "received_at",
            "code",
            "line_count",
            "status",
            "line_no",
            *HEADERS,
        )
    )


def build_file_reports(lines: DataFrame, classified_bars: DataFrame) -> DataFrame:
    """Build a per-file report like `validate_files`, adding ``stored_bars`` and ``superseded_bars`` counts.

    ``lines`` is the output of `parse_and_validate_lines`. ``classified_bars`` is the output of `get_latest_file_bars`
    for those lines, with each bar's merge ``effect``.
    """
    input_counts = (
        lines.filter(f"status = '{OK}'")
        .groupBy("file_id")
        .agg(F.count_distinct("date").alias("offered"))
    )
    stored_counts = (
        classified_bars.filter(f"effect != '{SUPERSEDED}'")
        .groupBy("source_seq")
        .count()
        .toDF("file_id", "stored_bars")
    )
    return (
        lines.filter("line_no = 0")
        .select("file_id", "received_at", "code", "line_count", "status")
        .join(input_counts, "file_id", "left")
        .join(stored_counts, "file_id", "left")
        .fillna({"offered": 0, "stored_bars": 0})
        .withColumn("superseded_bars", F.expr("offered - stored_bars"))
        .drop("offered")
    )


def get_latest_file_bars(lines: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_and_validate_lines` into bars ready to upsert.

    Keeps the last line of the latest valid file for each code and date.
    """
    latest_sql = f"max(struct(received_at, file_id, line_no, {', '.join(MEASURE_COLUMNS)})) AS last"
    return normalize_bars(
        lines.filter(f"status = '{OK}'")
        .groupBy("code", "date")
        .agg(F.expr(latest_sql), F.expr("min(received_at) AS created_at"))
        .selectExpr(
            "code",
            "date",
            *[f"last.{measure}" for measure in MEASURE_COLUMNS],
            "created_at",
            "last.received_at AS source_at",
            "last.file_id AS source_seq",
        )
    )
