"""Listings of the instruments to ingest, and validation for the instrument table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.errors import ConstraintError
from candlemill.functions.cleaning import (
    INSTRUMENT_RULES,
    all_violated_rules,
    violates_any_rule,
)
from candlemill.operators.joins import fits_broadcast, skew_join
from candlemill.schemas import INDEX, LISTINGS_SCHEMA, STOCK


def create_listings(
    spark: SparkSession, listings_by_type: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Create a listings DataFrame from a manually maintained ``{type: {code: name}}`` mapping."""
    entries = [
        (code, name, instrument_type)
        for instrument_type, names in listings_by_type.items()
        for code, name in names.items()
    ]
    rows = [(entry_id, *entry) for entry_id, entry in enumerate(entries, start=1)]
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def with_default_type(instruments: DataFrame) -> DataFrame:
    """Fill null instrument types with `STOCK`."""
    return instruments.fillna({"type": STOCK})


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by code, preferring index entries and then the highest ``entry_id``."""
    preferred_entry = (
        f"max_by(struct(name, type), struct(type = '{INDEX}', entry_id)) AS entry"
    )
    return (
        with_default_type(listings)
        .groupBy("code")
        .agg(F.expr(preferred_entry))
        .select("code", "entry.*")
    )


def validate_instruments(instruments: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and, for rejected rows, the comma-separated rule violations as ``problems``."""
    is_invalid = violates_any_rule(INSTRUMENT_RULES)
    violations = F.when(
        is_invalid, F.array_join(all_violated_rules(INSTRUMENT_RULES), ",")
    )
    return instruments.withColumns({"accepted": ~is_invalid, "problems": violations})


def validate_listings(listings: DataFrame) -> dict[str, int]:
    """Validate listings and return distinct code counts for indices and stocks. Any non-index type counts as a stock.

    Raises `ConstraintError` if any entry violates the instrument table's constraints.
    """
    type_summaries = (
        validate_instruments(listings)
        .groupBy(F.expr(f"IF(type = '{INDEX}', '{INDEX}', '{STOCK}') AS name"))
        .agg(
            F.expr("count(DISTINCT code) AS size"),
            F.expr("min(IF(accepted, NULL, entry_id || ': ' || problems)) AS offender"),
        )
        .collect()
    )
    for row in type_summaries:
        if row.offender:
            raise ConstraintError(f"cannot store listing {row.offender}")
    return {row.name: row.size for row in type_summaries}


def find_universe_drift(listings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Find the codes that differ between the listings and the instrument table, and classify each difference."""
    stored = stocks.selectExpr("code", "name AS stored_name", "type AS stored_type")
    listed = deduplicate_listings(listings).toDF("code", "listed_name", "listed_type")
    drift = """CASE WHEN stored_type IS NULL THEN 'new'
                    WHEN listed_type IS NULL THEN 'untracked'
                    WHEN stored_type != listed_type THEN 'retyped'
                    WHEN stored_name != listed_name THEN 'renamed' END AS drift"""
    return (
        stored.join(listed, "code", "full")
        .selectExpr(
            "code", drift, "stored_name", "stored_type", "listed_name", "listed_type"
        )
        .filter("drift IS NOT NULL")
    )


def split_orphans(
    raw: DataFrame, stocks: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those whose code is in ``stocks`` or ``listings``, and orphans whose code is in neither.

    If the known codes are small enough to broadcast, each result takes one scan of the raw rows and no shuffle.
    """
    known_codes = (
        stocks.select("code")
        .union(listings.select("code"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    can_broadcast = fits_broadcast(known_codes)
    flagged = (
        raw.join(F.broadcast(known_codes), "code", "left")
        if can_broadcast
        else skew_join(raw, known_codes, ["code"])
    )
    return flagged.filter("known").select(*raw.columns), flagged.filter(
        "known IS NULL"
    ).select(*raw.columns)


def filter_by_instrument_type(
    prices: DataFrame, stocks: DataFrame, instrument_type: str = STOCK
) -> DataFrame:
    """Filter bars to the instruments whose type exactly matches ``instrument_type``."""
    codes = stocks.filter(F.col("type") == instrument_type).selectExpr(
        "code AS stock_code"
    )
    return prices.join(codes, "stock_code", "left_semi")
