"""Store maintenance jobs: migrate tables, delete instruments and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from candlemill.errors import ConstraintError
from candlemill.operators.fetches import find_constraint_violations
from candlemill.operators.quality import audit_constraints
from candlemill.schemas import BAR_KEY, RAW_BARS_SCHEMA, extend_schema, build_schema
from candlemill.scratch import staged
from candlemill.sources.store import CONFIRMATION_TABLE, Store
from candlemill.sources.table import TableSpec, partition_by_day, partition_by_hash

QUARANTINE = TableSpec(
    "quarantine",
    extend_schema(RAW_BARS_SCHEMA, rules=ArrayType(StringType())),
    ("run_at", "seq"),
    partition_by_day("run_at"),
)

# Tombstones for codes deleted from the store, used to propagate deletes to downstream copies.
DELISTED = TableSpec(
    "delisted", build_schema(code=StringType()), ("code",), partition_by_hash("code")
)


def migrate(store: Store, stocks: DataFrame, prices: DataFrame) -> None:
    """Copy instrument and price tables into a store, preserving ids and creation times.

    Existing keys are skipped, so an interrupted migration is safe to rerun. Raises `ConstraintError` before writing if
    the result would violate a key constraint.
    """
    store.ensure_tables()
    new_stocks = _filter_new_rows(stocks, store.stocks(), ["code"])
    new_prices = _filter_new_rows(prices, store.prices(), list(BAR_KEY))
    audit = audit_constraints(
        store.stocks().unionByName(new_stocks), store.prices().unionByName(new_prices)
    )
    violations = dict(audit.filter("violations > 0").collect())
    if violations:
        raise ConstraintError(f"the tables break their rules: {violations}")
    store.instrument_table.insert(new_stocks)
    store.price_table.insert(new_prices)
    store.price_totals()


def _filter_new_rows(
    incoming: DataFrame, existing: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        incoming
        if existing.isEmpty()
        else incoming.join(existing, join_keys, "left_anti")
    )


def cascade_delete(store: Store, codes: DataFrame) -> None:
    """Delete the instruments in the ``code`` column and all their bars, and record them in `DELISTED`.

    Instruments are deleted last, so an interrupted run leaves no orphaned bars.
    """
    store.ensure_tables()
    store.table(DELISTED).merge(
        store.stocks().join(codes.select("code"), "code", "left_semi")
    )
    store.price_table.delete(codes.selectExpr("code AS stock_code"))
    store.table(CONFIRMATION_TABLE).delete(codes.selectExpr("code AS stock_code"))
    store.instrument_table.delete(codes.select("code"))
    store.price_totals()


def quarantine_invalid_rows(store: Store, raw_bars: DataFrame) -> DataFrame:
    """Upsert invalid raw rows into `QUARANTINE` with their original values, and return the full table."""
    table = store.table(QUARANTINE)
    with staged(find_constraint_violations(raw_bars)) as invalid_rows:
        table.merge(invalid_rows)
    return table.read()
