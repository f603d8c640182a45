"""Streaming upserts of individual edits into the instrument table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from candlemill.operators.instruments import with_default_type, validate_instruments
from candlemill.operators.merge import (
    edit_rule,
    merge_by_key,
    union_stored_and_incoming,
)
from candlemill.schemas import LISTING_UPDATES_SCHEMA, extend_schema
from candlemill.sources.store import Store
from candlemill.sources.table import TableSpec, partition_by_month
from candlemill.streaming.landing import LandingZone

REJECTED_UPDATES = TableSpec(
    "rejected_updates",
    extend_schema(LISTING_UPDATES_SCHEMA, problems=StringType()),
    ("updated_at", "update_id"),
    partition_by_month("updated_at"),
)


def apply_updates(store: Store, updates: DataFrame) -> None:
    """Upsert valid edits into the instrument table and quarantine invalid ones in `REJECTED_UPDATES`."""
    validated = validate_instruments(updates)
    latest_edits = (
        with_default_type(validated.filter("accepted"))
        .groupBy("code")
        .agg(
            F.expr(
                "max(struct(updated_at AS source_at, update_id AS source_seq, name, type)) AS edit"
            ),
            F.expr("min(updated_at) AS created_at"),
        )
        .select("code", "created_at", "edit.*")
    )
    store.instrument_table.revise(latest_edits, _apply_edits)
    store.table(REJECTED_UPDATES).merge(
        validated.filter("NOT accepted").drop("accepted").distinct()
    )


def _apply_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    return merge_by_key(
        union_stored_and_incoming(stored, edits, ["code"]), ["code"], edit_rule()
    )


def stream_instrument_updates(store: Store, landing: LandingZone) -> StreamingQuery:
    """Run `apply_updates` on each micro-batch. The result is independent of arrival order and duplicate edits."""
    updates = landing.read(store.ensure_tables().spark, LISTING_UPDATES_SCHEMA)
    return landing.start(
        updates, store, "instrument_updates", lambda batch: apply_updates(store, batch)
    )
