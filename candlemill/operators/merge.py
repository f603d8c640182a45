"""Upsert helpers that match stored and incoming rows by key and resolve them with merge rules.

A rule is a column expression over two structs, ``old`` and ``new``, which hold the non-key columns of the stored and
incoming rows. A struct is null if the key is missing on that side. The rule evaluates to the struct to keep. All rules
here are idempotent: merging the same rows again changes nothing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.partitions import repartition_by_key
from candlemill.schemas import BAR_KEY, MEASURE_COLUMNS

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"
SUPERSEDED = "superseded"

# A stored row records the source timestamp and sequence number of its last write.
# Only a newer record may overwrite it, so replays and late-arriving data are harmless.
_SUPERSEDES_CONDITION = """new IS NOT NULL AND (
    old.source_at IS NULL OR (new.source_at, new.source_seq) > (old.source_at, old.source_seq))"""

# Whether a classified bar should be written to the price table.
_WRITE_CONDITION = f"pending AND effect != '{UNCHANGED}'"


def union_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Union stored and incoming rows, packing their non-key columns into ``old`` and ``new`` structs respectively."""

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        value_columns = ", ".join(
            name for name in df.columns if name not in key_columns
        )
        return df.selectExpr(*key_columns, f"struct({value_columns}) AS {struct_name}")

    return pack_values(stored, "old").unionByName(
        pack_values(incoming, "new"), allowMissingColumns=True
    )


def merge_by_key(
    unioned: DataFrame, key_columns: Sequence[str], rule: Column
) -> DataFrame:
    """Merge `union_stored_and_incoming` output into one row per key using ``rule``. Keys must be unique per side."""
    pairs = unioned.groupBy(*key_columns).agg(
        F.expr("first(old, true) AS old"), F.expr("first(new, true) AS new")
    )
    return pairs.withColumn("kept", rule).selectExpr(*key_columns, "kept.*")


def _struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def overwrite_rule() -> Column:
    """Return a merge rule that replaces the stored row with the incoming one."""
    return F.expr("coalesce(new, old)")


def classify_incoming_bars(
    incoming: DataFrame,
    stored: DataFrame,
    confirmations: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return each incoming bar as it would be stored, with its ``effect`` and whether that is still ``pending``.

    An incoming bar overwrites all five measures, including nulls, unless a newer record has written or confirmed the
    bar. Existing bars keep their ``id`` and ``created_at``; new bars have no id yet. A replayed record reports its
    original effect and is not pending. Most incoming bars duplicate a stored bar, so rows that will not be written
    retain only their key and source values.
    """
    measures_match = " AND ".join(
        f"old.{measure} <=> {measure}" for measure in MEASURE_COLUMNS
    )
    effect = f"""CASE WHEN old IS NULL THEN '{INSERTED}'
                      WHEN source < latest THEN '{SUPERSEDED}'
                      WHEN source = written THEN old.effect
                      WHEN {measures_match} THEN '{UNCHANGED}' ELSE '{CHANGED}' END"""
    return (
        _with_stored_state(
            *[
                repartition_by_key(df, "stock_code", num_partitions)
                for df in (incoming, stored, confirmations)
            ]
        )
        .selectExpr(
            "*",
            "(source_at, source_seq) AS source",
            "(old.source_at, old.source_seq) AS written",
        )
        .withColumn("latest", F.greatest("written", "confirmed"))
        .selectExpr(
            "old.id",
            *BAR_KEY,
            *MEASURE_COLUMNS,
            "IF(old IS NULL, created_at, old.created_at) AS created_at",
            "source_at",
            "source_seq",
            f"{effect} AS effect",
            "old IS NULL OR source > latest AS pending",
        )
        .withColumns(
            {
                name: F.expr(f"IF({_WRITE_CONDITION}, {name}, NULL)")
                for name in ("id", *MEASURE_COLUMNS, "created_at")
            }
        )
    )


def _with_stored_state(
    incoming: DataFrame, stored: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Add each incoming bar's stored row as ``old`` and latest confirming source as ``confirmed``. Either may be null.

    The inputs are already partitioned by instrument, so a window avoids the extra shuffle that joining on instrument
    and date would cause.
    """
    daily_confirmations = (
        confirmations.selectExpr(
            "stock_code", "first_day", "posexplode(sources) AS (day, confirmed)"
        )
        .filter("confirmed IS NOT NULL")
        .selectExpr("stock_code", "date_add(first_day, day) AS date", "confirmed")
    )
    bar_window = Window.partitionBy(*BAR_KEY)
    window_columns = {
        "delivery": F.first("new", ignorenulls=True).over(bar_window),
        "confirmed": F.first("confirmed", ignorenulls=True).over(bar_window),
        "stored_rows": F.count("old").over(bar_window),
    }
    return (
        union_stored_and_incoming(stored, incoming, BAR_KEY)
        .unionByName(daily_confirmations, allowMissingColumns=True)
        .withColumns(window_columns)
        .filter(
            "IF(stored_rows = 0, new IS NOT NULL, old IS NOT NULL AND delivery IS NOT NULL)"
        )
        .select(*BAR_KEY, "delivery.*", "old", "confirmed")
    )


def aggregate_monthly_confirmations(unchanged_bars: DataFrame) -> DataFrame:
    """Aggregate incoming bars that match stored bars into an array of daily ``sources`` per instrument and month."""
    month_key = ["stock_code", "first_day"]
    day_source = (
        "get(filter(repeats, repeat -> getbit(repeat.days, day) = 1), 0).source"
    )
    return (
        unchanged_bars.withColumn("first_day", F.trunc("date", "month"))
        .groupBy(*month_key, "source_at", "source_seq")
        .agg(F.expr("bit_or(shiftleft(1L, day(date))) AS days"))
        .groupBy(*month_key)
        .agg(
            F.expr(
                "collect_list(struct(days, (source_at, source_seq) AS source)) AS repeats"
            )
        )
        .selectExpr(
            *month_key, f"transform(sequence(1, 31), day -> {day_source}) AS sources"
        )
    )


def confirmation_rule() -> Column:
    """Return a merge rule that keeps the latest source for each day."""
    latest_sources = (
        "zip_with(old.sources, new.sources, (one, other) -> greatest(one, other))"
    )
    return F.expr(
        f"struct(coalesce({latest_sources}, old.sources, new.sources) AS sources)"
    )


def listing_rule() -> Column:
    """Return a merge rule that overwrites name and type from a listing, preserving the stored ``created_at``."""
    merged_fields = {
        "name": "new.name",
        "type": "new.type",
        "created_at": "IF(old IS NULL, new.created_at, old.created_at)",
        "source_at": "old.source_at",
        "source_seq": "old.source_seq",
        "added_by_edit": "old.added_by_edit",
    }
    return F.expr(f"IF(new IS NULL, old, {_struct_sql(merged_fields)})")


def edit_rule() -> Column:
    """Return a merge rule that takes name and type from the latest edit.

    An instrument created by an edit takes its ``created_at`` from the earliest edit, even if that edit arrives last.
    All other instruments keep their ``created_at``.
    """
    added_by_edit = "old IS NULL OR old.added_by_edit"

    def latest_value_sql(name: str) -> str:
        return f"IF({_SUPERSEDES_CONDITION}, new.{name}, old.{name})"

    merged_fields = {
        "name": latest_value_sql("name"),
        "type": latest_value_sql("type"),
        "created_at": f"IF({added_by_edit}, least(old.created_at, new.created_at), old.created_at)",
        "source_at": latest_value_sql("source_at"),
        "source_seq": latest_value_sql("source_seq"),
        "added_by_edit": added_by_edit,
    }
    return F.expr(_struct_sql(merged_fields))


def with_partition_offsets(classified_bars: DataFrame) -> DataFrame:
    """Add each row's partition id and, if it will be written, its offset in the partition, for `assign_surrogate_ids`."""
    row_offset = f"monotonically_increasing_id() % {2**33}"
    bars_with_offsets = classified_bars.selectExpr(
        "*", "spark_partition_id() AS task", f"{row_offset} AS place"
    )
    return bars_with_offsets.withColumn(
        "place", F.expr(f"IF({_WRITE_CONDITION}, place, NULL)")
    )


def assign_surrogate_ids(
    bars_with_offsets: DataFrame, last_id: int, num_partitions: int
) -> DataFrame:
    """Assign a unique ``id`` above ``last_id`` to rows that lack one, without a sort or shuffle.

    Ids are interleaved across partitions, so a load consumes roughly one id per row. Updated rows leave gaps in the
    sequence. The output of `with_partition_offsets` must be written to storage first, so that a task retry cannot
    produce different offsets.
    """
    surrogate_id = F.expr(
        f"coalesce(id, {last_id + 1}L + place * {num_partitions} + task)"
    )
    return bars_with_offsets.withColumn("id", surrogate_id).drop("task", "place")
