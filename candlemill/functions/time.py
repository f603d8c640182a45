"""Date and timestamp expressions, and window specs over an instrument's history.

Timestamps are ``TIMESTAMP_NTZ``, and nothing here depends on the session time zone.

A price table has one bar per instrument and day, so each window partition is limited to a few hundred rows per year,
regardless of table size.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def date_asc_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date ascending."""
    return Window.partitionBy("stock_code").orderBy("date")


def date_desc_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date descending."""
    return Window.partitionBy("stock_code").orderBy(F.desc("date"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(size: int) -> WindowSpec:
    """Return a per-instrument window over the current bar and up to ``size - 1`` preceding bars."""
    return date_asc_window().rowsBetween(1 - size, Window.currentRow)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_array(timestamps: Iterable[datetime]) -> Column:
    """Convert naive ``datetime`` values to a ``TIMESTAMP_NTZ`` array literal."""
    literals = ", ".join(f"'{timestamp.isoformat()}'" for timestamp in timestamps)
    return F.expr(f"CAST(array({literals}) AS ARRAY<TIMESTAMP_NTZ>)")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")
