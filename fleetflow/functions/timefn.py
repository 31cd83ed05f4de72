"""Time bucketing on epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding ``ms`` (floors negatives down)."""
    return ms - F.pmod(ms, F.lit(width_ms).cast("long"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))
