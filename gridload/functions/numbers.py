"""Exact-decimal helpers: money is never a float."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def dec(c: Column, precision: int, scale: int) -> Column:
    """Narrow to DECIMAL(precision, scale), rounding half up; a value too large
    for the type becomes NULL instead of failing the job."""
    return c.try_cast(f"decimal({precision},{scale})")


def round_half_up(c: Column, scale: int) -> Column:
    # Spark's round() on decimals is HALF_UP (bround would be HALF_EVEN).
    return F.round(c, scale)


def epoch_ts() -> Column:
    return F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc)).cast("timestamp")


def ts_lit(value: str) -> Column:
    """A UTC instant literal such as '2025-01-10T00:00:00Z' (independent of
    the session time zone)."""
    instant = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return F.lit(instant).cast("timestamp")


def pct(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator x 100 rounded half up, or 0 when the denominator is 0."""
    ratio = F.round((numerator * 100).cast("decimal(20,0)") / denominator.cast("decimal(20,0)"), scale)
    return F.when(denominator == 0, F.lit(0)).otherwise(ratio)
