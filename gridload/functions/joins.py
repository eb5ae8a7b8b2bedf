"""Join helpers with an explicit size bound on anything broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (it stops reading after ``max_rows + 1``
    rows). Beyond the bound the DataFrame is returned unhinted and the join is
    left to the planner (sort-merge, re-planned by adaptive execution).
    """
    if has_at_most(df, max_rows):
        return F.broadcast(df)
    return df
