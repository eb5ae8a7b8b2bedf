"""Per-micro-batch upserts into standing tables, idempotent per batch.

State lives in the target table and the stream checkpoint, not in a state
store. "The greater version wins" is commutative and idempotent: replaying a
batch after a failure (foreachBatch is at-least-once) or receiving files out of
order gives the same final table. A batch that fails before it is published
leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridload.operators.current import latest_per_key
from gridload.sources.standing import StandingTables


def upsert(tables: StandingTables, name: str, rows: DataFrame, key: str, order: Sequence[str],
           month: str | None = None) -> None:
    """Merge ``rows`` into a table: per key the row greatest by ``order`` wins,
    stored or new."""
    def greatest(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        return latest_per_key(new if stored is None else stored.unionByName(new), [key], order).select(*new.columns)

    tables.publish(tables.merge(name, rows, key, greatest, month))
