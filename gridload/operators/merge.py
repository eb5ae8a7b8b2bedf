"""Latest-state merges for Parquet targets (no MERGE INTO is needed).

A merge is a set-based plan: the last change per key (an aggregation,
combined map-side) is full-outer-joined to the target on the key, and a
presence marker picks the side, so a NULL in a change overwrites the old
value instead of being filled from it. The result is written to a new
location or, for month-partitioned tables, only touched partitions are
rewritten after the result has been written once to the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.current import latest_per_key

AUDIT_COLUMNS = ("etl_run_id", "etl_load_ts", "created_at", "updated_at")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str],
           run_id: int, load_ts: datetime, audit: Sequence[str] = AUDIT_COLUMNS,
           keep_prior: Sequence[str] = (), insert_only: bool = False, action: str | None = None) -> DataFrame:
    """Merge ``changes`` (business columns only) into ``target``.

    Matched keys take every business column from the latest change by
    ``order``, NULLs included; new keys are inserted; nothing is deleted.
    Prior ``created_at`` is kept (new keys get the load time); run id, load
    time and ``updated_at`` are stamped on changed rows only. ``audit`` names
    the (run id, load time, created, updated) columns, a subset of which may
    be absent (pass fewer names). Columns in ``keep_prior`` (such as an
    effective date set on insert only) keep the target's value when the key
    already exists. With ``insert_only`` existing keys keep their stored row
    and only new keys are added. ``action`` names a further column that tells
    INSERT and UPDATE from rows left as they were (NULL).

    The target is joined once, on the key. A run over a large table passes
    only the parts that its changes touch (see ``sources.standing``).
    """
    run_col, load_col, created_col, updated_col = (list(audit) + [None] * 4)[:4]
    business = [c for c in changes.columns if c not in keys]
    last = latest_per_key(changes, keys, order, business).withColumn("_changed", F.lit(True))
    old_cols = [c for c in target.columns if c not in keys]
    tgt = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in old_cols], F.lit(True).alias("_stored"))
    joined = tgt.join(last, list(keys), "full_outer")
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    if insert_only:
        changed = changed & ~F.coalesce(F.col("_stored"), F.lit(False))
    load = F.lit(load_ts).cast("timestamp")
    cols = [F.col(k) for k in keys]
    for c in business:
        if c in keep_prior:
            cols.append(F.when(F.col(f"_old_{c}").isNotNull() | ~changed, F.col(f"_old_{c}"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(changed, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c))
    if run_col:
        cols.append(F.when(changed, F.lit(run_id)).otherwise(F.col(f"_old_{run_col}")).cast("bigint").alias(run_col))
    if load_col:
        cols.append(F.when(changed, load).otherwise(F.col(f"_old_{load_col}")).alias(load_col))
    if created_col:
        cols.append(F.coalesce(F.col(f"_old_{created_col}"), load).alias(created_col))
    if updated_col:
        cols.append(F.when(changed, load).otherwise(F.col(f"_old_{updated_col}")).alias(updated_col))
    if action:
        cols.append(F.when(changed, F.when(F.col("_stored"), "UPDATE").otherwise("INSERT")).alias(action))
    return joined.select(*cols)


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Idempotent insert: rows whose key is absent from the target are added."""
    return target.unionByName(rows.join(target.select(*keys), list(keys), "left_anti"), allowMissingColumns=True)


def update_where(df: DataFrame, condition: F.Column, assignments: dict[str, F.Column]) -> DataFrame:
    """Bulk conditional update in one projection; right-hand sides see the
    old values of every column."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(*[F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def newer_wins_actions(prior: DataFrame, changes: DataFrame, keys: Sequence[str],
                       version: str, tie: str) -> DataFrame:
    """Classify each change row as INSERT, UPDATE or SKIP when changes are
    applied per key in (version, tie) order to a store holding ``prior``
    (one row per key).

    A change is INSERT when its key has no stored row, UPDATE when its
    version is strictly later than the stored one, else SKIP; INSERT and
    UPDATE make it the stored row. Applied in order, the stored version is
    the running maximum, so only the first row at each distinct version of a
    key can move the store. That is decided by aggregations (per key, per
    (key, version) and per (key, version, tie)), never by a window over the
    key, so a key with a very large number of changes is combined map-side.
    Repeated identical rows are kept: the first copy takes the action and the
    other copies are SKIP.
    """
    k = list(keys)
    stored = prior.groupBy(*k).agg(F.max(version).alias("_stored"))
    per_row = changes.groupBy(*k, version, tie).agg(F.count(F.lit(1)).alias("_copies"))
    per_level = changes.groupBy(*k, version).agg(F.min(tie).alias("_first_tie"))
    per_key = changes.groupBy(*k).agg(F.min(version).alias("_first_version"))
    joined = (per_row.join(per_level, [*k, version]).join(per_key, k).join(stored, k, "left"))
    v = F.col(version)
    leads = (F.col(tie) == F.col("_first_tie")) | (F.col(tie).isNull() & F.col("_first_tie").isNull())
    action = (F.when(~leads, "SKIP")
              .when(F.col("_stored").isNull() & (v == F.col("_first_version")), "INSERT")
              .when(F.col("_stored").isNull() | (v > F.col("_stored")), "UPDATE")
              .otherwise("SKIP"))
    tagged = joined.withColumn("_lead_action", action)
    # Expand back to one row per change row: the first copy keeps the action.
    expanded = tagged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return expanded.withColumn("action", F.when(F.col("_copy") == 1, F.col("_lead_action")).otherwise("SKIP")) \
        .drop("_copies", "_first_tie", "_first_version", "_stored", "_lead_action", "_copy")


def apply_soft_deletes(target: DataFrame, changes: DataFrame, keys: Sequence[str], active: F.Column,
                       reason: str = "SOURCE_DELETED") -> DataFrame:
    """Apply source delete flags to a target without deleting rows.

    ``changes`` holds ``keys``, ``deleted_flag``, ``deleted_at``, ``updated_at``
    and ``change_id``; of each key only the latest change by (updated_at,
    change_id) counts, so their order of arrival does not matter. A key flagged
    Y (in any case) becomes inactive with deletion time (that of the change
    when the source gives none) and reason. Any other row takes ``active``, its
    state by its own columns, and has no deletion time or reason, so applying
    the same changes again alters nothing and a reactivation restores the row.
    """
    last = latest_per_key(changes, keys, ["updated_at", "change_id"], ["deleted_flag", "deleted_at", "updated_at"])
    gone = last.where(F.upper("deleted_flag") == "Y").select(
        *keys, F.coalesce("deleted_at", "updated_at").alias("_deleted_at"), F.lit(True).alias("_deleted"))
    kept = [c for c in target.columns if c not in ("is_active", "deleted_at", "deletion_reason")]
    return target.join(gone, list(keys), "left").select(
        *kept, F.when(F.col("_deleted"), 0).otherwise(active).cast("int").alias("is_active"),
        F.col("_deleted_at").alias("deleted_at"), F.when(F.col("_deleted"), F.lit(reason)).alias("deletion_reason"))
