"""Data-quality checks. Each check yields (check_id, description, status,
offending count) rows; a family of checks on one table is computed in a
single aggregation pass, and child tables are pre-aggregated by their
reference before any join so that a hot key is combined map-side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import full_match, is_blank


def status_of(offending: Column, fail: str = "FAIL") -> Column:
    return F.when(offending > 0, F.lit(fail)).otherwise(F.lit("PASS"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def fused_counts(df: DataFrame, checks: Sequence[tuple[str, str, Column]],
                 count_name: str = "offending_rows") -> DataFrame:
    """Count rows matching each predicate in one pass; NULL predicates count
    as not offending. Returns one row per check."""
    agg = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(cid) for cid, _, pred in checks])
    stack = ", ".join(f"'{cid}', '{desc}', `{cid}`" for cid, desc, _ in checks)
    out = agg.selectExpr(f"stack({len(checks)}, {stack}) as (check_id, description, {count_name})")
    return out.withColumn("status", status_of(F.col(count_name)))


# ---------------------------------------------------------------- orphans

@dataclass(frozen=True)
class Reference:
    check_id: str
    child: str
    child_col: str
    parent: str
    parent_col: str
    domain: str | None = None  # for code references: the code_value domain


def orphan_count(child: DataFrame, child_col: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key exactly.
    Children are counted per reference value first (map-side combine)."""
    per_ref = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_ref")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).distinct()
    orphans = per_ref.join(keys, per_ref["_ref"] == keys["_key"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("offending_rows"))


def check_orphans(tables: dict[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    rows = []
    for ref in references:
        parent = tables[ref.parent]
        if ref.domain:
            parent = parent.where(F.col("domain") == ref.domain)
        counted = orphan_count(tables[ref.child], ref.child_col, parent.select(ref.parent_col))
        rows.append(counted.select(
            F.lit(ref.check_id).alias("check_id"),
            F.lit(f"{ref.child}.{ref.child_col} not in {ref.parent}.{ref.parent_col}"
                  + (f" ({ref.domain})" if ref.domain else "")).alias("description"),
            status_of(F.col("offending_rows")).alias("status"), "offending_rows"))
    return union_all(rows)


# ---------------------------------------------------------------- uniqueness

def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups held by more than one row (rows with a NULL key part are
    ignored): number of such groups and rows inside them."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    groups = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.agg(F.count(F.lit(1)).cast("bigint").alias("offending_groups"),
                      F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("offending_rows"))


def check_unique(tables: dict[str, DataFrame], keys: Sequence[tuple[str, str, Sequence[str]]]) -> DataFrame:
    rows = []
    for check_id, table, cols in keys:
        rows.append(duplicate_groups(tables[table], cols).select(
            F.lit(check_id).alias("check_id"), "offending_groups", "offending_rows",
            status_of(F.col("offending_groups")).alias("status")))
    return union_all(rows)


# ---------------------------------------------------------------- completeness

def missing(c: str, dtype: str) -> Column:
    """NULL, or for text only whitespace."""
    return is_blank(c) if dtype == "string" else F.col(c).isNull()


def any_missing(df: DataFrame, cols: Sequence[str]) -> Column:
    types = dict(df.dtypes)
    return reduce(lambda a, b: a | b, [missing(c, types[c]) for c in cols])


# ---------------------------------------------------------------- domains

def in_set(c: str, allowed: Sequence[str]) -> Column:
    """Offends when not NULL and not exactly one of ``allowed``."""
    return ~F.col(c).isin(*allowed)


def not_pattern(c: str, pattern: str) -> Column:
    return ~full_match(c, pattern)


# ---------------------------------------------------------------- volumes

def check_volume(df: DataFrame, where: Column | None, low: float, high: float, as_share: bool = False,
                 by: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Whether a row count, or the share (percent) of rows matching
    ``where``, lies within [low, high], per group of ``by`` (or overall).

    Returns rows, matching, value (the count or the share rounded half up to
    ``scale`` places), status PASS or WARN, and shortfall: the distance from
    the value to the nearest band edge, 0 inside the band."""
    match = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(match).alias("matching"))
    if as_share:
        value = F.round(F.col("matching").cast("decimal(20,0)") / F.col("rows").cast("decimal(20,0)") * 100, scale)
    else:
        value = F.col("matching").cast("decimal(20,0)")
    out = agg.withColumn("value", value)
    v = F.col("value")
    return out.withColumn("status", F.when((v >= low) & (v <= high), "PASS").otherwise("WARN")) \
        .withColumn("shortfall", F.when(v < low, F.lit(low) - v).when(v > high, v - F.lit(high)).otherwise(F.lit(0)))
