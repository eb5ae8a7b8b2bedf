"""Referential and target-table constraints as DataFrame operations.

Parquet enforces no constraint, so the target's foreign-key, NOT NULL,
length, precision, CHECK and uniqueness rules become explicit operators that
split rows instead of failing a load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.sources.sinks import materialize


def foreign_key_flag(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                     flag: str) -> DataFrame:
    """Add boolean ``flag``: TRUE when some parent row has exactly the child's
    key. NULL keys have no parent. The parent side is reduced to distinct keys
    (combined map-side) before the join; adaptive execution broadcasts it when
    small and splits skewed child keys otherwise."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()) \
        .distinct().withColumn("_found", F.lit(True))
    joined = child.join(keys, child[child_col] == keys["_parent_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_found"), F.lit(False))).drop("_parent_key", "_found")


def resolve_foreign_keys(child: DataFrame, parent: DataFrame, child_col: str,
                         parent_col: str, error_code: str = "VAL-FK-001") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): children whose parent is absent are rejected
    with ``error_code``; children with a parent pass unchanged."""
    flagged = foreign_key_flag(child, parent, child_col, parent_col, "_has_parent")
    accepted = flagged.filter(F.col("_has_parent")).drop("_has_parent")
    rejected = (flagged.filter(~F.col("_has_parent")).drop("_has_parent")
                .withColumn("error_code", F.lit(error_code))
                .withColumn("error_message", F.concat(F.lit(f"No parent row for {child_col} "),
                                                      F.coalesce(F.col(child_col), F.lit("NULL")))))
    return accepted, rejected


@dataclass(frozen=True)
class TableSpec:
    """A target table's constraints, checked in this order: NOT NULL, column
    length (characters), numeric precision (a column offends when its
    absolute value reaches 10 to the power of its integer digits), CHECK
    predicates (SQL text that is TRUE for an offending row), then UNIQUE on
    ``unique`` (rows sharing a key but carrying another ``row_id`` than the
    kept one, which is the id with the earliest ``first_seen``, NULL last,
    then the smallest id)."""

    not_null: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    integer_digits: tuple[tuple[str, int], ...] = ()
    checks: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    row_id: str | None = None
    first_seen: str | None = None


# The monthly usage target: NOT NULL columns, VARCHAR lengths, NUMBER
# precisions (NUMBER(3,0) days, NUMBER(10,2) money), CHECK rules and the
# (account, month) unique key.
USAGE_CHARGES = ("calc_fixed_charge", "calc_energy_charge", "calc_demand_charge",
                 "calc_subtotal", "calc_tax_amount", "calc_total_billed")
USAGE_TARGET = TableSpec(
    not_null=("premise_id", "bill_start_date", "bill_end_date", "kwh_effective", "rate_plan"),
    max_length=(("usage_id", 30), ("energy_account_id", 20), ("premise_id", 20), ("meter_id", 20),
                ("billing_month", 7), ("read_type", 10), ("rate_plan", 30), ("correction_reason", 200)),
    integer_digits=(("billing_days", 3),) + tuple((c, 8) for c in USAGE_CHARGES),
    checks=("kwh_usage < 0", "calc_total_billed < 0", "peak_demand_kw < 0"),
    unique=("energy_account_id", "billing_month"), row_id="usage_id", first_seen="updated_at")


# Longest texts of the other targets, in characters: by column, else by the end of its name, else TEXT_LIMIT.
TEXT_LIMITS = {
    "name_suffix": 20, "state_code": 2, "preferred_language": 10, "billing_cycle": 10, "zip_code": 10, "city": 100, "county": 100,
    "address_line1": 200, "address_line2": 200, "full_name_normalized": 300, "contact_value": 500, "full_address": 600,
    "_id": 20, "_name": 100, "_label": 100,
}
TEXT_LIMIT = 30


def text_spec(rows: DataFrame, row_id: str, unique: tuple[str, ...] = ()) -> TableSpec:
    """The length limits of all text columns of target rows, and the columns no two rows may share."""
    def limit(column: str) -> int:
        ends = [n for end, n in TEXT_LIMITS.items() if end.startswith("_") and column.endswith(end)]
        return TEXT_LIMITS.get(column, ends[0] if ends else TEXT_LIMIT)

    texts = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    return TableSpec(max_length=tuple((c, limit(c)) for c in texts), unique=unique, row_id=row_id, first_seen="source_updated_at")


def conform_usage_for_target(accepted: DataFrame) -> DataFrame:
    """Target defaults: NULL read type is ACTUAL and NULL charges are 0."""
    out = accepted.withColumn("read_type", F.coalesce(F.col("read_type"), F.lit("ACTUAL")))
    for c in USAGE_CHARGES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)")))
    return out


def _any(conditions: list[Column]) -> Column | None:
    out = None
    for cond in conditions:
        cond = F.coalesce(cond, F.lit(False))
        out = cond if out is None else out | cond
    return out


def constraint_tags(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Tag rows with the first constraint of ``spec`` they break
    (``constraint``: NOT_NULL, LENGTH, PRECISION, CHECK or UNIQUE) and
    ``error_code`` 'TGT_' + constraint; both NULL when the row fits.

    Row rules are one projection. Uniqueness is decided by aggregations,
    never by a window over the key, so a key with very many rows (one account
    with many bills per month) is combined map-side before the shuffle."""
    c = F.col
    rules = [("NOT_NULL", _any([c(n).isNull() for n in spec.not_null])),
             ("LENGTH", _any([F.length(c(n)) > limit for n, limit in spec.max_length])),
             ("PRECISION", _any([F.abs(c(n)) >= F.lit(10 ** d) for n, d in spec.integer_digits])),
             ("CHECK", _any([F.expr(text) for text in spec.checks]))]
    row_tag = None
    for name, cond in rules:
        if cond is not None:
            row_tag = F.when(cond, name) if row_tag is None else row_tag.when(cond, name)
    tagged = df.withColumn("constraint", row_tag if row_tag is not None else F.lit(None).cast("string"))
    if spec.unique:
        tagged = _unique_tags(tagged, spec)
    return tagged.withColumn("error_code", F.when(c("constraint").isNotNull(), F.concat(F.lit("TGT_"), c("constraint"))))


def _unique_tags(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    c = F.col
    keys, rid = list(spec.unique), spec.row_id
    passing = tagged.filter(c("constraint").isNull())
    first = F.min(spec.first_seen) if spec.first_seen else F.lit(None)
    per_id = passing.groupBy(*keys, rid).agg(first.alias("_first"))
    keeper = per_id.groupBy(*keys).agg(
        F.min(F.struct(c("_first").isNull().alias("_late"), c("_first"), c(rid))).alias("_keep"),
        F.count(F.lit(1)).alias("_ids")).filter(c("_ids") > 1)
    # Few keys are shared, as a rule. Once written, they are known to be few, and the rows needn't be shuffled to meet them.
    keeper = materialize(keeper.select(*[c(k).alias(f"_k_{k}") for k in keys], c(f"_keep.{rid}").alias("_keep_id")), "shared-keys")
    cond = None
    for k in keys:
        eq = tagged[k] == keeper[f"_k_{k}"]
        cond = eq if cond is None else cond & eq
    joined = tagged.join(keeper, cond, "left")
    dup = c("constraint").isNull() & c("_keep_id").isNotNull() & (c(rid) != c("_keep_id"))
    out = joined.withColumn("constraint", F.when(dup, F.lit("UNIQUE")).otherwise(c("constraint")))
    return out.drop(*[f"_k_{k}" for k in keys], "_keep_id")


def enforce_constraints(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) under the target's constraints."""
    tagged = constraint_tags(df, spec)
    return (tagged.filter(F.col("constraint").isNull()).drop("constraint", "error_code"),
            tagged.filter(F.col("constraint").isNotNull()))


def usage_constraint_tags(conformed: DataFrame) -> DataFrame:
    """Constraint tags of conformed usage rows against the usage target."""
    return constraint_tags(conformed, USAGE_TARGET)
