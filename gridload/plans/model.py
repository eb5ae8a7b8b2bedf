"""The load of the whole target model: codes, customers, contacts, accounts, their
billing accounts, premises and meters, and usage.

Every table is loaded after its parents. A row reaches its target when it passes
validation, its parent is in the parent's target, and it breaks no length or
uniqueness rule of its own target, judged in this order.
"""

from __future__ import annotations

from datetime import timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.constraints import text_spec
from gridload.operators.quality import union_all
from gridload.plans import loads, targets
from gridload.plans.loads import ACCOUNT, BILLING, CODE, CONTACT, CUSTOMER, METER, PREMISE, TARGETS, USAGE
from gridload.sources import SourceTables
from gridload.sources.sinks import materialize
from gridload.sources.standing import ACTION, Snapshot, StandingTables

ORDER = (CODE, CUSTOMER, CONTACT, ACCOUNT, BILLING, PREMISE, METER, USAGE)
VERDICT = ("error_code", "error_message", "accepted")
CHANGED = "record_effective_ts"


def unjudged(rows: DataFrame) -> DataFrame:
    """Rows of a table that has no validation: all accepted so far."""
    none = F.lit(None).cast("string")
    return rows.withColumns({"error_code": none, "error_message": none, "accepted": F.lit(True)})


def reject_misfits(tagged: DataFrame, key: str, unique: tuple[str, ...] = ()) -> DataFrame:
    """Reject accepted rows with a text too long for their target, or with a number that another row holds."""
    rows = materialize(tagged, "unfitted")
    spec = text_spec(rows.drop(*VERDICT), key, unique)
    return loads.rejected_breaks(rows.where(F.col("accepted")), spec).unionByName(rows.where(~F.col("accepted")))


def merge_rows(tables: StandingTables, tagged: DataFrame, ctx: loads.RunContext, entity: str, keys: tuple[str, ...] = (),
               order: tuple[str, ...] = ("source_updated_at",)) -> dict[str, Snapshot]:
    """Merge accepted rows into their target; of rows with the same key the greatest by ``order`` stays."""
    name, key = TARGETS[entity]
    rows = tagged.where(F.col("accepted")).drop(*VERDICT, CHANGED)
    keep = ("effective_date",) if entity in (BILLING, PREMISE, METER) else ()
    return {name: tables.merge(name, rows, key, lambda stored, new: loads.merge_into(
        stored, new, list(keys or (key,)), list(order), ctx, keep, ACTION))}


@loads.records_failure
def load_model(src: SourceTables, root: str, ctx: loads.RunContext, reject_limit_pct: float | None = None) -> loads.LoadResult:
    """Load all eight target tables under ``root``, and publish them together with the marks.

    The summary has one row per table: rows read, rows rejected by validation, for want of
    a parent and by the target's own rules, and keys written. Running it again changes no
    business column. ``reject_limit_pct`` is that of ``loads.initial_load``."""
    tables = StandingTables(src.spark, root)
    marks, run = loads.current_marks(src, tables), loads.Run(tables, ctx, ORDER, reject_limit_pct)

    def ids(entity: str) -> DataFrame:
        name, key = TARGETS[entity]
        return tables.rows(run.merged[name]).select(key)

    def step(entity: str, tagged: DataFrame, **merge) -> None:
        run.step(entity, materialize(tagged, entity.lower()), partial(merge_rows, entity=entity, **merge))

    step(CODE, unjudged(targets.conform_codes(src.codes)), keys=("domain", "code"), order=("source_updated_at", "code_value_id"))
    customers = targets.conform_customers(loads.customers_tagged(src, ctx.as_of), (CHANGED, *VERDICT))
    step(CUSTOMER, reject_misfits(customers, "customer_id"))
    contacts = loads.reject_orphans(unjudged(targets.conform_contacts(src.contacts)), ids(CUSTOMER), "customer_id")
    step(CONTACT, reject_misfits(contacts, "contact_id"), order=("source_updated_at", "source_created_at"))

    exported = materialize(loads.accounts_validated(src, ctx.as_of), "accounts")
    accounts = loads.reject_orphans(targets.conform_accounts(exported, VERDICT), ids(CUSTOMER), "customer_id")
    step(ACCOUNT, reject_misfits(accounts, "energy_account_id", ("account_number",)))
    children = targets.account_fan_out(exported.where(F.col("accepted")), ctx.load_ts.astimezone(timezone.utc).date())
    for entity, parent, unique in ((BILLING, ACCOUNT, ()), (PREMISE, ACCOUNT, ()), (METER, PREMISE, ("meter_number",))):
        rows = loads.reject_orphans(unjudged(children[entity.lower()]), ids(parent), TARGETS[parent][1])
        step(entity, reject_misfits(rows, TARGETS[entity][1], unique))
    run.step(USAGE, materialize(loads.usage_tagged(src.usage, src.codes, ids(ACCOUNT)), "usage"), loads.merge_accepted_usage)

    observed = union_all([loads.observed_marks(entity, run.tagged[entity].where(F.col("accepted")), changed, TARGETS[entity][1])
                          for entity, changed in ((CUSTOMER, CHANGED), (ACCOUNT, "source_updated_at"), (USAGE, "updated_at"))])
    counts = run.finish(marks, observed)
    return loads.LoadResult(tables, summary(tables, counts, ctx), run.tagged, counts, run.steps)


def summary(tables: StandingTables, counts: DataFrame, ctx: loads.RunContext) -> DataFrame:
    """Rows read, rejected by reason, and keys written, per target table of a run."""
    code = F.col("error_code")
    parent, misfit = code == loads.FK_CODE, code.startswith("TGT_")
    reasons = {"rejected_invalid": ~parent & ~misfit, "rejected_parent": parent, "rejected_constraint": misfit}
    errors = tables.spark.read.parquet(f"{tables.root}/etl_record_error").where(F.col("run_id") == ctx.run_id)
    found = errors.groupBy(F.col("source_entity").alias("entity")).agg(*[F.count_if(c).alias(n) for n, c in reasons.items()])
    return counts.join(found, "entity", "left").select(
        F.col("entity").alias("target_table"), "records_read",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in reasons], "target_rows")
