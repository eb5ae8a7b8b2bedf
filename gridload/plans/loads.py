"""The three load pipelines: initial, daily incremental and monthly usage.

Each pipeline is one lazy plan per entity (export -> incremental filter ->
validate -> foreign keys -> constraints) whose tagged result is written
once as Parquet to the shared working folder and read back, which both cuts
lineage and lets a lost executor's work be re-read instead of recomputed.

All runs merge into the same standing tables (``sources.standing``). Error,
reconciliation and ledger rows are appended, keyed by run. The merged targets and
the high-water marks become current together, in the last step, so a failed run
leaves both as they were and a rerun replays the same merges. Only marks, counts
and names of parts reach the Spark driver.

Every run needs an id of its own (``next_run_id``); one that the ledger holds already
is refused. What a run wrote is counted while it is written, so no target is read to
reconcile it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.operators import watermark as wm
from gridload.operators.constraints import USAGE_TARGET, TableSpec, conform_usage_for_target, constraint_tags, foreign_key_flag
from gridload.operators.merge import apply_soft_deletes, update_where, upsert
from gridload.operators.quarantine import quarantine
from gridload.operators.reconcile import reconcile_measures, reject_rate_gate
from gridload.operators.quality import union_all
from gridload.operators.rating import usage_export
from gridload.operators.validation import validate_accounts, validate_customers, validate_usage
from gridload.functions.joins import has_at_most
from gridload.functions.text import full_name
from gridload.plans import exports, targets
from gridload.plans.changes import accounts_since, customers_since
from gridload.sources import SourceTables, write_table
from gridload.sources.sinks import materialize
from gridload.sources.standing import ACTION, INSERT, Merged, Snapshot, StandingTables
from gridload.sources.tables import read_if_present

CUSTOMER, ACCOUNT, USAGE = "CUSTOMER", "ENERGY_ACCOUNT", "MONTHLY_USAGE"
CODE, CONTACT, BILLING, PREMISE, METER = "CODE_VALUE", "CUSTOMER_CONTACT", "BILLING_ACCOUNT", "PREMISE", "METER"
MARK_TABLES = {CUSTOMER: ("DAILY", "CUSTOMER.CUSTOMER"), ACCOUNT: ("DAILY", "CUSTOMER.ENERGY_ACCOUNT"),
               USAGE: ("MONTHLY", "BILLING.MONTHLY_USAGE")}
FK_CODE = "VAL-FK-001"
MARKS = "etl_watermark"


@dataclass
class RunContext:
    run_id: int
    as_of: date | str
    load_ts: datetime
    job_name: str
    job_type: str


@dataclass
class Step:
    """What one entity's step of a run read and wrote; nothing is known of a step that a stopped run didn't reach."""
    entity: str
    read: int | None = None
    rejected: int | None = None
    reject_pct: Decimal | None = None
    status: str = "COMPLETED"
    inserted: int = 0
    updated: int = 0


@dataclass
class LoadResult:
    """A run's summary, its checked rows by entity, and the tables it merged into."""
    tables: StandingTables
    summary: DataFrame
    tagged: dict[str, DataFrame]
    counts: DataFrame
    steps: list[Step] = field(default_factory=list)
    measures: DataFrame | None = None

    def log(self, name: str) -> DataFrame:
        """Error, reconciliation or ledger rows of all runs so far."""
        return self.tables.spark.read.parquet(f"{self.tables.root}/{name}")


# ------------------------------------------------------------------ planning

def reject_orphans(tagged: DataFrame, parent_ids: DataFrame, key: str) -> DataFrame:
    """Reject still-accepted rows whose ``key`` is no id in ``parent_ids``."""
    return _without_parent(foreign_key_flag(tagged, parent_ids, key, parent_ids.columns[0], "_has_parent"), key)


def reject_few_orphans(tagged: DataFrame, parent_ids: DataFrame, key: str) -> DataFrame:
    """``reject_orphans`` for a large table with many parents, of which few are missing.

    The missing ones are listed first, from the keys alone, so the rows needn't be shuffled."""
    parents = parent_ids.select(F.col(parent_ids.columns[0]).alias("_missing"))
    missing = materialize(tagged.select(F.col(key).alias("_missing")).distinct().join(parents, "_missing", "left_anti"), "missing-parents")
    flagged = tagged.join(missing, F.col(key) == F.col("_missing"), "left")
    return _without_parent(flagged.withColumn("_has_parent", F.col(key).isNotNull() & F.col("_missing").isNull()).drop("_missing"), key)


def _without_parent(flagged: DataFrame, key: str) -> DataFrame:
    orphan = F.col("accepted") & ~F.col("_has_parent")
    return (flagged
            .withColumn("error_code", F.when(orphan, F.lit(FK_CODE)).otherwise(F.col("error_code")))
            .withColumn("error_message", F.when(orphan, F.concat(F.lit(f"No accepted parent for {key} "),
                                                                 F.coalesce(F.col(key), F.lit("NULL"))))
                        .otherwise(F.col("error_message")))
            .withColumn("accepted", F.col("accepted") & F.col("_has_parent"))
            .drop("_has_parent"))


def reject_constraint_breaks(tagged: DataFrame) -> DataFrame:
    """Check still-accepted usage rows against the target constraints and
    reject those that break one (with its TGT_ code)."""
    return rejected_breaks(conform_usage_for_target(tagged.where(F.col("accepted"))), USAGE_TARGET).unionByName(
        tagged.where(~F.col("accepted")))


def rejected_breaks(accepted: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted rows, with those rejected that break a constraint of their target."""
    broken = F.concat(F.lit("Target constraint broken: "), F.col("constraint"))
    return (constraint_tags(accepted, spec).withColumn("error_message", F.when(F.col("constraint").isNotNull(), broken))
            .withColumn("accepted", F.col("error_code").isNull()).drop("constraint"))


def customers_tagged(src: SourceTables, as_of) -> DataFrame:
    return validate_customers(exports.customer_export(src.customers, src.contacts, src.codes, as_of))


def accounts_validated(src: SourceTables, as_of) -> DataFrame:
    return validate_accounts(exports.account_export(src.accounts, src.customers, src.contacts, src.billing,
                                                    src.premises, src.meters, src.codes, as_of))


def accepted_ids(tagged: DataFrame, key: str) -> DataFrame:
    return tagged.where(F.col("accepted")).select(key)


def valid_customer_ids(customers: DataFrame) -> DataFrame:
    """Ids of customers passing customer validation. Every customer rule
    reads the customer row alone (ids, names, status, type), so the parent
    set for foreign keys needs no contact or label joins."""
    rows = customers.select(
        "customer_id", "first_name", "last_name", "customer_type",
        F.col("account_status").alias("customer_status"),
        full_name("first_name", "middle_name", "last_name").alias("full_name_normalized"))
    return accepted_ids(validate_customers(rows), "customer_id")


def valid_account_ids(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids of exported accounts (those with a customer) passing account
    validation. The account rules read the account row alone, so only the
    customer key is joined, not the whole export."""
    with_customer = accounts.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    return accepted_ids(validate_accounts(with_customer), "energy_account_id")


def usage_tagged(usage: DataFrame, codes: DataFrame, account_ids: DataFrame,
                 stored: DataFrame | None = None) -> DataFrame:
    """Rate, validate and foreign-key check usage, then check it against the
    bills ``stored`` in the target (usage_id, account and month), if any, and the
    target constraints. The checked rows are written once before the constraint
    step, whose uniqueness rule reads them twice (aggregate and join back),
    so the exact-decimal rating runs a single time."""
    rated = validate_usage(usage_export(usage, codes, keep=("total_billed",)))
    checked = reject_few_orphans(rated, account_ids, "energy_account_id")
    if stored is not None:
        near = stored.join(usage.select("energy_account_id", "billing_month").distinct(), ["energy_account_id", "billing_month"], "left_semi")
        checked = reject_taken_months(checked, near)
    checked = materialize(checked, "usage_checked")
    return reject_constraint_breaks(checked)


def checked_customers(src: SourceTables, as_of) -> DataFrame:
    return materialize(customers_tagged(src, as_of), "customers")


def checked_accounts(src: SourceTables, as_of, customers: DataFrame) -> DataFrame:
    return materialize(reject_orphans(accounts_validated(src, as_of), accepted_ids(customers, "customer_id"), "customer_id"), "accounts")


def checked_usage(src: SourceTables, accounts: DataFrame) -> DataFrame:
    return materialize(usage_tagged(src.usage, src.codes, accepted_ids(accounts, "energy_account_id")), "usage")


def check_source(src: SourceTables, as_of) -> dict[str, DataFrame]:
    """Every exported customer, account and usage row, accepted or with its
    error code; children of rejected parents are rejected too."""
    cust = checked_customers(src, as_of)
    acct = checked_accounts(src, as_of, cust)
    return {CUSTOMER: cust, ACCOUNT: acct, USAGE: checked_usage(src, acct)}


def reject_taken_months(tagged: DataFrame, stored: DataFrame) -> DataFrame:
    """Reject accepted usage rows whose account and month the target already
    holds under another usage id."""
    taken = stored.groupBy("energy_account_id", "billing_month").agg(
        F.min("usage_id").alias("_first"), F.max("usage_id").alias("_last"))
    bill = ["usage_id", "energy_account_id", "billing_month"]
    late = materialize(tagged.select(*bill).join(taken, bill[1:]).where("_first <> usage_id or _last <> usage_id")
                       .select(*bill).distinct().withColumn("_late", F.lit(True)), "taken-months")
    other = F.col("accepted") & F.col("_late").isNotNull()
    return (tagged.join(late, bill, "left")
            .withColumn("error_code", F.when(other, "TGT_UNIQUE").otherwise(F.col("error_code")))
            .withColumn("error_message", F.when(other, "The target holds another bill of this account and month")
                        .otherwise(F.col("error_message")))
            .withColumn("accepted", F.col("accepted") & ~other).select(*tagged.columns))


# ------------------------------------------------------------------ writing

def errors_of(tagged: DataFrame, ctx: RunContext, step: str, entity: str, key: str,
              excerpt: tuple[str, ...]) -> DataFrame:
    rejected = tagged.where(~F.col("accepted"))
    return quarantine(rejected, ctx.run_id, ctx.job_name, step, entity, key, excerpt,
                      ctx.load_ts.strftime("%Y-%m-%dT%H:%M:%SZ"))


def empty_target(business: DataFrame) -> DataFrame:
    """An empty target with the business columns plus run metadata."""
    return targets.stamp(business.limit(0), 0, datetime(1970, 1, 1, tzinfo=timezone.utc))


def merge_into(prior: DataFrame | None, changes: DataFrame, keys: list[str], order: list[str],
               ctx: RunContext, keep_prior: tuple[str, ...] = (), action: str | None = None) -> DataFrame:
    base = prior if prior is not None else empty_target(changes)
    return upsert(base, changes, keys, order, ctx.run_id, ctx.load_ts, keep_prior=keep_prior, action=action)


# Keys held in memory by every task at most, as 8-byte hashes.
SHARED_KEYS = 2_000_000


def merge_apart(stored: DataFrame | None, changes: DataFrame, key: str, order: list[str], ctx: RunContext) -> DataFrame | Merged:
    """``merge_into`` for a large table where most keys have a single row, stored or new.

    Only rows that share their key with another one have to meet. Which keys these are is
    found from the keys alone. New rows with a key of their own are inserted as they are,
    and such stored rows stay. With too many shared keys all rows are merged together."""
    hashed = F.xxhash64(key)
    keys = changes.select(hashed.alias("_shared"))
    if stored is not None:
        keys = keys.union(stored.select(hashed))
    shared = materialize(keys.groupBy("_shared").count().where("count > 1").select("_shared"), "shared-keys")
    if not has_at_most(shared, SHARED_KEYS):
        return merge_into(stored, changes, [key], order, ctx, action=ACTION)

    def pick(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(shared), hashed == F.col("_shared"), how)

    merged = merge_into(None if stored is None else pick(stored, "left_semi"), pick(changes, "left_semi"), [key], order, ctx, action=ACTION)
    new = targets.stamp(pick(changes, "left_anti"), ctx.run_id, ctx.load_ts).withColumn(ACTION, F.lit(INSERT))
    return Merged(merged.unionByName(new), None if stored is None else pick(stored, "left_anti"))


COUNTS = ("entity string, records_read long, records_rejected long, records_accepted long, target_rows long, "
          "keys_inserted long, keys_updated long")


def step_counts(spark: SparkSession, steps: list[Step]) -> DataFrame:
    """One row per step: records read and rejected, and the keys written, new or known before."""
    return spark.createDataFrame([(s.entity, s.read, s.rejected, s.read - s.rejected, s.inserted + s.updated, s.inserted, s.updated)
                                  for s in steps], COUNTS)


def count_reconciliation(counts: DataFrame, ctx: RunContext, tolerance_pct: float = 0.0) -> DataFrame:
    """Count reconciliation rows: source = read - rejected; variance and
    its percentage (rounded to 6 places, then x 100; 0 when source is 0).
    At zero tolerance any variance fails, so a tiny gap cannot round away."""
    source = F.col("records_accepted").cast("decimal(20,6)")
    target = F.col("target_rows").cast("decimal(20,6)")
    variance = (source - target).cast("decimal(20,6)")
    ratio = F.round(F.abs(F.col("records_accepted") - F.col("target_rows")).cast("decimal(20,0)")
                    / F.col("records_accepted").cast("decimal(20,0)"), 6)
    pct = F.when(source == 0, F.lit(0)).otherwise(ratio * 100).cast("decimal(10,6)")
    tol = F.lit(tolerance_pct).cast("decimal(10,6)")
    fail = (F.col("variance_pct") > tol) | ((tol == 0) & (F.col("variance") != 0))
    out = counts.select(
        F.lit(ctx.run_id).cast("bigint").alias("run_id"), F.lit(ctx.job_type).alias("job_type"),
        F.col("entity").alias("entity_name"), F.lit("ROW_COUNT").alias("recon_metric"),
        source.alias("source_value"), target.alias("target_value"), variance.alias("variance"),
        pct.alias("variance_pct"), tol.alias("tolerance_pct"),
        F.concat(F.lit("raw="), F.col("records_read").cast("string"), F.lit(" rejected="),
                 F.col("records_rejected").cast("string"), F.lit(" accepted="),
                 F.col("records_accepted").cast("string")).alias("notes"))
    return out.withColumn("status", F.when(fail, "FAIL").otherwise("PASS")) \
        .withColumn("recon_timestamp", F.lit(ctx.load_ts).cast("timestamp"))


def run_ledger(counts: DataFrame, ctx: RunContext, status: str) -> DataFrame:
    """The run's ledger row: totals over all steps. inserted and updated count
    written keys; skipped counts accepted rows collapsed into a key already written."""
    agg = counts.agg(F.sum("records_read").alias("records_read"),
                     F.sum("records_rejected").alias("records_rejected"),
                     F.sum("keys_inserted").alias("records_inserted"),
                     F.sum("keys_updated").alias("records_updated"),
                     (F.sum("records_accepted") - F.sum("target_rows")).alias("records_skipped"))
    return agg.select(
        F.lit(ctx.run_id).cast("bigint").alias("run_id"), F.lit(ctx.job_type).alias("job_type"),
        F.lit(ctx.job_name).alias("job_name"), F.lit(status).alias("status"),
        F.col("records_read").cast("bigint"), F.col("records_inserted").cast("bigint"),
        F.col("records_updated").cast("bigint"), F.col("records_skipped").cast("bigint"),
        F.col("records_rejected").cast("bigint"),
        F.lit(ctx.load_ts).cast("timestamp").alias("start_time"),
        F.lit(None).cast("string").alias("error_summary"))


def observed_marks(entity: str, written: DataFrame, ts_col: str, id_col: str) -> DataFrame:
    job_type, table = MARK_TABLES[entity]
    mark = wm.high_watermark(written, ts_col, id_col)
    return mark.select(F.lit(job_type).alias("job_type"), F.lit(table).alias("table_name"),
                       F.col("mark_ts").alias("new_mark_ts"), F.col("mark_id").alias("new_mark_id"),
                       F.col("rows").alias("records_written"))


class RunStopped(RuntimeError):
    """A run failed one of its own checks. Its ledger row is written, and its marks have not moved."""


class StepGateFailed(RunStopped):
    """A step's rejects exceeded its limit; nothing was written to its target."""

    def __init__(self, reason: str, steps: list[Step]):
        super().__init__(reason)
        self.steps = steps


class MeasuresFailed(RunStopped):
    """The usage about to be published doesn't add up to what was accepted; nothing was published."""

    def __init__(self, reason: str, measures: DataFrame):
        super().__init__(reason)
        self.measures = measures


class UsedRunId(ValueError):
    """The ledger already holds this run id."""


def ledger_ids(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, f"{root}/etl_job_run", "run_id long")


def next_run_id(src: SourceTables, root: str) -> int:
    """One above every run id in the source's ledger and in that of the tables under ``root``."""
    own = ledger_ids(src.spark, root)
    runs = src.job_runs.select("run_id")
    return (runs if own is None else runs.union(own)).agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1


def failed_run(spark: SparkSession, ctx: RunContext, path: str, reason: str) -> None:
    """Append the ledger row of a run that did not complete. Marks are written
    last, so a failed run never reaches them and the next run replays."""
    none = F.lit(None).cast("bigint")
    row = spark.range(1).select(
        F.lit(ctx.run_id).cast("bigint").alias("run_id"), F.lit(ctx.job_type).alias("job_type"),
        F.lit(ctx.job_name).alias("job_name"), F.lit("FAILED").alias("status"),
        none.alias("records_read"), none.alias("records_inserted"), none.alias("records_updated"),
        none.alias("records_skipped"), none.alias("records_rejected"),
        F.lit(ctx.load_ts).cast("timestamp").alias("start_time"),
        F.lit(reason[:997] + "..." if len(reason) > 1000 else reason).alias("error_summary"))
    write_table(row, path, mode="append")


def records_failure(load):
    """Wrap a load so that any failure appends a FAILED ledger row under the
    tables' folder before the error propagates; nothing is published then. A run
    whose id the ledger holds already doesn't start."""
    def run(src: SourceTables, root: str, ctx: RunContext, *args, **kwargs) -> LoadResult:
        used = ledger_ids(src.spark, root)
        if used is not None and not used.where(F.col("run_id") == ctx.run_id).isEmpty():
            raise UsedRunId(f"Run {ctx.run_id} is in the ledger already")
        try:
            return load(src, root, ctx, *args, **kwargs)
        except RunStopped:
            raise
        except Exception as error:
            failed_run(src.spark, ctx, f"{root}/etl_job_run", f"{type(error).__name__}: {error}")
            raise
    run.__doc__ = load.__doc__
    run.__name__ = load.__name__
    return run


# ------------------------------------------------------------------ merging

# Whether a target row counts as active by its own columns, deletions aside.
OWN_STATE = {CUSTOMER: "if(account_status = 'INACTIVE', 0, 1)", ACCOUNT: "if(account_status = 'ACTIVE', 1, 0)"}


class Deletions:
    """The source's deletion flags for one target: its deleted rows are inactive, and none is removed.

    Nothing is applied unless the run asks for it or the target has seen deletions before."""

    def __init__(self, src: SourceTables, tables: StandingTables, entity: str, wanted: bool):
        name, self.key = TARGETS[entity]
        stored = tables.read(name)
        self.active = wanted or (stored is not None and "deleted_at" in stored.columns)
        self.state, self.touched = F.expr(OWN_STATE[entity]), None
        if self.active:
            self.flags = src.deletions.where(F.col("source_entity") == entity).withColumnRenamed("source_record_id", self.key)
        if self.active and stored is not None:
            held = [F.col(c) if c in stored.columns else F.lit(None).alias(c) for c in ("is_active", "deleted_at")]
            before = stored.select(self.key, "account_status", F.struct(*held).alias("before"))
            self.touched = self(before).where(~F.col("before").eqNullSafe(F.struct("is_active", "deleted_at")))

    def __call__(self, rows: DataFrame) -> DataFrame:
        return apply_soft_deletes(rows, self.flags, [self.key], self.state) if self.active else rows


def merge_customers(tables: StandingTables, tagged: DataFrame, ctx: RunContext, deletions: Deletions | None = None) -> dict[str, Snapshot]:
    rows = targets.conform_customers(tagged.where(F.col("accepted")))
    return {"tgt_customer": tables.merge(
        "tgt_customer", rows, "customer_id",
        lambda stored, new: _after(deletions, merge_into(stored, new, ["customer_id"], ["source_updated_at"], ctx, action=ACTION)),
        touch=deletions and deletions.touched)}


def _after(deletions: Deletions | None, rows: DataFrame) -> DataFrame:
    return deletions(rows) if deletions else rows


def merge_accounts(tables: StandingTables, tagged: DataFrame, ctx: RunContext, deletions: Deletions | None = None) -> dict[str, Snapshot]:
    """Fan accepted accounts out into the account, billing, premise and meter targets."""
    fan = targets.account_fan_out(tagged.where(F.col("accepted")), ctx.load_ts.astimezone(timezone.utc).date())

    def merge(name: str) -> Snapshot:
        key, own = targets.ACCOUNT_TARGET_KEYS[name], deletions if name == "energy_account" else None
        keep = ("effective_date",) if "effective_date" in fan[name].columns else ()
        return tables.merge(f"tgt_{name}", fan[name], key, lambda stored, new: _after(
            own, merge_into(stored, new, [key], ["source_updated_at"], ctx, keep, ACTION)), touch=own and own.touched)

    with ThreadPoolExecutor(len(fan)) as pool:  # the four targets do not depend on each other
        return {f"tgt_{name}": merged for name, merged in zip(fan, pool.map(merge, fan))}


def close_ended(tables: StandingTables, current: dict[str, DataFrame], ctx: RunContext) -> dict[str, Snapshot]:
    """Switch off billing accounts, premises and meters that the targets show as current
    but that are not among the ``current`` rows of a full export. No row goes, and only
    the parts that hold ended rows are written anew."""
    def off(stored: DataFrame, ended: DataFrame) -> DataFrame:
        key = ended.columns[0]
        marked = stored.join(ended.withColumn("_ended", F.lit(True)), key, "left")
        load = F.lit(ctx.load_ts).cast("timestamp")
        return update_where(marked, F.col("_ended"), {
            "is_current": F.lit(0), "etl_run_id": F.lit(ctx.run_id).cast("long"), "etl_load_ts": load, "updated_at": load}).drop("_ended")

    closed = {}
    for name in ("billing_account", "premise", "meter"):
        key = targets.ACCOUNT_TARGET_KEYS[name]
        shown = tables.read(f"tgt_{name}").where("is_current = 1").select(key)
        ended = materialize(shown.join(current[name].select(key), key, "left_anti"), "ended")
        closed[f"tgt_{name}"] = tables.merge(f"tgt_{name}", ended, key, off)
    return closed


def merge_usage(tables: StandingTables, conformed: DataFrame, ctx: RunContext) -> dict[str, Snapshot]:
    """Upsert conformed usage month by month; a bill that moved to another
    month leaves its old one."""
    return {"tgt_monthly_usage": tables.merge(
        "tgt_monthly_usage", conformed, "usage_id",
        lambda stored, new: merge_apart(stored, new, "usage_id", ["source_updated_at", "source_created_at"], ctx),
        month="billing_month", placed_by=("energy_account_id",))}


TARGETS = {CODE: ("tgt_code_value", "code"), CUSTOMER: ("tgt_customer", "customer_id"),
           CONTACT: ("tgt_customer_contact", "contact_id"), ACCOUNT: ("tgt_energy_account", "energy_account_id"),
           BILLING: ("tgt_billing_account", "billing_account_id"), PREMISE: ("tgt_premise", "premise_id"),
           METER: ("tgt_meter", "meter_id"), USAGE: ("tgt_monthly_usage", "usage_id")}
EXCERPTS = {CODE: ("domain", "code"), CUSTOMER: ("customer_id",), CONTACT: ("contact_id", "customer_id"),
            ACCOUNT: ("energy_account_id", "customer_id"), BILLING: ("billing_account_id", "energy_account_id"),
            PREMISE: ("premise_id", "energy_account_id"), METER: ("meter_id", "premise_id"),
            USAGE: ("usage_id", "energy_account_id", "billing_month")}


def current_marks(src: SourceTables, tables: StandingTables) -> DataFrame:
    """The marks left by the last run over these tables; before any, those of the source."""
    marks = tables.read(MARKS)
    return src.watermarks if marks is None else marks


STEPS = {("INITIAL", CODE): "codeStep", ("INITIAL", CONTACT): "contactStep", ("INITIAL", BILLING): "billingAccountStep",
         ("INITIAL", PREMISE): "premiseStep", ("INITIAL", METER): "meterStep", ("INITIAL", CUSTOMER): "customerStep", ("INITIAL", ACCOUNT): "accountStep", ("INITIAL", USAGE): "usageStep",
         ("DAILY", CUSTOMER): "dailyCustomerStep", ("DAILY", ACCOUNT): "dailyAccountStep", ("MONTHLY", USAGE): "monthlyUsageStep"}


class Run:
    """The steps of one run over standing tables: quarantine, limit on rejects, merge, and publication at the end."""

    def __init__(self, tables: StandingTables, ctx: RunContext, entities: tuple[str, ...], reject_limit_pct: float | None):
        self.tables, self.ctx, self.entities, self.limit = tables, ctx, entities, reject_limit_pct
        self.steps: list[Step] = []
        self.tagged: dict[str, DataFrame] = {}
        self.merged: dict[str, Snapshot] = {}

    def step(self, entity: str, tagged: DataFrame, merge: Callable[[StandingTables, DataFrame, RunContext], dict[str, Snapshot]]) -> None:
        """Quarantine an entity's rejects and merge its accepted rows.

        When more than the limit are rejected the run ends here: what its earlier
        steps merged is published, but no mark moves."""
        name = STEPS[self.ctx.job_type, entity]
        self.tagged[entity] = tagged
        write_table(errors_of(tagged, self.ctx, name, entity, TARGETS[entity][1], EXCERPTS[entity]),
                    f"{self.tables.root}/etl_record_error", mode="append")
        seen = reject_rate_gate(tagged, name, 100 if self.limit is None else self.limit).first()  # one row
        step = Step(entity, seen.records_read, seen.records_rejected, seen.reject_pct)
        self.steps.append(step)
        if seen.gate_status == "FAIL":
            step.status = "FAILED"
            self.steps += [Step(later, status="NOT_RUN") for later in self.entities[len(self.steps):]]
            if self.merged:
                self.tables.publish(*self.merged.values())
            reason = f"{name}: {seen.reject_pct}% of {seen.records_read} rows rejected (limit {self.limit}%)"
            failed_run(self.tables.spark, self.ctx, f"{self.tables.root}/etl_job_run", reason)
            raise StepGateFailed(reason, self.steps)
        merged = merge(self.tables, tagged, self.ctx)
        target = merged[TARGETS[entity][0]]
        step.inserted, step.updated = target.inserted, target.updated
        self.merged |= merged

    def check_measures(self) -> DataFrame:
        """Compare what validation accepted with the usage parts written but not published yet.

        Any difference beyond its tolerance ends the run: nothing is published."""
        usage, code = self.tagged[USAGE], F.col("error_code")
        late = (code == FK_CODE) | code.startswith("TGT_")
        written = self.tables.rows(self.merged[TARGETS[USAGE][0]]).where(F.col("etl_run_id") == self.ctx.run_id)
        measures = materialize(reconcile_measures(usage.where(F.col("accepted") | late), written, usage.where(late).select("billing_month")),
                               "measures")
        write_table(measures.withColumn("run_id", F.lit(self.ctx.run_id).cast("long")), f"{self.tables.root}/etl_measures", mode="append")
        failed = measures.where("status = 'FAIL'").count()
        if failed:
            reason = f"{failed} measures of usage differ between source and target"
            failed_run(self.tables.spark, self.ctx, f"{self.tables.root}/etl_job_run", reason)
            raise MeasuresFailed(reason, measures)
        return measures

    def finish(self, marks: DataFrame, observed: DataFrame, reconciled: bool = True) -> DataFrame:
        """Reconcile and log the run, and publish its targets and marks together.
        Returns the counts per entity."""
        counts = step_counts(self.tables.spark, self.steps)
        advanced = self.tables.replace(MARKS, wm.advance_watermarks(marks, observed, self.ctx.run_id, self.ctx.load_ts), "watermark_id")
        if reconciled:
            write_table(count_reconciliation(counts, self.ctx), f"{self.tables.root}/etl_reconciliation", mode="append")
        self.tables.publish(*self.merged.values(), advanced)
        write_table(run_ledger(counts, self.ctx, "COMPLETED"), f"{self.tables.root}/etl_job_run", mode="append")
        return counts


def merge_accepted_usage(tables: StandingTables, tagged: DataFrame, ctx: RunContext) -> dict[str, Snapshot]:
    return merge_usage(tables, targets.conform_usage(tagged.where(F.col("accepted"))), ctx)


# ------------------------------------------------------------------ initial

@records_failure
def initial_load(src: SourceTables, root: str, ctx: RunContext, reject_limit_pct: float | None = None,
                 measured: bool = False, soft_deletes: bool = False) -> LoadResult:
    """Full load of customers, accounts, then usage into the tables under ``root``.

    Running it again over the same tables changes no business column. With
    ``reject_limit_pct`` a step with a greater share of rejects ends the run
    (``StepGateFailed``). With ``measured`` the run publishes nothing unless counts and
    sums of each month agree between source and target (``MeasuresFailed``). With
    ``soft_deletes`` this run and all later ones mark customers and accounts that the
    source deleted as inactive, changed or not, and revive restored ones."""
    tables = StandingTables(src.spark, root)
    marks, run = current_marks(src, tables), Run(tables, ctx, (CUSTOMER, ACCOUNT, USAGE), reject_limit_pct)
    gone = {entity: Deletions(src, tables, entity, soft_deletes) for entity in (CUSTOMER, ACCOUNT)}
    run.step(CUSTOMER, checked_customers(src, ctx.as_of), partial(merge_customers, deletions=gone[CUSTOMER]))
    run.step(ACCOUNT, checked_accounts(src, ctx.as_of, run.tagged[CUSTOMER]), partial(merge_accounts, deletions=gone[ACCOUNT]))
    run.step(USAGE, checked_usage(src, run.tagged[ACCOUNT]), merge_accepted_usage)
    measures = run.check_measures() if measured else None
    tagged = run.tagged
    observed = union_all([observed_marks(entity, rows.where(F.col("accepted")),
                                         "updated_at" if entity == USAGE else "record_effective_ts", TARGETS[entity][1])
                          for entity, rows in tagged.items()])
    counts = run.finish(marks, observed)
    checked = count_reconciliation(counts, ctx).select(F.col("entity_name").alias("entity"),
                                                       F.col("status").alias("recon_status"))
    summary = counts.join(checked, "entity").select(
        "entity", "records_read", "records_rejected", "records_accepted", "target_rows",
        (F.col("records_accepted") - F.col("target_rows")).alias("variance"), "recon_status")
    return LoadResult(tables, summary, tagged, counts, run.steps, measures)


# ------------------------------------------------------------------ daily

def changed_customers(src: SourceTables, mark: wm.Mark, as_of) -> DataFrame:
    """Customers changed after the mark (by composite change time, then id), validated."""
    return wm.read_incremental(customers_tagged(customers_since(src, mark), as_of), "record_effective_ts",
                               "customer_id", mark)


def changed_accounts(src: SourceTables, mark: wm.Mark, as_of, customer_ids: DataFrame) -> DataFrame:
    """Accounts changed after the mark, validated; those of no listed customer are rejected."""
    accounts = wm.read_incremental(accounts_validated(accounts_since(src, mark), as_of), "record_effective_ts",
                                   "energy_account_id", mark)
    return reject_orphans(accounts, customer_ids, "customer_id")


def daily_changes(src: SourceTables, ctx: RunContext) -> tuple[DataFrame, DataFrame, wm.Mark, wm.Mark]:
    """What a daily run over new targets reads: changed customers and accounts,
    and the marks they come after."""
    cust_mark = wm.read_mark(src.watermarks, *MARK_TABLES[CUSTOMER])
    acct_mark = wm.read_mark(src.watermarks, *MARK_TABLES[ACCOUNT])
    return (changed_customers(src, cust_mark, ctx.as_of),
            changed_accounts(src, acct_mark, ctx.as_of, valid_customer_ids(src.customers)), cust_mark, acct_mark)


def daily_summary(cust: DataFrame, acct: DataFrame, cust_mark: wm.Mark, acct_mark: wm.Mark) -> DataFrame:
    """Per entity: read, rejected, written, and the new mark (the old one
    when nothing was written)."""
    def one(entity: str, tagged: DataFrame, key: str, old: wm.Mark) -> DataFrame:
        agg = tagged.agg(
            F.count(F.lit(1)).alias("records_read"), F.count_if(~F.col("accepted")).alias("records_rejected"),
            F.max(F.when(F.col("accepted"), F.struct(F.col("record_effective_ts").alias("ts"),
                                                      F.col(key).alias("id")))).alias("m"))
        return agg.select(
            F.lit(entity).alias("entity"), "records_read", "records_rejected",
            (F.col("records_read") - F.col("records_rejected")).alias("records_written"),
            F.coalesce(F.col("m.ts"), F.lit(old.ts).cast("timestamp")).alias("new_mark_ts"),
            F.when(F.col("m").isNull(), F.lit(old.id)).otherwise(F.col("m.id")).alias("new_mark_id"))
    return one(CUSTOMER, cust, "customer_id", cust_mark).unionByName(
        one(ACCOUNT, acct, "energy_account_id", acct_mark))


def observed_daily(summary: DataFrame) -> DataFrame:
    """The marks a daily run observed, from its summary."""
    customers = F.col("entity") == CUSTOMER
    return summary.select(*[F.when(customers, MARK_TABLES[CUSTOMER][i]).otherwise(MARK_TABLES[ACCOUNT][i]).alias(name)
                            for i, name in enumerate(("job_type", "table_name"))],
                          "new_mark_ts", "new_mark_id", "records_written")


@records_failure
def daily_load(src: SourceTables, root: str, ctx: RunContext, reject_limit_pct: float | None = None,
               soft_deletes: bool = False) -> LoadResult:
    """Incremental load of changed customers and accounts into the tables under
    ``root``; each mark advances only if its entity wrote rows.

    An account's customer must be in the customer target. Where no load has
    filled that target yet, every valid customer of the source counts. For
    ``reject_limit_pct`` and ``soft_deletes`` see ``initial_load``."""
    tables = StandingTables(src.spark, root)
    marks = current_marks(src, tables)
    cust_mark, acct_mark = (wm.read_mark(marks, *MARK_TABLES[entity]) for entity in (CUSTOMER, ACCOUNT))
    run = Run(tables, ctx, (CUSTOMER, ACCOUNT), reject_limit_pct)
    gone = {entity: Deletions(src, tables, entity, soft_deletes) for entity in (CUSTOMER, ACCOUNT)}
    run.step(CUSTOMER, materialize(changed_customers(src, cust_mark, ctx.as_of), "customers"),
             partial(merge_customers, deletions=gone[CUSTOMER]))
    standing = tables.current("tgt_customer") is not None
    parents = tables.rows(run.merged["tgt_customer"]).select("customer_id") if standing else valid_customer_ids(src.customers)
    run.step(ACCOUNT, materialize(changed_accounts(src, acct_mark, ctx.as_of, parents), "accounts"),
             partial(merge_accounts, deletions=gone[ACCOUNT]))
    summary = materialize(daily_summary(run.tagged[CUSTOMER], run.tagged[ACCOUNT], cust_mark, acct_mark), "summary")
    counts = run.finish(marks, observed_daily(summary), reconciled=False)
    return LoadResult(tables, summary, run.tagged, counts, run.steps)


# ------------------------------------------------------------------ monthly

def monthly_summary(usage: DataFrame, mark: wm.Mark) -> DataFrame:
    agg = usage.agg(
        F.count(F.lit(1)).alias("records_read"), F.count_if(~F.col("accepted")).alias("records_rejected"),
        F.count_distinct(F.when(F.col("accepted"), F.col("usage_id"))).alias("target_rows"),
        F.max(F.when(F.col("accepted"), F.struct(F.col("updated_at").alias("ts"),
                                                  F.col("usage_id").alias("id")))).alias("m"))
    accepted = F.col("records_read") - F.col("records_rejected")
    return agg.select(
        "records_read", "records_rejected", accepted.alias("records_accepted"), "target_rows",
        F.when(accepted == F.col("target_rows"), "PASS").otherwise("FAIL").alias("recon_status"),
        F.coalesce(F.col("m.ts"), F.lit(mark.ts).cast("timestamp")).alias("new_mark_ts"),
        F.when(F.col("m").isNull(), F.lit(mark.id)).otherwise(F.col("m.id")).alias("new_mark_id"))


@records_failure
def monthly_load(src: SourceTables, root: str, ctx: RunContext, reject_limit_pct: float | None = None) -> LoadResult:
    """New and corrected usage after the MONTHLY mark: rate, validate,
    quarantine, upsert by usage id month by month, reconcile, then advance the
    mark, only on success.

    A bill's account must be in the account target, which may hold no other bill
    of the same account and month. Where no load has filled that target yet,
    every valid account of the source counts.

    With ``reject_limit_pct`` the step fails, after its rejects are
    quarantined and before anything reaches the target, when the share of
    rejected rows read exceeds the limit; the ledger records the failure and
    the mark stays where it was."""
    tables = StandingTables(src.spark, root)
    marks = current_marks(src, tables)
    mark = wm.read_mark(marks, *MARK_TABLES[USAGE])
    changed = wm.read_incremental(src.usage, "updated_at", "usage_id", mark)
    accounts = tables.read("tgt_energy_account")
    accounts = valid_account_ids(src.accounts, src.customers) if accounts is None else accounts.select("energy_account_id")
    run = Run(tables, ctx, (USAGE,), reject_limit_pct)
    usage = materialize(usage_tagged(changed, src.codes, accounts, tables.places("tgt_monthly_usage")), "usage")
    run.step(USAGE, usage, merge_accepted_usage)
    summary = materialize(monthly_summary(usage, mark), "summary")
    observed = summary.select(F.lit(MARK_TABLES[USAGE][0]).alias("job_type"),
                              F.lit(MARK_TABLES[USAGE][1]).alias("table_name"), "new_mark_ts", "new_mark_id",
                              F.col("records_accepted").alias("records_written"))
    counts = run.finish(marks, observed)
    return LoadResult(tables, summary, run.tagged, counts, run.steps)
