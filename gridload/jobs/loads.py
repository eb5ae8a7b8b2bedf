"""Load jobs: initial, daily and monthly pipelines and their run reports.

Each job writes its tables under a new folder inside the shared working
folder (``spark.checkpoint.dir``) and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.jobs.billing import validated_usage
from gridload.jobs.customers import account_rows, customer_rows
from gridload.functions.text import is_blank
from gridload.operators import watermark as wm
from gridload.operators.constraints import conform_usage_for_target, constraint_tags, text_spec, usage_constraint_tags
from gridload.operators.quality import union_all
from gridload.operators.quarantine import quarantine
from gridload.operators.validation import validate_accounts, validate_customers
from gridload.plans import loads, model, targets
from gridload.session import new_run_dir
from gridload.sources import SourceTables
from gridload.sources.sinks import materialize
from gridload.sources.standing import StandingTables

AS_OF = "2024-12-31"
LOAD_TS = datetime(2025, 1, 10, tzinfo=timezone.utc)
INITIAL = loads.RunContext(5001, AS_OF, LOAD_TS, "initialLoadJob", "INITIAL")
DAILY = loads.RunContext(5002, AS_OF, LOAD_TS, "dailyIncrementalJob", "DAILY")
MONTHLY = loads.RunContext(5003, AS_OF, LOAD_TS, "monthlyUsageJob", "MONTHLY")
REJECT_GATE_PCT = 5


def run_initial(spark: SparkSession, sf_dir: str) -> loads.LoadResult:
    return loads.initial_load(SourceTables(spark, sf_dir), new_run_dir(spark, "initial-load"), INITIAL)


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load into empty targets; per-entity counts and reconciliation status."""
    return run_initial(spark, sf_dir).summary


def target_model_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All eight target tables loaded from empty, each after its parents: rows read,
    rejected by reason, and keys written per table."""
    return model.load_model(SourceTables(spark, sf_dir), new_run_dir(spark, "target-model"), INITIAL).summary


def load_count_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The count reconciliation rows an initial load writes."""
    result = run_initial(spark, sf_dir)
    return result.log("etl_reconciliation").select(
        "run_id", "job_type", "entity_name", "recon_metric", "source_value", "target_value", "variance",
        "variance_pct", "tolerance_pct", "status", "notes")


def initial_run_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The run-ledger row an initial load appends."""
    result = run_initial(spark, sf_dir)
    return result.log("etl_job_run").select(
        "run_id", "job_type", "job_name", "status", "records_read", "records_inserted", "records_updated",
        "records_skipped", "records_rejected")


def daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incremental customer and account load after the daily marks."""
    return loads.daily_load(SourceTables(spark, sf_dir), new_run_dir(spark, "daily-load"), DAILY).summary


def monthly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incremental usage load after the monthly mark."""
    return loads.monthly_load(SourceTables(spark, sf_dir), new_run_dir(spark, "monthly-load"), MONTHLY).summary


def reconcile_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month, count and seven sums of accepted usage against the usage target an
    initial load writes, with per-measure tolerances. A load with a measure that
    fails publishes nothing; its measures are returned all the same."""
    try:
        return loads.initial_load(SourceTables(spark, sf_dir), new_run_dir(spark, "measured-load"), INITIAL, measured=True).measures
    except loads.MeasuresFailed as failed:
        return failed.measures


def usage_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error rows for every usage row failing validation."""
    rejected = validated_usage(SourceTables(spark, sf_dir)).where(~F.col("accepted"))
    return quarantine(rejected, MONTHLY.run_id, MONTHLY.job_name, "monthlyUsageStep", loads.USAGE,
                      "usage_id", ("usage_id", "energy_account_id", "billing_month"), "2025-01-10T00:00:00Z")


def usage_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated, conformed usage rows that break a target constraint."""
    accepted = validated_usage(SourceTables(spark, sf_dir)).where(F.col("accepted"))
    tagged = usage_constraint_tags(conform_usage_for_target(accepted))
    return tagged.where(F.col("constraint").isNotNull()).select(
        "usage_id", "energy_account_id", "billing_month", "constraint", "error_code")


def target_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows bound for the targets other than usage that hold too long a text, or an
    account or meter number that another row holds already."""
    src = SourceTables(spark, sf_dir)
    accounts = materialize(validate_accounts(account_rows(src)).where(F.col("accepted")), "accounts")
    fan = targets.account_fan_out(accounts, LOAD_TS.date())
    rows = {"customer": targets.conform_customers(validate_customers(customer_rows(src)).where(F.col("accepted"))),
            "customer_contact": targets.conform_contacts(src.contacts), **fan}
    keys = {"customer": "customer_id", "customer_contact": "contact_id", **targets.ACCOUNT_TARGET_KEYS}
    unique = {"energy_account": ("account_number",), "meter": ("meter_number",)}
    found = []
    for name, key in keys.items():
        tagged = constraint_tags(rows[name], text_spec(rows[name], key, unique.get(name, ())))
        found.append(tagged.where(F.col("constraint").isNotNull()).select(
            F.lit(name.upper()).alias("target_table"), F.col(key).alias("record_id"), "constraint", "error_code"))
    return union_all(found)


def reject_rate_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the usage step's reject share exceeds the gate."""
    from gridload.operators.reconcile import reject_rate_gate as gate
    return gate(validated_usage(SourceTables(spark, sf_dir)), "monthlyUsageStep", REJECT_GATE_PCT)


def reprocess_rejects(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Every quarantined record judged again on the source as it is now; those
    that pass are merged into their targets under ``root``, by default new ones. One
    row per record: how many error rows it has, what became of it, and the code that
    rejects it still."""
    src = SourceTables(spark, sf_dir)
    tables = StandingTables(spark, root or new_run_dir(spark, "reprocess"))
    record_id = F.when(is_blank("source_record_id"), "UNKNOWN").otherwise(F.col("source_record_id"))
    records = materialize(src.record_errors.groupBy("source_entity", record_id.alias("source_record_id")).agg(
        F.count(F.lit(1)).alias("error_rows")), "rejects")
    tagged = loads.check_source(src, AS_OF)

    def listed(entity: str, rows: DataFrame) -> DataFrame:
        key = loads.TARGETS[entity][1]
        ids = records.where((F.col("source_entity") == entity) & (F.col("source_record_id") != "UNKNOWN"))
        return rows.join(ids.select(F.col("source_record_id").alias(key)), key, "left_semi")

    again = {entity: listed(entity, rows) for entity, rows in tagged.items()}
    usage = targets.conform_usage(again[loads.USAGE].where(F.col("accepted")))
    merged = (loads.merge_customers(tables, again[loads.CUSTOMER], INITIAL)
              | loads.merge_accounts(tables, again[loads.ACCOUNT], INITIAL) | loads.merge_usage(tables, usage, INITIAL))
    tables.publish(*merged.values())
    found = union_all([rows.groupBy(F.col(loads.TARGETS[entity][1]).alias("source_record_id")).agg(
        F.lit(entity).alias("source_entity"), F.max("accepted").alias("passes"), F.min("error_code").alias("code"))
        for entity, rows in again.items()])
    outcome = (F.when(F.col("source_record_id") == "UNKNOWN", "UNIDENTIFIED").when(F.col("passes").isNull(), "NOT_FOUND")
               .when(F.col("passes"), "LOADED").otherwise("REJECTED"))
    return records.join(found, ["source_entity", "source_record_id"], "left").select(
        "source_entity", "source_record_id", "error_rows", outcome.alias("outcome"),
        F.when(outcome == "REJECTED", F.col("code")).alias("error_code"))


STEP_REPORT = ("run_id long, job_type string, entity string, records_read long, records_rejected long, "
               "reject_pct decimal(10,6), step_status string, run_status string, target_rows long")


def run_with_limits(early: SourceTables, late: SourceTables, root: str, first_limit_pct: float, limit_pct: float) -> DataFrame:
    """An initial load with a limit on rejected rows, then the same load again, a daily
    and a monthly one with another limit, over the same tables. One row per run and
    entity: rows read and rejected, how the step and the run ended, and the target's size."""
    report = []
    for load, src, job, limit in ((loads.initial_load, early, INITIAL, first_limit_pct), (loads.initial_load, early, INITIAL, limit_pct),
                                  (loads.daily_load, late, DAILY, limit_pct), (loads.monthly_load, late, MONTHLY, limit_pct)):
        ctx = replace(job, run_id=loads.next_run_id(late, root))
        try:
            steps, status = load(src, root, ctx, reject_limit_pct=limit).steps, "COMPLETED"
        except loads.StepGateFailed as failed:
            steps, status = failed.steps, "FAILED"
        tables = StandingTables(late.spark, root)
        for step in steps:
            target = tables.read(loads.TARGETS[step.entity][0])
            report.append((ctx.run_id, ctx.job_type, step.entity, step.read, step.rejected, step.reject_pct, step.status, status,
                           0 if target is None else target.count()))
    return late.spark.createDataFrame(report, STEP_REPORT)


def run_with_deletions(early: SourceTables, late: SourceTables, root: str) -> DataFrame:
    """An initial load and a daily one, both with the deletions known to their source.
    One row per customer and account of the targets: whether it was active after the
    first run and is after the second, with the time and reason of a deletion."""
    tables, entities = StandingTables(late.spark, root), (loads.CUSTOMER, loads.ACCOUNT)
    loads.initial_load(early, root, INITIAL, soft_deletes=True)
    before = {entity: tables.read(loads.TARGETS[entity][0]) for entity in entities}
    loads.daily_load(late, root, DAILY)
    reports = []
    for entity in entities:
        name, key = loads.TARGETS[entity]
        earlier = before[entity].select(key, F.col("is_active").alias("is_active_before"))
        reports.append(tables.read(name).join(earlier, key, "left").select(
            F.lit(entity).alias("entity"), F.col(key).alias("record_id"), "is_active_before", "is_active", "deleted_at", "deletion_reason"))
    return union_all(reports)


def run_in_turn(early: SourceTables, late: SourceTables) -> DataFrame:
    """An initial load of an earlier state of the source, then a daily and a
    monthly load of a later one, over the same tables and marks. One row per run
    and entity: counts, and target size and mark after the run."""
    root = new_run_dir(late.spark, "standing")
    reports = []
    for load, src, ctx in ((loads.initial_load, early, INITIAL), (loads.daily_load, late, DAILY),
                           (loads.monthly_load, late, MONTHLY)):
        result = load(src, root, ctx)
        sizes = union_all([result.tables.read(loads.TARGETS[entity][0]).agg(F.count(F.lit(1)).alias("target_rows"))
                           .withColumn("entity", F.lit(entity)) for entity in result.tagged])
        marks = union_all([wm.mark_rows(result.tables.read(loads.MARKS), *loads.MARK_TABLES[entity]).select(
            F.lit(entity).alias("entity"), F.col("last_extracted_ts").alias("mark_ts"),
            F.col("last_max_source_id").alias("mark_id")) for entity in result.tagged])
        reports.append(materialize(result.counts.drop("target_rows").join(sizes, "entity").join(marks, "entity", "left").select(
            F.lit(ctx.job_type).alias("job_type"), "entity", "records_read", "records_rejected", "keys_inserted",
            "keys_updated", "target_rows", "mark_ts", "mark_id"), "standing_report"))
    return union_all(reports)
