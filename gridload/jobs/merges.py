"""Target merge jobs: customers, accounts, usage, contacts and code seeds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.text import is_blank
from gridload.jobs.billing import validated_usage
from gridload.jobs.customers import account_rows, customer_rows
from gridload.operators.merge import newer_wins_actions
from gridload.operators.quality import union_all
from gridload.operators.reconcile import reconcile_delta as delta
from gridload.operators.sequence import sequence_number
from gridload.operators.validation import validate_accounts, validate_customers
from gridload.plans import loads, targets
from gridload.session import new_run_dir
from gridload.sources import SourceTables, write_table
from gridload.sources.sinks import materialize
from gridload.sources.standing import StandingTables

CUT = datetime(2024, 7, 1, tzinfo=timezone.utc)
LOAD_TS = datetime(2025, 1, 10, tzinfo=timezone.utc)
PRIOR_RUN = 4000


def _before_cut(c: str = "updated_at") -> F.Column:
    return F.col(c).isNull() | (F.col(c) < F.lit(CUT).cast("timestamp"))


def customer_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert customers changed since the cut into a target holding the rest."""
    out = new_run_dir(spark, "customer-merge")
    accepted = validate_customers(customer_rows(SourceTables(spark, sf_dir))).where(F.col("accepted"))
    prior = targets.stamp(targets.conform_customers(accepted.where(_before_cut())), PRIOR_RUN, CUT, CUT)
    write_table(prior, f"{out}/prior_customer")
    changes = targets.conform_customers(accepted.where(~_before_cut()))
    ctx = loads.RunContext(5002, "2024-12-31", LOAD_TS, "dailyIncrementalJob", "DAILY")
    merged = loads.merge_into(spark.read.parquet(f"{out}/prior_customer"), changes, ["customer_id"],
                              ["source_updated_at"], ctx)
    write_table(merged, f"{out}/tgt_customer")  # a new location, never the one being read
    return spark.read.parquet(f"{out}/tgt_customer")


def account_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan validated accounts into the four account-side targets."""
    out = new_run_dir(spark, "account-merge")
    accepted = validate_accounts(account_rows(SourceTables(spark, sf_dir))).where(F.col("accepted"))
    ctx = loads.RunContext(5001, "2024-12-31", LOAD_TS, "initialLoadJob", "INITIAL")
    fan = targets.account_fan_out(accepted, LOAD_TS.date())
    written = {}
    for name, key in targets.ACCOUNT_TARGET_KEYS.items():
        write_table(loads.merge_into(None, fan[name], [key], ["source_updated_at"], ctx), f"{out}/tgt_{name}")
        written[name] = spark.read.parquet(f"{out}/tgt_{name}")
    return targets.account_target_rows(written, ctx.run_id)


def children_as_of(src: SourceTables, tables: StandingTables, as_of: str, run_id: int) -> None:
    """Merge all accounts as they were on a date, and switch off children that had ended by then."""
    ctx = loads.RunContext(run_id, as_of, LOAD_TS, "initialLoadJob", "INITIAL")
    accounts = materialize(loads.accounts_validated(src, as_of), "accounts")
    tables.publish(*loads.merge_accounts(tables, accounts, ctx).values())
    current = targets.account_fan_out(accounts.where(F.col("accepted")), LOAD_TS.date())
    tables.publish(*loads.close_ended(tables, current, ctx).values())


def close_ended_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billing accounts, premises and meters merged as of mid-year and again as of its
    end: whether each is still current, and when it ended in the source."""
    src = SourceTables(spark, sf_dir)
    tables = StandingTables(spark, new_run_dir(spark, "ended-children"))
    for run_id, as_of in ((5001, "2024-06-30"), (5002, "2024-12-31")):
        children_as_of(src, tables, as_of, run_id)
    found = []
    for name, rows, end, parent in (("billing_account", src.billing, "end_date", "energy_account_id"),
                                    ("premise", src.premises, "end_date", "energy_account_id"), ("meter", src.meters, "removal_date", "premise_id")):
        key = targets.ACCOUNT_TARGET_KEYS[name]
        ends = rows.groupBy(key).agg(F.max(end).alias("end_date"))
        found.append(tables.read(f"tgt_{name}").select(key, F.col(parent).alias("parent_id"), "is_current").join(ends, key, "left").select(
            F.lit(name.upper()).alias("target_table"), F.col(key).alias("record_id"), "parent_id", "is_current", "end_date"))
    return union_all(found)


USAGE_TARGET_COLUMNS = ("usage_id", "energy_account_id", "billing_month", "kwh_usage", "kwh_effective",
                        "read_type", "rate_plan", "fixed_charge", "energy_charge", "demand_charge",
                        "subtotal_charge", "tax_amount", "total_billed", "usage_quality_status",
                        "is_correction", "source_updated_at", "etl_run_id", "created_at")


def usage_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert usage changed since the cut into a month-partitioned target,
    rewriting only the months the changes touch."""
    tables = StandingTables(spark, new_run_dir(spark, "usage-merge"))
    accepted = materialize(validated_usage(SourceTables(spark, sf_dir)).where(F.col("accepted")), "usage")
    prior_ctx = loads.RunContext(PRIOR_RUN, "2024-12-31", CUT, "monthlyUsageJob", "MONTHLY")
    ctx = loads.RunContext(5003, "2024-12-31", LOAD_TS, "monthlyUsageJob", "MONTHLY")
    for rows, run in ((accepted.where(_before_cut()), prior_ctx), (accepted.where(~_before_cut()), ctx)):
        tables.publish(*loads.merge_usage(tables, targets.conform_usage(rows), run).values())
    return tables.read("tgt_monthly_usage").select(*USAGE_TARGET_COLUMNS)


def newer_wins(src: SourceTables) -> DataFrame:
    rows = validated_usage(src).where(F.col("accepted") & F.col("updated_at").isNotNull())
    prior = rows.where(_before_cut())
    changes = rows.where(~_before_cut())
    return newer_wins_actions(prior, changes, ["energy_account_id", "billing_month"], "updated_at", "usage_id")


def usage_newer_wins_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """INSERT, UPDATE or SKIP per usage change merged on (account, month)."""
    return newer_wins(SourceTables(spark, sf_dir)).select(
        "usage_id", "energy_account_id", "billing_month", "updated_at", "action")


def reconcile_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every changed usage row accounted for as inserted, updated, skipped or rejected."""
    src = SourceTables(spark, sf_dir)
    changed = validated_usage(src).where(F.col("updated_at") >= F.lit(CUT).cast("timestamp"))
    return delta(changed, newer_wins(src), loads.USAGE)


def contact_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contacts of accepted customers into an empty contact target; contacts
    of rejected or absent customers are quarantined."""
    out = new_run_dir(spark, "contact-merge")
    src = SourceTables(spark, sf_dir)
    customers = loads.valid_customer_ids(src.customers)
    tagged = src.contacts.withColumn("error_code", F.lit(None).cast("string")) \
        .withColumn("error_message", F.lit(None).cast("string")).withColumn("accepted", F.lit(True))
    tagged = loads.reject_orphans(tagged, customers, "customer_id")
    ctx = loads.RunContext(5001, "2024-12-31", LOAD_TS, "initialLoadJob", "INITIAL")
    write_table(loads.errors_of(tagged, ctx, "contactStep", "CUSTOMER_CONTACT", "contact_id",
                                ("contact_id", "customer_id")), f"{out}/etl_record_error")
    conformed = targets.conform_contacts(tagged.where(F.col("accepted")))
    write_table(loads.merge_into(None, conformed, ["contact_id"], ["effective_date"], ctx),
                f"{out}/tgt_customer_contact")
    return spark.read.parquet(f"{out}/tgt_customer_contact").select(
        "contact_id", "customer_id", "contact_type", "contact_value", "is_primary", "is_verified",
        "effective_date", "end_date", "etl_run_id")


def register_unknown_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert usage rate plans missing from the code table as inactive codes."""
    src = SourceTables(spark, sf_dir)
    codes = src.codes.select("code_value_id", "domain", "code", "code_label", "is_active")
    known = codes.where(F.col("domain") == "RATE_PLAN").select("code")
    seeds = (src.usage.where(~is_blank("rate_plan")).groupBy(F.col("rate_plan").alias("code")).agg(F.lit(1).alias("_x"))
             .select("code").join(known, "code", "left_anti"))
    base = codes.agg(F.coalesce(F.max("code_value_id"), F.lit(0))).first()[0]  # one number
    numbered = sequence_number(seeds, ["code"])
    added = numbered.select((F.lit(base) + F.col("seq")).cast("bigint").alias("code_value_id"),
                            F.lit("RATE_PLAN").alias("domain"), "code", F.col("code").alias("code_label"),
                            F.lit(False).alias("is_active"))
    return codes.unionByName(added)


def code_target_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the reference-code target keyed by (domain, code) from the code
    table; when a (domain, code) repeats, the latest change (then the greatest
    id) wins."""
    out = new_run_dir(spark, "code-merge")
    codes = targets.conform_codes(SourceTables(spark, sf_dir).codes)
    ctx = loads.RunContext(5001, "2024-12-31", LOAD_TS, "initialLoadJob", "INITIAL")
    merged = loads.merge_into(None, codes, ["domain", "code"], ["source_updated_at", "code_value_id"], ctx)
    write_table(merged, f"{out}/ref_code_value")
    return spark.read.parquet(f"{out}/ref_code_value").select(
        "domain", "code", "code_label", "description", "display_order", "is_active", "code_value_id",
        "source_updated_at", "etl_run_id")
