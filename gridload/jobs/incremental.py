"""High-water-mark jobs and change detection across source tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.joins import bounded_broadcast
from gridload.jobs.billing import validated_usage
from gridload.jobs.customers import account_rows
from gridload.jobs.loads import DAILY
from gridload.operators import watermark as wm
from gridload.operators.quality import union_all
from gridload.plans import loads
from gridload.plans.changes import only_accounts
from gridload.plans.outcomes import change_outcomes, outcome_counts
from gridload.session import new_run_dir
from gridload.sources import SourceTables, write_table
from gridload.sources.sinks import materialize

CHANGE_MARK = datetime(2024, 10, 1, tzinfo=timezone.utc)
OUTCOME_MARK = datetime(2024, 7, 1, tzinfo=timezone.utc)
CODE_MARK = datetime(2023, 6, 1, tzinfo=timezone.utc)


def usage_changes_since_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage rows after the monthly high-water mark."""
    src = SourceTables(spark, sf_dir)
    mark = wm.read_mark(src.watermarks, *loads.MARK_TABLES[loads.USAGE])
    return wm.read_incremental(src.usage, "updated_at", "usage_id", mark).select(
        "usage_id", "updated_at", "created_at", "billing_month")


def usage_high_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greatest (update time, usage id) among usage rows a load would write."""
    accepted = validated_usage(SourceTables(spark, sf_dir)).where(F.col("accepted"))
    return wm.high_watermark(accepted, "updated_at", "usage_id")


def watermark_advance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mark table after a completed daily run advances its marks."""
    src = SourceTables(spark, sf_dir)
    cust, acct, cust_mark, acct_mark = loads.daily_changes(src, DAILY)
    summary = loads.daily_summary(cust, acct, cust_mark, acct_mark)
    observed = loads.observed_daily(summary)
    return wm.advance_watermarks(src.watermarks, observed, DAILY.run_id, DAILY.load_ts)


def _changed(df: DataFrame, mark: datetime) -> DataFrame:
    return df.where(F.col("updated_at") > F.lit(mark).cast("timestamp"))


def daily_change_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What became of every source row changed since mid-2024, and why it did not
    arrive. Also writes the counts per entity."""
    outcomes = materialize(change_outcomes(SourceTables(spark, sf_dir), OUTCOME_MARK, DAILY.as_of), "outcomes")
    write_table(outcome_counts(outcomes), f"{new_run_dir(spark, 'outcomes')}/etl_delta_reconciliation")
    return outcomes


def changed_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts touched by a change in any of six tables after the mark,
    with the tables that triggered them, and their export change time."""
    src = SourceTables(spark, sf_dir)
    accounts = src.accounts.select("energy_account_id", "customer_id")

    def by_customer(ids: DataFrame, name: str) -> DataFrame:
        return accounts.join(ids, "customer_id").select("energy_account_id", F.lit(name).alias("source"))

    changed_customers = _changed(src.customers, CHANGE_MARK).select("customer_id").distinct()
    contact_customers = _changed(src.contacts, CHANGE_MARK).select("customer_id").distinct()
    meter_premises = _changed(src.meters, CHANGE_MARK).select("premise_id").distinct()
    hits = union_all([
        _changed(src.accounts, CHANGE_MARK).select("energy_account_id", F.lit("ENERGY_ACCOUNT").alias("source")),
        by_customer(changed_customers, "CUSTOMER"),
        by_customer(contact_customers, "CUSTOMER_CONTACT"),
        _changed(src.billing, CHANGE_MARK).select("energy_account_id", F.lit("BILLING_ACCOUNT").alias("source")),
        _changed(src.premises, CHANGE_MARK).select("energy_account_id", F.lit("PREMISE").alias("source")),
        src.premises.select("premise_id", "energy_account_id").join(meter_premises, "premise_id")
        .select("energy_account_id", F.lit("METER").alias("source")),
    ]).where(F.col("energy_account_id").isNotNull()).distinct()
    sources = hits.groupBy("energy_account_id").agg(F.sort_array(F.collect_set("source")).alias("sources"))
    sources = materialize(sources, "changed_accounts")
    exported = account_rows(only_accounts(src, sources.select("energy_account_id")))
    return exported.select("energy_account_id", "record_effective_ts").join(sources, "energy_account_id")


def accounts_hit_by_code_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts using a status, customer-type or rate-plan code changed after the mark."""
    src = SourceTables(spark, sf_dir)
    changed = bounded_broadcast(_changed(src.codes, CODE_MARK)
                                .where(F.col("domain").isin("ACCT_STATUS", "CUST_TYPE", "RATE_PLAN"))
                                .select("domain", "code").distinct())

    def codes_of(domain: str, name: str) -> DataFrame:
        return changed.where(F.col("domain") == domain).select(F.col("code").alias(name))

    accounts = src.accounts.select("energy_account_id", "customer_id", "account_status")
    via_status = accounts.join(codes_of("ACCT_STATUS", "account_status"), "account_status") \
        .select("energy_account_id", F.lit("ACCT_STATUS").alias("domain"))
    types = src.customers.select("customer_id", "customer_type").join(codes_of("CUST_TYPE", "customer_type"),
                                                                     "customer_type")
    via_type = accounts.join(types, "customer_id").select("energy_account_id", F.lit("CUST_TYPE").alias("domain"))
    plan_accounts = src.usage.select("energy_account_id", "rate_plan") \
        .join(codes_of("RATE_PLAN", "rate_plan"), "rate_plan", "left_semi") \
        .groupBy("energy_account_id").agg(F.lit("RATE_PLAN").alias("domain"))
    via_plan = accounts.select("energy_account_id").join(plan_accounts, "energy_account_id")
    hits = union_all([via_status, via_type, via_plan]).distinct()
    return hits.groupBy("energy_account_id").agg(F.sort_array(F.collect_set("domain")).alias("domains"))
