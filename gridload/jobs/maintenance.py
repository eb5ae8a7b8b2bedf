"""Audit-and-repair and billing-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.operators import maintenance
from gridload.session import new_run_dir
from gridload.sources import SourceTables, write_table

WORKLIST_MONTHS = ("2024-11", "2024-12", "2025-01")
ROLLOUT_DATE = "2025-01-10"
COHORT_MONTH = "2024-11"
# Rate plans offered per rate class; a class with several plans is split by hash.
PLANS_BY_CLASS = {
    "RESIDENTIAL": ["R-BASIC", "R-TIME"],
    "SMALL_COMMERCIAL": ["C-SMALL"],
    "LARGE_COMMERCIAL": ["C-DEMAND"],
    "INDUSTRIAL": ["I-PRIMARY", "I-SECOND"],
}
DEFAULT_PLAN = "R-BASIC"
SAMPLE_SALT = "AUDIT-2025"
SAMPLE_MODULUS = 20


def meter_pair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unreplaced meter removals and premises with zero or several active meters."""
    src = SourceTables(spark, sf_dir)
    return maintenance.meter_pair_audit(src.meters, src.premises)


def meter_pair_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Numbered replacement meters for premises whose removal was never replaced."""
    src = SourceTables(spark, sf_dir)
    audit = maintenance.meter_pair_audit(src.meters, src.premises)
    return maintenance.replace_meters(audit, src.meters, src.premises)


def smart_meter_rollout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smart meters in place of the analog ones of all open premises. Writes the whole
    meter table anew and returns the meters retired and added."""
    src = SourceTables(spark, sf_dir)
    swapped = maintenance.swap_meters(src.meters, maintenance.analog_premises(src.meters, src.premises), ROLLOUT_DATE,
                                      "MTR-D1R-", "M-D1R-", digits=(5, 6))
    write_table(swapped.drop("action"), f"{new_run_dir(spark, 'meter-rollout')}/meter")
    return swapped.where(F.col("action").isNotNull()).select(
        "action", "meter_id", "premise_id", "meter_number", "meter_type", "install_date", "removal_date", "is_active")


def billing_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billable combinations per month still to be billed."""
    src = SourceTables(spark, sf_dir)
    return maintenance.billing_worklist(src.accounts, src.premises, src.meters, src.usage, WORKLIST_MONTHS)


def assign_rate_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stable rate plan per account from its rate class."""
    return maintenance.assign_rate_plans(SourceTables(spark, sf_dir).accounts, PLANS_BY_CLASS, DEFAULT_PLAN)


def hash_sample_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A repeatable salted-hash sample of accounts."""
    return maintenance.hash_sample(SourceTables(spark, sf_dir).accounts, "energy_account_id",
                                   SAMPLE_SALT, SAMPLE_MODULUS)


def monthly_cohort_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One month's usage split into cohort, stray and protected rows."""
    src = SourceTables(spark, sf_dir)
    classed = maintenance.cohort_classes(src.usage, src.accounts, src.premises, src.meters, COHORT_MONTH)
    return maintenance.cohort_audit(classed)


def stray_usage_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usage table without the month's stray rows."""
    src = SourceTables(spark, sf_dir)
    purged = maintenance.purge_strays(src.usage, src.accounts, src.premises, src.meters, COHORT_MONTH)
    return purged.select("usage_id", "energy_account_id", "billing_month", "kwh_usage", "created_at", "updated_at")


def arrival_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage rows and distinct keys per creation minute."""
    return maintenance.arrival_profile(SourceTables(spark, sf_dir).usage)


def bulk_usage_correction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usage table after a meter re-read took 2% off all uncorrected bills
    of November 2024. Corrected rows no longer meet the condition, so a second
    run changes nothing."""
    from gridload.operators.merge import update_where
    cut, now = (F.lit(t).cast("timestamp") for t in ("2025-01-09T23:55:00Z", "2025-01-10T00:00:00Z"))
    usage = SourceTables(spark, sf_dir).usage.select(
        "usage_id", "energy_account_id", "billing_month", "kwh_usage", "kwh_adjusted", "total_billed", "is_correction",
        "correction_reason", "created_at", "updated_at")
    reread = F.round(F.col("kwh_usage") * F.lit("0.98").cast("decimal(3,2)"), 3).cast("decimal(12,3)")
    due = (F.col("billing_month") == "2024-11") & ~F.col("is_correction") & (F.col("updated_at") < cut)
    return update_where(usage, due, {"kwh_usage": reread, "kwh_adjusted": reread, "is_correction": F.lit(True),
                                     "correction_reason": F.lit("METER_REREAD_CORRECTION"), "updated_at": now})
