"""Checks against the wider rule catalogue, whose rules reject, warn, clear a
value or set a default. Rejected records also get error rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.jobs.loads import LOAD_TS
from gridload.operators import catalogue
from gridload.operators.constraints import foreign_key_flag
from gridload.operators.quality import union_all
from gridload.operators.quarantine import quarantine
from gridload.session import new_run_dir
from gridload.sources import SourceTables, write_table
from gridload.sources.sinks import materialize

RUN_ID = 5004


def _errors(tagged: DataFrame, entity: str, key: str, excerpt: tuple[str, ...]) -> DataFrame:
    return quarantine(tagged.where(~F.col("accepted")), RUN_ID, "catalogueJob", "catalogueStep", entity, key, excerpt,
                      LOAD_TS.strftime("%Y-%m-%dT%H:%M:%SZ"))


def validate_usage_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage rows with the billing system's own charges: the first failing
    rule, and a warning where the total does not add up."""
    usage = SourceTables(spark, sf_dir).usage
    money = F.col("total_billed") - (F.col("subtotal_charge") + F.col("tax_amount"))
    tagged = materialize(catalogue.apply_catalogue(
        usage.withColumn("bill_total_variance", money.cast("decimal(12,2)")), catalogue.usage_rules()).select(
        "usage_id", "energy_account_id", "billing_month", "error_code", "error_message", "accepted",
        F.get("warnings", F.lit(0)).alias("warning"), "bill_total_variance"), "usage_catalogue")
    write_table(_errors(tagged, "MONTHLY_USAGE", "usage_id", ("usage_id", "energy_account_id", "billing_month")),
                f"{new_run_dir(spark, 'usage-catalogue')}/etl_record_error")
    return tagged.drop("error_message", "accepted")


def validate_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contacts, billing accounts and meters: the first failing rule, a warning,
    and the value or multiplier after clean-up."""
    src = SourceTables(spark, sf_dir)

    def flagged(rows: DataFrame, domain: str, code: str, parents: DataFrame, parent: str) -> DataFrame:
        known = src.codes.where(F.col("domain") == domain)
        return foreign_key_flag(foreign_key_flag(rows, known, code, "code", "known_type"),
                                parents, parent, parent, "has_parent")

    meters = src.meters.join(src.registers.select("meter_id", "multiplier", "kwh_dial_count"), "meter_id", "left")
    tables = [
        ("CUSTOMER_CONTACT", "contact_id", "customer_id", catalogue.contact_rules(),
         flagged(src.contacts, "CONTACT_TYPE", "contact_type", src.customers, "customer_id")),
        ("BILLING_ACCOUNT", "billing_account_id", "energy_account_id", catalogue.billing_rules(),
         flagged(src.billing, "BILLING_CYCLE", "billing_cycle", src.accounts, "energy_account_id")),
        ("METER", "meter_id", "premise_id", catalogue.meter_rules(),
         flagged(meters, "METER_TYPE", "meter_type", src.premises, "premise_id")),
    ]
    results, errors = [], []
    for entity, key, parent, rules, rows in tables:
        tagged = catalogue.apply_catalogue(rows, rules)

        def own(name: str, kind: str) -> F.Column:
            return (F.col(name) if name in tagged.columns else F.lit(None)).cast(kind)

        tagged = materialize(tagged.select(
            key, parent, "error_code", "error_message", "accepted", F.get("warnings", F.lit(0)).alias("warning"),
            own("contact_value", "string").alias("clean_value"), own("multiplier", "decimal(10,4)").alias("multiplier")),
            "catalogue")
        errors.append(_errors(tagged, entity, key, (key, parent)))
        results.append(tagged.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"), "error_code",
                                     "warning", "clean_value", "multiplier"))
    write_table(union_all(errors), f"{new_run_dir(spark, 'catalogue')}/etl_record_error")
    return union_all(results)
