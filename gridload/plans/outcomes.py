"""What becomes of each changed source row in a daily load, and why some never arrive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.quality import union_all
from gridload.plans import loads
from gridload.sources import SourceTables
from gridload.sources.sinks import materialize


def change_outcomes(src: SourceTables, since: datetime, as_of: date | str) -> DataFrame:
    """One row per customer, contact, account, billing account, premise and meter updated
    after ``since``: entity, record_id, outcome and error_code.

    SKIPPED rows reach no export: accounts without a customer, and children that are not
    current. REJECTED ones fail a rule, or their parent does. The others are INSERTED when
    created after ``since``, else UPDATED.
    """
    customers = materialize(loads.customers_tagged(src, as_of).select("customer_id", "error_code"), "customers")
    accepted = customers.where("error_code is null").select("customer_id", F.lit(True).alias("_parent"))
    orphan = F.when(F.col("_parent").isNull(), loads.FK_CODE)
    accounts = materialize(loads.accounts_validated(src, as_of).join(accepted, "customer_id", "left").select(
        "energy_account_id", "billing_account_id", "premise_id", "meter_id", F.coalesce("error_code", orphan).alias("error_code")), "accounts")
    contacts = src.contacts.join(accepted, "customer_id", "left").select("contact_id", orphan.alias("error_code"))
    of_account = F.when(F.col("error_code").isNotNull(), loads.FK_CODE).alias("error_code")

    found, after = [], F.lit(since).cast("timestamp")
    for entity, rows, key, judged in (
            ("CUSTOMER", src.customers, "customer_id", customers), ("CUSTOMER_CONTACT", src.contacts, "contact_id", contacts),
            ("ENERGY_ACCOUNT", src.accounts, "energy_account_id", accounts.select("energy_account_id", "error_code")),
            ("BILLING_ACCOUNT", src.billing, "billing_account_id", accounts.select("billing_account_id", of_account)),
            ("PREMISE", src.premises, "premise_id", accounts.select("premise_id", of_account)),
            ("METER", src.meters, "meter_id", accounts.select("meter_id", of_account))):
        changed = rows.where(F.col("updated_at") > after).select(key, "created_at")
        outcome = (F.when(F.col("_exported").isNull(), "SKIPPED").when(F.col("error_code").isNotNull(), "REJECTED")
                   .when(F.col("created_at") > after, "INSERTED").otherwise("UPDATED"))
        found.append(changed.join(judged.withColumn("_exported", F.lit(True)), key, "left").select(
            F.lit(entity).alias("entity"), F.col(key).alias("record_id"), outcome.alias("outcome"), "error_code"))
    return union_all(found)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Per entity: changed rows, and how many were inserted, updated, skipped and rejected."""
    kinds = [F.count_if(F.col("outcome") == kind).alias(kind.lower()) for kind in ("INSERTED", "UPDATED", "SKIPPED", "REJECTED")]
    return outcomes.groupBy("entity").agg(F.count("*").alias("changed"), *kinds)
