"""Customer-grain and account-grain export datasets.

Each export is one lazy plan: current-record reductions (aggregations keyed by
the join key), then equi-joins whose strategy Spark and adaptive execution pick
from real sizes; only the code table is broadcast, behind a size check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.numbers import epoch_ts
from gridload.functions.text import full_address, full_name
from gridload.operators.current import (AS_OF, active_meter, current_billing_account,
                                        current_premise, primary_contacts)
from gridload.operators.lookup import lookup_labels

CUSTOMER_EXPORT_COLUMNS = (
    "customer_id", "first_name", "last_name", "middle_name", "name_suffix",
    "full_name_normalized", "customer_type", "cust_type_label", "preferred_language",
    "customer_status", "acct_status_label", "is_inactive", "status_reason",
    "email_address", "email_verified", "phone_number", "record_effective_ts",
    "created_at", "updated_at")


def change_timestamp(*cols: str) -> F.Column:
    """Latest update time over the joined rows; NULL or missing reads as epoch."""
    return F.greatest(*[F.coalesce(F.col(c), epoch_ts()) for c in cols])


def customer_export(customers: DataFrame, contacts: DataFrame, codes: DataFrame,
                    as_of: str | date = AS_OF, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer, including customers with no account."""
    joined = customers.join(primary_contacts(contacts, as_of), "customer_id", "left")
    labelled = lookup_labels(joined, codes, [("customer_type", "CUST_TYPE", "cust_type_label"),
                                             ("account_status", "ACCT_STATUS", "acct_status_label")])
    out = labelled.withColumns({
        "full_name_normalized": full_name("first_name", "middle_name", "last_name"),
        "customer_status": F.col("account_status"),
        "is_inactive": F.coalesce(F.col("account_status") == "INACTIVE", F.lit(False)),
        "record_effective_ts": change_timestamp("updated_at", "email_updated_at", "phone_updated_at"),
    })
    return out.select(*CUSTOMER_EXPORT_COLUMNS, *extra)


ACCOUNT_EXPORT_COLUMNS = (
    "energy_account_id", "account_number", "account_status", "service_type", "rate_class",
    "open_date", "close_date", "customer_id", "first_name", "last_name", "middle_name",
    "name_suffix", "full_name_normalized", "customer_type", "preferred_language",
    "customer_status", "email_address", "email_verified", "phone_number",
    "billing_account_id", "billing_account_nbr", "billing_cycle", "payment_method",
    "auto_pay_enrolled", "paperless_enrolled", "premise_id", "address_line1",
    "address_line2", "city", "state_code", "zip_code", "county", "geo_latitude",
    "geo_longitude", "premise_type", "full_address", "meter_id", "meter_number",
    "meter_type", "install_date", "acct_status_label", "cust_type_label",
    "record_effective_ts")


def account_export(accounts: DataFrame, customers: DataFrame, contacts: DataFrame,
                   billing: DataFrame, premises: DataFrame, meters: DataFrame,
                   codes: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    """One wide row per account that has a customer: customer, primary
    contacts, current billing account, current premise and its active meter,
    labels, full name and address, and the composite change time."""
    cust = customers.select(
        "customer_id", "first_name", "last_name", "middle_name", "name_suffix", "customer_type",
        "preferred_language", F.col("account_status").alias("customer_status"),
        F.col("updated_at").alias("customer_updated_at"))
    acct = accounts.select(
        "energy_account_id", "account_number", "account_status", "service_type", "rate_class",
        "open_date", "close_date", "customer_id", F.col("updated_at").alias("account_updated_at"))
    bill = current_billing_account(billing, as_of).withColumnRenamed("updated_at", "billing_updated_at") \
        .drop("effective_date", "end_date")
    prem = current_premise(premises, as_of).withColumnRenamed("updated_at", "premise_updated_at") \
        .drop("effective_date", "end_date")
    meter = active_meter(meters, as_of).withColumnRenamed("updated_at", "meter_updated_at")

    # Joins keyed by customer first, then by account (billing and premise share
    # the account partitioning), then by premise for the meter.
    wide = (acct.join(cust, "customer_id", "inner")
            .join(primary_contacts(contacts, as_of), "customer_id", "left")
            .join(bill, "energy_account_id", "left")
            .join(prem, "energy_account_id", "left")
            .join(meter, "premise_id", "left"))
    labelled = lookup_labels(wide, codes, [("account_status", "ACCT_STATUS", "acct_status_label"),
                                           ("customer_type", "CUST_TYPE", "cust_type_label")])
    out = labelled.withColumns({
        "full_name_normalized": full_name("first_name", "middle_name", "last_name"),
        "full_address": full_address("address_line1", "address_line2", "city", "state_code", "zip_code"),
        "record_effective_ts": change_timestamp(
            "customer_updated_at", "account_updated_at", "billing_updated_at",
            "premise_updated_at", "meter_updated_at", "email_updated_at", "phone_updated_at"),
    })
    return out.select(*ACCOUNT_EXPORT_COLUMNS)
