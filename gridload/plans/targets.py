"""Conforming export rows to the target model.

Targets hold flags as 0/1, fill documented defaults, and carry run metadata
(run id, load time, created and updated times) plus the source change time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import is_blank
from gridload.operators.current import latest_per_key


def flag(c: str) -> F.Column:
    """TRUE -> 1; FALSE or NULL -> 0."""
    return F.when(F.col(c) == F.lit(True), 1).otherwise(0)


def conform_customers(exported: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customer target business columns from customer_export rows, and those to ``keep``."""
    return exported.select(
        "customer_id", "first_name", "last_name", "middle_name", "name_suffix", "full_name_normalized",
        "customer_type", F.col("cust_type_label").alias("customer_type_label"),
        F.coalesce(F.col("preferred_language"), F.lit("EN")).alias("preferred_language"),
        F.col("customer_status").alias("account_status"),
        F.col("acct_status_label").alias("account_status_label"),
        F.when(F.col("customer_status") == "INACTIVE", 0).otherwise(1).alias("is_active"),
        F.col("updated_at").alias("source_updated_at"), *keep)


def conform_accounts(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Account target business columns from validated account_export rows, and those to ``keep``."""
    return validated.select(
        "energy_account_id", "customer_id", "account_number", "account_status",
        F.coalesce(F.col("service_type"), F.lit("ELECTRIC")).alias("service_type"),
        "rate_class", "open_date", "close_date", "is_active", F.col("record_effective_ts").alias("source_updated_at"), *keep)


def account_fan_out(accepted: DataFrame, load_date: date | str) -> dict[str, DataFrame]:
    """Split validated wide account rows into account, billing-account,
    premise and meter target rows. A child is written only when its id is
    not blank, and a meter only together with its premise. Children are
    current and active, effective from the load date; every table takes the
    row's composite change time as its source change time. When several rows
    write one child id, the greatest (change time, account id) wins."""
    eff = F.lit(str(load_date)).cast("date")
    src_ts = F.col("record_effective_ts").alias("source_updated_at")
    order = ["record_effective_ts", "energy_account_id"]

    billing = accepted.where(~is_blank("billing_account_id")).select(
        "billing_account_id", "energy_account_id", "billing_account_nbr", "billing_cycle",
        F.coalesce(F.col("payment_method"), F.lit("PAPER_BILL")).alias("payment_method"),
        flag("auto_pay_enrolled").alias("auto_pay_enrolled"),
        flag("paperless_enrolled").alias("paperless_enrolled"), "record_effective_ts")
    premises = accepted.where(~is_blank("premise_id")).select(
        "premise_id", "energy_account_id", "address_line1", "address_line2", "city", "state_code",
        "zip_code", "county", "geo_latitude", "geo_longitude", "premise_type", "full_address",
        "record_effective_ts")
    meters = accepted.where(~is_blank("meter_id") & ~is_blank("premise_id")).select(
        "meter_id", "premise_id", "meter_number",
        F.coalesce(F.col("meter_type"), F.lit("ANALOG")).alias("meter_type"), "install_date",
        "energy_account_id", "record_effective_ts")

    def one_per(df: DataFrame, key: str) -> DataFrame:
        return latest_per_key(df, [key], order)

    def finish(df: DataFrame) -> DataFrame:
        return (df.withColumn("source_updated_at", src_ts).withColumn("is_current", F.lit(1))
                .withColumn("effective_date", eff).drop("record_effective_ts"))

    return {
        "energy_account": latest_per_key(conform_accounts(accepted), ["energy_account_id"], ["source_updated_at"]),
        "billing_account": finish(one_per(billing, "billing_account_id")),
        "premise": finish(one_per(premises, "premise_id")),
        "meter": finish(one_per(meters, "meter_id")).withColumn("is_active", F.lit(1))
        .drop("energy_account_id"),
    }


ACCOUNT_TARGET_KEYS = {"energy_account": "energy_account_id", "billing_account": "billing_account_id",
                       "premise": "premise_id", "meter": "meter_id"}


def account_target_rows(tables: dict[str, DataFrame], run_id: int) -> DataFrame:
    """One uniform (target_table, record_id, parent_id, flags, dates) view of
    the four account-side target tables."""
    frames = []
    for name, key in ACCOUNT_TARGET_KEYS.items():
        df = tables[name]
        parent = "premise_id" if name == "meter" else "energy_account_id"
        frames.append(df.select(
            F.lit(name.upper()).alias("target_table"), F.col(key).alias("record_id"),
            F.col(parent).alias("parent_id"),
            (F.col("is_active") if "is_active" in df.columns else F.lit(1)).cast("int").alias("is_active"),
            (F.col("is_current") if "is_current" in df.columns else F.lit(None)).cast("int").alias("is_current"),
            (F.col("effective_date") if "effective_date" in df.columns else F.lit(None)).cast("date")
            .alias("effective_date"),
            "source_updated_at", F.lit(run_id).cast("bigint").alias("etl_run_id")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform_usage(accepted: DataFrame) -> DataFrame:
    """Usage target business columns: calculated charges (NULL as 0),
    read type ACTUAL when NULL, correction flag as 0/1.

    Of rows tied on their change and creation times a merge takes the greatest by
    the columns in this order: account, month, quantities and charges first."""
    zero = F.lit(0).cast("decimal(12,2)")
    return accepted.select(
        "usage_id", "energy_account_id", "billing_month", "kwh_usage", "kwh_effective",
        F.coalesce(F.col("read_type"), F.lit("ACTUAL")).alias("read_type"), "rate_plan",
        F.coalesce("calc_fixed_charge", zero).alias("fixed_charge"),
        F.coalesce("calc_energy_charge", zero).alias("energy_charge"),
        F.coalesce("calc_demand_charge", zero).alias("demand_charge"),
        F.coalesce("calc_subtotal", zero).alias("subtotal_charge"),
        F.coalesce("calc_tax_amount", zero).alias("tax_amount"),
        F.coalesce("calc_total_billed", zero).alias("total_billed"),
        "usage_quality_status", flag("is_correction").alias("is_correction"), "premise_id", "meter_id",
        "bill_start_date", "bill_end_date", "billing_days", "peak_demand_kw", "prev_meter_reading",
        "curr_meter_reading", "correction_reason",
        F.col("updated_at").alias("source_updated_at"),
        F.col("created_at").alias("source_created_at"))


def conform_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.select("contact_id", "customer_id", "contact_type", "contact_value",
                           flag("is_primary").alias("is_primary"), flag("is_verified").alias("is_verified"),
                           "effective_date", "end_date", F.col("updated_at").alias("source_updated_at"),
                           F.col("created_at").alias("source_created_at"))


def stamp(df: DataFrame, run_id: int, load_ts: datetime, created: datetime | None = None) -> DataFrame:
    """Add run metadata to rows written by one run."""
    load = F.lit(load_ts).cast("timestamp")
    created_lit = F.lit(created or load_ts).cast("timestamp")
    return (df.withColumn("etl_run_id", F.lit(run_id).cast("bigint"))
            .withColumn("etl_load_ts", load).withColumn("created_at", created_lit)
            .withColumn("updated_at", load))


def conform_codes(codes: DataFrame) -> DataFrame:
    """Reference-code target rows: flags as 0/1 and display order 0 when
    missing; the source change time travels as ``source_updated_at``."""
    return codes.select("domain", "code", "code_label", "description",
                        F.coalesce(F.col("display_order"), F.lit(0)).alias("display_order"),
                        flag("is_active").alias("is_active"), "code_value_id",
                        F.col("updated_at").alias("source_updated_at"))
