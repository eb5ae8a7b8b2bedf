"""Customer and account jobs: extracts, current records, exports, validation
and code clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.text import title_case
from gridload.operators import codes, current
from gridload.operators.constraints import foreign_key_flag
from gridload.operators.validation import validate_accounts, validate_customers
from gridload.plans import exports
from gridload.sources import SourceTables

AS_OF = current.AS_OF


def customer_rows(src: SourceTables, extra: tuple[str, ...] = ()) -> DataFrame:
    return exports.customer_export(src.customers, src.contacts, src.codes, AS_OF, extra)


def account_rows(src: SourceTables) -> DataFrame:
    return exports.account_export(src.accounts, src.customers, src.contacts, src.billing,
                                  src.premises, src.meters, src.codes, AS_OF)


def customer_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declared, non-sensitive customer columns, unchanged, with UTC times."""
    return SourceTables(spark, sf_dir).customers


def current_billing_account(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's current billing arrangement as of the business date."""
    return current.current_billing_account(SourceTables(spark, sf_dir).billing, AS_OF)


def current_premise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's current service premise as of the business date."""
    return current.current_premise(SourceTables(spark, sf_dir).premises, AS_OF)


def primary_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer's current primary email and phone."""
    return current.primary_contacts(SourceTables(spark, sf_dir).contacts, AS_OF)


def active_meter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each premise's latest-installed active meter."""
    return current.active_meter(SourceTables(spark, sf_dir).meters, AS_OF)


def mailing_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer's best unexpired mailing address."""
    return current.mailing_address(SourceTables(spark, sf_dir).contacts, AS_OF)


def customer_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One denormalised row per customer."""
    return customer_rows(SourceTables(spark, sf_dir))


def account_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One wide row per account with a customer."""
    return account_rows(SourceTables(spark, sf_dir))


def customer_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each exported customer tagged with its first failing rule."""
    tagged = validate_customers(customer_rows(SourceTables(spark, sf_dir)))
    return tagged.select("customer_id", "error_code", "accepted")


def account_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each exported account soft-closed and tagged with its first failing rule."""
    tagged = validate_accounts(account_rows(SourceTables(spark, sf_dir)))
    return tagged.select("energy_account_id", "account_status", "is_active", "error_code", "accepted")


def account_parent_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts flagged by whether their customer exists."""
    src = SourceTables(spark, sf_dir)
    flagged = foreign_key_flag(src.accounts.select("energy_account_id", "customer_id"),
                               src.customers, "customer_id", "customer_id", "has_parent")
    return flagged.withColumn("error_code", F.when(~F.col("has_parent"), F.lit("VAL-FK-001")))


def translate_account_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw account statuses mapped to canonical codes; unknown codes flagged."""
    accounts = SourceTables(spark, sf_dir).accounts.select(
        "energy_account_id", F.col("account_status").alias("source_status"))
    out = codes.translate_codes(accounts, "source_status", codes.ACCOUNT_STATUS_CODES, "VR-STATUS-001")
    return out.select("energy_account_id", "source_status", "canonical_status", "is_active", "error_code")


def combined_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One combined account-and-customer status per account."""
    src = SourceTables(spark, sf_dir)
    return codes.combined_status(src.accounts, src.customers, AS_OF)


def standardize_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardised emails and phones with warnings for invalid values."""
    return codes.standardize_contacts(SourceTables(spark, sf_dir).contacts)


def premise_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Premise rows checked against the specification's premise rules: the
    first rejecting rule, acceptance, warnings, and coordinates after the
    out-of-range fix."""
    from gridload.operators.catalogue import apply_catalogue, premise_rules
    tagged = apply_catalogue(SourceTables(spark, sf_dir).premises, premise_rules())
    return tagged.select("premise_id", "energy_account_id", "error_code", "accepted", "warnings",
                         "geo_latitude", "geo_longitude")


def apply_soft_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers and accounts with the source's delete flags applied: deleted
    ones are inactive with time and reason, none is removed."""
    from gridload.operators.merge import apply_soft_deletes as soft_deletes
    src = SourceTables(spark, sf_dir)
    status = F.col("account_status")

    def one(entity: str, rows: DataFrame, key: str, active: F.Column) -> DataFrame:
        changes = src.deletions.where(F.col("source_entity") == entity).withColumnRenamed("source_record_id", key)
        out = soft_deletes(rows.select(key, "account_status"), changes, [key], active)
        return out.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"), "is_active", "deleted_at",
                          "deletion_reason")

    return one("CUSTOMER", src.customers, "customer_id", F.when(status == "INACTIVE", 0).otherwise(1)).unionByName(
        one("ENERGY_ACCOUNT", src.accounts, "energy_account_id", F.when(status == "ACTIVE", 1).otherwise(0)))


def standardize_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of all customers and cities of all premises in title case."""
    src = SourceTables(spark, sf_dir)
    names = codes.standardize_names(src.customers.select("customer_id", "first_name", "last_name")).select(
        F.lit("CUSTOMER").alias("entity"), F.col("customer_id").alias("record_id"), "first_name", "last_name", "full_name")
    cities = src.premises.select(F.lit("PREMISE").alias("entity"), F.col("premise_id").alias("record_id"), title_case("city").alias("city"))
    return names.unionByName(cities, allowMissingColumns=True)
