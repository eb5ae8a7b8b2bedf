"""Current-record selection from effective-dated tables.

"Latest row per key" is computed as an aggregation, ``max(struct(order...,
row))``, instead of a ranking window: the aggregate is combined on the map
side before the shuffle, so a key holding a large share of the rows (one
street-lighting account with thousands of premises) is reduced to one row per
input partition and never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = "2024-12-31"


def _date(as_of: str | date) -> Column:
    return F.lit(str(as_of)).cast("date")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (later entries break ties).

    NULL order values rank lowest. Returns ``keys`` plus ``columns`` (default:
    all columns) of the winning row.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*columns).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in columns])


def unexpired(end_col: str, as_of: str | date) -> Column:
    """End dates are inclusive; a NULL end date never expires."""
    return F.col(end_col).isNull() | (F.col(end_col) >= _date(as_of))


def current_record(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   as_of: str | date, tie: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows ended before ``as_of`` (filter first), then keep the latest
    ``start`` per key, ties to the greater ``tie`` id. Future starts stay
    eligible."""
    return latest_per_key(df.filter(unexpired(end, as_of)), keys, [start, tie], columns)


def current_billing_account(billing: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    cols = ["billing_account_id", "billing_account_nbr", "billing_cycle", "payment_method",
            "auto_pay_enrolled", "paperless_enrolled", "effective_date", "end_date", "updated_at"]
    return current_record(billing, ["energy_account_id"], "effective_date", "end_date",
                          as_of, "billing_account_id", cols)


def current_premise(premises: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    cols = ["premise_id", "address_line1", "address_line2", "city", "state_code", "zip_code",
            "county", "geo_latitude", "geo_longitude", "premise_type", "effective_date",
            "end_date", "updated_at"]
    return current_record(premises, ["energy_account_id"], "effective_date", "end_date",
                          as_of, "premise_id", cols)


def active_meter(meters: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    """Per premise, the latest-installed meter that is active (NULL is not) and
    not removed before ``as_of``."""
    candidates = meters.filter((F.col("is_active") == F.lit(True)) & unexpired("removal_date", as_of))
    return latest_per_key(candidates, ["premise_id"], ["install_date", "meter_id"],
                          ["meter_id", "meter_number", "meter_type", "install_date", "updated_at"])


def primary_contacts(contacts: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    """Per customer, the current primary email (with its verified flag) and the
    current primary phone, each with its update time, in one aggregation."""
    current = contacts.filter((F.col("is_primary") == F.lit(True)) & unexpired("end_date", as_of)
                              & F.col("contact_type").isin("EMAIL", "PHONE"))

    def pick(kind: str) -> Column:
        version = F.struct("effective_date", "contact_id", "contact_value", "is_verified", "updated_at")
        return F.max(F.when(F.col("contact_type") == kind, version)).alias(kind)

    best = current.groupBy("customer_id").agg(pick("EMAIL"), pick("PHONE"))
    return best.select(
        "customer_id",
        F.col("EMAIL.contact_value").alias("email_address"),
        F.col("EMAIL.is_verified").alias("email_verified"),
        F.col("EMAIL.updated_at").alias("email_updated_at"),
        F.col("PHONE.contact_value").alias("phone_number"),
        F.col("PHONE.updated_at").alias("phone_updated_at"),
    )


def mailing_address(contacts: DataFrame, as_of: str | date = AS_OF) -> DataFrame:
    """Per customer, the best unexpired mailing-address contact: primary first
    (TRUE, then FALSE, then NULL), then latest start, then greatest id; the
    value trimmed of surrounding whitespace, NULL when nothing is left."""
    candidates = contacts.filter((F.col("contact_type") == "MAILING_ADDRESS") & unexpired("end_date", as_of))
    primary_rank = F.when(F.col("is_primary") == F.lit(True), 2).when(F.col("is_primary") == F.lit(False), 1).otherwise(0)
    best = latest_per_key(candidates, ["customer_id"], [primary_rank, "effective_date", "contact_id"],
                          ["contact_id", "contact_value"])
    value = F.regexp_replace("contact_value", r"\A\s+|\s+\z", "")
    return best.select("customer_id", "contact_id",
                       F.when(F.length(value) > 0, value).alias("mailing_address"))
