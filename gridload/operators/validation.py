"""Ordered validation rules; the first failing rule wins.

A rule is data: (error code, predicate that is TRUE when the row fails,
message). All rules of a table become one ``when`` chain, evaluated in a
single projection, so validation never adds a scan or a shuffle. Predicates
are wrapped so a NULL comparison counts as passing; rules that care about
NULL test for it explicitly. A bad row never stops the load: it is tagged and
routed to the rejected side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import is_blank


@dataclass(frozen=True)
class Rule:
    code: str
    fails: Column
    message: str


def first_failure(rules: Sequence[Rule]) -> Column:
    """1-based position of the first failing rule, NULL when all pass. The
    predicates are evaluated once per row, in rule order, stopping at the
    first failure."""
    index = None
    for position, rule in enumerate(rules, start=1):
        failing = F.coalesce(rule.fails, F.lit(False))
        index = F.when(failing, position) if index is None else index.when(failing, position)
    return index


def tag_first_failure(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add error_code, error_message (NULL when every rule passes) and accepted.

    The rule chain is evaluated once into a position; code and message are
    looked up from literal arrays by that position."""
    codes = F.array(*[F.lit(r.code) for r in rules])
    messages = F.array(*[F.lit(r.message) for r in rules])
    position = F.col("_rule")
    with_rule = df.withColumn("_rule", first_failure(rules))
    return with_rule.withColumns({
        "error_code": F.try_element_at(codes, position),
        "error_message": F.try_element_at(messages, position),
        "accepted": position.isNull(),
    }).drop("_rule")


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a tagged DataFrame; every row is in
    exactly one, because ``accepted`` is never NULL."""
    return tagged.filter(F.col("accepted")), tagged.filter(~F.col("accepted"))


def _blank(c: str, code: str, what: str) -> Rule:
    return Rule(code, is_blank(c), f"{what} is required")


def _not_in(c: str, allowed: Sequence[str], code: str, what: str) -> Rule:
    return Rule(code, ~F.col(c).isin(*allowed), f"{what} must be one of {', '.join(allowed)}")


CUSTOMER_STATUSES = ("ACTIVE", "INACTIVE", "PENDING", "CLOSED")
CUSTOMER_TYPES = ("RESIDENTIAL", "COMMERCIAL", "INDUSTRIAL")
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED", "PENDING")


def customer_rules() -> list[Rule]:
    return [
        _blank("customer_id", "CUST_MISSING_ID", "Customer id"),
        _blank("first_name", "CUST_MISSING_FIRSTNAME", "First name"),
        _blank("last_name", "CUST_MISSING_LASTNAME", "Last name"),
        _blank("full_name_normalized", "CUST_MISSING_FULLNAME", "Normalised full name"),
        _blank("customer_status", "CUST_MISSING_STATUS", "Customer status"),
        _not_in("customer_status", CUSTOMER_STATUSES, "CUST_INVALID_STATUS", "Customer status"),
        _blank("customer_type", "CUST_MISSING_TYPE", "Customer type"),
        _not_in("customer_type", CUSTOMER_TYPES, "CUST_INVALID_TYPE", "Customer type"),
    ]


def account_rules() -> list[Rule]:
    return [
        _blank("energy_account_id", "ACCT_MISSING_ID", "Energy account id"),
        _blank("customer_id", "ACCT_MISSING_CUST_ID", "Customer id"),
        _blank("account_number", "ACCT_MISSING_ACCT_NBR", "Account number"),
        _blank("account_status", "ACCT_MISSING_STATUS", "Account status"),
        _not_in("account_status", ACCOUNT_STATUSES, "ACCT_INVALID_STATUS", "Account status"),
        _blank("rate_class", "ACCT_MISSING_RATE_CLASS", "Rate class"),
        Rule("ACCT_MISSING_OPEN_DATE", F.col("open_date").isNull(), "Open date is required"),
    ]


def usage_rules() -> list[Rule]:
    c = F.col
    return [
        _blank("usage_id", "USG_MISSING_ID", "Usage id"),
        _blank("energy_account_id", "USG_MISSING_EA_ID", "Energy account id"),
        _blank("meter_id", "USG_MISSING_METER_ID", "Meter id"),
        _blank("billing_month", "USG_MISSING_BILLING_MONTH", "Billing month"),
        Rule("USG_MISSING_BILL_START", c("bill_start_date").isNull(), "Bill start date is required"),
        Rule("USG_MISSING_BILL_END", c("bill_end_date").isNull(), "Bill end date is required"),
        Rule("USG_BILL_DATE_INVALID", c("bill_end_date") < c("bill_start_date"),
             "Bill end date is before bill start date"),
        Rule("USG_INVALID_BILLING_DAYS", c("billing_days").isNull() | (c("billing_days") <= 0),
             "Billing days must be positive"),
        Rule("USG_MISSING_KWH", c("kwh_usage").isNull(), "kWh usage is required"),
        Rule("USG_NEGATIVE_KWH", c("kwh_usage") < 0, "kWh usage is negative"),
        Rule("USG_NEGATIVE_KW", c("peak_demand_kw") < 0, "Peak demand kW is negative"),
        _blank("rate_plan", "USG_MISSING_RATE_PLAN", "Rate plan"),
        Rule("USG_MISSING_FIXED_RATE", c("fixed_rate").isNull(), "Rate plan has no fixed rate"),
        Rule("USG_MISSING_ENERGY_RATE", c("energy_rate_per_kwh").isNull(), "Rate plan has no energy rate"),
        Rule("USG_NULL_TOTAL_BILLED", c("calc_total_billed").isNull(), "Calculated total is missing"),
        Rule("USG_NEGATIVE_TOTAL_BILLED", c("calc_total_billed") < 0, "Calculated total is negative"),
    ]


def validate_customers(exported: DataFrame) -> DataFrame:
    """Tag customer_export rows with the first failing CUST_ rule."""
    return tag_first_failure(exported, customer_rules())


def soft_close_accounts(df: DataFrame) -> DataFrame:
    """CLOSED becomes INACTIVE before validation; is_active is 1 only for
    ACTIVE. Rows are never deleted."""
    status = F.when(F.col("account_status") == "CLOSED", F.lit("INACTIVE")).otherwise(F.col("account_status"))
    return df.withColumns({"account_status": status,
                           "is_active": F.when(status == "ACTIVE", 1).otherwise(0)})


def validate_accounts(exported: DataFrame) -> DataFrame:
    """Soft-close, then tag account_export rows with the first ACCT_ rule."""
    return tag_first_failure(soft_close_accounts(exported), account_rules())


def validate_usage(exported: DataFrame) -> DataFrame:
    """Tag rated usage rows with the first of the sixteen USG_ rules."""
    return tag_first_failure(exported, usage_rules())
