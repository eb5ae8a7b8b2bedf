"""Rule catalogues with actions: reject, warn, set to NULL, or fill a default.

Reject rules work as in ``validation`` (first failure wins). The other rules
never reject. Each failing rule adds its code to the row's ``warnings`` array,
and set-NULL and default rules also correct their column in the same
projection. A per-warning table, one row per (key, warning), is an ``explode``
of that array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import full_match, is_blank
from gridload.operators.validation import Rule, tag_first_failure

REJECT, WARN, SET_NULL, DEFAULT = "REJECT", "WARN", "SET_NULL", "DEFAULT"


@dataclass(frozen=True)
class CatalogueRule:
    code: str
    fails: Column
    action: str = REJECT
    message: str = ""
    columns: tuple[str, ...] = ()
    default: Column | None = None


def apply_catalogue(df: DataFrame, rules: Sequence[CatalogueRule]) -> DataFrame:
    """Tag rows with error_code/accepted (reject rules) and ``warnings``
    (codes of the other failing rules), applying set-NULL and default fixes.
    Predicates see the values as they arrived."""
    rejects = [Rule(r.code, r.fails, r.message or r.code) for r in rules if r.action == REJECT]
    others = [r for r in rules if r.action != REJECT]
    flags = [F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.code)) for r in others]
    out = df.withColumn("warnings", F.filter(F.array(*flags), lambda w: w.isNotNull()) if flags
                        else F.array().cast("array<string>"))
    fixes: dict[str, Column] = {}
    for r in others:
        if r.action in (SET_NULL, DEFAULT):
            failing = F.coalesce(r.fails, F.lit(False))
            for c in r.columns:
                fixed = F.lit(None) if r.action == SET_NULL else r.default
                fixes[c] = F.when(failing, fixed.cast(dict(df.dtypes)[c])).otherwise(fixes.get(c, F.col(c)))
    out = out.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in out.columns])
    return tag_first_failure(out, rejects)


def warning_rows(tagged: DataFrame, key: str) -> DataFrame:
    """One row per (key, warning code)."""
    return tagged.select(key, F.explode("warnings").alias("warning"))


# Two-letter codes of the 50 US states and the District of Columbia.
US_STATES = ("AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
             "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM",
             "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA",
             "WV", "WI", "WY")
PREMISE_TYPES = ("RESIDENTIAL", "COMMERCIAL", "INDUSTRIAL")


def premise_rules() -> list[CatalogueRule]:
    """The specification's service-premise rules, on the current columns."""
    c = F.col
    lat, lon = c("geo_latitude"), c("geo_longitude")
    return [
        CatalogueRule("VAL-PREM-001", ~F.coalesce(c("premise_type").isin(*PREMISE_TYPES), F.lit(False)),
                      message="Premise type must be RESIDENTIAL, COMMERCIAL or INDUSTRIAL"),
        CatalogueRule("VAL-PREM-002", is_blank("address_line1"), message="Address line 1 is required"),
        CatalogueRule("VAL-PREM-003", is_blank("city"), message="City is required"),
        CatalogueRule("VAL-PREM-004", ~F.coalesce(c("state_code").isin(*US_STATES), F.lit(False)),
                      message="State must be a two-letter US state code"),
        CatalogueRule("VAL-PREM-005", ~F.coalesce(full_match("zip_code", "[0-9]{5}(?:-[0-9]{4})?"), F.lit(False)),
                      message="Zip code must be five digits, optionally followed by '-' and four digits"),
        CatalogueRule("VAL-PREM-006", (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), SET_NULL,
                      "Coordinates out of range", ("geo_latitude", "geo_longitude")),
    ]


def usage_rules() -> list[CatalogueRule]:
    """The specification's usage rules, on the billing system's own figures.
    A missing month, end date, day count or quantity fails; a missing demand
    or charge passes. A total that does not add up only warns."""
    c = F.col

    def unless(passes: Column) -> Column:
        return ~F.coalesce(passes, F.lit(False))

    return [
        CatalogueRule("VAL-USAGE-002", c("bill_start_date").isNull(), message="Bill start date is required"),
        CatalogueRule("VAL-USAGE-007", is_blank("rate_plan"), message="Rate plan is required"),
        CatalogueRule("VAL-USAGE-001", unless(full_match("billing_month", "[0-9]{4}-(?:0[1-9]|1[0-2])")),
                      message="Billing month must be YYYY-MM"),
        CatalogueRule("VAL-USAGE-004", unless(c("billing_days").between(1, 31)),
                      message="Billing days must be 1 to 31"),
        CatalogueRule("VAL-USAGE-005", unless(c("kwh_usage") >= 0), message="Usage must not be negative"),
        CatalogueRule("VAL-USAGE-006", c("peak_demand_kw") < 0, message="Demand must not be negative"),
        CatalogueRule("VAL-USAGE-008", c("energy_charge") < 0, message="Energy charge must not be negative"),
        CatalogueRule("VAL-USAGE-009", c("tax_amount") < 0, message="Tax must not be negative"),
        CatalogueRule("VAL-USAGE-010", c("total_billed") < 0, message="Total must not be negative"),
        CatalogueRule("VAL-USAGE-003", unless(c("bill_end_date") > c("bill_start_date")),
                      message="Bill must end after it starts"),
        CatalogueRule("VAL-USAGE-011", F.abs("bill_total_variance") > F.lit("0.01").cast("decimal(12,2)"), WARN,
                      "Total differs from subtotal plus tax"),
    ]


NO_PARENT = "VAL-FK-001"


def contact_rules() -> list[CatalogueRule]:
    """Contact rules; ``known_type`` and ``has_parent`` say whether the type
    is a listed code and the customer exists. Malformed emails and phones are
    cleared, not rejected."""
    c = F.col
    email = full_match("contact_value", r"[^@]+@[^@]+\.[^@]+")
    phone = full_match(F.regexp_replace("contact_value", "[^0-9]", ""), "1?[0-9]{10}")
    return [
        CatalogueRule("VAL-CONT-002", ~c("known_type"), message="Unknown contact type"),
        CatalogueRule(NO_PARENT, ~c("has_parent"), message="No such customer"),
        CatalogueRule("VAL-EMAIL-001", (c("contact_type") == "EMAIL") & ~F.coalesce(email, F.lit(False)), SET_NULL,
                      "Malformed email", ("contact_value",)),
        CatalogueRule("VAL-PHONE-001", (c("contact_type") == "PHONE") & ~F.coalesce(phone, F.lit(False)), SET_NULL,
                      "Phone without ten digits", ("contact_value",)),
    ]


def billing_rules() -> list[CatalogueRule]:
    """Billing-account rules, with ``known_type`` for the billing cycle."""
    return [
        CatalogueRule("VAL-BA-001", is_blank("billing_account_nbr"), message="Billing account number is required"),
        CatalogueRule("VAL-BA-002", ~F.col("known_type"), message="Unknown billing cycle"),
        CatalogueRule(NO_PARENT, ~F.col("has_parent"), message="No such energy account"),
    ]


def meter_rules() -> list[CatalogueRule]:
    """Meter rules over meters with their register data; a missing or
    impossible multiplier becomes 1."""
    c = F.col
    return [
        CatalogueRule("VAL-MTR-001", is_blank("meter_number"), message="Meter number is required"),
        CatalogueRule("VAL-MTR-004", ~F.coalesce(c("kwh_dial_count") > 0, F.lit(False)),
                      message="Dial count must be above 0"),
        CatalogueRule("VAL-MTR-002", ~c("known_type"), message="Unknown meter type"),
        CatalogueRule(NO_PARENT, ~c("has_parent"), message="No such premise"),
        CatalogueRule("VAL-MTR-003", ~F.coalesce(c("multiplier") > 0, F.lit(False)), DEFAULT,
                      "Multiplier must be above 0", ("multiplier",), F.lit(1)),
    ]
