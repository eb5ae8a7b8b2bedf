"""Code translation, combined status and contact standardisation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import full_match, title_case

# Raw account status codes (after trimming and upper-casing) and the canonical
# status each maps to.
ACCOUNT_STATUS_CODES = {
    "ACT": "ACTIVE", "ACTIVE": "ACTIVE",
    "INA": "INACTIVE", "INACTIVE": "INACTIVE",
    "PND": "PENDING", "PENDING": "PENDING",
    "CLO": "CLOSED", "CLOSED": "CLOSED",
    "SUS": "INACTIVE", "DIS": "INACTIVE",
}


def translate_codes(df: DataFrame, column: str, mapping: dict[str, str], error_code: str) -> DataFrame:
    """Trim, upper-case and map ``column`` to canonical codes.

    Adds canonical_status, is_active (1 for ACTIVE) and error_code; unknown,
    blank or NULL codes give NULL status and flag and the error code. The
    mapping is a literal map expression, evaluated inside code generation.
    """
    lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    canonical = F.try_element_at(lookup, F.upper(F.regexp_replace(F.col(column), r"^\s+|\s+$", "")))
    return (df.withColumn("canonical_status", canonical)
            .withColumn("is_active", F.when(canonical.isNull(), F.lit(None).cast("int"))
                        .when(canonical == "ACTIVE", 1).otherwise(0))
            .withColumn("error_code", F.when(canonical.isNull(), F.lit(error_code))))


def combined_status(accounts: DataFrame, customers: DataFrame, as_of: str | date) -> DataFrame:
    """One status per account from account and customer statuses, compared
    as stored: CLOSED over INACTIVE over PENDING (customer only) over ACTIVE,
    plus a multi-source active flag."""
    cust = customers.select("customer_id", F.col("account_status").alias("customer_status"))
    acct = accounts.select("energy_account_id", "customer_id", "account_status", "close_date")
    joined = acct.join(cust, "customer_id", "inner")
    c, a = F.col("customer_status"), F.col("account_status")
    closed = c.isin("CLO", "CLOSED") | a.isin("CLO", "CLOSED")
    inactive = c.isin("INA", "INACTIVE", "SUS", "DIS") | a.isin("INA", "INACTIVE", "SUS", "DIS")
    status = (F.when(F.coalesce(closed, F.lit(False)), "CLOSED")
              .when(F.coalesce(inactive, F.lit(False)), "INACTIVE")
              .when(F.coalesce(c.isin("PND", "PENDING"), F.lit(False)), "PENDING")
              .otherwise("ACTIVE"))
    ended = F.coalesce(F.col("close_date") < F.lit(str(as_of)).cast("date"), F.lit(False))
    customer_live = F.coalesce(c.isin("ACT", "ACTIVE", "PND", "PENDING"), F.lit(False))
    return joined.select("energy_account_id", "customer_status", "account_status",
                         status.alias("combined_status"),
                         F.when(ended | ~customer_live, 0).otherwise(1).alias("is_active"))


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"


def standardize_contacts(contacts: DataFrame) -> DataFrame:
    """Lower-cased valid emails and E.164 phones; an invalid value becomes
    NULL with a warning. Other contact types are copied unchanged."""
    kind, value = F.col("contact_type"), F.col("contact_value")
    email = F.lower(F.regexp_replace(value, r"\A\s+|\s+\z", ""))
    email_ok = F.coalesce(full_match(email, EMAIL_PATTERN), F.lit(False))
    digits = F.regexp_replace(value, r"[^0-9]", "")
    phone = (F.when(F.length(digits) == 10, F.concat(F.lit("+1"), digits))
             .when((F.length(digits) == 11) & digits.startswith("1"), F.concat(F.lit("+"), digits)))
    standardized = (F.when(kind == "EMAIL", F.when(email_ok, email))
                    .when(kind == "PHONE", phone)
                    .otherwise(value))
    warning = (F.when((kind == "EMAIL") & ~email_ok, "INVALID_EMAIL")
               .when((kind == "PHONE") & phone.isNull(), "INVALID_PHONE"))
    return contacts.select("contact_id", "contact_type", standardized.alias("standardized_value"),
                           warning.alias("warning"))


def yn_flag(c: str) -> F.Column:
    """'Y' -> 1 and 'N' -> 0 in any case and spacing; anything else (NULL
    included) -> 0, the documented default."""
    v = F.upper(F.trim(F.col(c)))
    return F.when(v == "Y", 1).otherwise(0)


def standardize_names(df: DataFrame, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """First and last name in title case, and ``full_name`` of the form 'Last, First'
    (NULL when either is missing)."""
    named = df.withColumns({first: title_case(first), last: title_case(last)})
    return named.withColumn("full_name", F.concat(F.col(last), F.lit(", "), F.col(first)))
