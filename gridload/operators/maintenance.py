"""Meter-pair audits and repairs, billing calendars, rate-plan assignment,
hash samples, monthly cohort audits and arrival profiles."""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.functions.hashing import md5_prefix_int
from gridload.operators.merge import update_where
from gridload.operators.sequence import sequence_number

def _true() -> F.Column:
    return F.lit(True)


def _active(meters: DataFrame) -> DataFrame:
    return meters.where(F.col("is_active") == _true())


def active_meter_stats(meters: DataFrame) -> DataFrame:
    """Per premise: number of active meters and their latest install date."""
    return _active(meters).groupBy("premise_id").agg(
        F.count(F.lit(1)).alias("active_meters"), F.max("install_date").alias("_last_install"))


def meter_pair_audit(meters: DataFrame, premises: DataFrame) -> DataFrame:
    """MISSING_REPLACEMENT: removed meters (inactive with a removal date)
    whose premise has no active meter installed on or after the removal.
    ZERO_ACTIVE: open premises without an active meter. MULTIPLE_ACTIVE:
    premises with more than one active meter.

    "Installed on or after the removal" only needs the premise's latest
    active install date, so the range condition becomes an equi-join against
    a per-premise aggregate."""
    stats = active_meter_stats(meters)
    removed = meters.where((F.col("is_active") == F.lit(False)) & F.col("removal_date").isNotNull()) \
        .select("premise_id", "meter_id", "removal_date")
    missing = (removed.join(stats, "premise_id", "left")
               .where(F.col("_last_install").isNull() | (F.col("_last_install") < F.col("removal_date")))
               .select(F.lit("MISSING_REPLACEMENT").alias("issue"), "premise_id", "meter_id",
                       F.coalesce("active_meters", F.lit(0)).cast("bigint").alias("active_meters")))
    open_premises = premises.where(F.col("end_date").isNull()).select("premise_id").distinct()
    zero = (open_premises.join(stats, "premise_id", "left_anti")
            .select(F.lit("ZERO_ACTIVE").alias("issue"), "premise_id", F.lit(None).cast("string").alias("meter_id"),
                    F.lit(0).cast("bigint").alias("active_meters")))
    multiple = (stats.where(F.col("active_meters") > 1)
                .select(F.lit("MULTIPLE_ACTIVE").alias("issue"), "premise_id",
                        F.lit(None).cast("string").alias("meter_id"), F.col("active_meters").cast("bigint")))
    return missing.unionByName(zero).unionByName(multiple)


def padded(number: str, width: int) -> Column:
    """The number with leading zeros up to ``width`` digits; longer numbers stay whole."""
    digits = F.col(number).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def replace_meters(audit: DataFrame, meters: DataFrame, premises: DataFrame,
                   id_prefix: str = "MTR-R-", number_prefix: str = "M-R-",
                   meter_type: str = "AMI") -> DataFrame:
    """New numbered replacement meters for open premises whose removed meter
    was never replaced; install date = the latest such removal. Returns the
    added rows only."""
    missing = audit.where(F.col("issue") == "MISSING_REPLACEMENT").select("premise_id", "meter_id")
    removals = missing.join(meters.select("meter_id", "removal_date"), "meter_id") \
        .groupBy("premise_id").agg(F.max("removal_date").alias("install_date"))
    open_premises = premises.where(F.col("end_date").isNull()).select("premise_id").distinct()
    todo = removals.join(open_premises, "premise_id", "left_semi")
    numbered = sequence_number(todo, ["premise_id"])
    return numbered.select(
        F.concat(F.lit(id_prefix), padded("seq", 6)).alias("meter_id"),
        "premise_id",
        F.concat(F.lit(number_prefix), padded("seq", 8)).alias("meter_number"),
        F.lit(meter_type).alias("meter_type"),
        "install_date",
        F.lit(None).cast("date").alias("removal_date"),
        F.lit(True).alias("is_active"))


def billable_combinations(accounts: DataFrame, premises: DataFrame, meters: DataFrame) -> DataFrame:
    """ACTIVE accounts x their open premises x those premises' active meters."""
    acct = accounts.where(F.col("account_status") == "ACTIVE").select("energy_account_id")
    prem = premises.where(F.col("end_date").isNull()).select("energy_account_id", "premise_id")
    mtr = _active(meters).select("premise_id", "meter_id")
    return acct.join(prem, "energy_account_id").join(mtr, "premise_id")


def billing_worklist(accounts: DataFrame, premises: DataFrame, meters: DataFrame,
                     usage: DataFrame, months: Sequence[str]) -> DataFrame:
    """Billable combinations for each month (first day, last day, day count),
    less (account, month) pairs already present in usage."""
    combos = billable_combinations(accounts, premises, meters)
    per_month = combos.withColumn("billing_month", F.explode(F.array(*[F.lit(m) for m in months])))
    billed = usage.where(F.col("billing_month").isin(*months)) \
        .groupBy("energy_account_id", "billing_month").agg(F.lit(1).alias("_b")).drop("_b")
    todo = per_month.join(billed, ["energy_account_id", "billing_month"], "left_anti")
    start = F.to_date(F.concat(F.col("billing_month"), F.lit("-01")))
    return todo.select("energy_account_id", "premise_id", "meter_id", "billing_month",
                       start.alias("bill_start_date"), F.last_day(start).alias("bill_end_date"),
                       F.dayofmonth(F.last_day(start)).alias("billing_days"))


def assign_rate_plans(accounts: DataFrame, plans_by_class: dict[str, Sequence[str]],
                      default: str) -> DataFrame:
    """Rate plan per account: the class's plan list indexed by the first
    8 hex digits of MD5(account id) modulo the list length; unknown classes
    get ``default``. The class table is a literal map inside the expression."""
    plans = F.create_map(*[x for cls, ps in sorted(plans_by_class.items())
                           for x in (F.lit(cls), F.array(*[F.lit(p) for p in ps]))])
    options = F.try_element_at(plans, F.col("rate_class"))
    h = md5_prefix_int(F.col("energy_account_id"), 8)
    pick = F.element_at(options, (F.pmod(h, F.size(options)) + 1).cast("int"))
    return accounts.select("energy_account_id", "rate_class",
                           F.when(options.isNull(), F.lit(default)).otherwise(pick).alias("rate_plan"))


def hash_sample(df: DataFrame, key: str, salt: str, modulus: int, hex_digits: int = 15) -> DataFrame:
    """Repeatable salted sample: rows whose MD5(key ':' salt) prefix is 0 mod ``modulus``."""
    h = md5_prefix_int(F.concat(F.col(key), F.lit(":" + salt)), hex_digits)
    return df.select(key, h.alias("h")).where(F.pmod(F.col("h"), F.lit(modulus)) == 0)


def cohort_classes(usage: DataFrame, accounts: DataFrame, premises: DataFrame,
                   meters: DataFrame, month: str) -> DataFrame:
    """Tag one month's usage rows PROTECTED (corrections), IN_COHORT (account
    has a billable combination) or STRAY."""
    cohort = billable_combinations(accounts, premises, meters).select("energy_account_id").distinct() \
        .withColumn("_in", F.lit(True))
    rows = usage.where(F.col("billing_month") == month)
    tagged = rows.join(cohort, "energy_account_id", "left")
    klass = (F.when(F.col("is_correction") == _true(), "PROTECTED")
             .when(F.col("_in").isNotNull(), "IN_COHORT").otherwise("STRAY"))
    return tagged.withColumn("row_class", klass).drop("_in")


def cohort_audit(classed: DataFrame) -> DataFrame:
    """Per class: rows, distinct accounts, kWh and usage ids repeated within
    the class. Usage ids are counted per class first (map-side combined)."""
    per_id = classed.groupBy("row_class", "usage_id").agg(F.count(F.lit(1)).alias("_n"))
    dups = per_id.groupBy("row_class").agg(F.count_if((F.col("_n") > 1) & F.col("usage_id").isNotNull())
                                           .alias("duplicate_keys"))
    totals = classed.groupBy("row_class").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("energy_account_id").alias("accounts"),
        F.coalesce(F.sum("kwh_usage"), F.lit(0)).cast("decimal(22,3)").alias("kwh"))
    return totals.join(dups, "row_class").select("row_class", "rows", "accounts", "kwh", "duplicate_keys")


def purge_strays(usage: DataFrame, accounts: DataFrame, premises: DataFrame,
                 meters: DataFrame, month: str) -> DataFrame:
    """The usage table without the month's STRAY rows (repeats and values of
    every other row kept). Rows of other months bypass the cohort join."""
    others = usage.where(~F.coalesce(F.col("billing_month") == month, F.lit(False)))
    kept = cohort_classes(usage, accounts, premises, meters, month).where(F.col("row_class") != "STRAY") \
        .drop("row_class")
    return others.unionByName(kept)


def arrival_profile(usage: DataFrame) -> DataFrame:
    """Rows, distinct usage ids, doubled rows and distinct months per UTC
    creation minute; a double load shows up as doubled > 0."""
    minute = F.date_trunc("minute", F.col("created_at")).alias("minute")
    return usage.groupBy(minute).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("usage_id").alias("keys"),
        F.count_distinct("billing_month").alias("months")) \
        .select("minute", "rows", "keys", (F.col("rows") - F.col("keys")).alias("doubled"), "months")


def hash_lowest(df: DataFrame, key: str, salt: str, n: int, hex_digits: int = 15) -> DataFrame:
    """Repeatable sample of the ``n`` rows with the lowest salted hash of
    ``key`` (ties by key). A top-n: each task keeps its own n best before the
    final merge, so no task sees more than n rows per input partition."""
    h = md5_prefix_int(F.concat(F.col(key), F.lit(":" + salt)), hex_digits)
    return df.select(key, h.alias("h")).orderBy("h", key).limit(n)


def analog_premises(meters: DataFrame, premises: DataFrame) -> DataFrame:
    """Open premises with an active meter that is analog or of unknown type."""
    old = _active(meters).where(F.coalesce(F.col("meter_type") == "ANALOG", F.lit(True))).select("premise_id")
    return premises.where(F.col("end_date").isNull()).join(old, "premise_id", "left_semi").select("premise_id").distinct()


def last_number(ids: DataFrame, key: str, prefix: str) -> int:
    """The greatest number in stored ids made of ``prefix`` and digits, 0 without any."""
    digits = F.regexp_extract(key, f"^{re.escape(prefix)}([0-9]+)$", 1)
    return int(ids.agg(F.max(digits.try_cast("decimal(38,0)"))).first()[0] or 0)


def swap_meters(meters: DataFrame, premise_ids: DataFrame, as_of: str, id_prefix: str = "MTR-S-",
                number_prefix: str = "M-S-", meter_type: str = "AMI", digits: tuple[int, int] = (6, 8)) -> DataFrame:
    """Meter swaps for the given premises: every active meter of those premises is
    retired (inactive, removed on ``as_of``) in one conditional update, and each
    premise gets one new active meter installed on ``as_of``.

    New meters are numbered by premise id, on from the greatest number stored under
    ``id_prefix``, so swaps in a row never repeat an id; ``digits`` holds the least
    widths of numbers in meter ids and meter numbers. Returns the whole meter table
    after the swap, with ``action``: RETIRED, ADDED or NULL."""
    targets = premise_ids.select("premise_id").distinct()
    flagged = meters.join(targets.withColumn("_swap", F.lit(True)), "premise_id", "left")
    swapping = F.coalesce(F.col("_swap") & F.col("is_active"), F.lit(False))
    day = F.lit(as_of).cast("date")
    retired = update_where(flagged.withColumn("action", F.when(swapping, "RETIRED")), F.col("action") == "RETIRED",
                           {"is_active": F.lit(False), "removal_date": day})
    number = F.col("seq") + F.lit(last_number(meters, "meter_id", id_prefix)).cast("decimal(38,0)")
    numbered = sequence_number(targets, ["premise_id"]).withColumn("seq", number.cast("string"))
    added = numbered.select(
        F.concat(F.lit(id_prefix), padded("seq", digits[0])).alias("meter_id"),
        "premise_id",
        F.concat(F.lit(number_prefix), padded("seq", digits[1])).alias("meter_number"),
        F.lit(meter_type).alias("meter_type"), day.alias("install_date"),
        F.lit(None).cast("date").alias("removal_date"), F.lit(True).alias("is_active"), F.lit("ADDED").alias("action"))
    return retired.select(*meters.columns, "action").unionByName(added, allowMissingColumns=True)
