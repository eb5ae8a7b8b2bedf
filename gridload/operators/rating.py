"""Tariff parsing and exact-decimal bill rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.joins import bounded_broadcast
from gridload.functions.numbers import dec
from gridload.functions.tariff import json_decimal, parse_attributes
from gridload.sources.tables import spread

RATE_COLUMNS = ("fixed_rate", "energy_rate_per_kwh", "demand_rate_per_kw", "tax_rate")


def tariff_parameters(codes: DataFrame) -> DataFrame:
    """Typed tariff per active RATE_PLAN code (NULL is not active).

    fixed DECIMAL(10,2); energy, demand and tax DECIMAL(10,6). Numbers and
    quoted decimal numbers parse; anything else gives NULL; negatives are kept.
    """
    plans = codes.filter((F.col("domain") == "RATE_PLAN") & (F.col("is_active") == F.lit(True)))
    v = parse_attributes(F.col("attributes"))
    return plans.select(
        F.col("code").alias("rate_plan"),
        json_decimal(v, "fixed", 10, 2).alias("fixed_rate"),
        json_decimal(v, "energy", 10, 6).alias("energy_rate_per_kwh"),
        json_decimal(v, "demand", 10, 6).alias("demand_rate_per_kw"),
        json_decimal(v, "tax", 10, 6).alias("tax_rate"),
    )


def rate_usage(usage: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach rates by exact plan code and compute the charges.

    energy = round(kWh x rate, 2); demand = round(kW x rate, 2), or 0 when
    either is NULL; subtotal = fixed + energy + demand; tax = round(subtotal x
    rate, 2); total = subtotal + tax. Every other NULL propagates. Rounding is
    half up. The tariff table is one row per plan, broadcast behind a size check.
    """
    # Several code rows for one plan must not multiply usage rows.
    per_plan = rates.groupBy("rate_plan").agg(
        *[F.max_by(c, F.struct(*RATE_COLUMNS)).alias(c) for c in RATE_COLUMNS])
    side = bounded_broadcast(per_plan.withColumnRenamed("rate_plan", "_plan"))
    joined = usage.join(side, usage["rate_plan"] == side["_plan"], "left").drop("_plan")
    energy = dec(F.round(F.col("kwh_usage") * F.col("energy_rate_per_kwh"), 2), 12, 2)
    demand = F.coalesce(dec(F.round(F.col("peak_demand_kw") * F.col("demand_rate_per_kw"), 2), 12, 2),
                        F.lit(0).cast("decimal(12,2)"))
    charges = joined.withColumns({"calc_fixed_charge": dec(F.col("fixed_rate"), 12, 2),
                                  "calc_energy_charge": energy, "calc_demand_charge": demand})
    subtotal = charges.withColumn("calc_subtotal", dec(F.col("calc_fixed_charge") + F.col("calc_energy_charge")
                                                       + F.col("calc_demand_charge"), 12, 2))
    taxed = subtotal.withColumn("calc_tax_amount", dec(F.round(F.col("calc_subtotal") * F.col("tax_rate"), 2), 12, 2))
    return taxed.withColumn("calc_total_billed", dec(F.col("calc_subtotal") + F.col("calc_tax_amount"), 12, 2))


def usage_quality_status() -> F.Column:
    """ESTIMATED (read type exactly ESTIMATED) over CORRECTED over ACTUAL."""
    return (F.when(F.col("read_type") == "ESTIMATED", "ESTIMATED")
            .when(F.col("is_correction") == F.lit(True), "CORRECTED")
            .otherwise("ACTUAL"))


USAGE_EXPORT_COLUMNS = (
    "usage_id", "energy_account_id", "premise_id", "meter_id", "billing_month",
    "bill_start_date", "bill_end_date", "billing_days", "kwh_usage", "kwh_effective",
    "peak_demand_kw", "prev_meter_reading", "curr_meter_reading", "read_type", "rate_plan",
    "fixed_rate", "energy_rate_per_kwh", "demand_rate_per_kw", "tax_rate",
    "calc_fixed_charge", "calc_energy_charge", "calc_demand_charge", "calc_subtotal",
    "calc_tax_amount", "calc_total_billed", "usage_quality_status", "is_correction",
    "correction_reason", "created_at", "updated_at")


def usage_export(usage: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One rated row per usage row (repeats kept): effective kWh, rates,
    recalculated charges and quality status. The source's own charge columns
    are not used; ``keep`` carries extra source columns through. Rating is
    the heaviest row-level work (exact decimals), so an under-partitioned
    input is spread over the cores first."""
    rated = rate_usage(spread(usage), tariff_parameters(codes))
    return rated.select(
        *[F.coalesce("kwh_adjusted", "kwh_usage").alias("kwh_effective") if c == "kwh_effective"
          else usage_quality_status().alias(c) if c == "usage_quality_status"
          else F.col(c) for c in USAGE_EXPORT_COLUMNS],
        *keep)
