"""Per-row usage variance: meter readings against billed kWh and the
billing system's total against an independently computed expected bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.joins import bounded_broadcast


def usage_variance(usage: DataFrame, rates: DataFrame, multiplier: int = 1) -> DataFrame:
    """Expected = round(round(F + E + D, 2) x (1 + T), 2) with missing rates
    read as 0; grade by first match: negative kWh, negative kW, end on or
    before start, unknown tariff, reading mismatch over 0.001 kWh, else PASS."""
    # One tariff per plan code even if the code table repeats a plan.
    per_plan = rates.groupBy("rate_plan").agg(
        F.max(F.struct("fixed_rate", "energy_rate_per_kwh", "demand_rate_per_kw", "tax_rate")).alias("r"))
    side = bounded_broadcast(per_plan.select(F.col("rate_plan").alias("_plan"), "r", F.lit(True).alias("_known")))
    j = usage.join(side, usage["rate_plan"] == side["_plan"], "left")
    zero = F.lit(0)
    fixed = F.round(F.coalesce(F.col("r.fixed_rate"), zero), 2)
    energy = F.round(F.col("kwh_usage") * F.coalesce(F.col("r.energy_rate_per_kwh"), zero), 2)
    demand = F.round(F.coalesce(F.col("peak_demand_kw"), zero) * F.coalesce(F.col("r.demand_rate_per_kw"), zero), 2)
    tax = F.coalesce(F.col("r.tax_rate"), zero)
    expected = F.round(F.round(fixed + energy + demand, 2) * (F.lit(1) + tax), 2)
    reading = ((F.col("curr_meter_reading") - F.col("prev_meter_reading")) * multiplier).try_cast("decimal(13,3)")
    mismatch = F.when(F.abs(reading - F.col("kwh_usage")) > F.lit(0.001), "Y").otherwise("N")
    grade = (F.when(F.col("kwh_usage") < 0, "FAIL_NEG_KWH")
             .when(F.col("peak_demand_kw") < 0, "FAIL_NEG_KW")
             .when(F.col("bill_end_date") <= F.col("bill_start_date"), "FAIL_DATE_ORDER")
             .when(F.col("_known").isNull(), "FAIL_UNKNOWN_RATE")
             .when(mismatch == "Y", "WARN_KWH_MISMATCH")
             .otherwise("PASS"))
    return j.select(
        "usage_id",
        (F.datediff("bill_end_date", "bill_start_date") + 1).cast("int").alias("billing_days_calc"),
        reading.alias("reading_kwh"), mismatch.alias("mismatch"),
        (F.col("total_billed") - expected).cast("decimal(14,2)").alias("bill_variance"),
        grade.alias("grade"))
