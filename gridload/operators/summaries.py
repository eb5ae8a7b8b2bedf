"""Grouped summaries of rated usage (one pass, map-side combined)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum_or_zero(c: F.Column, dtype: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def billed_by_month_and_plan(validated: DataFrame) -> DataFrame:
    """Per (billing_month, rate_plan) as stored: rows, accepted, rejected, and
    kWh and calculated billed totals over accepted rows."""
    acc = F.col("accepted")
    return validated.groupBy("billing_month", "rate_plan").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(acc).alias("accepted"),
        F.count_if(~acc).alias("rejected"),
        _sum_or_zero(F.when(acc, F.col("kwh_usage")), "decimal(22,3)").alias("kwh"),
        _sum_or_zero(F.when(acc, F.col("calc_total_billed")), "decimal(22,2)").alias("billed"),
    )


def usage_month_summary(validated: DataFrame) -> DataFrame:
    """Per billing month: rows by class (invalid, estimated, corrected,
    boundary, normal; first match wins), valid kWh, calculated and source
    billed totals over accepted rows."""
    klass = (F.when(~F.col("accepted"), "invalid")
             .when(F.col("usage_quality_status") == "ESTIMATED", "estimated")
             .when(F.col("usage_quality_status") == "CORRECTED", "corrected")
             .when(F.col("kwh_usage") == 0, "boundary")
             .otherwise("normal"))
    acc = F.col("accepted")
    tagged = validated.withColumn("_class", klass)
    return tagged.groupBy("billing_month").agg(
        *[F.count_if(F.col("_class") == k).alias(k) for k in
          ("normal", "boundary", "invalid", "corrected", "estimated")],
        F.count(F.lit(1)).alias("total_rows"),
        _sum_or_zero(F.when(acc, F.col("kwh_usage")), "decimal(22,3)").alias("valid_kwh"),
        _sum_or_zero(F.when(acc, F.col("calc_total_billed")), "decimal(22,2)").alias("calc_billed"),
        _sum_or_zero(F.when(acc, F.col("total_billed")), "decimal(22,2)").alias("source_billed"),
    )
