"""Reconciliation of sources against targets and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.rows import side_by_side

MEASURES = (  # metric, source column, target column, tolerance per target row
    ("KWH_USAGE", "kwh_usage", "kwh_usage", "0.001"),
    ("KWH_EFFECTIVE", "kwh_effective", "kwh_effective", "0.001"),
    ("PEAK_DEMAND_KW", "peak_demand_kw", "peak_demand_kw", "0.001"),
    ("FIXED", "calc_fixed_charge", "fixed_charge", "0.01"),
    ("ENERGY", "calc_energy_charge", "energy_charge", "0.01"),
    ("DEMAND", "calc_demand_charge", "demand_charge", "0.01"),
    ("TOTAL", "calc_total_billed", "total_billed", "0.01"),
)
D = "decimal(24,3)"


def _month_measures(df: DataFrame, side: str, col_index: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).cast(D).alias(f"{side}_ROW_COUNT")]
    for m in MEASURES:
        aggs.append(F.coalesce(F.sum(m[col_index]), F.lit(0)).cast(D).alias(f"{side}_{m[0]}"))
    return df.groupBy("billing_month").agg(*aggs)


def reconcile_measures(source: DataFrame, target: DataFrame, late_rejects: DataFrame) -> DataFrame:
    """Per billing month and metric: source and target values, variance,
    tolerance (0 for counts; 0.001 x target rows for kWh and kW; 0.01 x
    target rows for money) and status. A count gap passes when it equals the
    month's rows rejected after validation (``late_rejects``: billing_month
    per rejected row)."""
    src = _month_measures(source, "s", 1)
    tgt = _month_measures(target, "t", 2)
    late = late_rejects.groupBy("billing_month").agg(F.count(F.lit(1)).alias("_late"))
    both = src.join(tgt, "billing_month", "full_outer").join(late, "billing_month", "left")
    metrics = ["ROW_COUNT"] + [m[0] for m in MEASURES]
    tol_of = {"ROW_COUNT": "0"} | {m[0]: m[3] for m in MEASURES}
    stack = ", ".join(f"'{m}', `s_{m}`, `t_{m}`, CAST({tol_of[m]} AS DECIMAL(10,3))" for m in metrics)
    long = both.selectExpr("billing_month", "coalesce(`t_ROW_COUNT`, 0) as _rows", "coalesce(_late, 0) as _late",
                           f"stack({len(metrics)}, {stack}) as (metric, source_value, target_value, _per_row)")
    s = F.coalesce(F.col("source_value"), F.lit(0)).cast(D)
    t = F.coalesce(F.col("target_value"), F.lit(0)).cast(D)
    variance = (s - t).cast(D)
    tolerance = (F.col("_per_row") * F.col("_rows")).cast(D)
    ok = (F.abs(variance) <= tolerance) | ((F.col("metric") == "ROW_COUNT") & (variance == F.col("_late")))
    return long.select("billing_month", "metric", s.alias("source_value"), t.alias("target_value"),
                       variance.alias("variance"), tolerance.alias("tolerance"),
                       F.when(ok, "PASS").otherwise("FAIL").alias("status"))


def reject_rate_gate(validated: DataFrame, step_name: str, threshold_pct: float) -> DataFrame:
    """Per step: rows read and rejected, reject percentage (6 places, 0 when
    nothing was read) and PASS or FAIL against the threshold."""
    agg = validated.agg(F.count(F.lit(1)).alias("records_read"),
                        F.count_if(~F.col("accepted")).alias("records_rejected"))
    ratio = F.round((F.col("records_rejected") * 100).cast("decimal(20,0)") / F.col("records_read").cast("decimal(20,0)"), 6)
    pct = F.when(F.col("records_read") == 0, F.lit(0)).otherwise(ratio).cast("decimal(10,6)")
    out = agg.select(F.lit(step_name).alias("step_name"), "records_read", "records_rejected", pct.alias("reject_pct"))
    return out.withColumn("gate_status", F.when(F.col("reject_pct") > threshold_pct, "FAIL").otherwise("PASS"))


def reconcile_delta(changed: DataFrame, actions: DataFrame, entity: str) -> DataFrame:
    """changed = inserted + updated + skipped + rejected, checked."""
    c = changed.agg(F.count(F.lit(1)).alias("changed"), F.count_if(~F.col("accepted")).alias("rejected"))
    a = actions.agg(*[F.count_if(F.col("action") == x).alias(x.lower()) for x in ("INSERT", "UPDATE", "SKIP")])
    both = side_by_side(c, a)
    ok = F.col("changed") == F.col("insert") + F.col("update") + F.col("skip") + F.col("rejected")
    return both.select(F.lit(entity).alias("entity"), "changed", F.col("insert").alias("inserted"),
                       F.col("update").alias("updated"), F.col("skip").alias("skipped"), "rejected",
                       F.when(ok, "PASS").otherwise("FAIL").alias("status"))
