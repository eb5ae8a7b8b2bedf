"""Code-table lookups. The code table is small and does not grow with the
data, so it is broadcast behind a bounded size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.joins import bounded_broadcast


def code_labels(codes: DataFrame, domains: Sequence[str]) -> DataFrame:
    """(domain, code) -> label, active or not; when a (domain, code) appears
    more than once the row with the greatest code_value_id wins."""
    return (codes.filter(F.col("domain").isin(*domains))
            .groupBy("domain", "code")
            .agg(F.max_by("code_label", "code_value_id").alias("code_label")))


def lookup_labels(df: DataFrame, codes: DataFrame,
                  lookups: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add one label column per (code column, domain, output name).

    Codes match exactly; an unknown code gives NULL and never drops the row.
    """
    labels = bounded_broadcast(code_labels(codes, [d for _, d, _ in lookups]))
    out = df
    for code_col, domain, name in lookups:
        side = labels.filter(F.col("domain") == domain).select(
            F.col("code").alias(f"_code_{name}"), F.col("code_label").alias(name))
        out = out.join(side, out[code_col] == side[f"_code_{name}"], "left").drop(f"_code_{name}")
    return out
