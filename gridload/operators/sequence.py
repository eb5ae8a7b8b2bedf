"""Consecutive numbering of a whole DataFrame without a single-task window.

A global ``row_number()`` with no partitioning pulls every row into one
task. Instead rows are range-partitioned on the ordering, numbered within
each partition, and shifted by the row counts of the partitions before them
(one small aggregate with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridload.sources.sinks import materialize


def sequence_number(df: DataFrame, order: Sequence[str], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ascending, binary order
    for strings). Equal keys always share a range partition, so the result is
    exact; the ranged input is written once so both uses see the same split."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "sequence")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_part", "_local", "_offset")
