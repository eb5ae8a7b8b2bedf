"""Writers for target and control tables.

Parquet has no MERGE, so a merged table is computed as a DataFrame and then
written. Two rules keep writes safe: a job never overwrites a path it is
reading in the same plan (the merged result is materialised first, which cuts
its lineage), and partitioned tables are rewritten with dynamic partition
overwrite so only the partitions a run touched are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", spread_key: str | None = None,
                files_per_partition: int | None = None, replace_all: bool = False,
                last: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Persist a target or control table as Parquet.

    With ``partition_by`` and mode ``overwrite`` only the partitions present in
    ``df`` are replaced (dynamic partition overwrite); other partitions stay.
    With ``spread_key``, rows are first shuffled on the partition columns plus
    a hash of the key modulo ``files_per_partition`` (default: one per 16
    shuffle partitions). Each partition is then written by that many tasks:
    a large month is not funnelled into one task, and the table does not get
    one file per task per month. ``replace_all`` replaces every partition
    (static overwrite) instead of only those present in ``df``. ``last`` is
    applied to the rows after they have been dealt to the writing tasks.
    """
    if partition_by and spread_key:
        if not files_per_partition:
            shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            files_per_partition = max(1, shuffle // 16)
        spread = F.pmod(F.xxhash64(F.col(spread_key)), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_by], spread)
    writer = (last(df) if last else df).write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Append or overwrite a relational table through Spark's JDBC writer."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, schema_ddl: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel extract from a relational source, split on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if schema_ddl:
        reader = reader.option("customSchema", schema_ddl)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut a DataFrame's lineage by writing it once as Parquet to a new folder
    in the shared working folder and reading it back.

    The plan runs exactly once (a reliable ``checkpoint()`` without a cache
    would compute it twice), the result survives lost executors, later reads
    prune columns, and the result no longer reads the tables it came from, so
    it may be written back over them.
    """
    from gridload.session import fresh_path
    spark = df.sparkSession
    path = fresh_path(spark, f"_staging/{label}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
