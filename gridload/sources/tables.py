"""Readers for the source and control tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from gridload.session import apply_job_conf
from gridload.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full extract of a table's declared columns, with fixed types.

    Columns the schema does not declare are never read from storage, and
    timestamps are UTC instants (the session time zone is UTC).
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread(df: DataFrame) -> DataFrame:
    """Give heavy row-level work at least one partition per core.

    A table stored as a few big row groups is read by a few tasks, and all
    row-level work up to the first shuffle would run in them. Only then is it
    round-robin repartitioned to the session's default parallelism; a table
    already split finer (the normal case on a cluster) is returned as is, so
    no shuffle is added. Filters and column pruning still reach the scan.
    Light scans (counts, simple predicates) are not worth a shuffle and do not
    use this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


@dataclass
class SourceTables:
    """Lazily read tables of one source folder; each table is read at most once
    per instance, and each read is a lazy DataFrame (no data is loaded here).
    Rows given in ``given``, by table name, take the place of those in the folder."""

    spark: SparkSession
    base_dir: str
    given: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        apply_job_conf(self.spark)
        self._cache = dict(self.given)

    def with_tables(self, **tables: DataFrame) -> SourceTables:
        """The same source with the rows of some tables replaced."""
        return SourceTables(self.spark, self.base_dir, self.given | tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def codes(self) -> DataFrame:
        return self.table("code_value")

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_master")

    @property
    def contacts(self) -> DataFrame:
        return self.table("customer_contact")

    @property
    def accounts(self) -> DataFrame:
        return self.table("energy_account")

    @property
    def billing(self) -> DataFrame:
        return self.table("billing_account")

    @property
    def premises(self) -> DataFrame:
        return self.table("premise")

    @property
    def meters(self) -> DataFrame:
        return self.table("meter")

    @property
    def usage(self) -> DataFrame:
        return self.table("monthly_usage")

    @property
    def job_runs(self) -> DataFrame:
        return self.table("etl_job_run")

    @property
    def record_errors(self) -> DataFrame:
        return self.table("etl_record_error")

    @property
    def reconciliations(self) -> DataFrame:
        return self.table("etl_reconciliation")

    @property
    def watermarks(self) -> DataFrame:
        """The high-water marks; a source never loaded from may have no such table."""
        if "etl_watermark" not in self._cache:
            schema = SCHEMAS["etl_watermark"]
            found = read_if_present(self.spark, table_path(self.base_dir, "etl_watermark"), schema)
            self._cache["etl_watermark"] = self.spark.createDataFrame([], schema) if found is None else found
        return self._cache["etl_watermark"]

    @property
    def deletions(self) -> DataFrame:
        return self.table("source_deletion")

    @property
    def registers(self) -> DataFrame:
        return self.table("meter_register")
