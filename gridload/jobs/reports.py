"""Control-table reports: runs, errors, reconciliations, marks and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.operators import reports
from gridload.session import new_run_dir
from gridload.sources import SourceTables
from gridload.sources.schemas import SOURCE_TABLES


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest run of each job type."""
    return reports.latest_runs(SourceTables(spark, sf_dir).job_runs)


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Second page of 20 runs, newest first."""
    return reports.run_history(SourceTables(spark, sf_dir).job_runs, page_no=2, size=20)


def run_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First page of 50 errors of the run with the most errors."""
    errors = SourceTables(spark, sf_dir).record_errors
    run = reports.busiest_run(errors).first()  # one run id
    if run is None:
        return reports.run_errors(errors.limit(0), -1, 1, 50)
    return reports.run_errors(errors, run["run_id"], 1, 50)


def latest_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconciliation rows of each job type's latest completed run."""
    src = SourceTables(spark, sf_dir)
    return reports.latest_reconciliation(src.reconciliations, src.job_runs)


def watermark_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active incremental marks, sorted."""
    return reports.watermark_report(SourceTables(spark, sf_dir).watermarks)


def error_code_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected records per run, entity and error code."""
    return reports.error_code_summary(SourceTables(spark, sf_dir).record_errors)


def status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active and inactive counts per entity."""
    src = SourceTables(spark, sf_dir)
    return reports.status_counts(src.customers, src.accounts)


def table_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of each source table."""
    src = SourceTables(spark, sf_dir)
    return reports.table_inventory({name: src.table(name) for name in SOURCE_TABLES})


# Keeps microseconds and outer spaces; read it back with the same options and multiLine.
CSV_STYLE = {"header": True, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every load run with its ledger figures, rejected records and
    reconciliation verdict, also written as CSV for download."""
    src = SourceTables(spark, sf_dir)
    report = reports.run_report(src.job_runs, src.record_errors, src.reconciliations)
    report.write.options(**CSV_STYLE).csv(f"{new_run_dir(spark, 'run-report')}/report")
    return report
