"""Run-ledger, error and watermark reports over the control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridload.operators.current import latest_per_key


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per job type, the run with the greatest run_id, whatever its status."""
    return latest_per_key(runs, ["job_type"], ["run_id"],
                          ["run_id", "job_name", "status", "start_time", "end_time",
                           "records_read", "records_rejected"])


def page(df: DataFrame, order: list[F.Column], page_no: int, size: int) -> DataFrame:
    """Rows at positions (page_no - 1) * size + 1 .. page_no * size of ``order``,
    with ``pos``. Only the first ``page_no * size`` rows are kept per task
    before the final ordering (a top-k, not a full sort)."""
    if page_no < 1 or size < 1:
        raise ValueError("page and size count from 1")
    first = (page_no - 1) * size
    top = df.orderBy(*order).limit(first + size)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("pos") > first)


def run_history(runs: DataFrame, page_no: int = 1, size: int = 20, run_id: int | None = None) -> DataFrame:
    """Runs newest first (run_id descending), one page at a time; with
    ``run_id``, just that run."""
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    return page(runs, [F.col("run_id").desc()], page_no, size).select(
        "pos", "run_id", "job_type", "status", "start_time", "duration_seconds").orderBy("pos")


def run_errors(errors: DataFrame, run_id: int, page_no: int = 1, size: int = 50) -> DataFrame:
    """One run's rejected records by error_id, paged, with the run's total."""
    of_run = errors.where(F.col("run_id") == run_id)
    total = of_run.count()  # one number
    paged = page(of_run, [F.col("error_id").asc()], page_no, size)
    return paged.select("pos", "error_id", "run_id", "source_entity", "source_record_id", "error_code",
                        "error_message", F.lit(total).cast("bigint").alias("total")).orderBy("pos")


def busiest_run(errors: DataFrame) -> DataFrame:
    """The run with the most error rows, ties to the greater run_id (one row)."""
    per_run = errors.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_run.agg(F.max(F.struct("_n", "run_id")).alias("_best")).select(F.col("_best.run_id").alias("run_id"))


def latest_reconciliation(recon: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconciliation rows of the latest COMPLETED run of each job type."""
    latest = runs.where(F.col("status") == "COMPLETED").groupBy("job_type").agg(
        F.max("run_id").alias("run_id"))
    return (recon.join(latest, ["job_type", "run_id"], "inner")
            .select("job_type", "run_id", "recon_id", "entity_name", "recon_metric", "source_value",
                    "target_value", "variance", "variance_pct", "status")
            .orderBy("job_type", "entity_name", "recon_metric", "recon_id"))


def watermark_report(marks: DataFrame) -> DataFrame:
    """Active marks named JOB_TYPE/TABLE_NAME, ordered by job type and table."""
    return (marks.where(F.col("is_active") == 1)
            .orderBy("job_type", "table_name")
            .select(F.concat("job_type", F.lit("/"), "table_name").alias("name"),
                    "last_extracted_ts", "last_max_source_id", "last_run_id", "record_count"))


def error_code_summary(errors: DataFrame) -> DataFrame:
    """Rejects per (run, entity, code) with distinct records, retryable rows
    and first and last error times."""
    return errors.groupBy("run_id", "source_entity", "error_code").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("source_record_id").alias("records"),
        F.count_if(F.col("is_retryable") == 1).alias("retryable"),
        F.min("error_timestamp").alias("first_at"),
        F.max("error_timestamp").alias("last_at"))


def status_counts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active and inactive counts: a customer is inactive only when exactly
    INACTIVE; an account is active only when exactly ACTIVE."""
    cust_inactive = F.coalesce(F.col("account_status") == "INACTIVE", F.lit(False))
    acct_active = F.coalesce(F.col("account_status") == "ACTIVE", F.lit(False))
    return customers.agg(F.lit("CUSTOMER").alias("entity"), F.count_if(~cust_inactive).alias("active_count"),
                         F.count_if(cust_inactive).alias("inactive_count")).unionByName(
        accounts.agg(F.lit("ENERGY_ACCOUNT").alias("entity"), F.count_if(acct_active).alias("active_count"),
                     F.count_if(~acct_active).alias("inactive_count")))


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, ordered by table name. Counting reads only
    Parquet footers' row counts, no column data."""
    from gridload.operators.quality import union_all
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name.lower()).alias("table_name"), "row_count") for name, df in sorted(tables.items())]
    return union_all(frames).orderBy("table_name")


def run_report(runs: DataFrame, errors: DataFrame, recon: DataFrame) -> DataFrame:
    """Every run with its ledger figures, its rejected records and the verdict
    of its reconciliation. A check written several times counts once, as last
    written. Errors and checks are reduced to one row per run before they meet."""
    record = F.when(F.col("source_record_id").isNotNull(), F.struct("source_entity", "source_record_id"))
    rejects = errors.groupBy("run_id").agg(F.count(F.lit(1)).alias("error_rows"),
                                           F.count_distinct(record).alias("failed_records"))
    last = latest_per_key(recon, ["run_id", "entity_name", "recon_metric"], ["recon_id"], ["status"])
    checks = last.groupBy("run_id").agg(F.count(F.lit(1)).alias("checks"),
                                        F.count_if(F.col("status") == "FAIL").alias("failed_checks"))
    zero = F.lit(0).cast("bigint")
    ledger = runs.select("run_id", "job_type", "status", "start_time", "end_time", "records_read", "records_inserted",
                         "records_updated", "records_skipped", "records_rejected")
    return ledger.join(rejects, "run_id", "left").join(checks, "run_id", "left").select(
        *ledger.columns, *[F.coalesce(c, zero).alias(c) for c in ("error_rows", "failed_records", "checks", "failed_checks")],
        F.when(F.col("failed_checks") > 0, "FAIL").when(F.col("checks") > 0, "PASS").alias("recon_status"))
