"""Recurring usage and customer loads driven by arriving files.

Each query reads its source folder as a file stream with a declared schema
and handles every micro-batch with the same operators as the batch loads:
rate and validate (usage) or export and validate (customers), quarantine the
rejects of the batch, and upsert the accepted rows. ``availableNow`` runs
process everything present and stop, so the same code serves scheduled
catch-up runs and continuous streams, and a restart resumes from the
checkpoint without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.operators.quarantine import quarantine
from gridload.operators.rating import usage_export
from gridload.operators.validation import validate_customers, validate_usage
from gridload.plans.exports import customer_export
from gridload.sources.schemas import CUSTOMER_MASTER, MONTHLY_USAGE
from gridload.sources.sinks import write_table
from gridload.sources.standing import ROWS_PER_BUCKET, StandingTables
from gridload.streaming.upserts import upsert

ERROR_TS = "2025-01-10T00:00:00Z"


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in ``folder`` whose names match ``file_glob``, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def usage_stream_load(spark: SparkSession, folder: str, codes: DataFrame, out_dir: str,
                      file_glob: str = "*.parquet", run_id: int = 5003,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Rate, validate, quarantine and upsert each batch of usage files into a
    target keyed by usage_id and partitioned by billing month, where the
    greater (updated_at, created_at) wins."""
    target, errors = f"{out_dir}/target", f"{out_dir}/errors"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = validate_usage(usage_export(batch, codes)).persist()
        try:
            rejected = tagged.where(~F.col("accepted"))
            write_table(quarantine(rejected, run_id, "usageStreamJob", "usageStreamStep", "MONTHLY_USAGE",
                                   "usage_id", ("usage_id", "energy_account_id", "billing_month"), ERROR_TS),
                        f"{errors}/batch={batch_id}")
            accepted = tagged.where(F.col("accepted")).drop("error_code", "error_message", "accepted")
            upsert(StandingTables(spark, target), "usage", accepted, "usage_id", ["updated_at", "created_at"],
                   month="billing_month")
        finally:
            tagged.unpersist()

    stream = file_stream(spark, folder, file_glob, MONTHLY_USAGE, max_files_per_trigger)
    return _run(stream, handle, f"{out_dir}/_checkpoint", available_now), target


def customer_stream_load(spark: SparkSession, folder: str, contacts: DataFrame, codes: DataFrame,
                         out_dir: str, as_of: str = "2024-12-31", file_glob: str = "*.parquet",
                         run_id: int = 5002, rows_per_bucket: int = ROWS_PER_BUCKET, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Export, validate, quarantine and upsert each batch of customer files
    into a target keyed by customer_id, where the later updated_at wins (NULL
    counts as earliest). Contacts and codes are static lookups."""
    target, errors = f"{out_dir}/target", f"{out_dir}/errors"

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = contacts.join(batch.select("customer_id").distinct(), "customer_id", "left_semi")
        tagged = validate_customers(customer_export(batch, own, codes, as_of)).persist()
        try:
            rejected = tagged.where(~F.col("accepted"))
            write_table(quarantine(rejected, run_id, "customerStreamJob", "customerStreamStep", "CUSTOMER",
                                   "customer_id", ("customer_id",), ERROR_TS), f"{errors}/batch={batch_id}")
            rows = tagged.where(F.col("accepted")).select(
                "customer_id", "full_name_normalized", "customer_status",
                F.when(F.col("customer_status") == "INACTIVE", 0).otherwise(1).alias("is_active"),
                "email_address", "phone_number", F.col("updated_at").alias("source_updated_at"))
            upsert(StandingTables(spark, target, rows_per_bucket), "customer", rows, "customer_id", ["source_updated_at"])
        finally:
            tagged.unpersist()

    stream = file_stream(spark, folder, file_glob, CUSTOMER_MASTER, max_files_per_trigger)
    return _run(stream, handle, f"{out_dir}/_checkpoint", available_now), target


def usage_stream_result(spark: SparkSession, target: str) -> DataFrame:
    return StandingTables(spark, target).read("usage").select(
        "usage_id", "energy_account_id", "billing_month", "kwh_usage", "kwh_effective", "calc_total_billed",
        "usage_quality_status")


def customer_stream_result(spark: SparkSession, target: str) -> DataFrame:
    return StandingTables(spark, target).read("customer").select(
        "customer_id", "full_name_normalized", "customer_status", "is_active", "email_address", "phone_number",
        "source_updated_at")
