"""Declared schemas of the source and control tables.

Schemas are fixed, never inferred. Reading with a declared schema also prunes
columns at the scan: sensitive customer columns (date of birth, SSN digits,
tax id) are simply not declared, so they are never read.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

S, TS, D, B, I, L = StringType(), TimestampType(), DateType(), BooleanType(), IntegerType(), LongType()


def _schema(*fields) -> StructType:
    # Every column is nullable so that rejects can be expressed and kept.
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AUDIT = (("created_at", TS), ("updated_at", TS))

CODE_VALUE = _schema(
    ("code_value_id", L), ("domain", S), ("code", S), ("code_label", S),
    ("attributes", S), ("description", S), ("display_order", I),
    ("is_active", B), *AUDIT)

CUSTOMER_MASTER = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("middle_name", S),
    ("name_suffix", S), ("customer_type", S), ("preferred_language", S),
    ("account_status", S), ("status_reason", S), *AUDIT)

CUSTOMER_CONTACT = _schema(
    ("contact_id", S), ("customer_id", S), ("contact_type", S),
    ("contact_value", S), ("is_primary", B), ("is_verified", B),
    ("effective_date", D), ("end_date", D), *AUDIT)

ENERGY_ACCOUNT = _schema(
    ("energy_account_id", S), ("customer_id", S), ("account_number", S),
    ("account_status", S), ("service_type", S), ("rate_class", S),
    ("open_date", D), ("close_date", D), *AUDIT)

BILLING_ACCOUNT = _schema(
    ("billing_account_id", S), ("energy_account_id", S),
    ("billing_account_nbr", S), ("billing_cycle", S), ("payment_method", S),
    ("auto_pay_enrolled", B), ("paperless_enrolled", B),
    ("effective_date", D), ("end_date", D), *AUDIT)

PREMISE = _schema(
    ("premise_id", S), ("energy_account_id", S), ("address_line1", S),
    ("address_line2", S), ("city", S), ("state_code", S), ("zip_code", S),
    ("county", S), ("geo_latitude", DecimalType(10, 6)),
    ("geo_longitude", DecimalType(11, 6)), ("premise_type", S),
    ("effective_date", D), ("end_date", D), *AUDIT)

METER = _schema(
    ("meter_id", S), ("premise_id", S), ("meter_number", S), ("meter_type", S),
    ("manufacturer", S), ("model", S), ("install_date", D),
    ("removal_date", D), ("is_active", B), *AUDIT)

KWH = DecimalType(12, 3)
KW = DecimalType(10, 3)
MONEY = DecimalType(10, 2)

MONTHLY_USAGE = _schema(
    ("usage_id", S), ("energy_account_id", S), ("premise_id", S),
    ("meter_id", S), ("billing_month", S), ("bill_start_date", D),
    ("bill_end_date", D), ("billing_days", I), ("kwh_usage", KWH),
    ("kwh_adjusted", KWH), ("peak_demand_kw", KW),
    ("prev_meter_reading", KWH), ("curr_meter_reading", KWH),
    ("read_type", S), ("rate_plan", S), ("fixed_charge", MONEY),
    ("energy_charge", MONEY), ("demand_charge", MONEY),
    ("subtotal_charge", MONEY), ("tax_amount", MONEY), ("total_billed", MONEY),
    ("is_correction", B), ("correction_reason", S), *AUDIT)

ETL_JOB_RUN = _schema(
    ("run_id", L), ("job_name", S), ("job_type", S), ("batch_exec_id", L),
    ("status", S), ("start_time", TS), ("end_time", TS),
    ("duration_seconds", DecimalType(10, 2)), ("records_read", L),
    ("records_inserted", L), ("records_updated", L), ("records_skipped", L),
    ("records_rejected", L), ("throughput_rps", DecimalType(10, 2)),
    ("watermark_before", S), ("watermark_after", S), ("error_summary", S),
    ("triggered_by", S), *AUDIT)

ETL_RECORD_ERROR = _schema(
    ("error_id", L), ("run_id", L), ("job_name", S), ("step_name", S),
    ("source_entity", S), ("source_record_id", S), ("error_code", S),
    ("error_message", S), ("payload_excerpt", S), ("error_timestamp", TS),
    ("is_retryable", I))

ETL_RECONCILIATION = _schema(
    ("recon_id", L), ("run_id", L), ("job_type", S), ("entity_name", S),
    ("recon_metric", S), ("source_value", DecimalType(20, 6)),
    ("target_value", DecimalType(20, 6)), ("variance", DecimalType(20, 6)),
    ("variance_pct", DecimalType(10, 6)), ("tolerance_pct", DecimalType(10, 6)),
    ("status", S), ("notes", S), ("recon_timestamp", TS))

ETL_WATERMARK = _schema(
    ("watermark_id", L), ("job_type", S), ("table_name", S),
    ("last_extracted_ts", TS), ("last_max_source_id", S), ("last_run_id", L),
    ("record_count", L), ("is_active", I), *AUDIT)

SOURCE_DELETION = _schema(
    ("change_id", L), ("source_entity", S), ("source_record_id", S),
    ("deleted_flag", S), ("deleted_at", TS), ("updated_at", TS))

METER_REGISTER = _schema(
    ("meter_id", S), ("multiplier", DecimalType(10, 4)), ("kwh_dial_count", I),
    ("updated_at", TS))

SCHEMAS: dict[str, StructType] = {
    "code_value": CODE_VALUE,
    "customer_master": CUSTOMER_MASTER,
    "customer_contact": CUSTOMER_CONTACT,
    "energy_account": ENERGY_ACCOUNT,
    "billing_account": BILLING_ACCOUNT,
    "premise": PREMISE,
    "meter": METER,
    "monthly_usage": MONTHLY_USAGE,
    "etl_job_run": ETL_JOB_RUN,
    "etl_record_error": ETL_RECORD_ERROR,
    "etl_reconciliation": ETL_RECONCILIATION,
    "etl_watermark": ETL_WATERMARK,
    "source_deletion": SOURCE_DELETION,
    "meter_register": METER_REGISTER,
}

# The eight business source tables, in the order the loads consume them.
SOURCE_TABLES = ("code_value", "customer_master", "customer_contact",
                 "energy_account", "billing_account", "premise", "meter",
                 "monthly_usage")
