"""Load pipeline invariants: every read row is accepted or rejected, a rerun
over its own targets changes no business column, streaming equals batch for
any batching and across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridload.operators.current import latest_per_key
from gridload.operators.rating import usage_export
from gridload.operators.validation import validate_usage
from gridload.plans import loads
from gridload.sources import SourceTables
from gridload.sources.standing import StandingTables
from gridload.streaming import loads as streams

LOAD = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
CTX = loads.RunContext(5001, "2024-12-31", LOAD, "initialLoadJob", "INITIAL")
BUSINESS = {"tgt_customer": "customer_id", "tgt_energy_account": "energy_account_id",
            "tgt_billing_account": "billing_account_id", "tgt_premise": "premise_id", "tgt_meter": "meter_id",
            "tgt_monthly_usage": "usage_id"}
AUDIT = {"etl_run_id", "etl_load_ts", "updated_at", "created_at"}


@pytest.fixture(scope="module")
def first_load(spark, data_dir):
    src = SourceTables(spark, os.path.join(data_dir, "odd"))
    result = loads.initial_load(src, tempfile.mkdtemp(prefix="initial-a-"), CTX)
    return src, result


def test_every_read_row_is_accepted_or_rejected(spark, first_load):
    src, result = first_load
    summary = {r.entity: r for r in result.summary.collect()}
    assert summary["CUSTOMER"].records_read == src.customers.count()
    assert summary["MONTHLY_USAGE"].records_read == src.usage.count()
    errors = result.log("etl_record_error")
    for entity, row in summary.items():
        assert row.records_accepted + row.records_rejected == row.records_read
        assert errors.where(F.col("source_entity") == entity).count() == row.records_rejected
    assert errors.where(F.length("error_message") > 1000).count() == 0
    ledger = result.log("etl_job_run").first()
    assert ledger.records_read == ledger.records_inserted + ledger.records_skipped + ledger.records_rejected


def test_rerun_over_own_targets_changes_no_business_column(spark, first_load):
    src, result = first_load
    held = {name: result.tables.current(name) for name in BUSINESS}
    again = loads.initial_load(src, result.tables.root, replace(CTX, run_id=5010))
    assert again.log("etl_job_run").count() == 2, "the ledger keeps earlier runs"
    for name, key in BUSINESS.items():
        before = result.tables.rows(held[name])
        after = again.tables.read(name)
        cols = sorted(c for c in before.columns if c not in AUDIT)
        assert before.count() == after.count(), name
        assert before.select(cols).exceptAll(after.select(cols)).count() == 0, name
        kept = before.select(key, "created_at").exceptAll(after.select(key, "created_at"))
        assert kept.count() == 0, f"{name}: created_at must survive a rerun"


def _expected_stream_target(usage, codes):
    accepted = validate_usage(usage_export(usage, codes)).where(F.col("accepted"))
    best = latest_per_key(accepted, ["usage_id"], ["updated_at", "created_at"])
    return best.select("usage_id", "energy_account_id", "billing_month", "kwh_usage", "kwh_effective",
                       "calc_total_billed", "usage_quality_status")


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def _split_files(spark, usage, folder, parts):
    """Write the usage rows as ``parts`` files in created_at order (copies of
    the given table, arranged as arriving files for the test)."""
    ranked = usage.withColumn("_part", F.ntile(parts).over(Window.orderBy("created_at", "usage_id")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_equals_batch_for_any_batching_and_restart(spark, data_dir):
    src = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    expected = _rows(_expected_stream_target(src.usage, src.codes))
    staging = tempfile.mkdtemp(prefix="stream-files-")
    parts = _split_files(spark, src.usage, staging, 3)

    inbox = tempfile.mkdtemp(prefix="stream-inbox-")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(inbox, f"{i}-{f}"))
    out = tempfile.mkdtemp(prefix="stream-one-file-batches-")
    _, target = streams.usage_stream_load(spark, inbox, src.codes, out, max_files_per_trigger=1)
    assert _rows(streams.usage_stream_result(spark, target)) == expected

    # Stop after the first file, then restart on the same checkpoint with the rest.
    inbox2 = tempfile.mkdtemp(prefix="stream-inbox-restart-")
    out2 = tempfile.mkdtemp(prefix="stream-restart-")

    def arrive(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(inbox2, f"{i}-{f}"))
    arrive(2)  # out of order on purpose: the newest file arrives first
    streams.usage_stream_load(spark, inbox2, src.codes, out2)
    arrive(0)
    arrive(1)
    _, target2 = streams.usage_stream_load(spark, inbox2, src.codes, out2)
    assert _rows(streams.usage_stream_result(spark, target2)) == expected
    errors = spark.read.parquet(os.path.join(out2, "errors"))
    assert errors.count() == validate_usage(usage_export(src.usage, src.codes)).where(~F.col("accepted")).count()


def test_reject_gate_blocks_the_target_and_keeps_the_mark(spark, data_dir):
    src = SourceTables(spark, os.path.join(data_dir, "odd"))
    out = tempfile.mkdtemp(prefix="monthly-gated-")
    ctx = loads.RunContext(5003, "2024-12-31", LOAD, "monthlyUsageJob", "MONTHLY")
    with pytest.raises(loads.StepGateFailed):
        loads.monthly_load(src, out, ctx, reject_limit_pct=0.0)
    assert not os.path.exists(os.path.join(out, "tgt_monthly_usage"))
    assert not os.path.exists(os.path.join(out, "etl_watermark"))
    assert spark.read.parquet(os.path.join(out, "etl_record_error")).count() > 0
    assert spark.read.parquet(os.path.join(out, "etl_job_run")).first().status == "FAILED"


def test_meter_repair_clears_the_audit(spark, data_dir):
    from gridload.operators.maintenance import meter_pair_audit, replace_meters
    src = SourceTables(spark, os.path.join(data_dir, "sf0.01"))
    audit = meter_pair_audit(src.meters, src.premises)
    added = replace_meters(audit, src.meters, src.premises)
    assert added.count() > 0
    repaired = src.meters.unionByName(added, allowMissingColumns=True)
    again = meter_pair_audit(repaired, src.premises).where(F.col("issue") == "MISSING_REPLACEMENT")
    assert again.join(added.select("premise_id"), "premise_id", "left_semi").count() == 0


def test_customer_stream_equals_batch_across_batches(spark, data_dir):
    from gridload.operators.validation import validate_customers
    from gridload.plans.exports import customer_export
    src = SourceTables(spark, os.path.join(data_dir, "odd"))
    accepted = validate_customers(customer_export(src.customers, src.contacts, src.codes)).where(F.col("accepted"))
    best = latest_per_key(accepted, ["customer_id"], ["updated_at"])
    expected = _rows(best.select(
        "customer_id", "full_name_normalized", "customer_status",
        F.when(F.col("customer_status") == "INACTIVE", 0).otherwise(1).alias("is_active"),
        "email_address", "phone_number", F.col("updated_at").alias("source_updated_at")))
    # Copies of the customer rows arranged as three arriving files, in updated_at order.
    staging = tempfile.mkdtemp(prefix="customer-files-")
    ranked = src.customers.withColumn("_part", F.ntile(3).over(Window.orderBy(F.col("updated_at").asc_nulls_first(),
                                                                           "customer_id")))
    inbox = tempfile.mkdtemp(prefix="customer-inbox-")
    out = tempfile.mkdtemp(prefix="customer-stream-")
    for p in (1, 2, 3):
        path = os.path.join(staging, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(inbox, f"{p}-{f}"))
        _, target = streams.customer_stream_load(spark, inbox, src.contacts, src.codes, out, rows_per_bucket=20)
    assert _rows(streams.customer_stream_result(spark, target)) == expected


def test_usage_month_left_empty_is_cleared(spark, data_dir):
    from datetime import timezone as tz
    src = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    accepted = validate_usage(usage_export(src.usage, src.codes)).where(F.col("accepted"))
    from gridload.plans import targets as tg
    conformed = tg.conform_usage(accepted)
    one_month = conformed.select("billing_month").orderBy("billing_month").first()[0]
    tables = StandingTables(spark, tempfile.mkdtemp(prefix="usage-moves-"))
    ctx0 = loads.RunContext(4000, "2024-12-31", dt.datetime(2024, 7, 1, tzinfo=tz.utc), "j", "MONTHLY")
    tables.publish(*loads.merge_usage(tables, conformed, ctx0).values())
    before = tables.current("tgt_monthly_usage")
    # The same keys arrive again under another month (made-up corrections for the test).
    moved = conformed.where(F.col("billing_month") == one_month).withColumn("billing_month", F.lit("2099-01"))
    ctx1 = loads.RunContext(5003, "2024-12-31", LOAD, "j", "MONTHLY")
    tables.publish(*loads.merge_usage(tables, moved, ctx1).values())
    after = tables.read("tgt_monthly_usage")
    assert after.where(F.col("billing_month") == one_month).count() == 0
    assert after.count() == conformed.select("usage_id").distinct().count()
    assert after.select("usage_id").distinct().count() == after.count()
    # Every other month stays in the files it was in.
    now = tables.current("tgt_monthly_usage").parts
    assert {m: v for m, v in before.parts.items() if m != one_month} == {m: v for m, v in now.items() if m != "2099-01"}


def test_failed_and_empty_runs_leave_targets_and_marks(spark, data_dir, monkeypatch):
    src = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    src = src.with_tables(etl_watermark=src.watermarks.limit(0))
    root = tempfile.mkdtemp(prefix="standing-")
    tables = loads.initial_load(src, root, CTX).tables
    names = [*BUSINESS, loads.MARKS]
    before = {name: tables.current(name) for name in names}
    daily = loads.RunContext(5002, "2024-12-31", LOAD, "dailyIncrementalJob", "DAILY")
    monthly = loads.RunContext(5003, "2024-12-31", LOAD, "monthlyUsageJob", "MONTHLY")

    with monkeypatch.context() as broken:
        def fail(*args):
            raise RuntimeError("stopped on purpose for the test")
        broken.setattr(StandingTables, "publish", fail)
        with pytest.raises(RuntimeError):
            loads.initial_load(src, root, replace(CTX, run_id=5009))
    assert {name: tables.current(name) for name in names} == before

    # Everything accepted was read, so what comes after the marks is rejected, if anything.
    for load, ctx in ((loads.daily_load, daily), (loads.monthly_load, monthly)):
        counts = load(src, root, ctx).counts.collect()
        assert all(r.records_read == r.records_rejected for r in counts)
    assert {name: tables.current(name) for name in BUSINESS} == {name: before[name] for name in BUSINESS}
    statuses = [r.status for r in spark.read.parquet(f"{root}/etl_job_run").orderBy("status").collect()]
    assert statuses == ["COMPLETED"] * 3 + ["FAILED"]
