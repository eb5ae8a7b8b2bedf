"""Runs over standing tables: own ids, exact counts, failing measures, and which parts are read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridload.plans import loads
from gridload.sources import SourceTables
from gridload.sources.standing import StandingTables

LOAD = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
INITIAL = loads.RunContext(5001, "2024-12-31", LOAD, "initialLoadJob", "INITIAL")
DAILY = loads.RunContext(5002, "2024-12-31", LOAD, "dailyIncrementalJob", "DAILY")
MONTHLY = loads.RunContext(5003, "2024-12-31", LOAD, "monthlyUsageJob", "MONTHLY")


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    """A source without repeated or orphaned usage, loaded with its measures checked."""
    src = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    tagged = loads.check_source(src, "2024-12-31")[loads.USAGE]
    good = tagged.where("accepted").select("usage_id").distinct()
    usage = src.usage.join(good, "usage_id", "left_semi").dropDuplicates(["usage_id"]).cache()
    src = src.with_tables(etl_watermark=src.watermarks.limit(0), monthly_usage=usage)
    result = loads.initial_load(src, tempfile.mkdtemp(prefix="runs-"), INITIAL, measured=True)
    return src, result


def changed(src, table, key, ids, when, **columns):
    """The source with some rows of a table changed at ``when``."""
    hit = F.col(key).isin(ids)
    rows = src.table(table).withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in
                                         {"updated_at": when, **columns}.items()})
    return src.with_tables(**{table: rows})


def test_measures_pass_and_each_daily_run_counts_its_own_keys(spark, loaded):
    src, result = loaded
    assert result.measures.where("status = 'FAIL'").count() == 0
    root = result.tables.root
    ids = [r.customer_id for r in result.tables.read("tgt_customer").orderBy("customer_id").limit(3).collect()]
    first = changed(src, "customer_master", "customer_id", ids[:2], dt.datetime(2025, 2, 1), name_suffix="II")
    second = changed(first, "customer_master", "customer_id", ids[2:], dt.datetime(2025, 2, 2), name_suffix="III")
    for state, run, keys in ((first, 5002, 2), (second, 5004, 1)):
        counts = {r.entity: r for r in loads.daily_load(state, root, replace(DAILY, run_id=run)).counts.collect()}
        assert (counts["CUSTOMER"].keys_updated, counts["CUSTOMER"].keys_inserted) == (keys, 0)
    with pytest.raises(loads.UsedRunId):
        loads.daily_load(second, root, DAILY)
    assert loads.next_run_id(src.with_tables(etl_job_run=src.job_runs.limit(0)), root) == 5005


def test_a_broken_sum_fails_the_run_and_publishes_nothing(spark, loaded, monkeypatch):
    src, _ = loaded
    root = tempfile.mkdtemp(prefix="broken-")
    merge = loads.merge_accepted_usage

    def with_one_bill_changed(tables, tagged, ctx):
        first = tagged.where("accepted").agg(F.min("usage_id")).first()[0]
        return merge(tables, tagged.withColumn("kwh_usage", F.when(F.col("usage_id") == first, F.col("kwh_usage") + 1)
                                               .otherwise(F.col("kwh_usage")).cast("decimal(12,3)")), ctx)

    monkeypatch.setattr(loads, "merge_accepted_usage", with_one_bill_changed)
    with pytest.raises(loads.MeasuresFailed) as failed:
        loads.initial_load(src, root, INITIAL, measured=True)
    assert [r.metric for r in failed.value.measures.where("status = 'FAIL'").collect()] == ["KWH_USAGE"]
    tables = StandingTables(spark, root)
    assert all(tables.current(name) is None for name in ("tgt_customer", "tgt_monthly_usage", loads.MARKS))
    assert [r.status for r in spark.read.parquet(f"{root}/etl_job_run").collect()] == ["FAILED"]


def test_a_moved_bill_is_found_without_reading_other_months(spark, loaded, monkeypatch):
    src, result = loaded
    bill = result.tables.read("tgt_monthly_usage").orderBy("billing_month", "usage_id").first()
    # A correction made up for the test moves one bill to a month that has none yet.
    moved = changed(src, "monthly_usage", "usage_id", [bill.usage_id], dt.datetime(2025, 2, 1), billing_month="2025-01")
    read, rows = set(), StandingTables.rows

    def watched(self, table, parts=None):
        if table.name == "tgt_monthly_usage":
            read.update(table.parts if parts is None else parts)
        return rows(self, table, parts)

    monkeypatch.setattr(StandingTables, "rows", watched)
    after = loads.monthly_load(moved, result.tables.root, MONTHLY)
    assert read <= {bill.billing_month, "2025-01"}
    monkeypatch.undo()
    (count,) = after.counts.collect()
    assert (count.keys_inserted, count.keys_updated) == (0, 1)
    held = after.tables.read("tgt_monthly_usage").where(F.col("usage_id") == bill.usage_id).collect()
    assert [r.billing_month for r in held] == ["2025-01"]


def test_deleted_customers_become_inactive_and_restored_ones_active_again(spark, loaded):
    src, result = loaded
    root, none = result.tables.root, src.deletions.limit(0)
    customer = result.tables.read("tgt_customer").where("is_active = 1").agg(F.max("customer_id")).first()[0]
    # Deletion flags made up for the test; the customer itself doesn't change.
    flags = [(1, "CUSTOMER", customer, "Y", None, dt.datetime(2025, 3, 1)), (2, "CUSTOMER", customer, "N", None, dt.datetime(2025, 3, 2))]
    size = result.tables.read("tgt_customer").count()
    for known, run, expected in ((flags[:1], 6001, (0, dt.datetime(2025, 3, 1), "SOURCE_DELETED")), (flags, 6002, (1, None, None))):
        state = src.with_tables(source_deletion=spark.createDataFrame(known, none.schema))
        tables = loads.daily_load(state, root, replace(DAILY, run_id=run), soft_deletes=run == 6001).tables
        rows = tables.read("tgt_customer")
        found = rows.where(F.col("customer_id") == customer).select("is_active", "deleted_at", "deletion_reason").collect()
        assert [tuple(r) for r in found] == [expected] and rows.count() == size


def test_text_limits_and_shared_numbers(spark):
    from gridload.operators.constraints import constraint_tags, text_spec
    # Made-up accounts: one with a long id, two sharing a number.
    rows = spark.createDataFrame([("A" * 21, "N1", dt.datetime(2024, 1, 1)), ("B", "N1", dt.datetime(2024, 1, 3)), ("C", "N1", dt.datetime(2024, 1, 2)),
                                  ("D", "é" * 30, None), ("E", "x" * 31, None)], "energy_account_id string, account_number string, source_updated_at timestamp")
    spec = text_spec(rows, "energy_account_id", ("account_number",))
    found = {r.energy_account_id[0]: r.constraint for r in constraint_tags(rows, spec).collect()}
    assert found == {"A": "LENGTH", "B": "UNIQUE", "C": None, "D": None, "E": "LENGTH"}


def test_ended_children_are_switched_off_once(spark, data_dir):
    from gridload.jobs.merges import children_as_of
    from gridload.plans import targets
    src = SourceTables(spark, os.path.join(data_dir, "odd"))
    tables = StandingTables(spark, tempfile.mkdtemp(prefix="ended-"))
    written = []
    for run_id, as_of in ((1, "2024-06-30"), (2, "2024-12-31")):
        children_as_of(src, tables, as_of, run_id)
        accepted = loads.accounts_validated(src, as_of).where("accepted")
        written.append({name: {r[0] for r in rows.select(targets.ACCOUNT_TARGET_KEYS[name]).collect()}
                        for name, rows in targets.account_fan_out(accepted, "2025-01-10").items()})
    ended = 0
    for name in ("billing_account", "premise", "meter"):
        found = {r[0]: r.is_current for r in tables.read(f"tgt_{name}").select(targets.ACCOUNT_TARGET_KEYS[name], "is_current").collect()}
        assert found == {key: int(key in written[1][name]) for key in written[0][name] | written[1][name]}
        ended += sum(not current for current in found.values())
    assert ended > 0


def test_usage_merge_moves_only_rows_that_share_a_key(spark):
    """The same rows and actions as a merge of everything, repeated, missing and moved ids included."""
    columns = "usage_id string, billing_month string, kwh int, changed int"
    first = spark.createDataFrame([("a", "2024-01", 1, 1), ("b", "2024-01", 2, 1), ("b", "2024-02", 3, 2), ("c", "2024-02", 4, 1), (None, "2024-01", 5, 1)], columns)
    later = spark.createDataFrame([("c", "2024-01", 6, 2), ("d", "2024-02", 7, 1), ("e", "2024-02", 8, 1), ("e", "2024-02", 9, 3), (None, "2024-01", 5, 1)], columns)

    def rows(df):
        return sorted(map(str, df.collect()))

    stored = loads.merge_into(None, first, ["usage_id"], ["changed"], MONTHLY)
    apart = loads.merge_apart(None, first, "usage_id", ["changed"], MONTHLY)
    assert apart.kept is None and rows(apart.rows) == rows(loads.merge_into(None, first, ["usage_id"], ["changed"], MONTHLY, action=loads.ACTION))
    apart = loads.merge_apart(stored, later, "usage_id", ["changed"], MONTHLY)
    whole = loads.merge_into(stored, later, ["usage_id"], ["changed"], MONTHLY, action=loads.ACTION)
    assert {r.usage_id for r in apart.kept.collect()} == {"a", "b"}
    assert rows(apart.rows.drop(loads.ACTION).unionByName(apart.kept)) == rows(whole.drop(loads.ACTION))
    assert rows(apart.rows.select("usage_id", loads.ACTION)) == rows(whole.where(f"{loads.ACTION} is not null or usage_id is null").select("usage_id", loads.ACTION))


def test_usage_of_missing_accounts_is_rejected_without_moving_the_rest(spark):
    usage = spark.createDataFrame([("u1", "a"), ("u2", "x"), ("u3", None), ("u4", "a")], "usage_id string, energy_account_id string")
    none = F.lit(None).cast("string")
    tagged = usage.select("*", none.alias("error_code"), none.alias("error_message"), F.lit(True).alias("accepted"))
    accounts = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "energy_account_id string")
    few = loads.reject_few_orphans(tagged, accounts, "energy_account_id")
    assert sorted(map(str, few.collect())) == sorted(map(str, loads.reject_orphans(tagged, accounts, "energy_account_id").collect()))
    assert {r.usage_id for r in few.where("accepted").collect()} == {"u1", "u4"}
