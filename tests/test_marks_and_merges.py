"""High-water marks, upserts, newer-wins merges, numbering and reconciliation."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridload.operators import watermark as wm
from gridload.operators.maintenance import assign_rate_plans, hash_sample
from gridload.operators.merge import insert_missing, newer_wins_actions, update_where, upsert
from gridload.operators.sequence import sequence_number
from gridload.plans.loads import RunContext, count_reconciliation
from gridload.sources.schemas import ETL_WATERMARK

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 12, 0, tzinfo=UTC)
T1 = dt.datetime(2024, 5, 2, 12, 0, tzinfo=UTC)
LOAD = dt.datetime(2025, 1, 10, tzinfo=UTC)


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


def test_high_watermark_ties_nulls_and_empty(spark):
    rows = spark.createDataFrame([("CUST-100", T1), ("CUST-200", T1), ("CUST-900", T0), ("CUST-999", None)],
                                 "id string, ts timestamp")
    mark = wm.high_watermark(rows, "ts", "id").first()
    assert (naive(T1), "CUST-200", 3) == (mark.mark_ts, mark.mark_id, mark.rows)
    later_lower = spark.createDataFrame([("CUST-900", T0), ("CUST-001", T1)], "id string, ts timestamp")
    assert wm.high_watermark(later_lower, "ts", "id").first().mark_id == "CUST-001"
    assert wm.high_watermark(rows.where("false"), "ts", "id").count() == 0
    assert wm.high_watermark(rows.where("ts is null"), "ts", "id").count() == 0


def test_read_incremental_uses_pairs_and_string_order(spark):
    rows = spark.createDataFrame([("CUST-100", T0), ("CUST-200", T0), ("CUST-050", T1), ("EA-9", T0),
                                  ("CUST-300", None)], "id string, ts timestamp")
    got = {r.id for r in wm.read_incremental(rows, "ts", "id", wm.Mark(T0, "CUST-100")).collect()}
    assert got == {"CUST-200", "CUST-050", "EA-9"}
    ea = spark.createDataFrame([("EA-9", T0), ("EA-10", T0)], "id string, ts timestamp")
    assert {r.id for r in wm.read_incremental(ea, "ts", "id", wm.Mark(T0, "EA-10")).collect()} == {"EA-9"}


def marks_table(spark, rows):
    full = [(i, job, table, ts, mid, 7, 10, active, T0, T0) for i, job, table, ts, mid, active in rows]
    return spark.createDataFrame(full, ETL_WATERMARK)


def test_read_mark_defaults(spark):
    marks = marks_table(spark, [(1, "DAILY", "CUSTOMER.CUSTOMER", T1, None, 1),
                                (2, "DAILY", "CUSTOMER.ENERGY_ACCOUNT", T1, "EA-1", 0)])
    assert wm.read_mark(marks, "DAILY", "CUSTOMER.CUSTOMER") == wm.Mark(T1, "")
    assert wm.read_mark(marks, "DAILY", "CUSTOMER.ENERGY_ACCOUNT") == wm.Mark.empty()  # inactive
    assert wm.read_mark(marks, "MONTHLY", "BILLING.MONTHLY_USAGE") == wm.Mark.empty()


def test_advance_moves_only_marks_that_wrote_rows(spark):
    marks = marks_table(spark, [(1, "DAILY", "CUSTOMER.CUSTOMER", T0, "CUST-1", 1),
                                (4, "INITIAL", "CUSTOMER.CUSTOMER", T0, "", 0)])
    observed = spark.createDataFrame(
        [("DAILY", "CUSTOMER.CUSTOMER", T1, "CUST-9", 5), ("DAILY", "CUSTOMER.ENERGY_ACCOUNT", T1, "EA-3", 2),
         ("MONTHLY", "BILLING.MONTHLY_USAGE", T1, "U-1", 0)],
        "job_type string, table_name string, new_mark_ts timestamp, new_mark_id string, records_written long")
    out = {(r.job_type, r.table_name): r for r in wm.advance_watermarks(marks, observed, 5002, LOAD).collect()}
    assert len(out) == 3  # the mark with nothing written is not added
    moved = out[("DAILY", "CUSTOMER.CUSTOMER")]
    assert (moved.last_max_source_id, moved.last_run_id, moved.record_count, moved.updated_at) == \
        ("CUST-9", 5002, 5, naive(LOAD))
    added = out[("DAILY", "CUSTOMER.ENERGY_ACCOUNT")]
    assert (added.watermark_id, added.is_active, added.last_max_source_id) == (5, 1, "EA-3")
    untouched = out[("INITIAL", "CUSTOMER.CUSTOMER")]
    assert (untouched.last_run_id, untouched.updated_at) == (7, naive(T0))


def test_upsert_overwrites_with_nulls_keeps_created_and_never_deletes(spark):
    target = spark.createDataFrame(
        [("K1", "old", "x", 4000, T0, T0, T0), ("K2", "keep", "y", 4000, T0, T0, T0)],
        "k string, a string, b string, etl_run_id long, etl_load_ts timestamp, created_at timestamp, "
        "updated_at timestamp")
    changes = spark.createDataFrame([("K1", None, "first", T0), ("K1", "new", None, T1), ("K3", "ins", "z", T0)],
                                    "k string, a string, b string, v timestamp")
    merged = upsert(target.withColumn("v", F.lit(None).cast("timestamp")), changes, ["k"], ["v"], 5002, LOAD)
    got = {r.k: r for r in merged.collect()}
    assert set(got) == {"K1", "K2", "K3"}
    assert (got["K1"].a, got["K1"].b) == ("new", None)  # the last change wins, NULL included
    assert got["K1"].created_at == naive(T0) and got["K1"].etl_run_id == 5002
    assert got["K2"].a == "keep" and got["K2"].etl_run_id == 4000 and got["K2"].updated_at == naive(T0)
    assert got["K3"].created_at == naive(LOAD)


def test_insert_missing_is_idempotent_and_update_sees_old_values(spark):
    codes = spark.createDataFrame([(1, "A")], "id long, code string")
    new = spark.createDataFrame([(2, "A"), (3, "B")], "id long, code string")
    once = insert_missing(codes, new, ["code"])
    twice = insert_missing(once, new, ["code"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) == [(1, "A"), (3, "B")]
    df = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    swapped = update_where(df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(tuple(r) for r in swapped.collect()) == [(2, 20), (10, 1)]


def test_newer_wins_actions_follow_sequential_semantics(spark):
    prior = spark.createDataFrame([("EA-1", "2024-08", T0)], "ea string, m string, ts timestamp")
    later = T1 + dt.timedelta(days=1)
    changes = spark.createDataFrame(
        [("U-a", "EA-1", "2024-08", T0),       # equal to stored: SKIP
         ("U-b", "EA-1", "2024-08", T1),       # newer: UPDATE
         ("U-c", "EA-1", "2024-08", T1),       # tie at the new level: SKIP
         ("U-d", "EA-2", "2024-08", T1),       # new key: INSERT
         ("U-d", "EA-2", "2024-08", T1),       # exact repeat: SKIP
         ("U-e", "EA-2", "2024-08", later)],   # newer than the insert: UPDATE
        "usage_id string, ea string, m string, ts timestamp")
    got = sorted((r.usage_id, r.action) for r in
                 newer_wins_actions(prior, changes, ["ea", "m"], "ts", "usage_id").collect())
    assert got == [("U-a", "SKIP"), ("U-b", "UPDATE"), ("U-c", "SKIP"), ("U-d", "INSERT"), ("U-d", "SKIP"),
                   ("U-e", "UPDATE")]


def test_sequence_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 500).select(F.format_string("P-%05d", (F.col("id") * 7919) % 500).alias("k"))
    numbered = sequence_number(df, ["k"], partitions=7).collect()
    by_key = sorted((r.k, r.seq) for r in numbered)
    assert [s for _, s in by_key] == list(range(1, 501))


def test_hash_sample_and_plan_assignment_match_plain_md5(spark):
    ids = [f"EA-{i:08d}" for i in range(300)] + ["", "ÉA-ü"]
    df = spark.createDataFrame([(i, "RESIDENTIAL") for i in ids], "energy_account_id string, rate_class string")
    got = {r.energy_account_id: r.h for r in hash_sample(df, "energy_account_id", "AUDIT-2025", 20).collect()}
    want = {}
    for i in ids:
        h = int(hashlib.md5(f"{i}:AUDIT-2025".encode()).hexdigest()[:15], 16)
        if h % 20 == 0:
            want[i] = h
    assert got == want
    plans = {r.energy_account_id: r.rate_plan for r in
             assign_rate_plans(df, {"RESIDENTIAL": ["R-BASIC", "R-TIME"]}, "R-BASIC").collect()}
    for i in ids:
        assert plans[i] == ["R-BASIC", "R-TIME"][int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 2]


def test_count_reconciliation_rounding_and_zero_tolerance(spark):
    counts = spark.createDataFrame(
        [("CUSTOMER", 30305, 2, 30303, 30303), ("ACCT", 0, 0, 0, 0), ("USAGE", 2000001, 0, 2000001, 2000000)],
        "entity string, records_read long, records_rejected long, records_accepted long, target_rows long")
    ctx = RunContext(5001, "2024-12-31", LOAD, "initialLoadJob", "INITIAL")
    out = {r.entity_name: r for r in count_reconciliation(counts, ctx).collect()}
    assert out["CUSTOMER"].status == "PASS" and out["CUSTOMER"].notes == "raw=30305 rejected=2 accepted=30303"
    assert out["ACCT"].status == "PASS" and out["ACCT"].variance_pct == Decimal("0")
    # 1 in 2,000,001 rounds to 0.000000 at six places, but any variance fails at zero tolerance.
    assert out["USAGE"].variance_pct == Decimal("0") and out["USAGE"].status == "FAIL"


def test_soft_deletes_set_and_clear(spark):
    from gridload.operators.merge import apply_soft_deletes
    target = spark.createDataFrame([("C1", "OK"), ("C2", "OK"), ("C3", "OFF"), ("C4", "OK")], "customer_id string, status string")
    active = F.when(F.col("status") == "OFF", 0).otherwise(1)
    schema = "customer_id string, deleted_flag string, deleted_at timestamp, updated_at timestamp, change_id long"
    # C1 is deleted; C2 deleted and revived by a later change of the same time; C3 revived; C9 is unknown.
    changes = [("C1", "y", None, T0, 1), ("C2", "N", None, T1, 3), ("C2", "Y", T0, T1, 2), ("C3", None, None, T0, 4),
               ("C9", "Y", T0, T0, 5), ("C4", "N", None, T0, 6), ("C4", "Y", T0, T1, 7)]
    expected = {"C1": (0, naive(T0), "SOURCE_DELETED"), "C2": (1, None, None), "C3": (0, None, None),
                "C4": (0, naive(T0), "SOURCE_DELETED")}
    for rows in (changes, changes[::-1]):
        first = apply_soft_deletes(target, spark.createDataFrame(rows, schema), ["customer_id"], active)
        again = apply_soft_deletes(first, spark.createDataFrame(rows, schema), ["customer_id"], active)
        for out in (first, again):
            assert {r.customer_id: (r.is_active, r.deleted_at, r.deletion_reason) for r in out.collect()} == expected
    revived = apply_soft_deletes(first, spark.createDataFrame([("C1", "N", None, T1, 8)], schema), ["customer_id"], active)
    r = revived.where("customer_id = 'C1'").first()
    assert (r.is_active, r.deleted_at, r.deletion_reason) == (1, None, None)


def test_lowest_hash_sample_and_name_standardisation(spark):
    from gridload.operators.codes import standardize_names, yn_flag
    from gridload.operators.maintenance import hash_lowest
    ids = [f"EA-{i:08d}" for i in range(200)]
    df = spark.createDataFrame([(i,) for i in ids], "energy_account_id string")
    got = [r.energy_account_id for r in hash_lowest(df, "energy_account_id", "S", 5).collect()]
    want = sorted(ids, key=lambda i: (int(hashlib.md5(f"{i}:S".encode()).hexdigest()[:15], 16), i))[:5]
    assert got == want
    # Made-up names with odd spacing and case.
    names = spark.createDataFrame([(" mARY ", "o'brien", "Y"), (None, "SMITH", "n"), ("ann", "lee", None)],
                                  "first_name string, last_name string, flag string")
    out = standardize_names(names).withColumn("flag01", yn_flag("flag")).collect()
    assert [(r.full_name, r.flag01) for r in out] == [("O'Brien, Mary", 1), (None, 0), ("Lee, Ann", 0)]


def test_title_case(spark):
    from gridload.functions.text import title_case
    # Made-up names in all the forms that the rule tells apart.
    cases = {"o'VARRA": "O'Varra", "MARY's": "Mary's", " \tde la  CRUZ-díaz\n": "De La  Cruz-Díaz", "d\u2019ARC": "D\u2019Arc", "élan": "Élan",
             "st. JOHN-o'neil": "St. John-O'Neil", "(bob)": "(bob)", "  ": None, None: None, "x": "X", "ии-ан": "Ии-Ан"}
    once = spark.createDataFrame([(k,) for k in cases], "name string").select("name", title_case("name").alias("first"))
    rows = once.withColumn("again", title_case("first")).collect()
    assert {r.name: r["first"] for r in rows} == cases
    assert all(r["first"] == r.again for r in rows)


def test_second_meter_rollout_changes_nothing_and_numbers_go_on(spark):
    from gridload.operators.maintenance import analog_premises, swap_meters
    from gridload.sources.schemas import METER
    d = dt.date
    # Made-up meters: one premise with an analog and a digital meter, one without analog ones, one that is closed.
    meters = spark.createDataFrame(
        [(i, p, "N" + i, kind, None, None, d(2020, 1, 1), None, True, T0, T0) for i, p, kind in
         [("MTR-X-41", "P1", "ANALOG"), ("M2", "P1", "AMI"), ("M3", "P2", "AMI"), ("M4", "P3", None), ("M5", "P4", None)]], METER)
    premises = spark.createDataFrame([("P1", None), ("P2", None), ("P3", d(2024, 1, 1)), ("P4", None)], "premise_id string, end_date date")
    swap = lambda meters: swap_meters(meters, analog_premises(meters, premises), "2025-01-10", "MTR-X-", "N-X-", digits=(5, 6))
    first = swap(meters)
    assert {(r.action, r.meter_id, r.premise_id) for r in first.where("action is not null").collect()} == {
        ("RETIRED", "MTR-X-41", "P1"), ("RETIRED", "M2", "P1"), ("RETIRED", "M5", "P4"), ("ADDED", "MTR-X-00042", "P1"), ("ADDED", "MTR-X-00043", "P4")}
    assert swap(first.drop("action")).where("action is not null").count() == 0


def test_paging_is_a_bounded_top_k(spark):
    from gridload.operators.reports import run_history
    runs = spark.range(1, 46).select(F.col("id").alias("run_id"), F.lit("DAILY").alias("job_type"),
                                     F.lit("COMPLETED").alias("status"), F.lit(None).cast("timestamp").alias("start_time"),
                                     F.lit(None).cast("decimal(10,2)").alias("duration_seconds"))
    page3 = [(r.pos, r.run_id) for r in run_history(runs, page_no=3, size=20).collect()]
    assert page3 == [(41, 5), (42, 4), (43, 3), (44, 2), (45, 1)]
    assert [r.run_id for r in run_history(runs, run_id=7).collect()] == [7]


def test_scale_conf_sizes_partitions():
    from gridload.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4)  # 100 TB
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "8"


def test_insert_only_keeps_stored_rows(spark):
    target = spark.createDataFrame([("K1", "old", 4000, T0, T0, T0)],
                                   "k string, a string, etl_run_id long, etl_load_ts timestamp, created_at timestamp, "
                                   "updated_at timestamp")
    changes = spark.createDataFrame([("K1", "new", T1), ("K2", "ins", T1)], "k string, a string, v timestamp")
    got = {r.k: r for r in upsert(target.withColumn("v", F.lit(None).cast("timestamp")), changes, ["k"], ["v"],
                                  5002, LOAD, insert_only=True).collect()}
    assert (got["K1"].a, got["K1"].etl_run_id) == ("old", 4000)
    assert (got["K2"].a, got["K2"].etl_run_id) == ("ins", 5002)


def test_meter_swap_retires_and_adds(spark):
    from gridload.operators.maintenance import meter_pair_audit, swap_meters
    from gridload.sources.schemas import METER
    d = dt.date
    # Made-up meters on two premises.
    meters = spark.createDataFrame(
        [("M1", "P1", "N1", "AMI", None, None, d(2020, 1, 1), None, True, T0, T0),
         ("M2", "P2", "N2", "AMI", None, None, d(2020, 1, 1), None, True, T0, T0)], METER)
    swapped = swap_meters(meters, spark.createDataFrame([("P1",)], "premise_id string"), "2024-12-01")
    rows = {r.meter_id: r for r in swapped.collect()}
    assert (rows["M1"].is_active, rows["M1"].removal_date) == (False, d(2024, 12, 1))
    assert rows["M2"].is_active and rows["M2"].removal_date is None
    assert (rows["MTR-S-000001"].premise_id, rows["MTR-S-000001"].install_date) == ("P1", d(2024, 12, 1))
    premises = spark.createDataFrame([("P1",), ("P2",)], "premise_id string").withColumn(
        "end_date", F.lit(None).cast("date"))
    assert meter_pair_audit(swapped, premises).count() == 0
