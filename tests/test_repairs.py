"""Numbers past their padded width, tables stored as folders, marks in other time zones, and runs with nothing new."""

from __future__ import annotations

import os
import subprocess
import sys
from datetime import datetime, timezone

from gridload.jobs import streams
from gridload.operators import watermark as wm
from gridload.operators.codes import ACCOUNT_STATUS_CODES, translate_codes
from gridload.operators.maintenance import padded

MARKS = "watermark_id long, job_type string, table_name string, last_extracted_ts timestamp, last_max_source_id string, " \
        "last_run_id long, record_count long, is_active int, created_at timestamp, updated_at timestamp"


def test_long_numbers_are_not_cut(spark):
    rows = spark.createDataFrame([(7,), (100000,), (1000000,)], "seq long").select(padded("seq", 6).alias("n")).collect()
    assert [r.n for r in rows] == ["000007", "100000", "1000000"]


def test_streams_read_tables_of_several_files(spark, data_dir, tmp_path):
    source, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    for name in ("monthly_usage", "customer_master", "customer_contact", "code_value"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(2).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.stream_usage_load, streams.stream_customer_load):
        assert job(spark, folder).count() == job(spark, source).count() > 0


def test_codes_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("\tactive\n",), (" act ",), ("a ct",)], "s string")
    assert [r.canonical_status for r in translate_codes(rows, "s", ACCOUNT_STATUS_CODES, "E").collect()] == ["ACTIVE", "ACTIVE", None]


def test_first_marks_are_numbered_and_read_back(spark):
    ts = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    seen = spark.createDataFrame([("DAILY", "T", ts, "b", 3)], "job_type string, table_name string, new_mark_ts timestamp, new_mark_id string, records_written long")
    marks = wm.advance_watermarks(spark.createDataFrame([], MARKS), seen, 1, ts)
    assert marks.first().watermark_id == 1 and wm.read_mark(marks, "DAILY", "T") == wm.Mark(ts, "b")


def test_a_mark_that_moves_becomes_active(spark):
    old, new = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (1, 5))
    marks = spark.createDataFrame([(4, "DAILY", "T", old, "a", 1, 1, 0, old, old)], MARKS)
    seen = spark.createDataFrame([("DAILY", "T", new, "b", 3)], "job_type string, table_name string, new_mark_ts timestamp, new_mark_id string, records_written long")
    assert wm.read_mark(wm.advance_watermarks(marks, seen, 2, new), "DAILY", "T") == wm.Mark(new, "b")


def test_marks_do_not_depend_on_the_time_zone(data_dir):
    code = ("import sys; from gridload.session import build_session; from gridload.jobs.incremental import usage_changes_since_mark as f;"
            "print('rows', f(build_session('local[2]', shuffle_partitions=2), sys.argv[1]).count())")
    found = [subprocess.run([sys.executable, "-c", code, os.path.join(data_dir, "sf0.001")], env=os.environ | {"TZ": zone}, text=True,
                            cwd=os.path.dirname(os.path.dirname(__file__)), capture_output=True).stdout.splitlines()[-1] for zone in ("UTC", "Asia/Tokyo")]
    assert found[0] == found[1] and found[0].startswith("rows ")
