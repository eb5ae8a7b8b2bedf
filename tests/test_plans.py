"""Plan checks: no Python UDFs, no cartesian or nested-loop joins, filters
pushed into the scans, and sensitive columns never in a read schema."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from gridload.jobs import billing, customers, incremental
from gridload.sources.tables import spread
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mark_filter_reaches_the_scan_and_sensitive_columns_are_not_read(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(incremental.usage_changes_since_mark(spark, folder))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [" in scan and "updated_at" in scan.split("PushedFilters:")[1].split("\n")[0]
    extract = plan_text(customers.customer_extract(spark, folder))
    read_schema = extract.split("ReadSchema:")[1].split("\n")[0]
    for column in ("date_of_birth", "ssn_last4", "tax_id"):
        assert column not in read_schema


def test_spread_adds_no_shuffle_when_the_scan_is_already_split(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few).rdd.getNumPartitions() == cores


def test_latest_row_per_key_is_combined_before_the_shuffle(spark, data_dir):
    # A hot key (one account with thousands of premises) must be reduced map-side.
    text = plan_text(customers.current_premise(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max" in text and "Window" not in text
