"""The load of all eight targets on a few rows, one for each reason to reject."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from gridload.operators.merge import AUDIT_COLUMNS
from gridload.plans import loads, model
from gridload.sources import SourceTables
from gridload.sources.schemas import SCHEMAS

LOAD = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
RUN = loads.RunContext(5001, "2024-12-31", LOAD, "initialLoadJob", "INITIAL")
DAY, LATER = dt.date(2024, 1, 1), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
EARLY = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)

CUSTOMER = {"first_name": "Ada", "last_name": "Byron", "customer_type": "RESIDENTIAL", "account_status": "ACTIVE", "updated_at": EARLY}
CONTACT = {"contact_type": "EMAIL", "contact_value": "a@example.org", "effective_date": DAY, "updated_at": EARLY}
ACCOUNT = {"account_status": "ACTIVE", "rate_class": "R1", "open_date": DAY, "updated_at": EARLY}
# Made up for the test: each row is fine but for what it states.
ROWS = {
    "customer_master": [CUSTOMER | {"customer_id": "c1"}, CUSTOMER | {"customer_id": "c2", "last_name": "x" * 101},
                        CUSTOMER | {"customer_id": "c3", "account_status": "ODD"}],
    "customer_contact": [CONTACT | {"contact_id": "k1", "customer_id": "c1"}, CONTACT | {"contact_id": "k2", "customer_id": "c2"},
                         CONTACT | {"contact_id": "k3", "customer_id": "c1", "contact_value": "x" * 501}],
    "energy_account": [ACCOUNT | {"energy_account_id": "a1", "customer_id": "c1", "account_number": "N1"},
                       ACCOUNT | {"energy_account_id": "a0", "customer_id": "c1", "account_number": "N1", "updated_at": LATER},
                       ACCOUNT | {"energy_account_id": "a3", "customer_id": "c2", "account_number": "N1"},
                       ACCOUNT | {"energy_account_id": "a4", "customer_id": "c1", "account_number": "N4", "rate_class": None},
                       ACCOUNT | {"energy_account_id": "a5", "customer_id": "c3", "account_number": "N5"}],
    "billing_account": [{"billing_account_id": b, "energy_account_id": a, "billing_account_nbr": b, "billing_cycle": "1", "effective_date": DAY}
                        for b, a in (("b1", "a1"), ("b2", "a0"), ("b3", "a3"), ("b4", "a4"))],
    "premise": [{"premise_id": p, "energy_account_id": a, "address_line1": "1 Way", "city": "Troy", "state_code": "NY", "zip_code": "1",
                 "effective_date": DAY} for p, a in (("p1", "a1"), ("p3", "a3"))],
    "meter": [{"meter_id": m, "premise_id": p, "meter_number": m, "install_date": DAY, "is_active": True}
              for m, p in (("m1", "p1"), ("m3", "p3"))],
}
EXPECTED = {  # read, invalid, without parent, misfit, written
    "CUSTOMER": (3, 1, 0, 1, 1), "CUSTOMER_CONTACT": (3, 0, 1, 1, 1), "ENERGY_ACCOUNT": (5, 1, 2, 1, 1), "BILLING_ACCOUNT": (3, 0, 2, 0, 1),
    "PREMISE": (2, 0, 1, 0, 1), "METER": (2, 0, 1, 0, 1), "MONTHLY_USAGE": (4, 1, 1, 1, 1)}


def source(spark, folder: str) -> SourceTables:
    src = SourceTables(spark, folder)
    given = {name: spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])
             for name, rows in ROWS.items()}
    good = loads.check_source(src, "2024-12-31")[loads.USAGE].where("accepted").first().usage_id
    bill = src.usage.where(F.col("usage_id") == good).first().asDict()
    bills = [bill | {"usage_id": u, "energy_account_id": a, "premise_id": "p1", "meter_id": "m1"} | more
             for u, a, more in (("u1", "a1", {}), ("u2", "a0", {}), ("u3", "a1", {}), ("u4", "a1", {"billing_days": 0}))]
    given["monthly_usage"] = spark.createDataFrame([tuple(b.values()) for b in bills], src.usage.schema)
    return src.with_tables(etl_watermark=src.watermarks.limit(0), **given)


def test_each_table_is_loaded_after_its_parents(spark, data_dir):
    src, root = source(spark, os.path.join(data_dir, "sf0.001")), tempfile.mkdtemp(prefix="model-")
    result = model.load_model(src, root, RUN)
    found = {r.target_table: tuple(r)[1:] for r in result.summary.collect()}
    codes = src.codes.count()
    assert found == EXPECTED | {"CODE_VALUE": (codes, 0, 0, 0, codes)}
    assert result.log("etl_record_error").count() == sum(sum(counts[1:4]) for counts in EXPECTED.values())
    assert result.log("etl_reconciliation").where("status = 'PASS'").count() == 8
    assert result.log("etl_job_run").count() == 1
    assert {r.job_type for r in result.tables.read(loads.MARKS).collect()} == {"DAILY", "MONTHLY"}
    assert [r.account_number for r in result.tables.read("tgt_energy_account").where("energy_account_id = 'a1'").collect()] == ["N1"]

    def business(name: str) -> list[str]:
        return sorted(map(str, result.tables.read(name).drop(*AUDIT_COLUMNS).collect()))

    names = [name for name, _ in loads.TARGETS.values()]
    before = {name: business(name) for name in names}
    model.load_model(src, root, replace(RUN, run_id=5002))
    assert {name: business(name) for name in names} == before
