"""Tariff parsing, bill rating and validation rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridload.operators.rating import rate_usage, tariff_parameters, usage_export
from gridload.operators.validation import (split, validate_accounts, validate_customers, validate_usage)
from gridload.sources.schemas import CODE_VALUE, MONTHLY_USAGE

TS = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def code_rows(spark, rows):
    """(code_value_id, code, attributes, is_active) rate-plan rows."""
    full = [(i, "RATE_PLAN", code, f"Tariff {code}", attrs, None, 1, active, TS, TS) for i, code, attrs, active in rows]
    return spark.createDataFrame(full, CODE_VALUE)


def usage_row(usage_id="U1", kwh="500", kw="5", plan="P", **over):
    base = dict(usage_id=usage_id, energy_account_id="EA-1", premise_id="P-1", meter_id="M-1",
                billing_month="2024-01", bill_start_date=dt.date(2024, 1, 1), bill_end_date=dt.date(2024, 1, 31),
                billing_days=31, kwh_usage=None if kwh is None else Decimal(kwh), kwh_adjusted=None,
                peak_demand_kw=None if kw is None else Decimal(kw), prev_meter_reading=None,
                curr_meter_reading=None, read_type="ACTUAL", rate_plan=plan, fixed_charge=None, energy_charge=None,
                demand_charge=None, subtotal_charge=None, tax_amount=None, total_billed=None, is_correction=False,
                correction_reason=None, created_at=TS, updated_at=TS)
    base.update(over)
    return tuple(base[f.name] for f in MONTHLY_USAGE.fields)


def test_rate_values_parse_numbers_and_quoted_numbers_only(spark):
    # Made-up tariff attribute texts covering every parsing case.
    codes = code_rows(spark, [
        (1, "NUM", '{"fixed": 8.50, "energy": 0.115, "demand": 3.5, "tax": 0.08}', True),
        (2, "QUOTED", '{"fixed": "8.50", "energy": "0.115", "tax": "0.08"}', True),
        (3, "JUNK", '{"fixed": null, "energy": "N/A", "demand": true, "tax": {"a": 1}}', True),
        (4, "NEG", '{"fixed": 8.5, "energy": -0.05, "tax": 0.08}', True),
        (5, "BROKEN", '{"fixed": 70.0, "energy": 0.08', True),
        (6, "NONE", None, True),
        (7, "OFF", '{"fixed": 1, "energy": 1, "tax": 1}', False),
        (8, "UNKNOWN_FLAG", '{"fixed": 1, "energy": 1, "tax": 1}', None),
        (9, "ROUND", '{"fixed": 8.505, "energy": 1e-3, "demand": 123456789012, "tax": 0.0000005}', True),
    ])
    got = {r["rate_plan"]: tuple(r)[1:] for r in tariff_parameters(codes).collect()}
    assert set(got) == {"NUM", "QUOTED", "JUNK", "NEG", "BROKEN", "NONE", "ROUND"}
    assert got["NUM"] == (Decimal("8.50"), Decimal("0.115000"), Decimal("3.500000"), Decimal("0.080000"))
    assert got["QUOTED"] == (Decimal("8.50"), Decimal("0.115000"), None, Decimal("0.080000"))
    assert got["JUNK"] == (None, None, None, None)
    assert got["NEG"][1] == Decimal("-0.050000")
    assert got["BROKEN"] == (None, None, None, None)
    assert got["NONE"] == (None, None, None, None)
    assert got["ROUND"] == (Decimal("8.51"), Decimal("0.001000"), None, Decimal("0.000001"))


@pytest.mark.parametrize("kw, demand, expected", [
    ("5", "3.50", ("57.50", "17.50", "83.50", "6.68", "90.18")),
    ("5", None, ("57.50", "0.00", "66.00", "5.28", "71.28")),
    (None, "3.50", ("57.50", "0.00", "66.00", "5.28", "71.28")),
])
def test_known_bills(spark, kw, demand, expected):
    attrs = '{"fixed": 8.50, "energy": 0.115, "tax": 0.08' + (f', "demand": {demand}' if demand else "") + "}"
    codes = code_rows(spark, [(1, "P", attrs, True)])
    usage = spark.createDataFrame([usage_row(kw=kw)], MONTHLY_USAGE)
    row = usage_export(usage, codes).first()
    got = (row.calc_energy_charge, row.calc_demand_charge, row.calc_subtotal, row.calc_tax_amount,
           row.calc_total_billed)
    assert got == tuple(Decimal(x) for x in expected)


def test_zero_kwh_is_accepted_and_half_cents_round_up(spark):
    codes = code_rows(spark, [(1, "P", '{"fixed": 8.50, "energy": 0.115, "tax": 0.08}', True),
                              (2, "H", '{"fixed": 0, "energy": 0.005, "tax": 0}', True)])
    usage = spark.createDataFrame([usage_row("Z", kwh="0", kw=None), usage_row("H", kwh="1", kw=None, plan="H")],
                                  MONTHLY_USAGE)
    rows = {r.usage_id: r for r in validate_usage(usage_export(usage, codes)).collect()}
    assert rows["Z"].calc_total_billed == Decimal("9.18") and rows["Z"].accepted
    assert rows["H"].calc_energy_charge == Decimal("0.01")  # 0.005 rounds half up


def test_unknown_plan_rates_are_null_and_rows_fail_on_fixed_rate(spark):
    codes = code_rows(spark, [(1, "P", '{"fixed": 8.50, "energy": 0.115, "tax": 0.08}', True)])
    usage = spark.createDataFrame([usage_row(plan="RES-STD")], MONTHLY_USAGE)
    row = validate_usage(usage_export(usage, codes)).first()
    assert row.fixed_rate is None and row.calc_total_billed is None
    assert row.error_code == "USG_MISSING_FIXED_RATE"


USAGE_CASES = [
    ({"usage_id": " \t"}, "USG_MISSING_ID"),
    ({"energy_account_id": None}, "USG_MISSING_EA_ID"),
    ({"meter_id": ""}, "USG_MISSING_METER_ID"),
    ({"billing_month": "\n"}, "USG_MISSING_BILLING_MONTH"),
    ({"bill_start_date": None}, "USG_MISSING_BILL_START"),
    ({"bill_end_date": None}, "USG_MISSING_BILL_END"),
    ({"bill_end_date": dt.date(2023, 12, 31), "billing_days": -1}, "USG_BILL_DATE_INVALID"),
    ({"billing_days": 0}, "USG_INVALID_BILLING_DAYS"),
    ({"billing_days": None}, "USG_INVALID_BILLING_DAYS"),
    ({"kwh_usage": None}, "USG_MISSING_KWH"),
    ({"kwh_usage": Decimal("-50")}, "USG_NEGATIVE_KWH"),
    ({"peak_demand_kw": Decimal("-5")}, "USG_NEGATIVE_KW"),
    ({"rate_plan": "  "}, "USG_MISSING_RATE_PLAN"),
    ({"rate_plan": "NOFIX"}, "USG_MISSING_FIXED_RATE"),
    ({"rate_plan": "NOENERGY"}, "USG_MISSING_ENERGY_RATE"),
    ({"rate_plan": "NOTAX"}, "USG_NULL_TOTAL_BILLED"),
    ({"rate_plan": "CREDIT"}, "USG_NEGATIVE_TOTAL_BILLED"),
    ({"bill_end_date": dt.date(2024, 1, 1)}, None),
    ({"peak_demand_kw": None}, None),
]


def test_every_usage_rule_and_first_failure_wins(spark):
    codes = code_rows(spark, [
        (1, "P", '{"fixed": 8.50, "energy": 0.115, "tax": 0.08}', True),
        (2, "NOFIX", '{"energy": 0.115, "tax": 0.08}', True),
        (3, "NOENERGY", '{"fixed": 8.50, "tax": 0.08}', True),
        (4, "NOTAX", '{"fixed": 8.50, "energy": 0.115}', True),
        (5, "CREDIT", '{"fixed": 1, "energy": -0.5, "tax": 0}', True)])
    rows = []
    for i, (over, _) in enumerate(USAGE_CASES):
        kwargs = {"kw": None, **over}
        kw = kwargs.pop("kw")
        kwargs.setdefault("usage_id", f"U{i}")
        rows.append(usage_row(kw=kw, **kwargs) if "peak_demand_kw" not in over else usage_row(**kwargs))
    tagged = validate_usage(usage_export(spark.createDataFrame(rows, MONTHLY_USAGE), codes))
    got = [r.error_code for r in tagged.orderBy(F.monotonically_increasing_id()).collect()]
    expected = [code for _, code in USAGE_CASES]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    accepted, rejected = split(tagged)
    assert accepted.count() + rejected.count() == len(USAGE_CASES)


def test_customer_rules(spark):
    # Made-up customers, one per rule, plus a valid one and odd text.
    rows = [("C0", "Ann", "Lee", "ANN LEE", "ACTIVE", "RESIDENTIAL", None),
            (None, "Ann", "Lee", "ANN LEE", "ACTIVE", "RESIDENTIAL", "CUST_MISSING_ID"),
            ("C2", "\t", "Lee", "ANN LEE", "ACTIVE", "RESIDENTIAL", "CUST_MISSING_FIRSTNAME"),
            ("C3", "Ann", " ", "ANN LEE", "ACTIVE", "RESIDENTIAL", "CUST_MISSING_LASTNAME"),
            ("C4", "Ann", "Lee", None, "ACTIVE", "RESIDENTIAL", "CUST_MISSING_FULLNAME"),
            ("C5", "Ann", "Lee", "ANN LEE", "", "RESIDENTIAL", "CUST_MISSING_STATUS"),
            ("C6", "Ann", "Lee", "ANN LEE", "active", "RESIDENTIAL", "CUST_INVALID_STATUS"),
            ("C7", "Ann", "Lee", "ANN LEE", "SUSPENDED", "RESIDENTIAL", "CUST_INVALID_STATUS"),
            ("C8", "Ann", "Lee", "ANN LEE", "CLOSED", None, "CUST_MISSING_TYPE"),
            ("C9", "Ann", "Lee", "ANN LEE", "PENDING", "GOVERNMENT", "CUST_INVALID_TYPE"),
            ("C10", "Ann", "Lee", "ANN LEE", " ACTIVE", "RESIDENTIAL", "CUST_INVALID_STATUS")]
    df = spark.createDataFrame(rows, "customer_id string, first_name string, last_name string, "
                                     "full_name_normalized string, customer_status string, customer_type string, "
                                     "expected string")
    for r in validate_customers(df).collect():
        assert r.error_code == r.expected, r
        assert r.accepted == (r.expected is None)


def test_accounts_closed_becomes_inactive_and_suspended_is_valid(spark):
    rows = [("EA-1", "C1", "N1", "CLOSED", "RESIDENTIAL", dt.date(2020, 1, 1), None, 0),
            ("EA-2", "C1", "N2", "SUSPENDED", "RESIDENTIAL", dt.date(2020, 1, 1), None, 0),
            ("EA-3", "C1", "N3", "ACTIVE", "RESIDENTIAL", dt.date(2020, 1, 1), None, 1),
            ("EA-4", "C1", "N4", "Active", "RESIDENTIAL", dt.date(2020, 1, 1), "ACCT_INVALID_STATUS", 0),
            ("EA-5", " ", "N5", "ACTIVE", "RESIDENTIAL", dt.date(2020, 1, 1), "ACCT_MISSING_CUST_ID", 1),
            ("EA-6", "C1", None, "ACTIVE", "RESIDENTIAL", dt.date(2020, 1, 1), "ACCT_MISSING_ACCT_NBR", 1),
            ("EA-7", "C1", "N7", None, "RESIDENTIAL", dt.date(2020, 1, 1), "ACCT_MISSING_STATUS", 0),
            ("EA-8", "C1", "N8", "PENDING", "", dt.date(2020, 1, 1), "ACCT_MISSING_RATE_CLASS", 0),
            ("EA-9", "C1", "N9", "PENDING", "RESIDENTIAL", None, "ACCT_MISSING_OPEN_DATE", 0),
            (None, "C1", "N10", "PENDING", "RESIDENTIAL", None, "ACCT_MISSING_ID", 0)]
    df = spark.createDataFrame(rows, "energy_account_id string, customer_id string, account_number string, "
                                     "account_status string, rate_class string, open_date date, expected string, "
                                     "active int")
    out = {r.account_number: r for r in validate_accounts(df).collect()}
    assert out["N1"].account_status == "INACTIVE" and out["N1"].error_code is None
    assert out["N2"].error_code is None
    for r in out.values():
        assert r.error_code == r.expected, r
        assert r.is_active == r.active


def test_rate_usage_keeps_one_row_per_usage_row_when_plans_repeat(spark):
    rates = spark.createDataFrame(
        [("P", Decimal("1.00"), Decimal("0.1"), None, Decimal("0")),
         ("P", Decimal("1.00"), Decimal("0.1"), None, Decimal("0"))],
        "rate_plan string, fixed_rate decimal(10,2), energy_rate_per_kwh decimal(10,6), "
        "demand_rate_per_kw decimal(10,6), tax_rate decimal(10,6)")
    usage = spark.createDataFrame([usage_row(), usage_row()], MONTHLY_USAGE)
    assert rate_usage(usage, rates).count() == 2


def test_catalogue_rules_reject_warn_and_fix(spark):
    from gridload.operators.catalogue import apply_catalogue, premise_rules, warning_rows
    # Made-up premises: one clean, one per rejecting rule, one with bad coordinates.
    rows = [("P0", "RESIDENTIAL", "1 Main St", "Albany", "NY", "12207", Decimal("42.1"), Decimal("-73.7"), None),
            ("P1", "STREET_LIGHT", "1 Main St", "Albany", "NY", "12207", None, None, "VAL-PREM-001"),
            ("P2", "COMMERCIAL", "\t", "Albany", "NY", "12207", None, None, "VAL-PREM-002"),
            ("P3", "COMMERCIAL", "1 Main St", None, "NY", "12207", None, None, "VAL-PREM-003"),
            ("P4", "COMMERCIAL", "1 Main St", "Albany", "ny", "12207", None, None, "VAL-PREM-004"),
            ("P5", "COMMERCIAL", "1 Main St", "Albany", "NY", "12207-12", None, None, "VAL-PREM-005"),
            ("P6", "INDUSTRIAL", "1 Main St", "Albany", "NY", "12207-1234", Decimal("91"), Decimal("-73.7"), None)]
    df = spark.createDataFrame(rows, "premise_id string, premise_type string, address_line1 string, city string, "
                                     "state_code string, zip_code string, geo_latitude decimal(10,6), "
                                     "geo_longitude decimal(11,6), expected string")
    tagged = apply_catalogue(df, premise_rules())
    got = {r.premise_id: r for r in tagged.collect()}
    for r in got.values():
        assert r.error_code == r.expected, r
    assert got["P6"].accepted and got["P6"].warnings == ["VAL-PREM-006"]
    assert got["P6"].geo_latitude is None and got["P6"].geo_longitude is None
    assert got["P0"].geo_latitude == Decimal("42.100000") and got["P0"].warnings == []
    assert [tuple(r) for r in warning_rows(tagged, "premise_id").collect()] == [("P6", "VAL-PREM-006")]
