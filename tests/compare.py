"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("code_value", "customer_master", "customer_contact", "energy_account", "billing_account", "premise",
          "meter", "monthly_usage", "etl_job_run", "etl_record_error", "etl_reconciliation", "etl_watermark",
          "source_deletion", "meter_register")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(round(v, 9))).normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if v is None:
        return ("null", "")
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df, columns: list[str]) -> list[tuple]:
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing {sum((e - a).values())} e.g. {missing}\nextra {sum((a - e).values())} e.g. {extra}"
