"""Usage that arrives before its account waits, loads or is quarantined, however it is cut into files."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from gridload.session import new_run_dir
from gridload.sources.schemas import ENERGY_ACCOUNT, MONTHLY_USAGE
from gridload.streaming.arrivals import WaitingUsageLoad

DAY_0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def day(n: float) -> datetime:
    return DAY_0 + timedelta(days=n)


ACCOUNTS = [("start", None), ("early", day(1)), ("soon", day(20)), ("edge", day(40)), ("late", day(45)), ("other", day(90))]
USAGE = [("u1", "start", day(2)), ("u2", "early", day(1)), ("u2", "early", day(1)), ("u3", "soon", day(3)), ("u4", "edge", day(10)),
         ("u5", "late", day(14)), ("u6", "nowhere", day(5)), ("u7", None, day(6)), ("u8", "nowhere", day(80)), ("u9", "other", None)]
EXPECTED = sorted([("u1", "LOADED"), ("u2", "LOADED"), ("u2", "LOADED"), ("u3", "WAITED"), ("u4", "WAITED"), ("u5", "QUARANTINED"),
                   ("u6", "QUARANTINED"), ("u7", "QUARANTINED"), ("u8", "QUARANTINED"), ("u9", "LOADED")])


def add(spark, folder: str, schema, names: tuple[str, ...], rows: list[tuple]) -> None:
    rows = [{name: value for name, value in zip(names, row)} for row in random.Random(len(rows)).sample(rows, len(rows))]
    full = [tuple(row.get(field.name) for field in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [(100,), (12, 50, 100)])
def test_waiting_bills(spark, cuts):
    root = new_run_dir(spark, "waiting-test")
    load = WaitingUsageLoad(spark, (f"{root}/usage", "*.parquet"), (f"{root}/accounts", "*.parquet"), f"{root}/out")
    before = -1
    for cut in cuts:
        def arrives(time, default):
            return day(before) < (time or default) <= day(cut)
        add(spark, f"{root}/accounts", ENERGY_ACCOUNT, ("energy_account_id", "updated_at"),
            [a for a in ACCOUNTS if arrives(a[1], day(0))])
        add(spark, f"{root}/usage", MONTHLY_USAGE, ("usage_id", "energy_account_id", "created_at"),
            [u for u in USAGE if arrives(u[2], day(99))])
        load.run()  # every run after the first is a restart
        before = cut
    waiting = {row.usage_id for row in load.outcomes().collect()}
    assert "u8" not in waiting and "u3" in waiting
    load.close()
    found = load.outcomes().collect()
    assert sorted((row.usage_id, row.outcome) for row in found) == EXPECTED
    assert all((row.error_code == "VAL-FK-001") == (row.outcome == "QUARANTINED") for row in found)


def test_stopped_batch_is_repeated_once(spark, monkeypatch):
    root = new_run_dir(spark, "waiting-test")
    add(spark, f"{root}/accounts", ENERGY_ACCOUNT, ("energy_account_id", "updated_at"), ACCOUNTS)
    add(spark, f"{root}/usage", MONTHLY_USAGE, ("usage_id", "energy_account_id", "created_at"), USAGE)
    load = WaitingUsageLoad(spark, (f"{root}/usage", "*.parquet"), (f"{root}/accounts", "*.parquet"), f"{root}/out")
    write = WaitingUsageLoad._write

    def stop_after_writing(self, batch, batch_id):
        write(self, batch, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(WaitingUsageLoad, "_write", stop_after_writing)
        with pytest.raises(Exception, match="stopped"):
            load.run()
    load.run()
    load.close()
    assert sorted((row.usage_id, row.outcome) for row in load.outcomes().collect()) == EXPECTED
