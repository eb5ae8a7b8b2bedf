"""The part of the source that recent changes can reach.

An exported row's change time is the latest ``updated_at`` of the rows joined into
it. So whatever changed at or after a mark has at least one such row, found by a
filter that reaches each table's scan. Only the customers and accounts found that way
need exporting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.operators.watermark import EPOCH, Mark
from gridload.sources import SourceTables
from gridload.sources.sinks import materialize


def _only(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is among ``ids``; a NULL key matches a NULL id."""
    found = ids.select(F.col(key).alias("_id"))
    return rows.join(found, rows[key].eqNullSafe(found["_id"]), "left_semi")


def _ids(key: str, *frames: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(key) for f in frames]).distinct()


def only_accounts(src: SourceTables, ids: DataFrame) -> SourceTables:
    """The source cut down to some accounts and all that their export joins."""
    accounts = _only(src.accounts, ids, "energy_account_id")
    owners = accounts.select("customer_id").distinct()
    premises = _only(src.premises, ids, "energy_account_id")
    return src.with_tables(
        energy_account=accounts, premise=premises, billing_account=_only(src.billing, ids, "energy_account_id"),
        customer_master=_only(src.customers, owners, "customer_id"),
        customer_contact=_only(src.contacts, owners, "customer_id"),
        meter=_only(src.meters, premises.select("premise_id").distinct(), "premise_id"))


def customers_since(src: SourceTables, mark: Mark) -> SourceTables:
    """The source cut down to customers that changed at or after the mark.
    A row without an update time counts as changed at the epoch."""
    if mark.ts <= EPOCH:
        return src
    ids = materialize(_changed_customers(src, mark), "changed_customers")
    return src.with_tables(customer_master=_only(src.customers, ids, "customer_id"),
                           customer_contact=_only(src.contacts, ids, "customer_id"))


def accounts_since(src: SourceTables, mark: Mark) -> SourceTables:
    """The source cut down to accounts that changed, themselves or in any row
    joined into their export, at or after the mark."""
    if mark.ts <= EPOCH:
        return src
    ids = _ids("energy_account_id", _since(src.accounts, mark), _since(src.billing, mark), _since(src.premises, mark),
               _only(src.premises, _since(src.meters, mark), "premise_id"),
               _only(src.accounts, _changed_customers(src, mark), "customer_id"))
    return only_accounts(src, materialize(ids, "changed_accounts"))


def _since(rows: DataFrame, mark: Mark) -> DataFrame:
    return rows.where(F.col("updated_at") >= F.lit(mark.ts).cast("timestamp"))


def _changed_customers(src: SourceTables, mark: Mark) -> DataFrame:
    return _ids("customer_id", _since(src.customers, mark), _since(src.contacts, mark))
