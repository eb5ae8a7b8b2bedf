"""Streaming load jobs over a source folder's usage and customer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.session import new_run_dir
from gridload.sources import SourceTables
from gridload.sources.tables import table_path
from gridload.streaming import loads
from gridload.streaming.arrivals import WaitingUsageLoad


def _files(folder: str, table: str) -> str:
    """A pattern that matches only the table, be it one file or a folder of files;
    streams take a single file only by pattern."""
    path = table_path(folder, table)
    return f"{path[:-1]}[{path[-1]}]"


def stream_usage_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage files streamed through rating, validation and upsert; returns the final target."""
    src = SourceTables(spark, sf_dir)
    _, target = loads.usage_stream_load(spark, _files(sf_dir, "monthly_usage"), src.codes,
                                        new_run_dir(spark, "usage-stream"))
    return loads.usage_stream_result(spark, target)


def stream_customer_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer files streamed through export, validation and upsert; returns the final target."""
    src = SourceTables(spark, sf_dir)
    _, target = loads.customer_stream_load(spark, _files(sf_dir, "customer_master"), src.contacts, src.codes,
                                           new_run_dir(spark, "customer-stream"))
    return loads.customer_stream_result(spark, target)


def stream_usage_awaiting_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usage and accounts streamed side by side until both end: whether each bill loaded
    at once, loaded after waiting for its account, or was quarantined."""
    def files(table: str) -> tuple[str, str]:
        return _files(sf_dir, table), "*.parquet"

    load = WaitingUsageLoad(spark, files("monthly_usage"), files("energy_account"), new_run_dir(spark, "waiting-usage"))
    load.run()
    load.close()
    return load.outcomes()
