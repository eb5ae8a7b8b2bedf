"""Usage that may arrive before its account.

Usage and accounts are two file streams, joined on the account id. A bill whose
account is known loads at once. Others wait in the join's state: they load when the
account arrives in time, and are quarantined when the watermark shows that it can't
any more. Only waiting bills and the accounts' ids are kept as state.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.session import apply_job_conf
from gridload.sources.schemas import ENERGY_ACCOUNT, MONTHLY_USAGE
from gridload.sources.sinks import write_table
from gridload.sources.tables import read_if_present
from gridload.streaming.loads import file_stream

LOADED, WAITED, QUARANTINED = "LOADED", "WAITED", "QUARANTINED"
NO_ACCOUNT = "VAL-FK-001"
OUTCOMES = "usage_id string, energy_account_id string, created_at timestamp, outcome string, error_code string"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_of(year: int) -> F.Column:
    return F.lit(datetime(year, 1, 1, tzinfo=timezone.utc)).cast("timestamp")


@dataclass
class WaitingUsageLoad:
    """A load of usage whose accounts may arrive up to ``patience_hours`` later.

    Files are given as a folder and a name pattern. Bills go to the tables ``loaded``
    and ``quarantined`` under ``out_dir``, each once. Accounts without a change time
    are there from the start, so they belong in the first files; bills without a
    creation time come after all accounts.
    An account that arrives again changes nothing. Rows may arrive out of order by up
    to ``disorder``; the streams drop those that are later still."""

    spark: SparkSession
    usage_files: tuple[str, str]
    account_files: tuple[str, str]
    out_dir: str
    patience_hours: int = 720
    disorder: str = "1 hour"
    max_files_per_trigger: int | None = None

    def run(self) -> None:
        """Process the files that have arrived since the last run. After a run that
        was stopped, the next one goes on from its checkpoint."""
        session = self.spark.newSession()  # the state store is a setting of the session
        apply_job_conf(session)
        session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        if read_if_present(session, self._end, "at timestamp") is None:
            self._write_end(0)
        query = (self._judged(session).writeStream.foreachBatch(self._write)
                 .option("checkpointLocation", f"{self.out_dir}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def close(self) -> None:
        """Quarantine all bills that still wait, as no further file will come."""
        self._write_end(1)
        self.run()

    def outcomes(self) -> DataFrame:
        """What became of each bill so far."""
        read = self.spark.read.schema(OUTCOMES).option("recursiveFileLookup", True)
        return read.parquet(f"{self.out_dir}/loaded", f"{self.out_dir}/quarantined")

    @property
    def _end(self) -> str:
        return f"{self.out_dir}/end"

    def _write_end(self, rows: int) -> None:
        """Both streams also read this folder. A row in it is later than all others, so
        that the watermark passes every waiting bill."""
        self.spark.range(rows).select(_start_of(9999).alias("at")).write.mode("append").parquet(self._end)

    def _judged(self, session: SparkSession) -> DataFrame:
        def arrivals(files: tuple[str, str], schema, time: F.Column, *columns: str) -> DataFrame:
            rows = file_stream(session, *files, schema, self.max_files_per_trigger).select(*columns, time.alias("at"))
            end = file_stream(session, self._end, "*.parquet", "at timestamp")
            return rows.unionByName(end, allowMissingColumns=True).withWatermark("at", self.disorder)

        usage = arrivals(self.usage_files, MONTHLY_USAGE, F.coalesce("created_at", _start_of(9000)),
                         "usage_id", "energy_account_id", "created_at").withColumnRenamed("at", "billed_at")
        accounts = arrivals(self.account_files, ENERGY_ACCOUNT, F.coalesce("updated_at", _start_of(1971)), "energy_account_id")
        accounts = accounts.dropDuplicates(["energy_account_id"]).withColumnsRenamed({"energy_account_id": "known_id", "at": "known_at"})
        in_time = F.col("known_at") <= F.col("billed_at") + F.expr(f"interval {self.patience_hours} hours")
        outcome = (F.when(F.col("known_id").isNull(), QUARANTINED).when(F.col("known_at") <= F.col("billed_at"), LOADED)
                   .otherwise(WAITED))
        return (usage.join(accounts, (F.col("energy_account_id") == F.col("known_id")) & in_time, "left_outer")
                .where(F.col("billed_at") < _start_of(9999))
                .select("usage_id", "energy_account_id", "created_at", outcome.alias("outcome"),
                        F.when(F.col("known_id").isNull(), NO_ACCOUNT).alias("error_code")))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch to folders of its own, which a repeated batch replaces."""
        batch.persist()
        try:
            rejected = F.col("outcome") == QUARANTINED
            write_table(batch.where(~rejected), f"{self.out_dir}/loaded/batch={batch_id}")
            write_table(batch.where(rejected), f"{self.out_dir}/quarantined/batch={batch_id}")
        finally:
            batch.unpersist()
