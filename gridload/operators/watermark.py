"""High-water marks: (timestamp, string id) bookmarks of incremental loads.

Marks compare as pairs: a row is new when its timestamp is later than the
mark's, or equal with a greater id (binary string order, so ``EA-9`` sorts
after ``EA-10``). The same ordering is used to read and to compute marks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Mark:
    ts: datetime
    id: str

    @staticmethod
    def empty() -> "Mark":
        return Mark(EPOCH, "")


def mark_rows(marks: DataFrame, job_type: str, table_name: str) -> DataFrame:
    """The active mark row(s) of one (job type, table)."""
    return marks.where((F.col("is_active") == 1) & (F.col("job_type") == job_type)
                       & (F.col("table_name") == table_name))


def read_mark(marks: DataFrame, job_type: str, table_name: str) -> Mark:
    """The active mark of (job type, table); none gives (epoch, ''), a NULL id
    gives ''. Control tables hold one row per mark, so one row comes back."""
    best = mark_rows(marks, job_type, table_name).agg(
        F.max_by(F.struct(F.unix_micros("last_extracted_ts").alias("micros"), "last_max_source_id"), "watermark_id")
        .alias("m")).first()
    if best is None or best["m"] is None or best["m"]["micros"] is None:
        return Mark.empty()
    # Counted from the epoch, so the time zone of the machine plays no part.
    return Mark(EPOCH + timedelta(microseconds=best["m"]["micros"]), best["m"]["last_max_source_id"] or "")


def read_incremental(df: DataFrame, ts_col: str, id_col: str, mark: Mark) -> DataFrame:
    """Rows after the mark: ts > T, or ts = T and id > I. NULL timestamps are
    never read. With plain columns the predicate reaches the Parquet scan."""
    ts, key = F.col(ts_col), F.col(id_col)
    t = F.lit(mark.ts).cast("timestamp")
    return df.where((ts > t) | ((ts == t) & (key > F.lit(mark.id))))


def high_watermark(written: DataFrame, ts_col: str, id_col: str) -> DataFrame:
    """Greatest (ts, id) among written rows with a timestamp, and how many
    rows were considered; no rows gives no row. One aggregate, no sort."""
    considered = written.where(F.col(ts_col).isNotNull())
    agg = considered.agg(F.max(F.struct(F.col(ts_col).alias("ts"), F.col(id_col).alias("id"))).alias("m"),
                         F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("m").isNotNull()).select(
        F.col("m.ts").alias("mark_ts"), F.col("m.id").alias("mark_id"), "rows")


def advance_watermarks(marks: DataFrame, observed: DataFrame, run_id: int, now: datetime) -> DataFrame:
    """Apply observed marks (job_type, table_name, new_mark_ts, new_mark_id,
    records_written) to the mark table. Only marks whose run wrote rows move;
    each mark moves independently; the clock is never read (``now`` is an
    argument). A mark that moves becomes active, or later runs would not find
    it. A needed mark that does not exist is added, active, with the next
    watermark_id. Returns the whole table after the update."""
    moving = observed.where(F.col("records_written") > 0).select(
        "job_type", "table_name", "new_mark_ts", "new_mark_id", "records_written", F.lit(True).alias("_moves"))
    joined = marks.join(moving, ["job_type", "table_name"], "full_outer")
    moves = F.coalesce(F.col("_moves"), F.lit(False))
    now_lit = F.lit(now).cast("timestamp")
    # New marks are numbered after the existing ones; the observed set is a
    # handful of (job, table) rows, so this small window is bounded.
    next_id = F.coalesce(F.max("watermark_id").over(Window.partitionBy(F.lit(1))), F.lit(0)) + F.row_number().over(
        Window.partitionBy(F.col("watermark_id").isNull()).orderBy("job_type", "table_name"))
    out = joined.select(
        F.when(F.col("watermark_id").isNull(), next_id).otherwise(F.col("watermark_id")).cast("bigint")
        .alias("watermark_id"),
        "job_type", "table_name",
        F.when(moves, F.col("new_mark_ts")).otherwise(F.col("last_extracted_ts")).alias("last_extracted_ts"),
        F.when(moves, F.col("new_mark_id")).otherwise(F.col("last_max_source_id")).alias("last_max_source_id"),
        F.when(moves, F.lit(run_id)).otherwise(F.col("last_run_id")).cast("bigint").alias("last_run_id"),
        F.when(moves, F.col("records_written")).otherwise(F.col("record_count")).cast("bigint").alias("record_count"),
        F.when(moves, 1).otherwise(F.col("is_active")).cast("int").alias("is_active"),
        F.when(F.col("watermark_id").isNull(), now_lit).otherwise(F.col("created_at")).alias("created_at"),
        F.when(moves, now_lit).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return out
