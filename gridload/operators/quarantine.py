"""Error rows for rejected records, shaped like the record-error table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.numbers import ts_lit
from gridload.functions.text import fit_text, is_blank

# Column limits of the record-error table (characters).
LIMITS = {"error_code": 50, "job_name": 100, "step_name": 100, "source_entity": 100,
          "source_record_id": 100, "error_message": 1000, "payload_excerpt": 2000}

ERROR_COLUMNS = ("run_id", "job_name", "step_name", "source_entity", "source_record_id",
                 "error_code", "error_message", "payload_excerpt", "error_timestamp", "is_retryable")


def quarantine(rejected: DataFrame, run_id: int, job_name: str, step_name: str,
               entity: str, id_col: str, excerpt_cols: Sequence[str], error_ts: str) -> DataFrame:
    """One error row per rejected row.

    The record id is ``UNKNOWN`` when blank. The excerpt carries record ids
    only (``name=value`` pairs), never charges or personal data. Over-long text
    is cut to its limit minus 3 characters followed by '...'.
    """
    excerpt = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
                                 for c in excerpt_cols])
    message = F.coalesce(F.col("error_message"), F.concat(F.lit("Rejected: "), F.col("error_code")))
    out = rejected.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(job_name).alias("job_name"),
        F.lit(step_name).alias("step_name"),
        F.lit(entity).alias("source_entity"),
        F.when(is_blank(id_col), F.lit("UNKNOWN")).otherwise(F.col(id_col)).alias("source_record_id"),
        F.col("error_code"),
        message.alias("error_message"),
        excerpt.alias("payload_excerpt"),
        ts_lit(error_ts).alias("error_timestamp"),
        F.lit(0).alias("is_retryable"),
    )
    return out.select(*[fit_text(c, LIMITS[c]).alias(c) if c in LIMITS else F.col(c)
                        for c in ERROR_COLUMNS])
