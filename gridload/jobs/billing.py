"""Billing jobs: tariffs, rated usage, validation and billing summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.operators import summaries
from gridload.operators.rating import tariff_parameters as _tariff_parameters
from gridload.operators.rating import usage_export as _usage_export
from gridload.operators.validation import validate_usage
from gridload.sources import SourceTables

USAGE_VALIDATION_COLUMNS = ("usage_id", "energy_account_id", "billing_month", "updated_at",
                            "error_code", "accepted")


def rated_usage(src: SourceTables, keep: tuple[str, ...] = ()) -> DataFrame:
    return _usage_export(src.usage, src.codes, keep)


def validated_usage(src: SourceTables, keep: tuple[str, ...] = ()) -> DataFrame:
    return validate_usage(rated_usage(src, keep))


def tariff_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed tariff table of the active rate plans."""
    return _tariff_parameters(SourceTables(spark, sf_dir).codes)


def usage_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usage row rated with recalculated exact-decimal charges."""
    return rated_usage(SourceTables(spark, sf_dir))


def usage_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each rated usage row tagged with its first failing rule."""
    return validated_usage(SourceTables(spark, sf_dir)).select(*USAGE_VALIDATION_COLUMNS)


def billed_by_month_and_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billed kWh and money per month and rate plan, with rejected row counts."""
    return summaries.billed_by_month_and_plan(validated_usage(SourceTables(spark, sf_dir)))


def usage_month_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month: usage rows by class, valid kWh and billed totals."""
    src = SourceTables(spark, sf_dir)
    return summaries.usage_month_summary(validated_usage(src, keep=("total_billed",)))


def usage_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per usage row: kWh from readings, reading mismatch, inclusive days,
    billed-total variance against an expected bill, and a quality grade."""
    from gridload.operators.variance import usage_variance as variance
    src = SourceTables(spark, sf_dir)
    return variance(src.usage, _tariff_parameters(src.codes))
