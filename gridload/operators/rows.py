"""Combining one-row aggregates without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates (each with its own
    column names) into one row: the rows are unioned, each filling only its
    own columns, and a global aggregate picks every column's single value."""
    columns = [c for f in frames for c in f.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.max(c).alias(c) for c in columns])
