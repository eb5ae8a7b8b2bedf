"""Repeatable hashes that give the same answer on every engine and machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column, hex_digits: int) -> Column:
    """The first ``hex_digits`` lower-case hex digits of MD5(UTF-8 text), read
    as an unsigned integer (at most 15 digits, so it fits a BIGINT)."""
    if not 1 <= hex_digits <= 15:
        raise ValueError("hex_digits must be between 1 and 15")
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("bigint")
