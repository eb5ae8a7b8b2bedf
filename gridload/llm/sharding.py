"""A reproducible shuffle of a table into shards, computable from row numbers.

A Feistel network permutes the global row numbers 0 to n - 1. Its domain is a
rectangle slightly larger than n; a number that lands outside is permuted again
until it is inside ("cycle walking"), so the result is a permutation of exactly
the n rows. New position p is slot ``p // shards`` of shard ``p % shards``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.operators.sequence import sequence_number

ROUNDS = 6


def permuted(number: Column, n: int, seed: int) -> Column:
    """The position of row ``number`` (0 to n - 1) in a keyed shuffle of n rows."""
    width = max(1, math.isqrt(max(n - 1, 0)) + 1)
    height = max(1, -(-n // width))
    outside = width * height - n
    keys = F.array(*[F.lit(seed * 2 * ROUNDS + 2 * r).cast("bigint") for r in range(ROUNDS)])

    def network(x: Column) -> Column:
        def turn(halves: Column, key: Column) -> Column:
            left = F.pmod(halves["l"] + F.pmod(F.xxhash64(halves["r"], key), F.lit(height)), F.lit(height))
            right = F.pmod(halves["r"] + F.pmod(F.xxhash64(left, key + 1), F.lit(width)), F.lit(width))
            return F.struct(left.alias("l"), right.alias("r"))

        start = F.struct(F.floor(x / width).cast("bigint").alias("l"), F.pmod(x, F.lit(width)).cast("bigint").alias("r"))
        return F.aggregate(keys, start, turn, lambda halves: halves["l"] * width + halves["r"])

    first = network(number)
    if not outside:
        return first
    # A walk visits each number outside at most once, and fewer than ``width`` exist,
    # so this many steps always suffice; only the few rows that start outside take them.
    steps = F.sequence(F.lit(1), F.lit(outside))
    walked = F.aggregate(steps, first, lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(first < n, first).otherwise(walked)


def feistel_shards(df: DataFrame, order: Sequence[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0) to every row.

    Rows are numbered by ``order``, nulls first. Shard sizes differ by at most one
    row. Rows equal in every column of ``order`` may swap places with each other;
    an empty table gives an empty result.
    """
    numbered = sequence_number(df, order, "_row")
    n = df.count()
    at = permuted(F.col("_row") - 1, n, seed)
    return (numbered.withColumn("_at", at)
            .withColumn("shard", F.pmod("_at", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_at") / shards).cast("bigint"))
            .drop("_row", "_at"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards by a keyed shuffle; a null text counts as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = documents.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return (feistel_shards(slim, ["doc_id", "text_crc32", "size"], shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
