"""Exact top-k inner-product search by branch and bound over columns.

Vectors are dealt into blocks, and each block of queries meets each block of
candidates once. A task holds its candidates column by column, adds up the scores
a few dimensions at a time and drops every candidate whose best possible score,
bounded by the mass its remaining dimensions still hold, cannot reach the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
DIMENSION_BLOCK = 16
TOGETHER = 128  # queries that start in one matrix product


def quantised(vector: Column) -> Column:
    """``floor(64 * x)`` of each component, as whole numbers held in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 64).cast("double"))


def is_finite(vector: Column) -> Column:
    """Whether a vector exists and has finite components only."""
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))),
                                           F.lit(False))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query, its k best rows as (query number, row numbers, scores)."""
    order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")  # dimensions with the most mass first
    columns, queries = np.ascontiguousarray(rows.T[order]), queries[:, order]
    cuts = [*range(0, len(order), DIMENSION_BLOCK), len(order)]
    left = lambda x, axis: [np.sqrt((x.take(range(c, len(order)), axis) ** 2).sum(axis=axis)) for c in cuts]
    row_mass, query_mass = left(columns, 0), left(queries, 1)
    for q in range(len(queries)):
        if q % TOGETHER == 0:  # the first dimensions, where nothing is dropped yet
            first = queries[q:q + TOGETHER, :DIMENSION_BLOCK] @ columns[:DIMENSION_BLOCK]
        scores = first[q % TOGETHER]
        alive = np.flatnonzero(ids != query_ids[q])
        scores = scores[alive]
        for b in range(1, len(cuts)):
            if len(alive) > k:
                slack = query_mass[b][q] * row_mass[b][alive] * (1 + 1e-9)
                reach = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                keep = scores + slack >= reach
                alive, scores = alive[keep], scores[keep]
            if b + 1 < len(cuts):
                at = slice(cuts[b], cuts[b + 1])
                scores = scores + queries[q, at] @ columns[at, alive]
        best = np.lexsort((ids[alive], -scores))[:k]
        yield q, alive[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest rows of every query row by integer inner product.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id. A
    query is not its own neighbour. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as filled up with zeros. Of
    rows repeating an id, the one with the greatest vector stands for all.
    """
    rows = (vectors.filter(is_finite(F.col(vector)) & F.col(id_column).isNotNull())
            .groupBy(F.col(id_column).alias("id")).agg(F.max(quantised(F.col(vector))).alias("v"))
            .withColumn("is_query", is_query))
    size = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max(F.size("v")).alias("width")).first()
    width = size["width"] or 1
    blocks, query_blocks = size["n"] // CANDIDATE_BLOCK + 1, size["queries"] // QUERY_BLOCK + 1

    # The query set meets all rows, block by block.
    number = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select(number(blocks, 1).alias("block"), everywhere(query_blocks).alias("query_block"), "id", "v")
    queries = rows.filter("is_query").select(everywhere(blocks).alias("block"), number(query_blocks, 2).alias("query_block"), "id", "v")

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        query_ids, ids = asked["id"].to_numpy(), given["id"].to_numpy()
        found = block_top_k(matrix(asked["v"], width), query_ids, matrix(given["v"], width), ids, k) if len(ids) and len(query_ids) else ()
        parts = [(np.full(len(at), query_ids[q]), ids[at], scores.astype(np.int64)) for q, at, scores in found]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["block", "query_block"]
    best = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
