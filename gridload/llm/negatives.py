"""Mining hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of whole numbers. They are worked out exactly in 32-bit floats
by a residue number system: the vectors are reduced modulo several small primes, each
pair of reduced matrices is multiplied on its own, and the Chinese remainder theorem puts
the signed scores together again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.vectors import is_finite, matrix
from gridload.sources.sinks import materialize

ANCHOR_BLOCK = 1024
ROW_BLOCK = 8192
ROWS_AT_ONCE = 32  # anchors whose scores are worked out together, so that they stay in cache
PRIMES = [p for p in range(255, 2, -2) if all(p % q for q in range(3, 16, 2))]  # odd primes below 256, largest first
EXACT = 1 << 24  # whole numbers up to here are exact in 32-bit floats
LARGEST = 1 << 62  # no score is larger


def balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return x - (x + half) // prime * prime


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of whole-number matrices; no score may exceed ``LARGEST``."""
    norm = lambda x: float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
    reach, primes = 2.001 * norm(a) * norm(b) + 3, []
    while reach > 1:  # the primes' product exceeds the span of all possible scores
        primes.append(PRIMES[len(primes)])
        reach /= primes[-1]
    together = EXACT // (PRIMES[0] // 2) ** 2
    small_a, small_b = ([balanced(x, prime).astype(np.float32) for prime in primes] for x in (a, b))
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for row in range(0, len(a), ROWS_AT_ONCE):
        digits, scale = [], 1
        for prime, left, right in zip(primes, small_a, small_b):
            digit = 0
            for at in range(0, a.shape[1], together):
                part = left[row:row + ROWS_AT_ONCE, at:at + together] @ right[:, at:at + together].T
                digit = balanced(digit + part.astype(np.int32), prime)
            for earlier, known in zip(primes, digits):  # what the score still lacks, as a multiple of the primes so far
                digit = balanced((digit - known) * pow(earlier, -1, prime), prime)
            digits.append(digit)
            # Sums wrap around in 64 bits, and the last one is in range again.
            total[row:row + ROWS_AT_ONCE] += digit * np.array(scale % (1 << 64), np.uint64).astype(np.int64)
            scale *= prime
    return total


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k greatest scores, earlier ones first among equals."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50,
                   highest: int = 95, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best
    ``negatives`` rows of other labels that score from ``lowest`` to ``highest`` percent of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Scores are inner products of ``floor(scale * x)``; equal ones are
    ordered by id. ``is_anchor`` is a condition on the column ``id``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. Of rows repeating an id, the one with the greatest label and vector stands for
    all. A shorter vector counts as filled up with zeros. Components so large that scores
    would not fit in 64 bits are cut to the largest that do. Other columns play no part.
    """
    rows = (vectors.filter(is_finite(F.col(vector)) & F.col(id_column).isNotNull() & F.col(label).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
            .groupBy("id").agg(F.max(F.struct("label", "v")).alias("row")).select("id", "row.*"))
    rows = materialize(rows.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("v")).alias("width")).first()
    width = size["width"] or 1
    row_blocks, anchor_blocks = size["n"] // ROW_BLOCK + 1, size["anchors"] // ANCHOR_BLOCK + 1
    limit = float(int((LARGEST / width) ** 0.5))

    # The anchors meet all rows, block by block.
    number = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    given = rows.select(number(row_blocks, 1).alias("block"), everywhere(anchor_blocks).alias("anchor_block"), "id", "label", "v")
    anchors = rows.filter("is_anchor").withColumn("anchor_block", number(anchor_blocks, 2))

    def blocks(asked: pa.Table, given: pa.Table):
        """Each anchor's place, and the ids and scores of the rows of its own and of other labels."""
        given = given.sort_by("id")
        whole = lambda table: np.clip(matrix(table["v"], width), -limit, limit).astype(np.int64)
        labels = given["label"].to_numpy()
        scores = exact_scores(whole(asked), whole(given))
        return given["id"].to_numpy(), [(n, labels == own, scores[n]) for n, own in enumerate(asked["label"].to_numpy())]

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        keys = ["block", "anchor_block"]
        asked = asked.withColumn("block", everywhere(row_blocks))
        return asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(search, schema)

    def table(schema: str, parts: list[tuple]) -> pa.Table:
        names = [field.split()[0] for field in schema.split(", ")]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    def top(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    found_positive = "anchor_id long, positive_id long, positive_score long"

    def find_positives(asked: pa.Table, given: pa.Table) -> pa.Table:
        parts = []
        if asked.num_rows and given.num_rows:
            ids, found = blocks(asked, given)
            for (n, same, scores), anchor in zip(found, asked["id"].to_numpy()):
                own = np.flatnonzero(same & (ids != anchor))
                at = own[best(scores[own], positives)]
                parts.append((np.full(len(at), anchor), ids[at], scores[at]))
        return table(found_positive, parts)

    chosen = top(meet(anchors.select("anchor_block", "id", "label", "v"), find_positives, found_positive),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    targets = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    asked = materialize(anchors.join(targets, anchors["id"] == targets["anchor_id"]).select(
        "anchor_block", "id", "label", "v", F.col("positives.positive_id").alias("positive_ids"),
        F.col("positives.positive_score").alias("positive_scores")), "anchors")

    found_negative = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"

    def find_negatives(asked: pa.Table, given: pa.Table) -> pa.Table:
        parts = []
        if asked.num_rows and given.num_rows:
            ids, found = blocks(asked, given)
            targets = zip(asked["id"].to_numpy(), asked["positive_ids"].to_pylist(), asked["positive_scores"].to_pylist())
            for (n, same, scores), (anchor, positive_ids, positive_scores) in zip(found, targets):
                for positive, score in zip(positive_ids, positive_scores):
                    # 100 * negative from lowest * positive to highest * positive, in whole numbers
                    window = np.flatnonzero(~same & (scores >= -(-lowest * score // 100)) & (scores <= highest * score // 100))
                    at = window[best(scores[window], negatives)]
                    parts.append((*(np.full(len(at), x, np.int64) for x in (anchor, positive, score)), ids[at], scores[at]))
        return table(found_negative, parts)

    return top(meet(asked, find_negatives, found_negative), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
