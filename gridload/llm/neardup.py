"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's set of word shingles is summed up by SIGNATURE values of 16 bits. Two
sets that share a part s of their union agree in about that part of the values. The
signature is cut into chunks of four values: if two signatures differ in fewer than
two values per chunk on average, some chunk differs in one value at most, so indexing
each chunk once without each of its values brings every such pair together. Candidates
are then compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.components import connected_components
from gridload.llm.words import chunks, in_small_batches, mix, shingle_hashes, word_hashes
from gridload.sources.sinks import materialize

CHUNKS, CHUNK = 10, 4
GROUP_SHINGLES = 1 << 19  # what one task compares at a time: about 4 MB
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and how many each has.

    A text of fewer words than ``size`` has its whole word sequence as one shingle.
    """
    words, first = word_hashes(offsets, data)
    whole = shingle_hashes(words, size)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= size:
            sets.append(np.unique(whole[a:b - size + 1]))
        else:
            sets.append(mix(shingle_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else whole[:0])
    return np.concatenate(sets), np.array([len(s) for s in sets])


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """The index keys of signatures: every chunk without each one of its values."""
    keys = []
    for c in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(values), c * CHUNK + left_out, dtype=np.uint64)
            for place in range(CHUNK):
                if place != left_out:
                    key = key << np.uint64(16) | values[:, c * CHUNK + place]
            keys.append(key)
    return np.stack(keys, axis=1)


def _describe(size: int):
    def rows(batches):
        for batch, offsets, data in chunks(batches):
            shingles, counts = shingle_sets(offsets, data, size)
            some = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[some]
            # Two sums name a set; equal sets need to be looked at only once.
            names = np.zeros((2, batch.num_rows), dtype=np.uint64)
            values = np.zeros((len(some), CHUNKS * CHUNK), dtype=np.uint64)
            if len(some):
                for k in (0, 1):
                    names[k, some] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), starts)
                for k, factor in enumerate(_FACTORS):
                    values[:, k] = np.minimum.reduceat(shingles * factor, starts)
            keys = chunk_keys(mix(values) >> np.uint64(48)).view(np.int64)
            lists = pa.ListArray.from_arrays((np.append(0, np.cumsum(counts > 0)) * keys.shape[1]).astype(np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts.astype(np.int64)), *map(pa.array, names.view(np.int64)), lists],
                                             names=["doc_id", "n_shingles", "name_a", "name_b", "keys"])
    return rows


def set_links(ids: np.ndarray, shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each document to the first one of its component among these documents.

    Walks the graph of pairs with 100 * intersection >= percent * union, and counts
    the shingles that a document shares with those not yet reached, so each document
    is compared with the others once and no list of pairs is made.
    """
    owner = np.repeat(np.arange(len(ids)), counts)
    order = np.argsort(shingles, kind="stable")
    change = np.append(True, np.diff(shingles[order]) != 0)[:len(order)]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(change) - 1
    own = np.split(number, np.cumsum(counts)[:-1])
    holders, numbers = owner[order], number[order]
    root, reached, indexed = np.arange(len(ids)), np.zeros(len(ids), dtype=bool), 0
    for first in range(len(ids)):
        stack = [] if reached[first] else [first]
        reached[first] = True
        while stack:
            if not indexed or 2 * (~reached).sum() < indexed:  # leave out those already reached
                keep = ~reached[holders]
                holders, numbers, indexed = holders[keep], numbers[keep], max(1, (~reached).sum())
                begins = np.searchsorted(numbers, np.arange(change.sum() + 1))
            if not len(holders):
                break
            at = stack.pop()
            a, size = begins[own[at]], begins[own[at] + 1] - begins[own[at]]
            places = np.arange(size.sum()) + np.repeat(a - np.cumsum(size) + size, size)
            near, shared = np.unique(holders[places], return_counts=True)
            near = near[(100 * shared >= percent * (counts[at] + counts[near] - shared)) & ~reached[near]]
            reached[near], root[near] = True, first
            stack.extend(near)
    return ids, ids[root]


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked when their shingle sets share at least ``percent`` of their
    union; component_id is the smallest doc_id that links lead to. Null texts and texts
    without words have no shingles and stand alone. Rows repeating a doc_id count as one document.
    """
    documents = in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text")
    described = materialize(documents.mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, name_a long, name_b long, keys array<long>"), "signatures")
    name = ["name_a", "name_b"]
    sets = materialize(described.filter("n_shingles > 0").groupBy(*name)
                       .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")), "sets")

    # Sets that share a key are tied to the smallest of them: as many ties as rows, not pairs.
    keyed = sets.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("top")).filter("hub < top").drop("top")
    ties = keyed.join(shared, "key").filter("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(ties).join(sets.select("id", "n"), "id")

    # Small groups are compared together; a group too large for one task is cut into
    # blocks, and each pair of blocks is compared by a task of its own.
    total = groups.agg(F.sum("n")).first()[0] or 0
    parts = groups.groupBy("component").agg(F.ceil(2 * F.sum("n") / GROUP_SHINGLES).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    bins = total // GROUP_SHINGLES + 1
    block = F.pmod(F.xxhash64("id"), F.col("parts"))
    placed = (groups.join(parts, "component").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .filter("parts = 1 or other <> block")
              .select("id", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component")).alias("bin"),
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        ids, shingles, counts = [], [], []
        for batch, offsets, data in chunks(table.combine_chunks().to_batches()):
            found, sizes = shingle_sets(offsets, data, shingle_words)
            ids.append(batch.column("id").to_numpy())
            shingles.append(found)
            counts.append(sizes)
        a, b = set_links(np.concatenate(ids), np.concatenate(shingles), np.concatenate(counts), percent)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    links = (documents.join(placed, F.col("doc_id") == F.col("id")).select("id", "text", "bin", "low", "high")
             .groupBy("bin", "low", "high").applyInArrow(compare, "a long, b long"))
    components = connected_components(links)
    named = sets.join(components, "id", "left").select(*name, F.coalesce("component", "id").alias("component_id"))
    return (described.join(named, name, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
