"""Finding benchmark passages in training documents, even with words replaced.

Spaced seeds hash some words of a window and ignore the others, so a replaced word
under an ignored place does no harm. The three masks below find every run of 13
words of which at most two were replaced. A small table of the benchmark's seed
hashes drops nearly all windows where they are read, an exact join matches the
rest, and the words around each match are compared one by one. Items of fewer than
13 words have masks of their own, used on documents only if the benchmark has items
of that length.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.words import chunks, in_small_batches, mix, powers, word_hashes
from gridload.sources.sinks import materialize

MASKS = ((0, 1, 2, 4, 5, 6, 9), (0, 1, 2, 5, 7, 8, 9), (0, 2, 3, 4, 5, 6, 8))
OVERLAP_WORDS = 13
SIMILARITY = 0.8
PHRASE_WORDS = 5  # shorter items say nothing inside a longer text
TABLE_BITS = 24  # at most 2 MB, however large the benchmark


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks that find an item of ``length`` words with up to a fifth of them replaced.

    The places are cut into two blocks more than words may be replaced, and each mask
    ignores as many blocks, so that one of them ignores every replaced word."""
    replaced = length // 5
    blocks = replaced + 2
    return [tuple(place for place in range(length) if place * blocks // length not in ignored)
            for ignored in combinations(range(blocks), replaced)]


def seed_hashes(words: np.ndarray, mask: tuple[int, ...], salt: int) -> np.ndarray:
    """Hash of the mask's words in every window of the word hashes."""
    total = np.full(max(0, len(words) - mask[-1]), salt, dtype=np.uint64)
    for place, factor in zip(mask, powers(len(mask) + 1)[1:]):
        total += words[place:place + len(total)] * factor
    return mix(total)


def _windows(batches, key: str, lengths, keep=None):
    """Rows of (seed, key, words, at): a seed hash, its document, the words around it and its place in them.

    ``lengths`` are those of the short items to look for."""
    masks = [(OVERLAP_WORDS, salt, mask) for salt, mask in enumerate(MASKS)]
    masks += [(length, 100 * length + salt, mask) for length in lengths for salt, mask in enumerate(short_masks(length))]
    for batch, offsets, data in chunks(batches):
        words, first = word_hashes(offsets, data)
        row_of = np.repeat(np.arange(batch.num_rows), np.diff(first))
        size_of = np.diff(first)[row_of]
        for length, salt, mask in masks:
            seeds = seed_hashes(words, mask, salt)
            inside = row_of[:len(seeds)] == row_of[mask[-1]:] if len(seeds) else np.zeros(0, bool)
            if length < PHRASE_WORDS or keep is None and length < OVERLAP_WORDS:
                inside = inside & (size_of[:len(seeds)] == length)
            elif keep is None:
                inside = inside & (size_of[:len(seeds)] >= length)
            at = np.flatnonzero(inside if keep is None else keep(seeds) & inside)
            if not len(at):
                continue
            rows = row_of[at]
            start = np.maximum(first[rows], at - OVERLAP_WORDS + 1)
            end = np.minimum(first[rows + 1], at + mask[-1] + OVERLAP_WORDS)
            if keep is None:  # a benchmark item is kept whole
                start, end = first[rows], first[rows + 1]
            size = end - start
            places = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
            around = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), pa.array(words[places].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds[at].view(np.int64)), batch.column(key).take(pa.array(rows)), around, pa.array(at - start)],
                names=["seed", key, "words", "at"])


def _overlaps(batches):
    """Keep matches where the aligned words agree well enough over a long enough run."""
    for batch in batches:
        kept, shares = [], []
        columns = [batch.column(c) for c in ("words", "at", "item_words", "item_at")]
        for row, (words, at, item, item_at) in enumerate(zip(*columns)):
            words, item = words.values.to_numpy(), item.values.to_numpy()
            at, item_at = at.as_py(), item_at.as_py()
            before, after = min(at, item_at), min(len(words) - at, len(item) - item_at)
            same = np.cumsum(np.append(0, words[at - before:at + after] == item[item_at - before:item_at + after]))
            run = min(OVERLAP_WORDS, len(item))
            if len(same) > run and (most := (same[run:] - same[:-run]).max()) >= SIMILARITY * run:
                kept.append(row)
                shares.append(most / run)
        if kept:
            rows = batch.select(["doc_id", "item_id"]).take(pa.array(kept))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shares)], names=["doc_id", "item_id", "similarity"])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and the best similarity of every benchmark item found in a document.

    An item is found where 13 successive words of it (all, if it has fewer) stand in
    the document with at least 80% unchanged. Documents without such a passage are
    not listed. An item of fewer than five words is found only where it is the whole
    document. Null or empty texts match nothing. Repeated rows give one result.
    """
    seeds = materialize(
        benchmark.filter("item_id is not null").select(F.col("item_id").cast("bigint"), "text")
        .mapInArrow(lambda batches: _windows(batches, "item_id", range(1, OVERLAP_WORDS)), "seed long, item_id long, words array<long>, at long")
        .distinct(), "benchmark-seeds")
    size = F.array_size("words")
    lengths = [row[0] for row in seeds.where(size < OVERLAP_WORDS).select(size).distinct().collect()]  # twelve at most
    shift = 64 - TABLE_BITS
    place = F.shiftrightunsigned("seed", shift)
    table = np.zeros(1 << TABLE_BITS - 6, dtype=np.int64)
    for row in (seeds.groupBy(F.shiftright(place, 6).alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {shift}) & 63 as int))")).alias("bits")).collect()):
        table[row["word"]] = row["bits"]
    present = np.unpackbits(table.view(np.uint8), bitorder="little")

    def listed(found: np.ndarray) -> np.ndarray:
        return present[found >> np.uint64(shift)].view(bool)

    hits = (in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(lambda batches: _windows(batches, "doc_id", lengths, listed), "seed long, doc_id long, words array<long>, at long"))
    matches = hits.join(seeds.select("seed", "item_id", F.col("words").alias("item_words"), F.col("at").alias("item_at")), "seed")
    return (matches.mapInArrow(_overlaps, "doc_id long, item_id long, similarity double")
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, all columns kept."""
    found = materialize(find_contamination(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return documents.join(found, F.col("doc_id") == F.col("_found"), "left_anti")
