"""Words and word hashes of many texts at once, as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased. Working on the UTF-8 bytes of a whole Arrow column costs a
few array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 18  # texts are handled in runs of about this size, so arrays stay small and in cache

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base, or of its inverse, modulo 2 ** 64."""
    if inverse not in _powers or len(_powers[inverse]) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        factors = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        _powers[inverse] = np.cumprod(factors)
    return _powers[inverse][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash before each byte and after the last one."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * powers(len(data)), out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end), equal for equal strings."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the joined UTF-8 bytes of a string column; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def in_small_batches(texts: DataFrame) -> DataFrame:
    """Have Spark hand texts to Python a few megabytes at a time, which bounds the memory of both."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return texts


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``size`` bytes in their column ``text`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, data = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            yield (batch.slice(first, last - first), offsets[first:last + 1] - offsets[first],
                   data[offsets[first]:offsets[last]])
            first = last


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word, and each row's first word."""
    data = _LOWER[data]
    starts, ends, first = word_bounds(offsets, data)
    return slice_hashes(prefix_hashes(data), starts, ends), first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; entry i starts at word i."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for at, factor in enumerate(powers(size + 1)[1:]):
        total += words[at:at + len(total)] * factor
    return mix(total)
