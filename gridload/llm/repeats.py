"""Removing long byte strings that occur more than once in a corpus.

Equal strings must meet to be found. Every string of LENGTH bytes is therefore
named by its anchor, the least hash of the short grams in it, and by the bytes it
must share with any equal string. Neighbouring strings with one name travel as one
stretch of text. Stretches with a name of their own repeat nothing, and equal ones
are counted without being moved. The rest are put into suffix arrays, where repeated
strings stand next to each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridload.llm.suffixes import suffix_array
from gridload.llm.words import chunks, in_small_batches, prefix_hashes, slice_hashes
from gridload.sources.sinks import materialize

GRAM = 32
SORTED_BYTES = 1 << 20  # text that one task sorts at a time, on average
NO_ID = -(1 << 63)


def anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """For every start of a string of ``length`` bytes, the place of its least gram, leftmost if tied."""
    places = np.arange(len(sums) - GRAM)
    bits = np.uint64(max(1, len(places).bit_length()))
    least = slice_hashes(sums, places, places + GRAM) >> bits << bits | places.astype(np.uint64)
    width, window = 1, length - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    return (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def stretches(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, name and content hash of each stretch."""
    sizes = np.diff(offsets) - length + 1
    rows = np.flatnonzero(sizes > 0)
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_hashes(data)
    valid = np.zeros(len(data) + 1, dtype=np.int8)
    valid[offsets[rows]] += 1
    valid[offsets[rows] + sizes[rows]] -= 1
    starts = np.flatnonzero(np.cumsum(valid[:-1], dtype=np.int8))
    anchor = anchors(sums, length)[starts]
    half = (length - GRAM + 2) // 2  # strings that start far before their anchor are named apart from the others
    far = (anchor - starts) // half
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (np.diff(anchor) != 0) | (np.diff(far) != 0)]))
    first, count = starts[cut], np.diff(np.append(cut, len(starts)))
    shared = anchor[cut] - far[cut] * half  # the last start that can have this name, and so on
    names = slice_hashes(sums, shared, shared - half + 1 + length) + far[cut].astype(np.uint64)
    row = np.searchsorted(offsets, first, side="right") - 1
    return row, first - offsets[row], count, names, slice_hashes(sums, first, first + count - 1 + length)


def repeated_starts(pieces: list[bytes], counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts, as (piece, first, last), whose strings occur at two places or more.

    Of each piece the first ``counts`` starts are looked at. In the suffix array,
    equal strings are neighbours with a common prefix of ``length`` bytes.
    """
    data = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    text = data.astype(np.int16) + 1
    text[begins + sizes - 1] = 0
    asked = np.zeros(len(data) + 1, dtype=np.int32)
    asked[begins] += 1
    asked[begins + counts] -= 1
    order = suffix_array(text, length)
    order = order[np.cumsum(asked[:-1])[order] > 0]
    strings = slice_hashes(prefix_hashes(data), order, order + length)
    same = strings[1:] == strings[:-1]
    found = np.sort(order[np.append(same, False) | np.append(False, same)])
    piece = np.searchsorted(begins, found, side="right") - 1
    cut = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0))[:len(found)])
    last = np.append(cut[1:], len(found))[:len(cut)] - 1
    return piece[cut], found[cut] - begins[piece[cut]], found[last] - begins[piece[cut]]


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns all columns, with text holding what is left (characters cut in half are
    dropped), and adds n_bytes, n_removed, n_spans (runs removed) and kept_sha256 (of
    the bytes left); earlier columns of these names go. Strings
    never run across texts; overlapping ones and those of the same text count. Null
    texts are empty. All copies go, the first one too, so repeated rows empty each other.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    documents = in_small_batches(documents).drop(*added)
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []  # kept together, whatever the names
    # Keys are never null, so both uses of the texts can share one shuffle.
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version"),
                             F.coalesce("text", F.lit("")).alias("text"), *rest)

    def cut(batches):
        for batch, offsets, data in chunks(batches):
            row, first, count, names, contents = stretches(offsets, data, length)
            keys = [batch.column(c).take(pa.array(row)) for c in ("doc", "version")]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(names.view(np.int64)),
                 pa.array(contents.view(np.int64))], names=["doc", "version", "first", "count", "name", "content"])

    pieces = materialize(texts.select("doc", "version", "text").mapInArrow(cut, "doc long, version long, first int, count int, name long, content long"), "stretches")
    # Most names occur once; their stretches repeat nothing and go no further.
    again = pieces.groupBy("name").count().filter("count > 1").select("name")
    pieces = materialize(pieces.join(again, "name"), "shared-stretches")
    place = F.struct("doc", "version", "first", "count")
    contents = materialize(pieces.groupBy("name", "content").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "contents")
    whole = (pieces.join(contents.filter("copies > 1").select("name", "content"), ["name", "content"])
             .select("doc", "version", "first", (F.col("first") + F.col("count") - 1).alias("last")))

    size = F.col("at.count") - 1 + length
    names = contents.groupBy("name").agg(F.count("*").alias("different"), F.sum(size).alias("bytes")).filter("different > 1")
    names = materialize(names, "names")
    bins = (names.agg(F.sum("bytes")).first()[0] or 0) // SORTED_BYTES + 1
    chosen = (contents.join(names, "name")
              .select("at.*", "copies", "name", (F.col("bytes") > 4 * SORTED_BYTES).alias("hot"), F.pmod(F.xxhash64("name"), F.lit(bins)).alias("bin")))
    moved = (chosen.join(texts.select("doc", "version", "text"), ["doc", "version"])
             .select("doc", "version", "first", "count", "copies", "hot", "bin",
                     F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("count") - 1 + length).alias("piece")))

    def compare(table: pa.Table) -> pa.Table:
        piece, low, high = repeated_starts(table["piece"].to_pylist(), table["count"].to_numpy(), length)
        rows = table.select(["doc", "version", "first"]).take(pa.array(piece))
        first = rows["first"].to_numpy()
        return rows.set_column(2, "first", pa.array((first + low).astype(np.int32))).append_column("last", pa.array((first + high).astype(np.int32)))

    def single(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("piece")[row].as_py(), dtype=np.uint8)
                starts = np.arange(batch.column("count")[row].as_py())
                strings = slice_hashes(prefix_hashes(data), starts, starts + length).view(np.int64)
                keys = [pa.array(np.full(len(starts), batch.column(c)[row].as_py())) for c in ("doc", "version")]
                at = pa.array((starts + batch.column("first")[row].as_py()).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*keys, at, pa.array(strings)], names=["doc", "version", "first", "string"])

    spans = "doc long, version long, first int, last int"
    some = moved.filter("not hot").groupBy("bin").applyInArrow(compare, spans)
    # A name whose texts are too many for one task: its strings are counted one by one.
    strings = moved.filter("hot").mapInArrow(single, "doc long, version long, first int, string long")
    often = strings.groupBy("string").count().filter("count > 1").select("string")
    many = strings.join(often, "string").select("doc", "version", "first", F.col("first").alias("last"))

    removed = (whole.union(some).union(many).groupBy("doc", "version")
               .agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def clean(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, taken, runs = text.as_buffer().to_pybytes(), 0, 0
                left = data
                if spans.is_valid:
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, spans.values.field("first").to_numpy(), 1)
                    np.add.at(change, spans.values.field("last").to_numpy() + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    taken, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((left.decode(errors="ignore"), len(data), taken, runs, hashlib.sha256(left).hexdigest()))
            if out:
                rows = batch.drop_columns(["text", "spans"])
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, zip(*out))], names=[*rows.schema.names, "text", *added])

    joined = texts.join(removed, ["doc", "version"], "left").drop("version")
    schema = T.StructType([f for f in joined.schema.fields if f.name not in ("text", "spans")])
    schema = schema.add("text", "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    own = {"doc_id": F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text": F.col("text")}
    return joined.mapInArrow(clean, schema).select(*[own[c] if c in own else F.col("rest")[c].alias(c) for c in documents.columns], *added)
