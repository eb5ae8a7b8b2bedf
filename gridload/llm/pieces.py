"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them.

All ways to cut a word into known pieces form a lattice. A forward Viterbi pass
finds the best score up to every place in the word. Those scores are exact
estimates of what is left for a search from the end of the word backwards (A*), which
therefore meets the best segmentations one after the other. Pieces never run
across the start of a word, so a text's best segmentations combine those of its words.
"""

from __future__ import annotations

import heapq
import math
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridload.llm.lookup import Lookup
from gridload.llm.words import chunks, in_small_batches, prefix_hashes, slice_hashes

SPACE = 32
TOGETHER = 1 << 18  # bytes of text whose words are looked up together
NEW_WORDS = 1 << 13  # words that share a lattice, which takes some hundred times their bytes
REMEMBERED = 1 << 19  # different words whose best segmentation a task keeps
_TABLE_BITS = 20


@dataclass
class Vocabulary:
    """Pieces as bytes, with the id and log-probability of each."""

    pieces: list[bytes]
    ids: np.ndarray
    scores: np.ndarray

    def __post_init__(self) -> None:
        self.scores = np.round(self.scores * 2 ** 20) / 2 ** 20  # sums are then exact, and equal ways tie
        lengths = np.array([len(p) for p in self.pieces])
        ends = np.cumsum(lengths)
        hashes = slice_hashes(prefix_hashes(np.frombuffer(b"".join(self.pieces), np.uint8)), ends - lengths, ends)
        order = np.lexsort((-self.scores, hashes))
        order = order[np.append(True, np.diff(hashes[order]) != 0)]
        self.numbers = Lookup(hashes[order], order)
        starts = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        ends = np.cumsum([len(p) for p in starts])
        hashes = slice_hashes(prefix_hashes(np.frombuffer(b"".join(starts), np.uint8)), np.append(0, ends[:-1]), ends)
        self.beginnings = np.zeros(1 << _TABLE_BITS, dtype=bool)  # what some piece starts with
        self.beginnings[hashes >> np.uint64(64 - _TABLE_BITS)] = True

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a SentencePiece model whose single bytes are pieces too, so every text can be written.

        Without a path, ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

        Its pieces are ranked, most useful first; Zipf's law turns a rank into a
        probability. A byte written as such costs more than any piece.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        pieces, ids, scores = [], [], []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                piece, score = bytes([int(model.id_to_piece(i)[3:5], 16)]), -2 * math.log(model.get_piece_size())
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                continue
            else:
                piece, score = model.id_to_piece(i).replace("▁", " ").encode(), -math.log(i + 1)
            if b" " not in piece[1:]:
                pieces.append(piece)
                ids.append(i)
                scores.append(score)
        return cls(pieces, np.array(ids, dtype=np.int32), np.array(scores))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and the number of each such piece."""
        at = self.numbers.find(hashes)
        found = np.flatnonzero(at >= 0)
        return found, self.numbers.values[at[found]]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + size), one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class Lattice:
    """The pieces that fit at every place of some words, with the best scores from each word's start.

    Word w owns the places ``base[w]`` to ``last[w]``, its start and end included.
    """

    def __init__(self, vocabulary: Vocabulary, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.vocabulary, lengths = vocabulary, ends - starts
        self.base = np.cumsum(lengths + 1) - lengths - 1
        self.last = self.base + lengths
        byte, room = ranges(starts, lengths), ranges(1 - lengths, lengths)  # every byte of the words, and minus how many follow in its word
        edges, counts, active, size = [], [], np.arange(len(byte)), 0
        while len(active):
            size += 1
            at = byte[active]
            hashes = slice_hashes(sums, at, at + size)
            begun = np.flatnonzero(vocabulary.beginnings[hashes >> np.uint64(64 - _TABLE_BITS)])
            active = active[begun]
            found, piece = vocabulary.find(hashes[begun])
            edges.append((active[found], piece))
            counts.append(len(found))
            active = active[room[active] <= -size]
        source, piece = (np.concatenate(e) for e in zip(*edges))
        source = ranges(self.base, lengths)[source]
        target = source + np.repeat(np.arange(1, size + 1), counts)
        start = np.repeat(self.base, lengths + 1)
        depth = target - start[target]
        order = np.arange(len(target))
        for key in (target & 0xFFFF, target >> 16 & 0xFFFF, target >> 32, depth & 0xFFFF, depth >> 16):
            if key.any():  # short keys are sorted digit by digit, in linear time
                order = order[np.argsort(key.astype(np.uint16)[order], kind="stable")]
        self.source, self.target, self.piece = source[order], target[order], piece[order]
        self._forward(depth[order])

    def _forward(self, depth: np.ndarray) -> None:
        """Best and second-best score of every place, and the last piece of the best way there."""
        size = self.last[-1] + 1
        self.best, self.next, self.edge = np.full(size, -np.inf), np.full(size, -np.inf), np.full(size, -1)
        self.best[self.base] = 0.0
        self.first, self.count = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)  # the pieces that end at a place
        cost = self.vocabulary.scores[self.piece]
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(depth) != 0)), len(depth))
        for a, b in zip(cuts, cuts[1:]):
            source, target = self.source[a:b], self.target[a:b]
            groups = np.flatnonzero(np.append(True, np.diff(target) != 0))
            sizes = np.diff(np.append(groups, b - a))
            score = self.best[source] + cost[a:b]
            top = np.maximum.reduceat(score, groups)
            number = np.where(score == np.repeat(top, sizes), np.arange(b - a), b - a)
            winner = np.minimum.reduceat(number, groups)
            score[winner] = self.next[source[winner]] + cost[a:b][winner]
            places = target[groups]
            self.best[places], self.next[places], self.edge[places] = top, np.maximum.reduceat(score, groups), a + winner
            self.first[places], self.count[places] = a + groups, sizes

    def best_pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of every word's best segmentation, word after word, and their count per word."""
        words, at = np.arange(len(self.base)), self.last.copy()
        steps = []
        while len(words):
            edge = self.edge[at]
            steps.append((words, self.piece[edge]))
            at = self.source[edge]
            more = at > self.base[words]
            words, at = words[more], at[more]
        owner = np.concatenate([w for w, _ in steps])[::-1]
        order = np.argsort(owner, kind="stable")
        return np.concatenate([p for _, p in steps])[::-1][order], np.bincount(owner, minlength=len(self.base))

    @cached_property
    def steps(self) -> tuple[list[tuple[int, float, int]], list[float]]:
        """Source, score and number of every piece and the best score of every place, as lists: quicker to read one by one."""
        return list(zip(self.source.tolist(), self.vocabulary.scores[self.piece].tolist(), self.piece.tolist())), self.best.tolist()

    def n_best(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a word as (score, piece numbers)."""
        return Search(self, word).upto(n)


class Search:
    """A word's segmentations as (score, piece numbers), best first, by A* from the word's end.

    What is still to come before a place is known exactly from the forward pass. The
    search can be taken up again where it stopped.
    """

    def __init__(self, lattice: Lattice, word: int):
        self.lattice, self.start, end = lattice, int(lattice.base[word]), int(lattice.last[word])
        self.heap, self.found, self.ticket = [(-float(lattice.best[end]), 0, end, 0.0, None)], [], 0

    def upto(self, n: int, least: float = -math.inf) -> list[tuple[float, list[int]]]:
        """The n best segmentations; those that score less than ``least`` may be missing."""
        lattice, heap = self.lattice, self.heap
        steps, best = lattice.steps
        while heap and len(self.found) < n and -heap[0][0] >= least:
            total, _, place, behind, path = heapq.heappop(heap)
            if place == self.start:
                pieces = []
                while path:
                    piece, path = path
                    pieces.append(piece)
                self.found.append((-total, pieces))
                continue
            first = lattice.first[place]
            for source, cost, piece in steps[first:first + lattice.count[place]]:
                self.ticket -= 1  # of equal ways the one met last goes first, straight to the word's start
                heapq.heappush(heap, (-(best[source] + behind + cost), self.ticket, source, behind + cost, (piece, path)))
        return self.found


def text_n_best(choices: list[tuple[int, list[tuple[float, list[int]]]]], n: int) -> list[tuple[float, dict[int, list[int]]]]:
    """The n best texts from some words' segmentations, as losses and the words changed."""
    texts = [(0.0, {})]
    for word, found in choices:
        texts = heapq.nsmallest(n, ((loss + found[0][0] - score, changed | ({word: pieces} if k else {}))
                                    for loss, changed in texts for k, (score, pieces) in enumerate(found)), key=lambda t: t[0])
    return texts


class Memory:
    """The best segmentation of every word met so far: texts repeat most of their words.

    Word k has the hash ``hashes[k]``, the score ``best[k]``, which its second-best way
    misses by ``gaps[k]``, and ``sizes[k]`` ids from ``begins[k]`` on in ``ids``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.slot = np.full(1 << _TABLE_BITS, -1, dtype=np.int32)  # the last word met whose hash starts so
        self.words = self.pieces = 0
        self.hashes, self.best, self.gaps = np.zeros(1, np.uint64), np.zeros(0), np.zeros(0)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def find(self, hashes: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each of some different words, which are looked at now if they are new."""
        if self.words >= REMEMBERED:
            self.clear()
        slots = hashes >> np.uint64(64 - _TABLE_BITS)
        numbers = self.slot[slots]
        new = np.flatnonzero((numbers < 0) | (self.hashes[numbers] != hashes))
        new = new[np.argsort(starts[new])]  # in the order of the text, which is quicker to read
        for a in range(0, len(new), NEW_WORDS):
            some = new[a:a + NEW_WORDS]
            lattice = Lattice(self.vocabulary, sums, starts[some], ends[some])
            pieces, sizes = lattice.best_pieces()
            best = lattice.best[lattice.last]
            for name, values in (("hashes", hashes[some]), ("best", best), ("gaps", best - lattice.next[lattice.last]),
                                 ("begins", self.pieces + np.cumsum(sizes) - sizes), ("sizes", sizes)):
                setattr(self, name, _put(getattr(self, name), self.words, values))
            self.ids = _put(self.ids, self.pieces, self.vocabulary.ids[pieces])
            numbers[some] = self.slot[slots[some]] = np.arange(self.words, self.words + len(some))
            self.words, self.pieces = self.words + len(some), self.pieces + len(pieces)
        return numbers


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """The array with the values from a place on, half as long again if they don't fit."""
    if at + len(values) > len(array):
        array = np.concatenate([array[:at], np.zeros(len(values) + at // 2, array.dtype)])
    array[at:at + len(values)] = values
    return array


def _encoder(vocabulary: Vocabulary, n_best: int):
    def encode(batches):
        memory = Memory(vocabulary)
        for batch, offsets, data in chunks(batches, TOGETHER):
            offsets = offsets + np.arange(len(offsets))
            padded = np.full(offsets[-1], SPACE, dtype=np.uint8)
            padded[np.delete(np.arange(len(padded)), offsets[:-1])] = data
            starts = padded == SPACE
            starts[offsets[:-1]] = True
            starts = np.flatnonzero(starts)
            ends = np.append(starts[1:], len(padded))
            sums = prefix_hashes(padded)
            hashes, one, word = np.unique(slice_hashes(sums, starts, ends), return_index=True, return_inverse=True)
            number = memory.find(hashes, sums, starts[one], ends[one])[word]
            sizes = memory.sizes[number]
            flat = memory.ids[ranges(memory.begins[number], sizes)]
            upto = np.append(0, np.cumsum(sizes))  # pieces before each word of the chunk
            first = np.searchsorted(starts, offsets)
            best, gaps = memory.best[number], memory.gaps[number]
            scores = np.add.reduceat(best, first[:-1])
            if n_best > 1:
                # Only the n - 1 words that lose least by a change can differ in the n best texts.
                nearest = [a + (np.argpartition(gaps[a:b], n_best - 2)[:n_best - 1] if b - a > n_best - 1 else np.arange(b - a))
                           for a, b in zip(first, first[1:])]
                changing, place = np.unique(word[np.concatenate(nearest)], return_inverse=True)
                lattice = Lattice(vocabulary, sums, starts[one[changing]], ends[one[changing]])
                searches, place = [Search(lattice, w) for w in range(len(changing))], iter(place.tolist())
            parts, lengths, all_scores, counts = [], [], [], []
            for row in range(batch.num_rows):
                a, b = first[row], first[row + 1]
                parts.append(flat[upto[a]:upto[b]])
                lengths.append(upto[b] - upto[a])
                all_scores.append(scores[row])
                counts.append(1)
                if n_best == 1:
                    continue
                near = nearest[row]
                # Changing one of them at a time gives n texts already, so no greater loss is of use.
                most = gaps[near].max() if len(near) == n_best - 1 else math.inf
                choices = [(w, searches[next(place)].upto(n_best, best[w] - most)) for w in near]
                for loss, changed in text_n_best(choices, n_best)[1:]:
                    at, text = upto[a], []
                    for w in sorted(changed):
                        text += [flat[at:upto[w]], vocabulary.ids[changed[w]]]
                        at = upto[w + 1]
                    text.append(flat[at:upto[b]])
                    parts += text
                    lengths.append(sum(map(len, text)))
                    all_scores.append(scores[row] - loss)
                    counts[-1] += 1
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), pa.array(np.concatenate(parts)))
            ways = pa.StructArray.from_arrays([pa.array(all_scores, pa.float64()), ids], names=["score", "ids"])
            places = np.append(0, np.cumsum(counts)).astype(np.int32)
            missing = batch.column("text").is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(places, ways, mask=pa.array(missing))], names=["doc_id", "segmentations"])

    return encode


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 1) -> DataFrame:
    """doc_id and segmentations (score, ids) of every text, best first, ``n_best`` at most.

    A space is put before the text, as the vocabulary expects of a first word. An
    empty text is that space alone; a null text has null segmentations. Repeated
    rows are encoded each.
    """
    return in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encoder(vocabulary, n_best), "doc_id long, segmentations array<struct<score double, ids array<int>>>")


def _speller(vocabulary: Vocabulary):
    lengths = np.zeros(int(vocabulary.ids.max()) + 1, dtype=np.int64)
    lengths[vocabulary.ids] = [len(p) for p in vocabulary.pieces]
    begins = np.zeros(len(lengths), dtype=np.int64)
    begins[vocabulary.ids] = np.cumsum([0, *map(len, vocabulary.pieces)])[:-1]
    letters = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    def spell(column: pa.Array) -> pa.Array:
        texts = [letters[ranges(begins[ids], lengths[ids])][1:].tobytes() if ids is not None else None
                 for ids in (x.values.to_numpy() if x.is_valid else None for x in column)]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return spell


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, what the column ``ids`` spells, exactly as it was encoded.

    Null ids give a null text. Other columns stay, but for an earlier ``text``.
    """
    spell = _speller(vocabulary)

    def decode(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                rows = batch.slice(a, 256)
                yield rows.append_column("text", spell(rows.column("ids")))

    encoded = in_small_batches(encoded).drop("text")
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 1) -> DataFrame:
    """doc_id, segmentations as ``encode_texts`` gives them, the text decoded from the best one, and its ids.

    Both steps run in one pass, so the pieces are not sent to and fro. A null text gives nulls.
    """
    encode, spell = _encoder(vocabulary, n_best), _speller(vocabulary)

    def both(batches):
        for batch in encode(batches):
            found = batch.column("segmentations")
            best = pa.array(found.offsets.to_numpy()[:-1], mask=found.is_null().to_numpy(zero_copy_only=False))
            yield batch.append_column("text", spell(found.values.field("ids").take(best)))

    return (in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        both, "doc_id long, segmentations array<struct<score double, ids array<int>>>, text string")
        .withColumn("ids", F.get("segmentations", F.lit(0))["ids"]))
