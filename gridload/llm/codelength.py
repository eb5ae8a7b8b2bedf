"""Scoring texts by context-tree weighting, with a word-count baseline.

Each byte is coded as eight binary decisions. A decision has a Krichevsky-Trofimov
estimate after every context of the last 0 to DEPTH bytes, and context-tree
weighting mixes them: each context weighs its own estimate against what its longer
contexts predict, by how well either would have coded the training texts.

No context is left out. Contexts of SPLIT and more bytes are worked out in groups
that share their last SPLIT bytes; what these groups say of shorter contexts is small
enough for every task. So each distinct byte run gets its probability in a table,
from which texts take it: the most common runs from memory, all others by a join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.lookup import Lookup
from gridload.llm.words import chunks, in_small_batches, word_hashes
from gridload.sources.sinks import materialize

DEPTH = 5
SPLIT = 3
COMMON = 1 << 20  # so many words and so many byte runs at most are held by every task
TOGETHER = 1 << 16  # byte runs worked out at once, or one group if that has more
WORD = np.uint64(1 << 63)  # marks the codes of words, so that they differ from those of byte runs
HELD_OUT = np.uint64(1 << 62)  # marks byte runs outside the training texts while they are counted
END = np.uint64(0xDBF03635F0A31D91)  # stands for the end of a text among words


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive x, by Stirling's series after a shift by 7."""
    shifted = x + 7
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)
    series = 1 / (12 * shifted) - 1 / (360 * shifted ** 3) + 1 / (1260 * shifted ** 5)
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def byte_runs(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it in its text (zeros before the start), as one number."""
    x = data.astype(np.uint64)
    runs = x.copy()
    for back in range(1, DEPTH + 1):
        runs[back:] |= x[:-back] << np.uint64(8 * back)
    for place in range(DEPTH):
        at = offsets[:-1][offsets[:-1] + place < offsets[1:]] + place
        runs[at] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return runs


def _nodes(runs: np.ndarray, depth: int) -> np.ndarray:
    """The eight decisions of every run's last byte after ``depth`` bytes, first those of all highest bits."""
    symbol, context = runs & np.uint64(255), runs & np.uint64((1 << 8 * (depth + 1)) - 256)
    return np.concatenate([context | np.uint64(1 << j) | symbol >> np.uint64(8 - j) for j in range(8)])


def _bits(runs: np.ndarray) -> np.ndarray:
    """How the decisions named by ``_nodes`` went."""
    return np.concatenate([runs >> np.uint64(7 - j) & np.uint64(1) for j in range(8)]).astype(np.float64)


def _weigh(ones: np.ndarray, total: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate of a one, its weight against longer contexts, and log-probability of all decisions seen.

    ``longer`` is the log-probability that the longer contexts give these decisions.
    """
    own = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1) - math.log(math.pi)
    estimate = (ones + 0.5) / (total + 1)
    if longer is None:
        return estimate, np.ones(len(own)), own
    return estimate, 1 / (1 + np.exp(np.clip(longer - own, -50, 50))), np.logaddexp(own, longer) - math.log(2)


def _blend(chance: np.ndarray, seen: np.ndarray, estimate: np.ndarray, weight: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix a context's estimate with what longer ones say; a context without training bytes says nothing."""
    mixed = np.where(seen, weight * estimate + (1 - weight) * chance, estimate)
    return np.where(here, mixed, chance), seen | here


class LongContexts:
    """Contexts of SPLIT to DEPTH bytes, from all runs that share their last SPLIT bytes of context.

    ``chance`` is that of a one in each decision, where ``seen``.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.runs, self.bits, self.counts = runs, _bits(runs), np.tile(counts, 8)
        self.chance, self.seen = np.full(len(self.bits), 0.5), np.zeros(len(self.bits), dtype=bool)
        self.below = None  # a place of each decision one byte deeper, and its log-probability
        for depth in range(DEPTH, SPLIT - 1, -1):
            _, ones, total, longer, first, at = self._level(depth)
            estimate, weight, mixed = _weigh(ones, total, longer)
            self.chance, self.seen = _blend(self.chance, self.seen, estimate[at], weight[at], total[at] > 0)
            self.below = first, mixed

    def _level(self, depth: int) -> tuple[np.ndarray, ...]:
        nodes, first, at = np.unique(_nodes(self.runs, depth), return_index=True, return_inverse=True)
        ones, total = (np.bincount(at, x, len(nodes)) for x in (self.counts * self.bits, self.counts))
        longer = np.bincount(at[self.below[0]], self.below[1], len(nodes)) if self.below else None
        return nodes, ones, total, longer, first, at

    def shorter(self) -> tuple[np.ndarray, ...]:
        """What these runs add to the contexts of SPLIT - 1 bytes: decision, ones, total, log-probability."""
        return self._level(SPLIT - 1)[:4]


class ShortContexts:
    """Contexts of less than SPLIT bytes, from the sums of what ``LongContexts.shorter`` gives."""

    def __init__(self, nodes: np.ndarray, ones: np.ndarray, total: np.ndarray, longer: np.ndarray):
        self.levels = []
        nodes, up = np.unique(nodes.astype(np.uint64), return_inverse=True)
        for depth in range(SPLIT - 1, -1, -1):
            ones, total, longer = (np.bincount(up, x, len(nodes)) for x in (ones, total, longer))
            estimate, weight, longer = _weigh(ones, total, longer)
            self.levels.append((depth, nodes, estimate, weight, total > 0))
            nodes, up = np.unique(nodes & np.uint64((1 << 8 * max(depth, 1)) - 1), return_inverse=True)

    def log10(self, found: LongContexts) -> np.ndarray:
        """log10 of the probability of each run's last byte after the bytes before it."""
        chance, seen = found.chance, found.seen
        for depth, nodes, estimate, weight, here in self.levels:
            at = np.searchsorted(nodes, _nodes(found.runs, depth))
            chance, seen = _blend(chance, seen, estimate[at], weight[at], here[at])
        return np.log10(np.where(found.bits == 1, chance, 1 - chance)).reshape(8, -1).sum(axis=0)


def _groups(batches):
    """Columns of runs sorted by their last SPLIT bytes of context, cut only where these change."""
    held, size, enough = [], 0, TOGETHER
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        size += batch.num_rows
        if size >= enough:
            columns = [np.concatenate(c) for c in zip(*held)]
            group = columns[0] >> 8 & (1 << 8 * SPLIT) - 1
            cut = int(np.append(0, np.flatnonzero(group != group[-1]) + 1)[-1])
            if cut:
                yield [c[:cut] for c in columns]
            held, size = [[c[cut:] for c in columns]], size - cut
            enough = max(TOGETHER, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def score_runs(runs: DataFrame) -> DataFrame:
    """Add ``score`` to distinct byte runs (code, n): log10 of the last byte's probability after those before it.

    ``n`` is how often a run occurs in training, which may be never. Other columns are dropped, but for ``every``.
    """
    group = F.shiftright("code", 8).bitwiseAND((1 << 8 * SPLIT) - 1)
    runs = runs.select("code", "n", "every").repartition(group).sortWithinPartitions(group)

    def shorter(batches):
        for code, n, _ in _groups(batches):
            node, *sums = LongContexts(code.view(np.uint64), n).shorter()
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, sums)], names=["node", "ones", "total", "longer"])

    sums = (runs.mapInArrow(shorter, "node long, ones double, total double, longer double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("ones", "total", "longer")]))
    short = ShortContexts(*_arrays(sums, "node", "ones", "total", "longer"))

    def score(batches):
        for code, n, every in _groups(batches):
            scores = short.log10(LongContexts(code.view(np.uint64), n))
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(every), pa.array(scores)], names=["code", "every", "score"])

    return runs.mapInArrow(score, "code long, every long, score double")


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _counts(batches):
    """How often each training word and each byte run occurs in training (n) and at all, merged within a task."""
    held = []

    def rows():
        keys, counts = _merged(held)
        held.clear()
        outside = (keys & WORD == 0) & (keys & HELD_OUT != 0)
        codes = np.where(outside, keys ^ HELD_OUT, keys).view(np.int64)
        trained = np.where(outside, 0, counts)
        for a in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[a:a + 100_000]) for x in (codes, trained, counts)], names=["code", "n", "every"])

    for batch, offsets, data in chunks(batches):
        training = batch.column("_training").to_numpy(zero_copy_only=False)
        words, first = word_hashes(offsets, data)
        words = words[np.repeat(training, np.diff(first))] | WORD
        runs = byte_runs(offsets, data) | np.repeat(np.where(training, np.uint64(0), HELD_OUT), np.diff(offsets))
        held += [np.unique(codes, return_counts=True) for codes in (words, runs)]
        if training.any():
            held.append((np.array([END]), np.array([training.sum()])))
        if sum(len(k) for k, _ in held) > 2_000_000:
            merged = _merged(held)
            held[:] = [merged]
            if len(merged[0]) > 1_000_000:
                yield from rows()
    if held:
        yield from rows()


def _arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select(*columns).toArrow()
    return [table[c].to_numpy() for c in columns]


def _most_common(runs: DataFrame) -> Lookup:
    """Scores of the most common byte runs, COMMON at most; about equally common ones are taken together or not at all."""
    level = F.floor(F.log2("every") * 8)
    lowest, size = math.inf, 0
    for row in sorted(runs.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > COMMON:
            break
        lowest = row["level"]
    code, score = _arrays(runs.filter(level >= F.lit(float(lowest))), "code", "score")
    return Lookup(code.view(np.uint64), score.astype(np.float32))


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text after learning from the rows where ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one word counts) and score (context-tree
    weighting), both as log10 of the text's probability. A null text is empty and has
    score 0. Repeated rows are scored each, and count each in training.
    """
    documents = in_small_batches(documents).select(F.col("doc_id").cast("bigint"), "text", F.coalesce(training, F.lit(False)).alias("_training"))
    counts = materialize(documents.select("text", "_training").mapInArrow(_counts, "code long, n long, every long")
                         .groupBy("code").agg(F.sum("n").alias("n"), F.sum("every").alias("every")), "corpus-counts")
    words = counts.filter("code < 0").select("code", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = materialize(score_runs(counts.filter("code >= 0")), "run-scores")
    common_runs = _most_common(runs)
    # At most COMMON words can each make up one in COMMON of all, so every task may hold these.
    code, n = _arrays(words.filter(F.col("n") * COMMON >= tokens), "code", "n")
    common_words = Lookup(code.view(np.uint64), n)
    base = math.log10(tokens + distinct + 1)

    def score(batches):
        for batch, offsets, data in chunks(batches):
            codes = byte_runs(offsets, data)
            at = common_runs.find(codes)
            rare = np.flatnonzero(at < 0)
            sums = np.append(0.0, np.cumsum(np.append(common_runs.values, np.float32(0))[at], dtype=np.float64))
            hashes, first = word_hashes(offsets, data)
            hashes |= WORD
            at = common_words.find(hashes)
            unseen = np.flatnonzero(at < 0)
            seen = np.append(common_words.values, 0)[at]
            known = np.append(0, np.cumsum(seen > 0))
            logs = np.append(0.0, np.cumsum(np.log10(seen + 1.0)))
            n_tokens = np.diff(first) + 1
            lists = [pa.ListArray.from_arrays(np.searchsorted(places, starts).astype(np.int32), pa.array(x[places].view(np.int64)))
                     for places, starts, x in ((unseen, first, hashes), (rare, offsets, codes))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens.astype(np.int64)), pa.array(np.diff(known[first]).astype(np.int64)),
                 pa.array(np.diff(logs[first]) - n_tokens * base), pa.array(np.diff(sums[offsets])), *lists],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare_words", "rare_runs"])

    rows = materialize(documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double, rare_words array<long>, rare_runs array<long>")
        .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    # Rare words and runs are looked up by a join; they are spread over many keys by nature.
    values = words.select("code", F.log10(F.col("n") + 1.0).alias("value")).union(runs.select("code", "score"))
    word = F.col("code") < 0
    rest = (rows.select("_row", F.explode(F.concat("rare_words", "rare_runs")).alias("code")).join(values, "code")
            .groupBy("_row").agg(F.count_if(word).alias("_known"), F.sum(F.when(word, F.col("value"))).alias("_logs"),
                                 F.sum(F.when(~word, F.col("value"))).alias("_score")))
    ends = words.filter(F.col("code") == int(END.view(np.int64))).agg(F.max("n")).first()[0] or 0
    return (rows.drop("rare_words", "rare_runs").join(rest, "_row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("bigint").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("_logs", F.lit(0.0)) + math.log10(ends + 1)).alias("base_score"),
                    (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score")))
