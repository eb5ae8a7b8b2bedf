"""Toxicity of texts by a small recurrent network.

A word enters as a learned vector of its own, if it was common enough in training, and as
the mean of the vectors of its character triples, so that new and inflected words say
something too. Two gated recurrent layers read each window of words forwards and
backwards, attention pools their states, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridload.llm.lookup import Lookup
from gridload.llm.pieces import ranges
from gridload.llm.words import chunks, in_small_batches, word_bounds, word_hashes

WINDOW, STEP = 32, 24  # words in a window, and between the starts of two
STATE, WORD, TRIPLE = 12, 8, 8  # sizes of a layer's state and of the vectors of words and character triples
TRIPLE_BITS = 13
COMMON = 3  # occurrences in training of a word with a vector of its own
TOGETHER = 1024  # windows read at once

# Letters, digits and all bytes beyond ASCII make up words, in lower case; other bytes are spaces.
_KEPT = np.arange(256, dtype=np.uint8)
_KEPT[65:91] += 32
_KEPT[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class Words:
    """The words of some texts: hashes, slots of character triples, and where each text's and word's begin."""

    hashes: np.ndarray
    first: np.ndarray
    triples: np.ndarray
    first_triple: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, data: np.ndarray) -> "Words":
        data = _KEPT[data]
        hashes, first = word_hashes(offsets, data)
        starts, ends, _ = word_bounds(offsets, data)
        # Triples include the space on both sides, so a word of n bytes has n of them.
        x = np.concatenate([[32], data, [32]]).astype(np.uint32)
        inner = ranges(starts, ends - starts)
        before = np.where(np.isin(inner, starts, assume_unique=True), 32, x[inner])
        after = np.where(np.isin(inner + 1, ends, assume_unique=True), 32, x[inner + 2])
        code = before * np.uint32(0x9E3779B1) + x[inner + 1] * np.uint32(0x85EBCA6B) + after * np.uint32(0xC2B2AE35)
        slots = (code.astype(np.uint32) * np.uint32(0x27D4EB2F)) >> np.uint32(32 - TRIPLE_BITS)
        return cls(hashes, first, slots.astype(np.int32), np.append(0, np.cumsum(ends - starts)))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The places of the words in every window, and the text each window is from.

        Windows overlap by a quarter, and the last one ends with the text. The place -1 fills
        up the only window of a shorter text. Texts without words have none.
        """
        size = np.diff(self.first)
        count = np.where(size > 0, np.maximum(0, -(-(size - WINDOW) // STEP)) + 1, 0)
        text = np.repeat(np.arange(len(size)), count)
        start = np.minimum(ranges(np.zeros(len(size), np.int64), count) * STEP, np.maximum(size - WINDOW, 0)[text])
        place = start[:, None] + np.arange(WINDOW)
        return np.where(place < size[text][:, None], place + self.first[text][:, None], -1), text


    def only(self, windows: np.ndarray) -> tuple["Words", np.ndarray]:
        """Just the words in some windows, and their new places."""
        real = windows >= 0
        at = windows[real]
        size = np.diff(self.first_triple)[at]
        words = Words(self.hashes[at], np.append(0, np.cumsum(real.sum(axis=1))), self.triples[ranges(self.first_triple[at], size)],
                      np.append(0, np.cumsum(size)))
        return words, np.where(real, np.cumsum(real).reshape(real.shape) - 1, -1)

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of a gated recurrent layer after each word, and what its gradient needs.

    ``inputs`` holds what the words add to the update gate, the reset gate and the
    candidate state: words x windows x 3 * STATE.
    """
    state, states, steps = np.zeros((inputs.shape[1], STATE), np.float32), [], []
    for given in inputs:
        own = state @ weights
        gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
        steps.append((state, keep, reset, new, own[:, 2 * STATE:]))
        state = new + keep * (state - new)
        states.append(state)
    return np.array(states), steps


def read_gradient(wanted: np.ndarray, steps: list[tuple], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and weights of ``read`` from those of its states."""
    inputs, change, later = [], np.zeros_like(weights), 0
    for up, (state, keep, reset, new, own) in zip(wanted[::-1], steps[::-1]):
        up = up + later
        new_up = up * (1 - keep) * (1 - new ** 2)
        keep_up = up * (state - new) * keep * (1 - keep)
        reset_up = new_up * own * reset * (1 - reset)
        through = np.hstack([keep_up, reset_up, new_up * reset])
        change += state.T @ through
        later = up * keep + through @ weights.T
        inputs.append(np.hstack([keep_up, reset_up, new_up]))
    return np.array(inputs[::-1]), change


class Network:
    """The network's weights, with scores of windows and one step of training."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 0):
        draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.numbers = Lookup(vocabulary, np.arange(len(vocabulary)))
        self.weights = {
            "words": np.zeros((len(vocabulary) + 1, WORD), np.float32),  # the last one, of all rare words, stays zero
            "triples": draw(1 << TRIPLE_BITS, TRIPLE) * 30, "input": draw(WORD + TRIPLE, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
            "forwards": draw(STATE, 3 * STATE), "backwards": draw(STATE, 3 * STATE) * -1,
            "attention": np.zeros(2 * STATE, np.float32), "output": draw(2 * STATE), "offset": np.zeros(1, np.float32)}
        self.moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in self.weights.items()}
        self.steps = 0

    def __getstate__(self) -> dict:
        return {"numbers": self.numbers, "weights": self.weights}  # tasks only score

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """What each word enters with, and the number of its own vector."""
        own = self.numbers.find(words.hashes)
        own = np.where(own < 0, len(self.weights["words"]) - 1, self.numbers.values[own] if len(self.numbers.values) else 0)
        if not len(own):
            return np.zeros((0, WORD + TRIPLE), np.float32), own
        sums = np.add.reduceat(self.weights["triples"][words.triples], words.first_triple[:-1], axis=0)
        return np.hstack([self.weights["words"][own], sums / np.diff(words.first_triple)[:, None].astype(np.float32)]), own

    def forward(self, vectors: np.ndarray, windows: np.ndarray) -> tuple:
        """The logit of each window, and what the gradient needs."""
        w = self.weights
        vectors = np.vstack([vectors, np.zeros((1, WORD + TRIPLE), vectors.dtype)])  # place -1 is the empty word at the end
        inputs = vectors[windows.T] @ w["input"] + w["bias"]
        ahead, back = read(inputs[..., :3 * STATE], w["forwards"]), read(inputs[::-1, :, 3 * STATE:], w["backwards"])
        states = np.concatenate([ahead[0], back[0][::-1]], axis=2)
        share = np.exp(states @ w["attention"])
        share /= share.sum(axis=0)
        pooled = np.einsum("twh,tw->wh", states, share)
        return pooled @ w["output"] + w["offset"], states, share, pooled, ahead[1], back[1]

    def learn(self, words: Words, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the logistic loss of some windows."""
        w, (vectors, own) = self.weights, self.vectors(words)
        logits, states, share, pooled, ahead, back = self.forward(vectors, windows)
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        up = error[:, None] * w["output"]
        pull = np.einsum("twh,wh->tw", states, up)
        pull = share * (pull - (share * pull).sum(axis=0))
        wanted = share[..., None] * up + pull[..., None] * w["attention"]
        first, forwards = read_gradient(wanted[..., :STATE], ahead, w["forwards"])
        second, backwards = read_gradient(wanted[::-1, :, STATE:], back, w["backwards"])
        inputs = np.concatenate([first, second[::-1]], axis=2).reshape(-1, 6 * STATE)
        place = windows.T.ravel()
        real = place >= 0
        of_word = inputs[real] @ w["input"].T
        place = place[real]
        size = np.diff(words.first_triple)[place]
        gradient = {
            "words": np.zeros_like(w["words"]), "triples": np.zeros_like(w["triples"]),
            "input": vectors[place].T @ inputs[real], "bias": inputs.sum(axis=0), "forwards": forwards, "backwards": backwards,
            "attention": np.einsum("twh,tw->h", states, pull), "output": pooled.T @ error, "offset": error.sum(keepdims=True)}
        np.add.at(gradient["words"], own[place], of_word[:, :WORD])
        np.add.at(gradient["triples"], words.triples[ranges(words.first_triple[place], size)],
                  np.repeat(of_word[:, WORD:] / size[:, None], size, axis=0))
        gradient["words"][-1] = 0
        self.steps += 1
        for name, g in gradient.items():
            mean, square = self.moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g ** 2 - square)
            w[name] -= rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)

    def worst(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest logit (minus infinity without words) and the window that has it."""
        windows, text = words.windows()
        highest, chosen = np.full(len(words.first) - 1, -np.inf), np.full((len(words.first) - 1, WINDOW), -1)
        if len(text):
            vectors = self.vectors(words)[0]
            logits = np.concatenate([self.forward(vectors, windows[at:at + TOGETHER])[0] for at in range(0, len(text), TOGETHER)])
            order = np.lexsort((logits, text))
            last = order[np.append(np.diff(text[order]) != 0, True)]
            highest[text[last]], chosen[text[last]] = logits[last], windows[last]
        return highest, chosen


@dataclass
class ToxicityModel:
    network: Network
    shift: float  # from the odds of toxic texts in the sample to those among all labelled ones
    usual: float  # the share of toxic texts, and so the score of a text without words

    def score(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        highest, _ = self.network.worst(Words.of(offsets, data))
        return np.where(np.isfinite(highest), _sigmoid(highest + self.shift), self.usual)


def fit(texts: list[str], labels: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = 0.01, choices: int = 8) -> Network:
    """Train a network on texts labelled 0 or 1.

    Only whole texts have labels. In the first quarter of the steps a random window stands
    for each text, then the one that looks most toxic, chosen anew from time to time.
    """
    random = np.random.default_rng(0)
    data = [text.encode() for text in texts]
    words = Words.of(np.cumsum([0, *map(len, data)]), np.frombuffer(b"".join(data), np.uint8))
    windows, text = words.windows()
    seen, count = np.unique(words.hashes, return_counts=True)
    network = Network(seen[count >= COMMON])
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    held = np.flatnonzero(np.diff(first))
    for step in range(steps if len(held) else 0):
        if step >= steps // 4 and step % (steps // choices) == 0:
            worst = network.worst(words)[1]
        rows = random.choice(held, batch)
        chosen = windows[random.integers(first[rows], first[rows + 1])] if step < steps // 4 else worst[rows]
        network.learn(*words.only(chosen), labels[rows], rate * (1 - step / steps))
    return network


def train_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 1200) -> ToxicityModel | None:
    """Fit on the texts of about ``per_label`` documents of each label, chosen by hashed doc_id.

    ``labels`` holds doc_id and toxic (0 or 1; rows with another or no label are left
    out). None unless texts of both labels are found.
    """
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    found = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(found) < 2:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    sample = labels.filter(place < F.when(F.col("toxic") == 1, per_label / found[1]).otherwise(per_label / found[0]))
    # The sample is bounded, so it may go to every task and its texts to the driver.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = sorted((row["doc_id"], row["text"] or "", row["toxic"]) for row in texts.collect())
    toxic = np.array([row[2] for row in rows])
    if len(set(toxic)) < 2:
        return None
    shift = np.log(found[1] / found[0]) - np.log(toxic.sum() / (1 - toxic).sum())
    return ToxicityModel(fit([row[1] for row in rows], toxic), float(shift), found[1] / (found[0] + found[1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add toxicity, from 0 to 1, to every text; an earlier column of this name goes.

    All overlapping windows of the whole text are scored. A text that is null or has no
    word gets the share of toxic texts in training, and every text 0 if nothing was
    learned. Repeated rows are each scored on their own.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets, data in chunks(batches):
            found = model.score(offsets, data) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, "toxicity"])

    documents = in_small_batches(documents).drop("toxicity")
    return documents.mapInArrow(score, T.StructType([*documents.schema.fields, T.StructField("toxicity", T.DoubleType())]))
