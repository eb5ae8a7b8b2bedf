"""Language identification in two steps: the family first, then the language.

Texts are described by the relative frequency of their byte triples, hashed into
a fixed number of slots. Linear support vector machines, one for each pair of
classes, vote on the language family and then on the languages within it, so that
close relatives are told apart by weights trained on nothing but each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridload.llm.words import chunks, in_small_batches

SLOT_BITS = 13
UNKNOWN = "und"
# Language families by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

# Lower-case letters stay, other ASCII bytes become spaces, all other bytes stay.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def triple_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the byte triple starting at each position but the last two."""
    x = _LETTERS[data]
    code = x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35)
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - SLOT_BITS)


def frequencies(data: np.ndarray) -> np.ndarray:
    """Relative frequencies of the byte triples of one text."""
    counts = np.bincount(triple_slots(data), minlength=1 << SLOT_BITS) if len(data) > 2 else np.zeros(1 << SLOT_BITS)
    return (counts / max(1, len(data) - 2)).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, found by
    dual coordinate descent; ``y`` holds -1 and 1."""
    weights, duals = np.zeros(x.shape[1]), np.zeros(len(y))
    lengths = (x ** 2).sum(axis=1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            dual = max(0.0, duals[i] - (y[i] * (weights @ x[i]) - 1 + duals[i] * 0.5 / cost) / lengths[i])
            weights += (dual - duals[i]) * y[i] * x[i]
            duals[i] = dual
    return weights


@dataclass
class PairwiseVote:
    """One linear machine for each pair of classes; most wins decide."""

    classes: list[str]
    weights: np.ndarray  # one row per pair, over the slots
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> "PairwiseVote":
        classes = sorted(set(labels))
        scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)  # so that frequent triples don't drown the rest
        weights, offsets = [], []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            features = np.hstack([x[rows] * scale, np.full((rows.sum(), 1), 0.1)])
            found = linear_svm(features, np.where(labels[rows] == a, 1.0, -1.0))
            weights.append(found[:-1] * scale)
            offsets.append(found[-1] * 0.1)
        return cls(classes, np.array(weights).reshape(-1, x.shape[1]), np.array(offsets))

    def decide(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class numbers and confidences (0 to 1) from one column of margins per pair."""
        wins, least = np.zeros((2, len(margins), len(self.classes)))
        least += np.inf
        for m, (a, b) in zip((margins + self.offsets).T, combinations(range(len(self.classes)), 2)):
            wins[:, a] += (m >= 0) + 1e-3 * np.tanh(m)
            wins[:, b] += (m < 0) - 1e-3 * np.tanh(m)
            least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(best)), best], -100, 100)))


@dataclass
class LanguageModel:
    families: PairwiseVote
    members: list[PairwiseVote]  # in the order of families.classes

    def predict(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        slots, votes = triple_slots(data) if len(data) > 2 else np.zeros(0, np.uint32), [self.families, *self.members]
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        some = np.flatnonzero(ends > offsets[:-1])
        places = np.column_stack([offsets[:-1][some], ends[some]]).ravel()
        margins = []
        for vote in votes:
            out = np.zeros((len(ends), len(vote.weights)))
            for pair, weights in enumerate(vote.weights):
                if len(some):
                    sums = np.add.reduceat(np.append(weights[slots], 0.0), places)[::2]
                    out[some, pair] = sums / (ends - offsets[:-1])[some]
            margins.append(out)
        family, sure = self.families.decide(margins[0])
        names, scores = np.full(len(ends), UNKNOWN, dtype=object), sure
        for f, vote in enumerate(self.members):
            at = np.flatnonzero(family == f)
            language, close = vote.decide(margins[f + 1][at])
            names[at] = np.array(vote.classes, dtype=object)[language]
            scores[at] = np.minimum(scores[at], close)
        return names, scores


def train_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled texts of each language, those with the
    smallest hashed doc_id. None if no text has a label."""
    chosen = labelled.filter("lang is not null").select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(256)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):  # a common language is first cut down in many parts
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("_rank", rank).filter(F.col("_rank") <= per_language)
    # The sample is bounded, so it may go to every task and its features to the driver.
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])

    def describe(batches):
        for batch, offsets, data in chunks(batches):
            rows = [frequencies(data[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "x"])

    rows = sorted((r["lang"], bytes(r["x"])) for r in sample.filter(F.length("text") > 2).select("lang", "text")
                  .mapInArrow(describe, "lang string, x binary").collect())
    if not rows:
        return None
    labels = np.array([lang for lang, _ in rows], dtype=object)
    x = np.array([np.frombuffer(v, np.float32) for _, v in rows])
    families = np.array([_FAMILY_OF.get(lang, lang) for lang in labels], dtype=object)
    top = PairwiseVote.fit(x, families)
    return LanguageModel(top, [PairwiseVote.fit(x[families == f], labels[families == f]) for f in top.classes])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to every text; earlier columns of these names go.

    ``und`` with score 0 where the text is null or has no letter, or nothing was
    learned. Repeated rows are each judged on their own.
    """
    def predict(batches):
        for batch, offsets, data in chunks(batches):
            names, scores = model.predict(offsets, data) if model else (np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows))
            readable = batch.column("_readable").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.where(readable, names, UNKNOWN), pa.string()), pa.array(np.where(readable, scores, 0.0))],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    documents = in_small_batches(documents).drop("lang_pred", "score")
    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("_readable", readable).mapInArrow(predict, schema)
