"""Hard negatives against a plain version; the toxicity network by its gradients and on held-out texts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from gridload.llm.negatives import exact_scores, mine_negatives
from gridload.llm.toxicity import Network, Words, score_toxicity, train_toxicity
from tests.llm.rows import odd_documents


def test_scores_are_exact_whole_numbers():
    random = np.random.default_rng(0)
    for top, width in ((1, 1), (5, 64), (3000, 700), (1 << 20, 2000), (1 << 27, 60)):
        a, b = (random.integers(-top, top + 1, (n, width)) for n in (40, 50))
        a[0], b[0], b[1] = top, top, -top
        assert (exact_scores(a, b) == a @ b.T).all()


def test_negatives_equal_brute_force(spark):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(0.3, 0.3, 8)], int(random.integers(3))) for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(60)]  # many equal vectors
    odd = [(2000, None, 1), (2001, [0.1, None], 1), (2002, [float("nan")] * 8, 1), (2003, rows[0][1], None), (None, rows[0][1], 1), rows[3]]
    table = spark.createDataFrame([(*row, "x", 0) for row in rows + odd], "vec_id long, embedding array<double>, label int, block string, rank int")
    found = {tuple(r) for r in mine_negatives(table, F.col("id") % 10 == 0).collect()}
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.array([[int(np.floor(256 * x)) for x in r[1]] for r in rows])
    expected = set()
    for n in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[n]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[n] and i != n][:5]:
            near = [i for i in order if labels[i] != labels[n] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected |= {(ids[n], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)}
    assert found == expected and len(found) > 100
    assert mine_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_network_gradients():
    texts = [b"you clown", b"a longer text of many more words " * 3, b"x"]
    words = Words.of(np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts), np.uint8))
    words, windows = words.only(words.windows()[0])
    labels, network = np.arange(len(windows)) % 2, Network(np.unique(words.hashes))
    random = np.random.default_rng(2)
    for name, x in network.weights.items():
        network.weights[name] = x + random.normal(0, 0.1, x.shape)
    network.weights["words"][-1] = 0
    network.moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in network.weights.items()}

    def loss():
        logits = network.forward(network.vectors(words)[0], windows)[0]
        return (np.logaddexp(0, logits) - labels * logits).mean()

    network.learn(words, windows, labels, rate=0.0)
    for name, x in network.weights.items():
        slope = network.moments[name][0] * 10
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        x[at] += 1e-3
        above = loss()
        x[at] -= 2e-3
        assert np.isclose(slope[at], (above - loss()) / 2e-3, rtol=1e-3), name
        x[at] += 1e-3


def test_toxic_texts_are_told_apart(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 2
    model = train_toxicity(documents, labels.filter(~held_out))
    rows = score_toxicity(documents.filter(held_out), model).join(labels, "doc_id").filter("toxic is not null").collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in rows]) > 0.85
    assert np.mean([r.toxicity >= 0.3 for r in rows if not r.toxic]) < 0.1
    odd = {r.doc_id: r.toxicity for r in score_toxicity(odd_documents(spark), model).collect()}
    assert odd[0] == odd[1] == odd[2] == model.usual and all(0 <= x <= 1 for x in odd.values())
    assert train_toxicity(documents, labels.filter("toxic = 1")) is None
    assert score_toxicity(documents.limit(0), None).count() == 0
