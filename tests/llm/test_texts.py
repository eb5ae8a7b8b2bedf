"""Encoding, scoring, languages, pages, URLs, vectors and shards on small tables."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridload.llm import codelength, html, languages, pieces, sharding, urls, vectors
from gridload.llm.words import prefix_hashes
from tests.llm.rows import DOCUMENTS, odd_documents, sentence, words


def segmentations(word: bytes, scores: dict[bytes, float]):
    if not word:
        yield 0.0, ()
    for n in range(1, len(word) + 1):
        if word[:n] in scores:
            yield from ((scores[word[:n]] + s, (word[:n], *rest)) for s, rest in segmentations(word[n:], scores))


def test_n_best_segmentations_equal_brute_force():
    found = [b" ", b"a", b"b", b"c", b"ab", b"bc", b" a", b" ab", b"abc", b"ca"]
    scores = -np.log(np.arange(2.0, 12.0)) * 1.7
    vocabulary = pieces.Vocabulary(found, np.arange(10), scores)
    for word in (b" abcab", b" a", b" ccabcabc"):
        data = np.frombuffer(word, np.uint8)
        lattice = pieces.Lattice(vocabulary, prefix_hashes(data), np.array([0]), np.array([len(word)]))
        best = sorted((s for s, _ in segmentations(word, dict(zip(found, scores)))), reverse=True)
        result = lattice.n_best(0, 6)
        assert [s for s, _ in result] == pytest.approx(best[:6])
        assert all(b"".join(found[p] for p in way) == word for _, way in result)


def test_encoding_round_trip(spark):
    documents = odd_documents(spark, [sentence(3, 300)])
    vocabulary = pieces.Vocabulary.load()
    encoded = pieces.encode_texts(documents, vocabulary, n_best=3).cache()
    for way in range(2):
        ids = encoded.select("doc_id", F.get("segmentations", F.lit(way))["ids"].alias("ids"))
        decoded = {r.doc_id: r.text for r in pieces.decode_texts(ids, vocabulary).collect()}
        # A text of single bytes has one way only.
        assert all(decoded[r.doc_id] == r.text or way and decoded[r.doc_id] is None for r in documents.collect())
    for row in encoded.filter("segmentations is not null").collect():
        scores = [s.score for s in row.segmentations]
        assert scores == sorted(scores, reverse=True) and len({tuple(s.ids) for s in row.segmentations}) == len(scores)


def test_a_word_is_looked_at_once_however_often_it_comes(monkeypatch):
    class Counted(pieces.Lattice):
        def __init__(self, vocabulary, sums, starts, ends):
            looked.append(len(starts))
            super().__init__(vocabulary, sums, starts, ends)

    looked, texts = [], [sentence(i % 9, 200) for i in range(60)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(60), pa.int64()), "text": texts})
    vocabulary = pieces.Vocabulary.load()
    whole = pa.Table.from_batches(pieces._encoder(vocabulary, 5)(iter([batch])))
    monkeypatch.setattr(pieces, "Lattice", Counted)
    monkeypatch.setattr(pieces, "TOGETHER", 2000)
    assert sum(found.num_rows for found in pieces._encoder(vocabulary, 1)(iter([batch]))) == 60
    assert sum(looked) == len({word for text in texts for word in text.split(" ")})
    for name, size in (("NEW_WORDS", 3), ("REMEMBERED", 10)):  # small parts and forgotten words change nothing
        monkeypatch.setattr(pieces, name, size)
        assert pa.Table.from_batches(pieces._encoder(vocabulary, 5)(iter([batch]))).equals(whole)


def test_encoding_many_different_words_takes_little_memory():
    numbers = np.random.default_rng(1).integers(1 << 40, size=(200, 500))
    texts = [" ".join(f"{n:x}" for n in row) for row in numbers.tolist()]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(200), pa.int64()), "text": texts})
    encode = pieces._encoder(pieces.Vocabulary.load(), 5)
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in encode(iter([batch]))) == 200
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_scores_and_word_counts(spark):
    texts = [sentence(s % 7, 120) for s in range(40)]
    documents = odd_documents(spark, texts)
    rows = {r.doc_id: r for r in codelength.score_texts(documents, F.col("doc_id") % 5 != 0).collect()}
    given = {r.doc_id: r.text for r in documents.collect()}
    counts = Counter(w for k, t in given.items() if k % 5 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for doc, text in given.items():
        tokens = [*words(text), None]
        assert (rows[doc].n_tokens, rows[doc].n_known, rows[doc].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert rows[doc].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
    assert rows[0].score == rows[1].score == 0 > rows[20].score
    assert rows[20].score / len(given[20]) > rows[6].score / 3002 - 9
    assert codelength.score_texts(documents.limit(0), F.lit(True)).count() == 0


def test_byte_probabilities_sum_to_one(spark):
    text = np.frombuffer(b"abracadabra abracadabra" * 9, np.uint8)
    codes = codelength.byte_runs(np.array([0, len(text)]), text)
    counts = Counter(codes.tolist())
    starts = [sum(b << 8 * (i + 1) for i, b in enumerate(reversed(context))) for context in (b"abrac", b"zzzra", b"\0\0\0\0a")]
    runs = [(code, counts[code], 1) for code in {*counts, *(start | last for start in starts for last in range(256))}]
    scores = {r.code: r.score for r in codelength.score_runs(spark.createDataFrame(runs, "code long, n long, every long")).collect()}
    for start in starts:
        assert sum(10 ** scores[start | last] for last in range(256)) == pytest.approx(1, abs=1e-3)
    assert np.mean([scores[code] for code in codes.tolist()]) > -0.3


@pytest.mark.parametrize("common", [0, 1 << 20])
def test_rare_contexts_count_in_a_large_corpus(spark, common, monkeypatch):
    monkeypatch.setattr(codelength, "COMMON", common)
    rare = "".join(np.random.default_rng(5).choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 2000))  # made up
    texts = [(0, rare), (1, rare), (2, rare), *((i, sentence(i % 9, 2000)) for i in range(3, 100))]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    assert sum(len(t) for _, t in texts) > 3 << 18
    scores = {r.doc_id: r.score for r in codelength.score_texts(documents, F.col("doc_id") > 0).collect()}
    assert scores[0] == pytest.approx(scores[1]) and scores[0] / len(rare) > -1


def test_languages(spark):
    samples = {"en": "the and with that from have this which their would there", "de": "der und mit dass von haben diese welche ihre würde dort",
               "fr": "le et avec que depuis avoir cette laquelle leur serait là", "es": "el y con que desde haber esta cual sus sería allí"}
    made = [(100 + i, " ".join(np.random.default_rng(i).choice(text.split(), 30)), lang, "x", "y", 1)
            for i, (lang, text) in enumerate(list(samples.items()) * 30)]
    documents = spark.createDataFrame(made, DOCUMENTS)
    model = languages.train_languages(documents.filter("doc_id % 5 > 0"))
    found = languages.identify_languages(documents.union(odd_documents(spark)), model)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.columns == [*documents.columns, "lang_pred", "score"]
    assert all(rows[doc].lang_pred == lang and 0.5 <= rows[doc].score <= 1 for doc, _, lang, *_ in made)
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and rows[3].lang_pred in samples
    assert languages.train_languages(odd_documents(spark)) is None
    assert {r.lang_pred for r in languages.identify_languages(documents, None).collect()} == {"und"}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><div class="notice">We use cookies</div><div class="layout"><article><h1>A &amp; B</h1>
<p><b>First   line<br>goes
on.<p>Second &eacute; &#8364; <a href="x">link</a>.</p><!-- no --><form><input>Send</form></article><aside>Read this</aside></div>
<section id="comments"><p>A reader's long comment that goes on for many, many words and more words</p></section><footer>&copy; me</footer></body></html>"""


def test_pages(spark):
    # Invented pages: one template, one page without it, broken and missing markup.
    pages = [PAGE, PAGE.replace("Second", "Other"), "<div>Just <i>text</i></div>", None, "", "<p>a < b <p", "<nav>only</nav>"]
    table = spark.createDataFrame([(i, "http://Ex.org/a", h, "z") for i, h in enumerate(pages)], "page_id long, url string, html string, path string")
    rows = {r.page_id: r for r in html.extract_pages(table).collect()}
    assert rows[0].text == "A & B\nFirst line goes on.\nSecond é € link."
    assert rows[1].text.endswith("Other é € link.") and rows[2].text == "Just text"
    assert [rows[i].text for i in (3, 4, 6)] == ["", "", ""] and all(r.n_chars == len(r.text) for r in rows.values())


def test_text_beside_the_largest_container_stays():
    # An invented page without an article element.
    page = """<body><div class=list><a href=1>One other page</a><a href=2>Another page</a></div><div class=post><h1>Title</h1>
        <div class=text><p>The first part is the longest one.</p><p>It goes on.</p></div><div class=more><p>Second part.</p></div></div></body>"""
    blocks = html.PageBlocks(page).blocks
    assert html.main_text(blocks, html.best_container(blocks)) == "Title\nThe first part is the longest one.\nIt goes on.\nSecond part."


def test_urls(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("com", "/b/", "block")]
    cases = {"http://A.org/x?q": ("a.org/x", "block"), "https://s.a.org/x/yz#t": ("a.org/x/y", "allow"), "http://ba.org/x": ("org/", "allow"),
             "http://org": (None, "other"), "com/b/": (None, "other"), None: (None, "other"), "": (None, "other"), "x://c.com/b/c://d": ("com/b/", "block")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] * 2, "page_id long, url string")
    found = urls.judge_urls(pages, spark.createDataFrame(rules * 2, "host string, path string, verdict string"), "other").collect()
    assert len(found) == 2 * len(cases)
    assert all((r.rule, r.verdict) == list(cases.values())[r.page_id] for r in found)
    none = urls.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in none.collect()} == {"allow"}


@pytest.mark.parametrize("block", [8192, 40])
def test_nearest_vectors_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATE_BLOCK", block)
    pick = np.random.default_rng(3)
    made = [(i, [float(x) for x in pick.normal(size=40) * (i % 3)]) for i in range(150)]
    odd = [(200, None), (201, [None] * 40), (202, [float("nan")] * 40), (203, [float("inf")] * 40), (220, []), (205, [1.0, 2.0]), (7, made[7][1])]
    table = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    rows = vectors.top_k(table, F.col("id") % 20 == 0, 5).collect()
    whole = {i: np.floor(np.pad(np.array(v), (0, 40 - len(v))) * 64) for i, v in [*made, odd[4], odd[5]]}
    for query in (q for q in whole if q % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert sorted((r.rank, -r.score, r.vec_id) for r in rows if r.query_id == query) == [(k + 1, s, i) for k, (s, i) in enumerate(best)]
    assert vectors.top_k(table.limit(0), F.col("id") % 20 == 0, 5).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 101, 1000])
def test_shuffle_is_a_permutation(spark, n):
    rows = spark.range(n).select(sharding.permuted(F.col("id"), n, 3).alias("p")).collect()
    assert sorted(r.p for r in rows) == list(range(n))
    assert n < 100 or [r.p for r in rows] != list(range(n))


def test_shards(spark):
    documents = odd_documents(spark, [sentence(i, 5) for i in range(40)])
    rows = sharding.shard_documents(documents, 4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((i % 4, i // 4) for i in range(49))
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    again = sharding.shard_documents(documents.repartition(3), 4).collect()
    assert sorted(rows) == sorted(again) or {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
