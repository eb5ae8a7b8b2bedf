"""Near-duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gridload.llm import contamination, neardup, repeats, words
from gridload.llm.components import connected_components
from gridload.llm.suffixes import suffix_array
from tests.llm.rows import odd_documents, sentence, shingles


def edited(text: str, seed: int, changes: int) -> str:
    pick, found = random.Random(seed), text.split()
    for _ in range(changes):
        found[pick.randrange(len(found))] = f"new{pick.randrange(999)}"
    return " ".join(found)


@pytest.fixture(scope="module")
def copies(spark):
    base = [sentence(s, 80) for s in range(10, 14)]
    texts = [edited(t, i, i % 6) for t in base for i in range(12)]
    return odd_documents(spark, texts + [base[0] + " " + sentence(99, 4), base[1]]).cache()


def components(rows, size, percent):
    sets, root = {r.doc_id: shingles(r.text, size) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("group", [neardup.GROUP_SHINGLES, 200])
def test_near_duplicates_equal_all_pairs(copies, group, monkeypatch):
    monkeypatch.setattr(neardup, "GROUP_SHINGLES", group)  # the small one cuts groups into blocks
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(copies, 4).collect()}
    assert found == components(copies.collect(), 4, 80)


def test_components_of_a_long_chain(spark):
    links = spark.range(50).selectExpr("id * 7 % 51 as a", "(id + 1) * 7 % 51 as b")
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert connected_components(links.limit(0)).count() == 0


def removed(rows, length):
    texts = {r.doc_id: (r.text or "").encode() for r in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        left = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), runs, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("sorted_bytes", [repeats.SORTED_BYTES, 50])
def test_repeats_equal_counted_strings(copies, sorted_bytes, monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)  # the small one counts strings one by one
    found = repeats.remove_repeats(copies, 60)
    assert found.columns[:6] == copies.columns
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()} == removed(copies.collect(), 60)
    assert repeats.remove_repeats(copies.limit(0), 60).count() == 0


def test_suffix_array_is_sorted():
    pick = np.random.default_rng(5)
    for n in range(1, 120):
        text = pick.integers(0, 3, n)
        assert suffix_array(text, 500).tolist() == sorted(range(n), key=lambda i: bytes(text[i:].tolist()))


def test_benchmark_passages_are_found_with_two_words_replaced(spark):
    items = [sentence(s, 30) for s in (50, 51, 52)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    part = items[1].split()[5:18]
    part[4] = part[9] = "replaced"
    broken = items[2].split()
    broken[::4] = ["replaced"] * len(broken[::4])
    texts = [f"{sentence(60, 9)} {items[0].upper()} {sentence(61, 9)}", f"{sentence(62, 20)} {' '.join(part)}", " ".join(broken)]
    documents = odd_documents(spark, texts)
    found = contamination.find_contamination(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(9, 0), (10, 1)]
    clean = contamination.decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert sorted(r.doc_id for r in clean.collect()) == [*range(9), 11]
    assert contamination.find_contamination(documents, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    long = sentence(80, 200).split()
    items = {n: long[13 * n:14 * n] for n in range(1, 13)}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")

    def inside(item: list[str], replaced: int) -> str:
        changed = ["replaced" if i < replaced else word for i, word in enumerate(item)]
        return f"{sentence(81, 20)} {' '.join(changed)} {sentence(82, 20)}"

    texts = ([inside(items[n], n // 5) for n in range(5, 13)] + [inside(items[n], n // 5 + 1) for n in range(5, 13)]
             + [" ".join(items[n]) for n in range(1, 5)] + [inside(items[n], 0) for n in range(1, 5)])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contamination.find_contamination(documents, benchmark).collect())
    assert found == [(n - 5, n) for n in range(5, 13)] + [(n + 15, n) for n in range(1, 5)]


def test_first_texts_of_a_worker_may_be_empty(monkeypatch):
    monkeypatch.setattr(words, "_powers", {})
    assert words.prefix_hashes(np.zeros(0, dtype=np.uint8)).tolist() == [0]


def test_short_masks_cover_all_replaced_words():
    for length in range(1, 13):
        for places in combinations(range(length), length // 5):
            assert any(not set(places) & set(mask) for mask in contamination.short_masks(length))


def test_masks_cover_every_pair_of_replaced_words():
    for a in range(13):
        for b in range(13):
            assert any(all(at + m not in (a, b) for m in mask) for mask in contamination.MASKS for at in range(13 - mask[-1]))
