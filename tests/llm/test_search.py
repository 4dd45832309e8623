"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rackline.llm import search
from rackline.llm.search import search_documents, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute_force(docs, items, k):
    """The rule written out: every document is scored for every item."""
    held = [(i, Counter(plain_words(t))) for i, t in docs if plain_words(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    having = Counter(w for _, c in held for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_words(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for doc_id, counts in held:
            m = 10 + 90 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms if t in counts)
            if score:
                scored.append((-score, doc_id is not None, doc_id))
        rows += [(item, rank + 1, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k])]
    return sorted(rows, key=repr)


def test_words_keep_letters_beyond_ascii():
    assert words_of("ÀB-c\x00D1 É!") == ["Àb".encode(), b"c", b"d1", "É".encode()]
    assert words_of(None) == []


@pytest.mark.parametrize("first, block", [(1 << 10, 128), (16, 4)])
def test_best_documents_equal_brute_force(spark, monkeypatch, first, block):
    """Small first rounds and blocks make lists being left out and blocks being skipped common."""
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "FIRST_DOCS", first)
    monkeypatch.setattr(search, "DOCS_AT_ONCE", 40 * block)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünd", "été"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [None, "", "...", *["w3 w9 W40"] * 200, "w1 " * 5000]
    docs = [(None if i == 7 else i, t) for i, t in enumerate(texts)] + [(11, texts[11])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(3, "w40"), (None, "w1 w40"), (98, None), (99, "unknown"), (97, "W9, w9 w3")]
    got = search_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, rank string"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, items, 10)


def test_items_in_several_passes_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i % 3}") for i in range(9)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"b{i % 4}") for i in range(9)], "item_id long, text string")
    want = sorted(search_documents(docs, items, 2).collect())
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 2)
    assert sorted(search_documents(docs, items, 2).collect()) == want and want


def test_empty_tables_find_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], none.schema)
    for docs, items in ((none, some), (some, none), (none, none)):
        assert search_documents(docs, items).collect() == []
