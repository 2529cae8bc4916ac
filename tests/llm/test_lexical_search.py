"""Ranked search against scores computed for every document and item."""

import re
from collections import Counter

import numpy as np
import pytest

from screenscore.llm import lexical_search as search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, items, count=10):
    """Score every document for every item, one by one."""
    held = [(key, Counter(_terms(text))) for key, text in documents if _terms(text)]
    words = sum(sum(c.values()) for _, c in held)
    rows = []
    for item, text in items:
        scores = []
        for key, counts in held:
            share = 10 + (90 * sum(counts.values()) * len(held)) // words
            score = sum(search.weight(len(held), sum(t in c for _, c in held)) * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * share))
                        for t in set(_terms(text)) if t in counts)
            scores.append((-score, key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:count], 1)]
    return sorted(rows, key=str)


def _texts(n, seed):
    random = np.random.default_rng(seed)
    vocabulary = np.array([f"w{i}" for i in range(400)] + ["Été", "It's", "a-b", "中"])
    return [" ".join(vocabulary[np.minimum(random.zipf(1.3, random.integers(1, 60)) - 1, 403)]) for _ in range(n)]


@pytest.mark.parametrize("short", [0, 20, 10_000])
def test_search_equals_scoring_everything(spark, tmp_path, monkeypatch, short):
    monkeypatch.setattr(search, "SHORT_LIST", short)
    monkeypatch.setattr(search, "_STEP", 16)
    # Made-up texts with many equal scores, null and empty ones, and repeated keys.
    texts = _texts(600, 1) + ["the same text W1 w2"] * 40 + [None, "", " .,", "w3 " * 5000]
    documents = [(i, t) for i, t in enumerate(texts)] + [(5, "w7 w9"), (None, "w7 w9"), (2, "w7 w9")]
    items = [(i, t) for i, t in enumerate(_texts(25, 2))] + [(3, "w1 same"), (None, "w7 w9 W9"), (90, None), (91, "unknown"), (92, "w7 w9")]
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, segment int").repartition(4)
    search.build_index(table, f"{tmp_path}/index")
    found = search.search(spark.createDataFrame(items, "item_id int, text string"), f"{tmp_path}/index")
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(documents, items)


def test_scores_skip_documents_that_cannot_win():
    random = np.random.default_rng(6)
    shares = search.length_share(random.integers(50, 500, 20_000), 20_000, 20_000 * 200)
    lists = []
    for size, weight in ((30, 9000), (300, 6000), (9000, 900), (15_000, 300)):
        held = np.sort(random.choice(20_000, size, replace=False))
        counts = random.integers(1, 4, size)
        lists.append((held, counts, weight, search.gain(weight, int(counts.max()), int(shares.min()))))
    total = np.zeros(20_000, dtype=np.int64)
    for held, counts, weight, _ in lists:
        total[held] += search.gain(weight, counts, shares[held])
    best = np.lexsort((np.arange(20_000), -total))[:10]
    documents, scores = search.best_documents(lists, shares, 10)
    assert documents.tolist() == best.tolist() and scores.tolist() == total[best].tolist()


def test_empty_tables(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    search.build_index(nothing, f"{tmp_path}/index")
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert search.search(items, f"{tmp_path}/index").count() == 0
    assert search.search(items.where("false"), f"{tmp_path}/index").count() == 0
