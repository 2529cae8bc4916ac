"""Benchmark items in documents against a search of all pairs."""

import random
import re

from screenscore.llm.benchmark_overlap import find_items


def _shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _corpus():
    rng = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(3, 60)))) for k in range(40)]
    docs = []
    for number in range(80):
        text = rng.choices(words, k=rng.randint(0, 400))
        for _, item in rng.sample(items, number % 3):
            part = item.split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                part[rng.randrange(len(part))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = part
        docs.append((number, " ".join(text).capitalize(), "x"))
    return docs, items


def test_found_items_equal_all_pairs(spark):
    docs, items = _corpus()
    docs += [docs[1], (None, None, None), (500, "", "x"), (501, items[0][1].upper().replace(" ", " - "), "x")]
    items += [items[2], (None, None), (600, ""), (601, "too few words")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    want = {(d[0], i[0], len(b), len(a & b)) for d in docs for i in items
            if (a := _shingles(d[1])) is not None and (b := _shingles(i[1])) and len(a & b) >= 0.8 * len(b) - 1e-9}
    rows = [tuple(r)[:4] for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 30


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a text of more than five words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a text of more than five words")], "item_id long, text string")
    assert find_items(docs, items).count() == 1
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0
