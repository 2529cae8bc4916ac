"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from screenscore.llm.components import connected_components
from screenscore.llm.near_duplicates import bin_parities, group_near_duplicates, keep_first_of_groups

SCHEMA = "doc_id long, text string, digest int, node string"


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _by_all_pairs(rows, size, percent):
    sets = [_shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, row in zip(group, rows):
        if row[0] is not None:
            least[g] = min(least.get(g, row[0]), row[0])
    return [(r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group)]


def _corpus():
    """Made-up texts: chains of edited copies, exact copies, one frequent passage, and odd rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 90))
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(words)
    passage = " ".join(rng.choices(words, k=40))
    texts += [passage + " " + " ".join(rng.choices(words, k=60)) for _ in range(20)]
    texts += ["one", "One", "two words", "Zwölf Männer ÄRGERN sich", "zwölf männer ärgern sich", "a b\nc\td e", "A b c d  e"]
    rng.shuffle(texts)
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)]
    return rows + [(900, None, 1, "x"), (901, "", 1, None), (902, " \n ", None, "x"), rows[3], rows[3],
                   (None, "a text without a number " * 3, 1, "x"), (5, "the same number but another text", 1, "x")]


@pytest.mark.parametrize("size, percent", [(4, 80), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = _corpus()
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    order = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(tuple, found), key=order) == sorted(_by_all_pairs(rows, size, percent), key=order)


def test_one_document_of_each_group_stays(spark):
    text = "a passage of quite a few words that is here twice"
    rows = [(3, text, 1, "x"), (2, text, 1, "x"), (2, text, 1, "x"), (7, None, 1, "x"), (8, "", 1, "x"), (9, "alone", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8, 9]
    assert keep_first_of_groups(docs.limit(0)).count() == 0


def test_near_copies_with_null_or_repeated_numbers_go_too(spark):
    words = [f"w{k}" for k in range(100)]
    first, second, other = " ".join(words), " ".join(words + ["more"]), " ".join(reversed(words))
    rows = [(None, first), (None, second), (None, other), (4, first + " x y"), (6, other + " z"), (6, other), (6, "alone"), (9, " "), (9, " ")]
    kept = keep_first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], len(r["text"].split())) for r in kept if r["doc_id"] != 6) == [(4, 102), (9, 0)]
    assert len(kept) == 4 and (6, "alone") in map(tuple, kept)
    unnumbered = spark.createDataFrame(rows[:3], "doc_id long, text string")
    assert len(keep_first_of_groups(unnumbered).collect()) == 2


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(40)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    by_node = {r["node"]: r["component"] for r in found}
    assert len({by_node[i] for i in range(41)}) == 1 and len({by_node[100 + i] for i in range(41)}) == 1
    assert by_node[0] != by_node[100]


def test_parities_never_differ_in_more_places_than_sets():
    random = np.random.default_rng(1)
    for common, extra in [(0, 1), (10, 3), (150, 40), (5000, 2000)]:
        values = random.integers(0, 2**63, common + 2 * extra, dtype=np.uint64)
        a, b = values[:common + extra], np.append(values[:common], values[common + extra:])
        differing = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(bin_parities(a), bin_parities(b)))
        assert 0 < differing <= 2 * extra
