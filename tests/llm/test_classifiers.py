"""Classifiers on texts made up for the test: held-out accuracy, exact marginals and odd rows."""

import itertools
import math
import random

import numpy as np
import pytest

from screenscore.llm import language_kernel, passage_quality, toxic_spans
from screenscore.llm.samples import labelled_texts

COMMON = {
    "en": "the of and to in is that it was for on with as his they at be this have from".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
}
PLAIN = [a + b + c for a in ("ba", "mi", "to", "ken", "sar") for b in ("lo", "ri", "ste") for c in ("n", "da", "mer", "vik")]


def _sentence(rng, words, size):
    return " ".join(rng.choices(words, k=size)).capitalize() + "."


def test_languages_of_unseen_texts():
    rng = random.Random(1)
    made = [(_sentence(rng, COMMON[g], 15), g) for g in COMMON for _ in range(60)]
    rng.shuffle(made)
    model = language_kernel.fit(made[:120])
    names, scores = model.predict([t for t, _ in made[120:]])
    assert sum(a == g for a, (_, g) in zip(names, made[120:])) >= 58 and all(0 <= s <= 1 for s in scores)
    assert model.predict([None, "", "123 !?"]) == (["und"] * 3, [0.0] * 3)


def test_language_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "the cat", "en", 5), (1, "the cat", "en", 5), (None, None, None, None)],
                                 "doc_id long, text string, lang string, lang_score int")
    found = language_kernel.identify_languages(docs, language_kernel.learn_languages(docs))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score"]
    assert [r["lang_pred"] for r in found.collect()] == ["en", "en", "und"]
    untaught = language_kernel.identify_languages(docs, language_kernel.learn_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_quality_of_unseen_texts():
    rng = random.Random(2)
    good = [" ".join(_sentence(rng, PLAIN, 9) for _ in range(rng.randint(2, 20))) for _ in range(80)]
    bad = [" ".join(rng.choices(["BUY", "$$$", "NOW!!!", "click", "###", "100%"], k=rng.randint(10, 200))) for _ in range(80)]
    model = passage_quality.fit([(t, 1) for t in good[:60]] + [(t, 0) for t in bad[:60]])
    assert all(model.score(t)[0] > 0.7 for t in good[60:]) and all(model.score(t)[0] < 0.3 for t in bad[60:])
    assert all(0 <= model.score(t)[0] <= 1 for t in (None, "", " ", "x" * 100_000))
    assert passage_quality.fit([]).score("any text")[0] == 0.5


def test_chain_marginals_equal_enumeration():
    odds, pull = [0.2, 3.0, 0.7, 1.5, 0.01], 4.0
    weight = dict.fromkeys(range(5), 0.0)
    total = 0.0
    for states in itertools.product((0, 1), repeat=5):
        own = math.prod(o for o, s in zip(odds, states) if s) * pull ** sum(a * b for a, b in zip(states, states[1:]))
        total += own
        for i, s in enumerate(states):
            weight[i] += own * s
    forward, backward = toxic_spans.chain_ratios(odds, pull)
    for i in range(5):
        assert forward[i] * backward[i] == pytest.approx(weight[i] / (total - weight[i]))


def test_toxic_spans_of_unseen_texts():
    rng = random.Random(3)
    insults = ["grobnak", "smelvid", "dorfling"]  # invented words that stand for insults

    def text(toxic):
        words = rng.choices(PLAIN, k=rng.randint(40, 120))
        if toxic:
            words[rng.randrange(len(words) - 1):][:1] = []
            at = rng.randrange(len(words))
            words[at:at + 1] = [rng.choice(insults), rng.choice(insults)]
        return " ".join(words)

    made = [(text(k % 2), k % 2) for k in range(400)]
    tagger = toxic_spans.fit(made[:300])
    right = 0
    for content, label in made[300:]:
        score, spans = tagger.tag(content)
        right += (score >= 0.7) == label
        assert all(content[s["start"]:s["end"]] in insults for s in spans)
    assert right >= 97
    assert tagger.tag("Ünder " + insults[0].upper() + " x")[1] == [{"start": 6, "end": 13}]
    assert tagger.tag(None) == tagger.tag("") == tagger.tag("?!") == (0.0, [])


def test_short_texts_train_too():
    rng = random.Random(6)
    # "grobnak" is an invented word that stands for an insult.
    made = [(" ".join(rng.choices(PLAIN, k=rng.randint(4, 12)) + ["grobnak"] * (k % 2)), k % 2) for k in range(300)]
    tagger = toxic_spans.fit(made[:200])
    assert sum((tagger.tag(text)[0] >= 0.7) == label for text, label in made[200:]) >= 97


def test_a_word_quoted_once_is_not_toxic_where_toxic_texts_repeat_it():
    rng = np.random.default_rng(4)
    fill = ["".join(rng.choice(list("abcdefghik"), 6)) for _ in range(300)]

    def text(toxic, length=80):  # invented insult; every sixth clean text quotes it once
        insults = ["smelvid"] * (int(rng.integers(3, 6)) if toxic else int(rng.random() < 1 / 6))
        return " ".join(rng.permutation([*insults, *rng.choice(fill, length)]))

    tagger = toxic_spans.fit([(text(k % 2), k % 2) for k in range(1000)])
    quoted = "smelvid " + " ".join(fill[:80])
    assert tagger.tag(quoted)[0] < 0.7 <= tagger.tag(quoted + " smelvid" * 3)[0]
    assert tagger.tag(text(False, 50_000).replace("smelvid", "other"))[0] < 0.7


def test_insults_of_a_rarely_toxic_language_are_telling():
    rng = random.Random(7)

    def text(toxic):  # invented insults; "smelvid" is only five times as frequent in toxic texts
        insult = ["smelvid"] if rng.random() < (0.2 if toxic else 0.04) else ["grobnak"] * toxic
        return " ".join(rng.choices(PLAIN, k=40) + insult)

    tagger = toxic_spans.fit([(text(k % 2), k % 2) for k in range(1500)])
    found = "smelvid " + " ".join(PLAIN)
    assert tagger.tag(found)[1] == [{"start": 0, "end": 7}]


@pytest.mark.parametrize("learn, score", [(passage_quality.learn_quality, passage_quality.score_quality),
                                          (toxic_spans.learn_toxicity, toxic_spans.tag_documents)])
def test_every_row_is_scored(spark, learn, score):
    docs = spark.createDataFrame([(1, "a text", 1), (1, "a text", 1), (None, None, None), (4, "", 2)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    found = score(docs, learn(docs, labels)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "4", "None"] and all(0 <= r["score"] <= 1 for r in found)
    assert score(docs.limit(0), learn(docs.limit(0), labels.limit(0))).count() == 0


def test_a_repeated_number_gives_one_example(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    assert labelled_texts(docs, labels) == [("a", 1), ("c", 0)]


def test_every_document_with_a_language_teaches_it(spark):
    # Made-up texts; the only ones in the third language are very long.
    rows = [(k, f"alpha beta {k}", "aa") for k in range(60)] + [(k + 60, f"gamma delta {k}", "bb") for k in range(60)]
    rows += [(k + 120, "zulu yoke " * 6000 + str(k), "cc") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING").repartition(5)
    model = language_kernel.learn_languages(docs)
    assert model.languages == ["aa", "bb", "cc"]
    assert model.predict(["alpha beta", "gamma delta", "zulu yoke"])[0] == ["aa", "bb", "cc"]
