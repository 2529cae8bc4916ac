"""Text measures against plain Python, and the verdicts of the rules."""

import random
import re
from collections import Counter

from screenscore.llm.rule_votes import judge, measure, measure_documents


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python():
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "x", "é" * 9, "a\n\na\n a\na", "\x1c\x85\xa0 b", "one two " * 50, "# $ % < >", "emoji 🙂🙂 x\r\nx\r\nx"]
    texts += ["".join(rng.choices(["a", "b", "ü", " ", " ", "\n", "#", "\x0b", "　"], k=rng.randint(1, 300))) for _ in range(200)]
    for text in texts:
        assert measure(text)[:5] == _plain(text), repr(text)


def test_prose_is_kept_and_junk_is_not(spark):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("ner", "sto", "lit", "ra", "vend")]
    prose = [". ".join(" ".join(rng.sample(words, 9)) for _ in range(8)) + "." for _ in range(60)]
    junk = ["BUY NOW!!! $$$ %% " * 30, "same line again\n" * 40, "# | < > & * " * 40]
    rows = list(enumerate(prose + junk * 5)) + [(None, None), (500, "")]
    judged = judge(measure_documents(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    quality = {r["doc_id"]: r["quality"] for r in judged}
    assert all(quality[k] > 0.5 for k in range(60)) and all(quality[k] < 0.5 for k in range(60, 75))
    assert quality[None] == quality[500] == 0.5


def test_no_documents(spark):
    assert judge(measure_documents(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
