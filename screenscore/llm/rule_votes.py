"""Quality filtering by weak supervision.

Eight rules look at simple measures of a text.  Each votes good, bad or abstains.
How far each rule can be trusted is not set by hand: expectation-maximisation
estimates it from how the rules agree over all texts.  A text is kept by the
posterior probability that it is good, so one mistaken rule does not remove it.

Only the counts of each pattern of votes reach the driver: at most three to
the power of the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_rows import map_texts
from .text_arrays import byte_set, shingle_hashes, span_hashes, text_bytes, word_spans

WINDOW = 8
_SYMBOLS = byte_set(b"#*$%&|<>")
_UPPER = byte_set(range(65, 91))
_ENDINGS = byte_set(b".!?\"')")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_upper long, n_distinct long, n_shouts long, n_stops long")


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more, every occurrence included."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text: words, their code points, symbols, lines seen before, words in
    repeated runs of eight, upper-case letters, different words, ``!`` and words ending a sentence.

    A null or blank text measures zero words.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return (0, 0, int(_SYMBOLS[data].sum()), 0, 0, 0, 0, 0, 0)
    words = span_hashes(data, starts, ends)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    covered = np.zeros(len(words) + 1, dtype=int)
    runs = np.flatnonzero(_repeated(shingle_hashes(words, WINDOW)))
    np.add.at(covered, runs, 1)
    np.add.at(covered, runs + WINDOW, -1)
    return (len(words), int((points[ends] - points[starts]).sum()), int(_SYMBOLS[data].sum()),
            len(lines) - len(np.unique(lines)), int((np.cumsum(covered) > 0).sum()), int(_UPPER[data].sum()),
            len(np.unique(words)), int((data == 33).sum()), int(_ENDINGS[data[ends - 1]].sum()))


def votes() -> dict[str, Column]:
    """The rules, as columns over the measures: 1 good, -1 bad, 0 abstains.

    The lack of one defect does not make a text good, so a rule that looks for
    a defect only votes bad.  ``prose`` votes good for texts built like running sentences.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    length, stops = F.col("word_chars") / words, F.col("n_stops") / words
    variety = F.col("n_distinct") / F.sqrt(words)
    defects = {
        "word_length": ~length.between(2, 12),
        "symbols": F.col("n_symbols") > 0.1 * words,
        "repeated_lines": F.col("n_dup_lines") > 0.05 * words,
        "repeated_runs": F.col("n_repeat_words") > 0.3 * words,
        "capitals": F.col("n_upper") > 0.3 * F.col("word_chars"),
        "variety": variety < 2,
        "shouts": F.col("n_shouts") > 0.2 * words,
    }
    prose = length.between(3, 10) & (variety > 3) & stops.between(0.02, 0.4) & (F.col("n_symbols") < 0.05 * words)
    spoken = F.col("n_words") > 0
    return {name: F.when(spoken & bad, -1).otherwise(0) for name, bad in defects.items()} | {
        "prose": F.when(spoken & prose, 1).otherwise(0)}


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weight of each rule's vote: the log-odds that the rule is right when it votes.

    ``patterns`` holds one row of votes for each pattern, ``counts`` how many
    texts have it.  Good and bad texts count as equally likely before any vote,
    and the belief that a rule is right nine times in ten weighs as much as all texts it votes
    on; otherwise the accuracy of a rule that mostly votes alone would be arbitrary.
    """
    good, bad = (patterns == 1).astype(float), (patterns == -1).astype(float)
    weights = np.full(patterns.shape[1], np.log(9.0))
    for _ in range(rounds):
        posterior = 1 / (1 + np.exp(-np.clip(patterns @ weights, -50, 50)))
        right = (counts * posterior) @ good + (counts * (1 - posterior)) @ bad
        voted = counts @ (good + bad)
        accuracy = (right + 0.9 * voted + 0.9) / (2 * voted + 1)
        weights = np.log(accuracy / (1 - accuracy))
    return weights


def judge(measured: DataFrame) -> DataFrame:
    """Measured texts with ``quality``, the posterior probability of a good text.

    A text without votes, such as a blank one, gets 0.5.
    """
    rules = votes()
    counted = measured.groupBy(*[rule.alias(name) for name, rule in rules.items()]).count().collect()
    if not counted:
        return measured.withColumn("quality", F.lit(None).cast("double"))
    table = np.array([tuple(r) for r in counted], dtype=float)
    weights = fit_accuracies(table[:, :-1], table[:, -1])
    odds = F.lit(0.0)
    for rule, weight in zip(rules.values(), weights.tolist()):
        odds = odds + rule * weight
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds)))


def measure_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every row."""
    return map_texts(documents, {"doc_id": F.col("doc_id")}, F.col("text"), lambda: measure, MEASURES)
