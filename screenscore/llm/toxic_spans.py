"""Toxic span tagging with a linear-chain conditional random field.

Tokens are runs of letters and digits, lower-cased in ASCII, and have one of two
states.  A token's evidence is the sum of learned weights of its whole form and of
its first four to seven bytes, so unseen endings of a known stem still count.

Only whole documents carry labels.  The tokens to learn from are therefore
labelled first: a token of a toxic text is toxic if one of its forms occurs
in toxic texts significantly more often than in others.

Clean texts may quote one such word where toxic ones repeat them.  A document's score therefore adds up the
evidence of its most toxic tokens; their number is fixed, so long texts don't score higher for being long.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_rows import map_texts
from .samples import labelled_texts
from .text_arrays import NON_LETTERS, span_hashes, text_bytes, word_spans

_PREFIXES = (4, 5, 6, 7)
_BITS = 20
_WINDOW = 32
#: Tokens whose evidence makes up a document's score.
_COUNTED = 4
#: Share of toxic texts that scores assume; the share in a training sample depends on how it was drawn.
_SHARE = 0.2


def _lower(text: str | None) -> np.ndarray:
    return np.frombuffer(text_bytes(text).tobytes().lower(), dtype=np.uint8)


def token_forms(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the tokens, and a row of hashed forms for each."""
    data = _lower(text)
    starts, ends = word_spans(data, NON_LETTERS)
    forms = [span_hashes(data, starts, ends)]
    for size in _PREFIXES:
        cut = np.minimum(starts + size, ends)
        forms.append(span_hashes(data, starts, cut) * np.uint64(2 * size + 1))
    return starts, ends, (np.stack(forms, axis=1) >> np.uint64(64 - _BITS)).astype(np.int64)


def chain_ratios(odds: list, pull: float) -> tuple[list, list]:
    """Forward and backward ratios of toxic to clean along a chain of tokens.

    ``odds`` are the tokens' own odds, as numbers or as arrays of equal shape;
    ``pull`` multiplies the odds of two neighbours both being toxic.  The
    product of a token's two ratios is its marginal odds given the whole chain.
    """
    forward, ratio = [], 0.0
    for own in odds:
        ratio = own * (1 + pull * ratio) / (1 + ratio)
        forward.append(ratio)
    backward, ratio = [], 1.0
    for own in reversed(odds):
        backward.append(ratio)
        ratio = (1 + pull * own * ratio) / (1 + own * ratio)
    return forward, backward[::-1]


@dataclass
class SpanTagger:
    """Evidence of each hashed form, of any token and of a toxic neighbour; scale of the documents' scores."""

    weights: np.ndarray
    bias: float = -10.0
    pull: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)

    def odds(self, forms: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[forms].sum(axis=-1) + self.bias, -30, 30))

    def marginals(self, forms: np.ndarray) -> np.ndarray:
        """Odds of each token of one text being toxic, given the whole text."""
        return np.multiply(*chain_ratios(self.odds(forms).tolist(), math.exp(self.pull)))

    def score(self, odds: np.ndarray) -> float:
        """Score of a text (0 to 1) from the marginal odds of its tokens."""
        slope, shift = self.scale
        return float(1 / (1 + np.exp(-np.clip(slope * _evidence(odds) + shift, -30, 30))))

    def tag(self, text: str | None) -> tuple[float, list[dict[str, int]]]:
        """Score of the text and the character offsets of its toxic tokens, those likelier toxic than not."""
        starts, ends, forms = token_forms(text)
        if not len(starts):
            return 0.0, []
        odds = self.marginals(forms)
        toxic = np.flatnonzero(odds >= 1)
        spans = []
        if len(toxic):
            letters = np.cumsum((text_bytes(text) & 0xC0) != 0x80)
            spans = [{"start": int(letters[starts[i]]) - 1, "end": int(letters[ends[i] - 1])} for i in toxic]
        return self.score(odds), spans


def _evidence(odds: np.ndarray) -> float:
    return float(np.log(np.sort(np.log1p(odds))[-_COUNTED:].sum()))


def _telling_forms(texts: list[np.ndarray], labels: np.ndarray, least: float = 25.0) -> np.ndarray:
    """Forms that toxic texts hold significantly more often than others, by a likelihood-ratio test.

    How many times more often doesn't matter: it is less for words of a language that has few toxic texts.
    """
    counts = [np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, labels) if y == k]), minlength=1 << _BITS)
              for k in (0, 1)]
    clean, toxic = counts[0] / np.sum(labels == 0), counts[1] / np.sum(labels == 1)
    both = (counts[0] + counts[1]) / len(labels)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (counts[1] * np.log(toxic / both) + np.where(counts[0], counts[0] * np.log(clean / both), 0))
    return (toxic > clean) & (ratio >= least)


def _windows(forms: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's tokens into windows of equal length; the last one overlaps its neighbour.

    A text shorter than a window is padded.  The third array tells tokens from padding.
    """
    missing = max(0, _WINDOW - len(forms))
    real = np.arange(len(forms) + missing) < len(forms)
    forms, toxic = np.pad(forms, ((0, missing), (0, 0))), np.pad(toxic, (0, missing))
    firsts = [*range(0, len(forms) - _WINDOW, _WINDOW), len(forms) - _WINDOW]
    return tuple(np.stack([values[i:i + _WINDOW] for i in firsts]) for values in (forms, toxic, real))


def fit(examples: list[tuple[str, int]], steps: int = 300, rate: float = 0.3) -> SpanTagger:
    """Fit on (text, label) pairs by maximum likelihood; without examples of both labels nothing is toxic."""
    labels = np.array([int(y) for _, y in examples])
    tagger = SpanTagger(np.zeros(1 << _BITS))
    if len(set(labels)) < 2:
        return tagger
    texts = [token_forms(t)[2] for t, _ in examples]
    # All texts count here: a language with few toxic ones can't spare any.
    telling = _telling_forms(texts, labels)
    seen = [k for k in range(len(texts)) if k % 5] if len(set(labels[::5])) == 2 else list(range(len(texts)))
    unseen, texts, labels = [(t, y) for t, y in zip(texts[::5], labels[::5]) if len(t)], [texts[k] for k in seen], labels[seen]
    cut = [_windows(forms, telling[forms].any(axis=1) & bool(y)) for forms, y in zip(texts, labels) if len(forms)]
    if not cut:
        return tagger
    windows, truth, real = (np.concatenate(x) for x in zip(*cut))
    random = np.random.default_rng(5)
    toxic, others = np.flatnonzero(truth.any(axis=1)), np.flatnonzero(~truth.any(axis=1))
    squares = np.full(1 << _BITS, 1e-4)
    for _ in range(steps if len(toxic) else 0):
        picked = np.concatenate([random.choice(some, n) for some, n in ((toxic, 128), (others, 384)) if len(some)])
        forms, marks = windows[picked], truth[picked].T.astype(float)
        # Odds of zero make padding clean for certain, so it neither teaches anything nor changes its neighbours.
        odds, pull = list((tagger.odds(forms) * real[picked]).T), math.exp(tagger.pull)
        forward, backward = (np.stack(np.broadcast_arrays(*ratios)) for ratios in chain_ratios(odds, pull))
        chance = forward * backward / (1 + forward * backward)
        before, after = forward[:-1], np.array(odds[1:]) * backward[1:]
        both = before * pull * after / (1 + before + after + before * pull * after)
        error = ((marks - chance) / len(picked)).T
        slope = np.bincount(forms.ravel(), np.repeat(error.ravel(), forms.shape[2]), 1 << _BITS)
        squares += slope * slope
        tagger.weights += rate * slope / np.sqrt(squares)
        tagger.bias += rate * float(error.sum())
        tagger.pull += rate * float((marks[1:] * marks[:-1] - both).sum()) / len(picked)
    tagger.scale = _scale([_evidence(tagger.marginals(t)) for t, _ in unseen], [y for _, y in unseen])
    return tagger


def _scale(evidence: list[float], labels: list[int], steps: int = 3000) -> tuple[float, float]:
    """Slope and shift that turn the evidence of texts left out of the fit into chances, at a share of ``_SHARE`` toxic texts."""
    x, truth = np.array(evidence), np.array(labels, dtype=float)
    if len(set(labels)) < 2:
        return 1.0, 0.0
    share = np.where(truth == 1, _SHARE / truth.sum(), (1 - _SHARE) / (1 - truth).sum())
    centre, spread = x.mean(), x.std() + 1e-6
    x, slope, shift = (x - centre) / spread, 1.0, 0.0
    for _ in range(steps):
        error = share * (truth - 1 / (1 + np.exp(-(slope * x + shift))))
        slope, shift = slope + 2 * float(error @ x), shift + 2 * float(error.sum())
    return max(slope, 0.0) / spread, shift - slope * centre / spread


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> SpanTagger:
    """Fit on about ``per_label`` documents of each value of ``labels.toxic``."""
    return fit(labelled_texts(documents, labels.select("doc_id", F.col("toxic").alias("label")), per_label=per_label))


def tag_documents(documents: DataFrame, model: SpanTagger) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and the toxic ``spans`` of every row.

    A text that is null, empty or without letters and digits scores 0.  Repeated rows are tagged each.
    """
    return map_texts(documents, {"doc_id": F.col("doc_id")}, F.col("text"), lambda: model.tag,
                     "score double, spans array<struct<start: int, end: int>>")
