"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages of 40 words.  Every passage is encoded by its mix
of characters, word lengths and repetitions.  Only the whole text has a label; a gated
attention layer learns which passages decide it, and the score is taken
from the attention-weighted mean of the passage representations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_rows import map_texts
from .samples import labelled_texts
from .text_arrays import shingle_hashes, span_hashes, text_bytes, word_spans

PASSAGE_WORDS = 40
_KINDS = np.full(256, 7)
for _kind, _members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", "!?", "#*$%&|<>{}[]=_~^\\/@", ".,;:'\"()-", " \t\r")):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[128:] = 8
FEATURES = 9 + 7


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage; a text without words is one passage of zeros."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros((1, FEATURES))
    count = -(-len(starts) // PASSAGE_WORDS)
    of_word = np.arange(len(starts)) // PASSAGE_WORDS
    first = starts[::PASSAGE_WORDS]
    of_byte = np.repeat(np.arange(count), np.diff(first, append=len(data)))
    kinds = np.bincount(of_byte * 9 + _KINDS[data[first[0]:]], minlength=count * 9).reshape(count, 9)
    words = np.bincount(of_word, minlength=count)
    lengths = ends - starts
    hashes = span_hashes(data, starts, ends)
    again = np.append(False, hashes[1:] == hashes[:-1])

    def seen_before(values: np.ndarray, size: int) -> np.ndarray:
        repeated = np.ones(len(values), dtype=bool)
        repeated[np.unique(values, return_index=True)[1]] = False
        return np.bincount(of_word[:len(values)], weights=repeated, minlength=count)

    share = [np.bincount(of_word, weights=w, minlength=count)
             for w in (lengths / 10, lengths > 15, lengths < 4, again)]
    share += [seen_before(hashes, 1), seen_before(shingle_hashes(hashes, 3), 3)]
    return np.column_stack([kinds / kinds.sum(axis=1, keepdims=True), *[s / words for s in share],
                            np.log1p(words) / 4])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the output."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        """Every layer's values for bags of passages; bag k starts at row ``firsts[k]``."""
        p = self.parts
        bag = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(rows)))
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ p["encode"] + p["encode_bias"])
        value, gate = np.tanh(hidden @ p["value"]), _sigmoid(hidden @ p["gate"])
        raw = (value * gate) @ p["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, firsts)[bag])
        weight /= np.add.reduceat(weight, firsts)[bag]
        pooled = np.add.reduceat(hidden * weight[:, None], firsts)
        return {"bag": bag, "x": x, "hidden": hidden, "value": value, "gate": gate, "weight": weight,
                "pooled": pooled, "score": _sigmoid(pooled @ p["out"] + p["out_bias"])}

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability of good quality, and the number of the passage that weighed most."""
        found = self.forward(passages(text), np.zeros(1, dtype=int))
        return float(found["score"][0]), int(found["weight"].argmax())


def _gradients(p: dict[str, np.ndarray], f: dict[str, np.ndarray], firsts: np.ndarray, labels: np.ndarray) -> dict:
    error = (f["score"] - labels) / len(labels)
    pooled = np.outer(error, p["out"])[f["bag"]]
    to_weight = (f["hidden"] * pooled).sum(axis=1)
    to_raw = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, firsts)[f["bag"]])
    gated = np.outer(to_raw, p["attend"])
    to_value = gated * f["gate"] * (1 - f["value"] ** 2)
    to_gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["weight"][:, None] * pooled + to_value @ p["value"].T + to_gate @ p["gate"].T
    to_hidden *= 1 - f["hidden"] ** 2
    return {"out": f["pooled"].T @ error, "out_bias": error.sum(), "attend": (f["value"] * f["gate"]).T @ to_raw,
            "value": f["hidden"].T @ to_value, "gate": f["hidden"].T @ to_gate,
            "encode": f["x"].T @ to_hidden, "encode_bias": to_hidden.sum(axis=0)}


def fit(examples: list[tuple[str, int]], width: int = 16, steps: int = 500, batch: int = 128,
        rate: float = 0.01) -> AttentionModel:
    """Fit on (text, label) pairs with Adam, ``batch`` texts a step; without examples of both labels every score is 0.5."""
    random = np.random.default_rng(3)
    shapes = {"encode": (FEATURES, width), "encode_bias": width, "value": (width, width), "gate": (width, width),
              "attend": width, "out": width, "out_bias": ()}
    parts = {k: random.normal(0, 0.3, s) if np.prod(s) > width else np.zeros(s) for k, s in shapes.items()}
    parts["attend"] = random.normal(0, 0.3, width)
    labels = np.array([float(y) for _, y in examples])
    if len(set(labels)) < 2:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), parts)
    bags = [passages(t) for t, _ in examples]
    rows = np.concatenate(bags)
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, parts)
    parts["out"] = random.normal(0, 0.3, width)
    slow, fast = ({k: np.zeros_like(v) for k, v in parts.items()} for _ in range(2))
    for step in range(1, steps + 1):
        picked = random.integers(0, len(bags), batch)
        firsts = np.cumsum([0, *[len(bags[i]) for i in picked[:-1]]])
        layers = model.forward(np.concatenate([bags[i] for i in picked]), firsts)
        for k, g in _gradients(parts, layers, firsts, labels[picked]).items():
            g = g + 1e-4 * parts[k]
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.99 * fast[k] + 0.01 * g * g
            parts[k] = parts[k] - rate * slow[k] / (1 - 0.9 ** step) / (np.sqrt(fast[k] / (1 - 0.99 ** step)) + 1e-8)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> AttentionModel:
    """Fit on about ``per_label`` documents of each value of ``labels.quality``."""
    return fit(labelled_texts(documents, labels.select("doc_id", F.col("quality").alias("label")), per_label=per_label))


def with_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """The documents with all their columns and a ``quality_score``, which replaces a column of that name."""
    rows = documents.drop("quality_score")
    return map_texts(rows, {c: F.col(f"`{c}`") for c in rows.columns}, F.col("text"), lambda: lambda text: model.score(text)[:1],
                     "quality_score double")


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``decisive_passage`` of every row.

    A null, empty or blank text counts as one empty passage.  Repeated rows are scored each.
    """
    return map_texts(documents, {"doc_id": F.col("doc_id")}, F.col("text"), lambda: model.score,
                     "score double, decisive_passage int")
