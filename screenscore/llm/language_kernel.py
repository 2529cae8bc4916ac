"""Language identification with a string kernel.

A text is the set of byte n-grams (one to four bytes, hashed) that occur in
it.  The kernel of two texts is the number of n-grams both hold, divided by
the geometric mean of their set sizes.  Ridge regression in this kernel's
Nystroem space, one target per language, gives the classifier.  As the kernel
is an inner product of scaled presence vectors, the landmarks fold into one
matrix of n-grams by languages, and a block of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_arrays import text_bytes

GRAMS = 1 << 14
UNDETERMINED = "und"
#: Characters from which on a low score means an unknown language, not too little text.
LONG = 300
_BLOCK = 256


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: its n-gram set as zeros and ones, scaled to length one."""
    rows = np.zeros((len(texts), GRAMS), dtype=np.float32)
    for row, text in zip(rows, texts):
        data = text_bytes((text or "").lower()).astype(np.uint32)
        code = np.zeros(len(data), dtype=np.uint32)
        for size in range(1, 5):
            code = code[:len(data) - size + 1] * np.uint32(257) + data[size - 1:] + np.uint32(1)
            row[(code * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Learned languages and the weight of each n-gram for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 where no letter occurs."""
        names, scores = [], []
        for at in range(0, len(texts), _BLOCK):
            block = texts[at:at + _BLOCK]
            outputs = presence(block) @ self.weights
            for text, values in zip(block, outputs):
                known = len(values) and any(map(str.isalpha, text or ""))
                names.append(self.languages[int(values.argmax())] if known else UNDETERMINED)
                scores.append(float(np.clip(values.max(), 0, 1)) if known else 0.0)
        return names, scores


def _kernel_space(centres: np.ndarray) -> np.ndarray:
    """The matrix that takes presence vectors into the Nystroem space of the landmarks."""
    values, vectors = np.linalg.eigh((centres @ centres.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    return centres.T @ (vectors[:, used] / np.sqrt(values[used])).astype(np.float32)


def _sums(texts: list[str], to_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Products of the texts' points in that space, added up, and the sum of the points."""
    points = (presence(texts) @ to_space).astype(np.float64)
    return points.T @ points, points.sum(axis=0)


def _solve(languages: list[str], to_space: np.ndarray, gram: np.ndarray, target: np.ndarray, ridge: float) -> LanguageModel:
    weights = np.linalg.solve(gram + ridge * np.eye(len(gram)), target)
    return LanguageModel(languages, (to_space @ weights).astype(np.float32))


def fit(examples: list[tuple[str, str]], landmarks: int = 400, ridge: float = 0.1) -> LanguageModel:
    """Fit one ridge regression per language on (text, language) pairs.

    The landmarks are evenly spaced examples of each language.  Without
    examples the model knows no language and every text is undetermined.
    """
    examples = [(t, g) for t, g in examples if any(map(str.isalpha, t or ""))]
    languages = sorted({g for _, g in examples})
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), dtype=np.float32))
    by_language = [[t for t, g in examples if g == name] for name in languages]
    each = max(1, landmarks // len(languages))
    to_space = _kernel_space(presence([t for texts in by_language for t in texts[::max(1, len(texts) // each)][:each]]))
    size = to_space.shape[1]
    gram, target = np.zeros((size, size)), np.zeros((size, len(languages)))
    for k, texts in enumerate(by_language):
        for at in range(0, len(texts), _BLOCK):
            products, points = _sums(texts[at:at + _BLOCK], to_space)
            gram += products / len(texts)
            target[:, k] += points / len(texts)
    return _solve(languages, to_space, gram, target, ridge)


def _add_tables(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v, dtype=np.float64) for v in table.column("sums").to_pylist())
    return pa.table({"row": table.column("row")[:1], "sums": pa.array([total.tobytes()], pa.binary())})


def learn_languages(documents: DataFrame, landmarks: int = 400, ridge: float = 0.1) -> LanguageModel:
    """Fit on every document that has a ``lang`` and a letter.

    Only the landmarks, which span the kernel's space, are picked by hash.  Tasks add up what
    their texts contribute to the regression, so the driver gets sums whose size doesn't depend on the documents.
    """
    taught = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in taught.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return fit([])
    each = max(1, landmarks // len(languages))
    nearest = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    share = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, 4 * each / counts[name]))]), F.col("lang"))
    few = (taught.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) <= share * (1 << 30))
           .select("lang", F.substring("text", 1, 50_000).alias("text")))
    picked = few.distinct().withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= each).select("text", "lang", "n").collect()
    if not picked:
        picked = taught.select(F.substring("text", 1, 50_000).alias("text"), "lang").limit(each).collect()
    centres = presence([r["text"] for r in sorted(picked, key=lambda r: (r["lang"], r["text"]))])
    to_space = _kernel_space(centres)
    size = to_space.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + len(languages)))
        for batch in batches:
            texts, names = np.array(batch.column(0).to_pylist(), dtype=object), np.array(batch.column(1).to_pylist(), dtype=object)
            for k, name in enumerate(languages):
                own = texts[names == name]
                for at in range(0, len(own), _BLOCK):
                    products, points = _sums(list(own[at:at + _BLOCK]), to_space)
                    sums[:, :size] += products / counts[name]
                    sums[:, size + k] += points / counts[name]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([row.tobytes() for row in sums], pa.binary())],
                                         names=["row", "sums"])

    parts = taught.select("text", "lang").mapInArrow(add_up, "row INT, sums BINARY")
    rows = parts.groupBy("row").applyInArrow(_add_tables, "row INT, sums BINARY").collect()
    total = np.stack([np.frombuffer(r["sums"], dtype=np.float64) for r in sorted(rows, key=lambda r: r["row"])])
    return _solve(languages, to_space, total[:, :size], total[:, size:], ridge)


def learn_with_limit(documents: DataFrame) -> tuple[LanguageModel, float]:
    """A model, and the score under which a text of ``LONG`` characters or more is in none of its languages.

    The limit lies a tenth below the lowest score of right answers on the quarter of the documents, by the
    hash of their text, that the fit leaves out.  Fewer than 100 such answers are too few to tell, and the limit is 0.
    """
    left_out = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(4)) == 0
    model = learn_languages(documents.where(~left_out))
    tried = documents.where(left_out & F.col("lang").isNotNull() & (F.length("text") >= LONG)).select("text", "lang")
    right = identify_languages(tried, model).where(F.col("lang") == F.col("lang_pred"))
    n, lowest = right.agg(F.count(F.lit(1)), F.min("lang_score")).first()
    return model, 0.9 * lowest if n >= 100 else 0.0


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with two more columns, ``lang_pred`` and ``lang_score``.

    A text that is null, empty or without a letter gets ``und`` and score 0.
    Columns of those names are replaced; all others, and repeated rows, stay as they are.
    """
    rows = documents.drop("lang_pred", "lang_score")
    text_at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column(text_at).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = rows.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)
