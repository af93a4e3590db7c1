"""A text-quality classifier: a linear support-vector machine over Naive Bayes features.

The features of a text say which n-grams occur in it: hashed words, and runs of up to three word
shapes (letter case, digits, punctuation, symbols, and whether a word repeats the one before). Each
indicator is scaled by its log-count ratio between the two classes, as Naive Bayes would weigh it.
Dual coordinate descent then fits a linear model to the hinge loss. A logistic curve, fitted to
examples that the model did not see, turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from furrow.llm.batches import text_slices, texts_of
from furrow.llm.ngrams import Words

DIMENSIONS = 1 << 20
SHAPE_NGRAM = 3
SLICE = 2 << 20  # bytes of text whose features are computed at once


def _shape_bits() -> np.ndarray:
    bits = np.full(256, 16, np.uint8)  # other symbols
    bits[list(b"\t\n\v\f\r ")] = 0
    bits[ord("a"):ord("z") + 1] = 1
    bits[ord("A"):ord("Z") + 1] = 2
    bits[ord("0"):ord("9") + 1] = 4
    bits[list(b".,;:'\"()-")] = 8
    bits[128:] = 32
    return bits


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, text after text, and how many each has."""
    words = Words(texts)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    shapes = np.bitwise_or.reduceat(_shape_bits()[words.data], words.starts).astype(np.uint64)
    repeats = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1]))
    shapes |= repeats.astype(np.uint64) << np.uint64(6)
    found = [words.ngrams(n, shapes + np.uint64(1000 * n)) for n in range(1, SHAPE_NGRAM + 1)] + [words.ngrams(1)]
    keys = np.unique(np.concatenate([rows * DIMENSIONS + (h % np.uint64(DIMENSIONS)).astype(np.int64) for h, rows in found]))
    return keys % DIMENSIONS, np.bincount(keys // DIMENSIONS, minlength=len(texts))


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=float)])
        ends = np.cumsum(counts)
        # a long text has more features; its margin is put on the scale of the others
        return (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*features(texts)) + self.shift, -30, 30)))


def fit(examples: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fit a model to the features of labelled texts (labels 0 or 1). With one class alone, every text gets
    that class's score of almost 0 or 1."""
    labels = np.asarray(labels, int)
    if len({*labels.tolist()}) < 2:
        return QualityModel(np.zeros(DIMENSIONS, np.float32), 0.0, 1.0, 5.0 if labels.sum() or not len(labels) else -5.0)
    rng = np.random.default_rng(seed)
    held = np.zeros(len(labels), bool)
    for kind in (0, 1):
        mine = rng.permutation(np.flatnonzero(labels == kind))
        held[mine[:len(mine) // 5]] = True
    counts = np.ones((2, DIMENSIONS))
    for i in np.flatnonzero(~held):
        counts[labels[i], examples[i]] += 1
    totals = np.array([(labels[~held] == k).sum() + 2 for k in (0, 1)])
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    # dual coordinate descent; classes weigh the same whatever their numbers
    train, weights, bias = np.flatnonzero(~held), np.zeros(DIMENSIONS), 0.0
    signs, scales = 2 * labels - 1, 1 / np.sqrt(np.maximum([len(x) for x in examples], 1))
    values = {i: ratio[examples[i]] * scales[i] for i in train}
    norms = {i: v @ v + 1 for i, v in values.items()}
    limit, dual = cost * len(train) / (2 * np.array([max(1, (labels[train] == k).sum()) for k in (0, 1)])), np.zeros(len(labels))
    for _ in range(epochs):
        for i in rng.permutation(train):
            gradient = signs[i] * (weights[examples[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0), limit[labels[i]])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weights[examples[i]] += step * values[i]
                bias, dual[i] = bias + step, new
    model = QualityModel((weights * ratio).astype(np.float32), bias, 1.0, 0.0)
    unseen = np.flatnonzero(held) if len({*labels[held].tolist()}) == 2 else train
    margins = model.margins(np.concatenate([examples[i] for i in unseen]), np.array([len(examples[i]) for i in unseen]))
    return QualityModel(model.weights, bias, *_logistic(margins, labels[unseen]))


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve; both classes weigh the same, and targets stay off 0 and 1."""
    ones, zeros = max(1, labels.sum()), max(1, (1 - labels).sum())
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    share = np.where(labels == 1, 0.5 / ones, 0.5 / zeros)
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (share * (target - p)) - 1e-4 * at)
        at = at + np.clip(step, -2, 2)
    return float(max(at[0], 0.01)), float(at[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> QualityModel:
    """Fit a model to a sample of labelled documents: ``docs`` (doc_id, text) and ``labels`` (doc_id,
    quality 0 or 1).

    At most ``per_class`` documents of each class are used, chosen by a hash of their id; the driver gets
    their feature numbers alone. Rows with a null id or label are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality")).where(
        "labelled IS NOT NULL AND quality IN (0, 1)").dropDuplicates(["labelled"])
    order = [F.xxhash64("labelled"), "labelled"]
    chosen = known.where("quality = 0").orderBy(*order).limit(per_class).unionAll(
        known.where("quality = 1").orderBy(*order).limit(per_class))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            found, counts = features(texts_of(batch))
            parts = np.split(found.astype("<u4"), np.cumsum(counts)[:-1])
            yield pa.record_batch([batch.column("labelled").cast(pa.int64()), batch.column("quality"),
                                   pa.array([p.tobytes() for p in parts], pa.binary())], names=["labelled", "quality", "found"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
            .select("labelled", "quality", "text").mapInArrow(encoded, "labelled long, quality int, found binary").collect())
    rows.sort(key=lambda r: (r["labelled"], bytes(r["found"])))
    return fit([np.frombuffer(r["found"], "<u4").astype(np.int64) for r in rows], np.array([r["quality"] for r in rows]))


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add each text's score from 0 to 1. A null or empty text is scored too: it has no features.

    All rows and other columns stay; an existing column ``name`` is replaced."""
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields]).add(name, DoubleType())
    arrow = to_arrow_schema(schema)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=SLICE):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(texts_of(batch)))], schema=arrow)

    return docs.mapInArrow(scored, schema)
