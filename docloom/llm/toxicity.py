"""Score texts for toxicity with a sparse logistic regression.

The features of a text are its distinct words, neighbouring word pairs and pairs with one
word between them, hashed to ``2**BITS`` numbers. The weights are learnt by FTRL-proximal:
each coordinate has its own learning rate, and its L1 penalty leaves all but the telling
features at zero, so a model is a few hundred numbers that every task can hold.

The model learns from a bounded sample of labelled documents (``EXAMPLES``); every document
is scored over its whole text. Null and empty texts get the score of a text without telling
words. Without any labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docloom.llm.labelled import training_rows

BITS = 22
#: Labelled documents that a model learns from, at most.
EXAMPLES = 10_000
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 8.0, 0.01
EPOCHS = 4
#: ASCII letters in lower case, other ASCII characters but digits as blanks.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: bytes) -> np.ndarray:
    """Numbers of the word n-grams and skip-grams of a UTF-8 text, with repeats."""
    words = text.translate(PLAIN).split()
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.concatenate([one * _PAIR, (one[:-1] * _PAIR ^ one[1:]) * _SKIP, (one[:-2] * _SKIP ^ one[2:]) * _PAIR])
    return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class Model:
    """Non-zero weights by feature number, and the constant."""

    numbers: np.ndarray
    weights: np.ndarray
    constant: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(2**BITS, np.float32)
        weights[self.numbers] = self.weights
        return weights


def _weight(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _learn(examples: list[tuple[np.ndarray, int]]) -> Iterator[tuple[int, float]]:
    """(feature, weight) of the non-zero weights; the constant has number -1. Its penalty is 0."""
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    penalty = np.full(2**BITS + 1, L1)
    penalty[-1] = 0.0
    for _ in range(EPOCHS):
        for at, label in examples:
            w = _weight(z[at], n[at], penalty[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - step * w
            n[at] += g * g
    w = _weight(z, n, penalty)
    kept = np.flatnonzero(w[:-1])
    yield from zip(kept.tolist(), w[kept].tolist())
    yield -1, float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Learn from ``labels.toxic``. Texts become features in parallel; one task learns from the bounded sample."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(t)).astype(np.int32) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["key"], pa.array(found, pa.list_(pa.int32())), batch["label"]], ["key", "at", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b["key"].to_pylist(), (np.append(a.values.to_numpy(), 2**BITS) for a in b["at"]), b["label"].to_pylist())]
        rows.sort(key=lambda r: (r[0], len(r[1])))
        numbers, weights = zip(*_learn([r[1:] for r in rows]))
        yield pa.record_batch([pa.array(numbers, pa.int64()), pa.array(weights, pa.float64())], ["number", "weight"])

    rows = training_rows(docs, labels, "toxic", examples).mapInArrow(extract, "key long, at array<int>, label int")
    learnt = rows.repartition(1).mapInArrow(learn, "number long, weight double").toPandas()
    constant = learnt["number"] < 0
    return Model(learnt["number"][~constant].to_numpy(), learnt["weight"][~constant].to_numpy(), float(learnt["weight"][constant].sum()))


def _scores(texts: pa.Array, constant: float, weights: np.ndarray) -> np.ndarray:
    sums = np.full(len(texts), constant)
    for i, text in enumerate(texts.cast(pa.binary())):
        at = features(text.as_py() or b"")
        sums[i] += weights[np.unique(at[weights[at] != 0])].sum()
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is more toxic) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast((model.numbers, model.weights, model.constant))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        weights = model.dense()
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(_scores(batch["text"], model.constant, weights))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def accepted(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.numbers, model.weights, model.constant))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        weights = model.dense()
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model.constant, weights) < limit))

    return docs.mapInArrow(run, docs.schema)
