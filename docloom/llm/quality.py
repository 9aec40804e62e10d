"""Score documents for quality with a linear-chain conditional random field over their lines.

Every line is good or bad. A line's own shape (shares of capitals, symbols, digits, repeated
words and so on) and that of its neighbours speak for one or the other, and a learnt weight
holds neighbouring lines to the same state. Forward and backward passes give each line's
probability of being good; the score of a document is their mean, weighted by line length.

The weights are learnt from a bounded sample of labelled documents (``EXAMPLES``), whose lines
all take the document's label. Every document is scored over its whole text. Null and empty
texts are scored as one empty line. Without any labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docloom.llm.labelled import training_rows

#: Labelled documents that the weights are learnt from, at most.
EXAMPLES = 5_000
STEPS, RATE, PENALTY = 120, 0.1, 1e-4
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
BREAKS = b"|!"
#: ASCII marks other than those of plain sentences.
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"-()?")
#: A share falls in one of the ranges between these limits.
LIMITS = np.array([0.01, 0.03, 0.06, 0.12, 0.25, 0.4, 0.55, 0.7, 0.85])
SHARES = 7


def _shape(line: bytes) -> tuple[float, ...]:
    words = line.split()
    n, w = max(1, len(line)), max(1, len(words))
    without = lambda chars: (len(line) - len(line.translate(None, chars))) / n
    return (len(line), without(CAPITALS), without(SYMBOLS), without(DIGITS), min(1.0, (len(line) - len(line.translate(None, BREAKS))) / w), 1 - len(set(words)) / w, min(1.0, len(line) / w / 20), min(1.0, w / 100))


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of the texts, and the number of lines of each text."""
    split = [text.split(b"\n") for text in texts]
    counts = np.array([len(lines) for lines in split], np.int64)
    shapes = np.array([_shape(line) for lines in split for line in lines], np.float32).reshape(-1, SHARES + 1)
    shares = shapes[:, 1:]
    first = np.zeros(len(shares), bool)
    first[np.cumsum(counts)[:-1]] = True
    first[:1] = True
    last = np.roll(first, -1)
    before = np.where(first[:, None], shares, np.roll(shares, 1, 0))
    after = np.where(last[:, None], shares, np.roll(shares, -1, 0))
    own = np.zeros((len(shares), SHARES, len(LIMITS) + 1), np.float32)
    np.put_along_axis(own, np.digitize(shares, LIMITS)[:, :, None], 1.0, 2)
    return np.hstack([own.reshape(len(shares), -1), before, after, np.ones((len(shares), 1), np.float32)]), shapes[:, 0], counts


def _pass_on(odds: np.ndarray, stay: float) -> np.ndarray:
    """Log odds that a line's neighbour inherits, if staying in a state weighs ``stay``."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def marginals(odds: np.ndarray, counts: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of every line being good given its text, and those passed on from before and after.

    The texts are walked line by line together, longest first, so a step serves all texts that have the line.
    """
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    before, after = np.zeros(len(odds)), np.zeros(len(odds))
    having = [starts[: np.searchsorted(-sizes, -k, side="left")] + k for k in range(1, int(sizes[0]))] if len(sizes) else []
    for at in having:
        before[at] = _pass_on(odds[at - 1] + before[at - 1], stay)
    for at in reversed(having):
        after[at - 1] = _pass_on(odds[at] + after[at], stay)
    return odds + before + after, before, after


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _learn(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Weights of the features and, last, of staying in a state, by gradient ascent on the likelihood."""
    x, _, counts = line_features(texts)
    good = np.repeat(labels, counts)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(counts) - 1] = False
    at = np.flatnonzero(inner)
    weights, mean, spread = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        odds = x @ weights[:-1]
        both, before, after = marginals(odds, counts, weights[-1])
        left, right = (odds + before)[at], (odds + after)[at + 1]
        same = np.logaddexp(left + right, 0) + weights[-1]
        staying = _chance(same - np.logaddexp(left, right))
        slope = np.append(x.T @ (good - _chance(both)), (1 - staying).sum()) / len(x) - PENALTY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> np.ndarray:
    """Learn the weights from ``labels.quality``; one task learns from the bounded sample."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(r for b in batches for r in zip(b["key"].to_pylist(), b["text"].cast(pa.binary()).to_pylist(), b["label"].to_pylist()))
        if rows:
            weights = _learn([r[1] for r in rows], np.array([r[2] for r in rows], float))
            yield pa.record_batch([pa.array([weights.tolist()], pa.list_(pa.float64()))], ["weights"])

    learnt = training_rows(docs, labels, "quality", examples).repartition(1).mapInArrow(learn, "weights array<double>").collect()
    return np.array(learnt[0]["weights"]) if learnt else np.zeros(SHARES * (len(LIMITS) + 3) + 2)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every document."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for at in range(0, batch.num_rows, 512):
                texts = [t or b"" for t in batch["text"][at : at + 512].cast(pa.binary()).to_pylist()]
                x, lengths, counts = line_features(texts)
                odds, _, _ = marginals(x @ weights[:-1], counts, weights[-1])
                starts = np.cumsum(counts) - counts
                heavy = lengths + 1.0
                scores[at : at + 512] = np.add.reduceat(_chance(odds) * heavy, starts) / np.add.reduceat(heavy, starts)
            yield pa.record_batch([batch["doc_id"], pa.array(np.clip(scores, 0.0, 1.0))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score_batches, f"doc_id {kind}, score double")
