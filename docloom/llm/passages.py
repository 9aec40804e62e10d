"""Remove passages that earlier documents already have.

A window is 13 consecutive words. A word goes if it lies in a window whose words also start somewhere in a
document with a smaller ``doc_id``.

Hashing all windows of a corpus would move every word through a shuffle. Instead, anchors of seven words are
hashed only at positions 1, 2 and 4 modulo 7. These form a difference cover: whatever the places of two equal
windows in their documents, some position is covered in both, and the anchor there lies within the window. So only
windows around an anchor that several documents share are extended to their full length and compared, by the
smallest document of each. Counts and minima are combined before they meet, and no pairs of documents are made.

Null texts have no words. Documents without a ``doc_id`` keep all words, as they have no place in the order. Rows with
equal ``doc_id`` are not earlier than one another. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.words import sequence_hashes, word_hashes

WINDOW, PERIOD = 13, 7
COVER = (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors of a text, from its word hashes."""
    found = sequence_hashes(hashes, ANCHOR)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(found)) % PERIOD])
    return found[at], at


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` from one of ``starts``."""
    edges = np.zeros(size + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:size] > 0


def _flat(ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
    """Rows (hash, doc_id) from an array of hashes for each document."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    hashes = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.record_batch([pa.array(hashes), ids.take(pa.array(rows))], ["hash", "doc_id"])


def _texts(batch: pa.RecordBatch, size: int = 256) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of a batch, with the words of each text."""
    for at in range(0, batch.num_rows, size):
        part = batch.slice(at, size)
        yield part, [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]


def _shared_by_documents(rows: DataFrame, at_least: str) -> DataFrame:
    """doc_id and its ``hashes`` that several documents have; ``at_least`` filters by ``first`` and ``last``."""
    # Both uses of the dealt rows need the same filter, or Spark deals them out twice.
    dealt = rows.filter("hash is not null and doc_id is not null").repartition("hash")
    span = dealt.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return dealt.join(span, "hash").filter(at_least).groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_words, n_removed, kept (the words left, joined by blanks), kept_sha256."""
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    row = f"hash long, doc_id {kind}"

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _texts(batch):
                yield _flat(part["doc_id"], [np.unique(anchors(word_hashes(words))[0]) for words in texts])

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _texts(batch):
                found = []
                for words, shared in zip(texts, part["hashes"]):
                    if not shared.is_valid:
                        found.append(np.zeros(0, np.uint64))
                        continue
                    hashes = word_hashes(words)
                    values, at = anchors(hashes)
                    starts = at[np.isin(values, shared.values.to_numpy().view(np.uint64))]
                    windows = sequence_hashes(hashes, WINDOW)
                    # A window holds an anchor that starts up to PERIOD - 1 words after it.
                    near = _covered(np.maximum(starts - PERIOD + 1, 0), PERIOD, len(windows) + PERIOD)[: len(windows)]
                    found.append(np.unique(windows[near]))
                yield _flat(part["doc_id"], found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _texts(batch):
                rows = []
                for words, repeated in zip(texts, part["hashes"]):
                    gone = np.zeros(len(words), bool)
                    if repeated.is_valid:
                        windows = sequence_hashes(word_hashes(words), WINDOW)
                        gone = _covered(np.flatnonzero(np.isin(windows, repeated.values.to_numpy().view(np.uint64))), WINDOW, len(words))
                    kept = b" ".join(word for word, g in zip(words, gone.tolist()) if not g)
                    rows.append((len(words), int(gone.sum()), kept.decode(), sha256(kept).hexdigest()))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.record_batch([part["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    dealt = texts.repartition("doc_id")
    shared = _shared_by_documents(texts.mapInArrow(anchor_rows, row), "true")
    # Left joins both times, so that the texts are dealt out once.
    windows = dealt.join(shared, "doc_id", "left").mapInArrow(window_rows, row)
    repeated = _shared_by_documents(windows, "doc_id > first")
    return dealt.join(repeated, "doc_id", "left").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string, kept_sha256 string")
