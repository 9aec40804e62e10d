"""Rank all documents for each of many queries, scoring documents that look alike to the queries once.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased. A term that few
documents have weighs more, and so does one that is frequent in a short document. All sums are whole numbers, so they are
exact and rankings repeat.

A score depends on a document's length and on how often it has the terms that queries use. So each document is reduced to
its *bag*: those terms and their frequencies. Documents with the same bag and length norm form a class. Spark groups them by a
hash and compares the bags themselves. Each class is scored once, and the best classes of a query are expanded to their
documents. Of a class, however large, only the first documents in order of their ids can be among the best.

Queries go through in blocks of limited size. Each block's terms are sent to all tasks, which hold its best scores only.

Null texts, and texts without terms, match nothing, and do not count as documents in the statistics. Documents without
a doc_id count there, but are never returned. Of repeated rows each one counts. Queries without terms have no rows. Further
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.sources.tables import materialize

BEST = 10
#: Queries, and terms of queries with repeats, that are sent to the tasks at a time. A query with more terms goes alone.
QUERIES, QUERY_TERMS = 1_000, 500_000
#: Products of a query's and a document's term that a task adds up at a time.
PRODUCTS = 2_000_000
#: Bytes of terms as themselves, those of A to Z in lower case, all others as blanks.
SIGNS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BAG = np.dtype([("term", "<u4"), ("times", "<u4")])


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order. UTF-8 has bytes from 128 on for all characters beyond ASCII, and only for those."""
    return (text or "").encode().translate(SIGNS).split()


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, set[bytes]]]]:
    """The queries in blocks of limited size, read from the cluster one partition at a time."""
    block, size = [], 0
    for item_id, text in queries.select("item_id", "text").toLocalIterator():
        own = set(terms(text))
        if block and (len(block) == QUERIES or size + len(own) > QUERY_TERMS):
            yield block
            block, size = [], 0
        block.append((item_id, own))
        size += len(own)
    if block:
        yield block


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (terms with repeats) and ``bag`` (the terms of the vocabulary with their frequencies) of all documents with terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                own = terms(text)
                known = sorted(Counter(filter(None, map(number.get, own))).items())
                sizes.append(len(own))
                found.append(np.array(known, "<u4").tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, bag binary").filter("n > 0")


def _holders(bagged: DataFrame, size: int) -> np.ndarray:
    """How many documents have each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["bag"].to_pylist()), BAG)["term"], minlength=size)
        term = np.flatnonzero(held)
        yield pa.record_batch([pa.array(term, pa.int64()), pa.array(held[term])], ["term", "held"])

    counts = bagged.select("bag").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(size, np.int64)
    held[counts["term"].to_numpy()] = counts["held"].to_numpy()
    return held


class Scorer:
    """Scores bags for a block of queries, and keeps the best of each query."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, best: int):
        self.count, self.best, self.weights = len(queries), best, weights
        of = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        used = np.concatenate(queries)
        self.queries = of[np.argsort(used, kind="stable")]  # of each term, one after the other
        self.ends = np.cumsum(np.bincount(used, minlength=len(weights)))
        #: Scores, smallest ids and hashes of the best classes: a column for each query, the best first.
        self.top = [np.zeros((0, len(queries)), np.int64)] * 3

    def score(self, packed: list[bytes], norms: np.ndarray) -> np.ndarray:
        """A row of scores for each bag."""
        bag = np.frombuffer(b"".join(packed), BAG)
        row = np.repeat(np.arange(len(packed)), [len(b) // BAG.itemsize for b in packed])
        term, times = bag["term"].astype(np.int64), bag["times"].astype(np.int64)
        gain = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norms[row]))
        starts = np.where(term > 0, self.ends[term - 1], 0)
        shared = self.ends[term] - starts
        scores = np.zeros(len(packed) * self.count, np.int64)
        cuts = [*np.searchsorted(np.cumsum(shared), np.arange(0, shared.sum(), PRODUCTS)), len(term)]
        for low, high in zip(cuts, cuts[1:]):
            n = shared[low:high]
            query = self.queries[np.arange(n.sum()) + np.repeat(starts[low:high] - np.cumsum(n) + n, n)]
            np.add.at(scores, np.repeat(row[low:high] * self.count, n) + query, np.repeat(gain[low:high], n))
        return scores.reshape(len(packed), self.count)

    def add(self, packed: list[bytes], norms: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> None:
        """Score classes, of which ``first`` has the smallest doc_id. Of equal scores the smaller id is better."""
        scores = self.score(packed, norms)
        least = self.top[0][-1] if len(self.top[0]) == self.best else np.ones(self.count, np.int64)
        rows = np.flatnonzero((scores >= least).any(1))
        new = scores[rows], *(np.repeat(x[rows, None], self.count, 1) for x in (first, hashes))
        scores, first, hashes = map(np.concatenate, zip(self.top, new))
        order = np.lexsort((hashes, first, -scores), axis=0)[: self.best]
        self.top = [np.take_along_axis(x, order, 0) for x in (scores, first, hashes)]


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for each query; equal scores by ascending doc_id."""
    answers = None
    for block in _blocks(queries):
        found = _answers(docs, block, best)
        answers = answers.unionByName(found) if answers else found
    return answers or docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def _answers(docs: DataFrame, block: list[tuple[int, set[bytes]]], best: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in block))), 1)}
    bagged = materialize(bags(docs, vocabulary), "bags")
    count, length = bagged.agg(F.count("*"), F.sum("n")).first()
    held = _holders(bagged, len(vocabulary) + 1)
    weights = np.array([int(1000 * log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [np.array(sorted(map(vocabulary.__getitem__, own)), np.int64) for _, own in block]

    norm = F.lit(10) + F.expr(f"(90 * n * {count}) div {length or 1}")
    alike = bagged.filter("doc_id is not null and octet_length(bag) > 0").withColumn("norm", norm).withColumn("hash", F.xxhash64("norm", "bag"))
    own = Window.partitionBy("hash", "norm", "bag").orderBy("doc_id")
    members = alike.select("doc_id", "hash", "norm", "bag", F.row_number().over(own).alias("place"), F.first("doc_id").over(own).cast("long").alias("first"))
    members = members.filter(F.col("place") <= best)
    members = materialize(members.select("doc_id", "hash", "first", "norm", "place", F.when(F.col("place") == 1, F.col("bag")).alias("bag")), "bag-classes")
    shared = spark.sparkContext.broadcast((numbered, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(*shared.value, best)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scorer.add(part["bag"].to_pylist(), *(part[c].to_numpy() for c in ("norm", "first", "hash")))
        place, query = np.nonzero(scorer.top[0])
        yield pa.record_batch([pa.array(query, pa.int64()), *(pa.array(x[place, query]) for x in scorer.top)], ["query", "score", "first", "hash"])

    scored = members.filter("place = 1").select("bag", "norm", "first", "hash").mapInArrow(run, "query long, score long, first long, hash long")
    top = Window.partitionBy("query").orderBy(F.desc("score"), "first", "hash")
    scored = scored.withColumn("place", F.row_number().over(top)).filter(F.col("place") <= best).drop("place")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = members.select("first", "hash", "doc_id").join(F.broadcast(scored), ["first", "hash"]).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= best)
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "query long, item_id long")
    return found.join(names, "query").select("item_id", "rank", "doc_id", "score")
