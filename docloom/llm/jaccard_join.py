"""Link documents whose word shingles overlap, and find the groups that the links form.

Two documents link when the Jaccard likeness of their shingle sets reaches a threshold. The join is exact.

1. *Groups.* Shingles are hashed into groups. Sets that link differ in few shingles, so with a few more groups
   than possible differences, some groups are equal in both. Sets of similar size use the same number of groups,
   and meet by the content of a group. A group that holds several shingles is rarely equal by chance, so common
   passages do not bring unrelated documents together. Short sets meet by single shingles (prefix filtering).
2. *Cells.* Of the sets that share a group, the one that shares most groups is the centre of a cell, to which the others
   go. A large cell is split into blocks that are joined two at a time.
3. *Count vectors.* A set is a point: its numbers of shingles in hashed groups. The overlap of two sets is at most the sum
   of the smaller of their coordinates, and for a leaf of an R-tree the sum with its largest coordinates. Only points go to
   the cells at first, in a sixteenth of the space of the shingles or less. Sets without a partner under this bound drop out.
4. *Links.* The shingles of the sets that are left follow, and are compared. Sets that are already connected are not
   compared again, so a task returns links that connect each group, not all pairs.
5. *Components.* The smallest document id spreads over the links.

Points alone cannot spread the join over a cluster: unrelated documents of one length have nearly equal counts, so an
R-tree over a whole corpus prunes next to nothing.

Equal sets are one set from the start. Null texts and texts without words have no shingles and link with nothing.
Documents that share a ``doc_id`` count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.llm.words import mix, sequence_hashes, word_hashes
from docloom.sources.tables import materialize

#: Sets below this size meet by single shingles.
SHORT = 24
#: Ratio between the sizes at which the number of groups changes.
LEVEL = 1.3
DIMENSIONS, LEAF, BLOCK = 32, 16, 1024
#: Bits of the map that tells which sets can have a partner. It has one size, whatever the corpus.
MAP_BITS = 24


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one shingle."""
    found = word_hashes(text.lower().split())
    return np.unique(sequence_hashes(found, min(words, len(found)))) if len(found) else found


def set_id(hashes: np.ndarray) -> int:
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[:1].view(np.int64)[0])


class Meeting:
    """How sets that reach a threshold find each other."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1, SHORT]
        while self.bounds[-1] < 2**40:
            self.bounds.append(int(self.bounds[-1] * LEVEL) + 1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Keys of which any two sets that link have one in common."""
        n = len(hashes)
        level = int(np.searchsorted(self.bounds, n, side="right")) - 1
        found = [self._keys_at(hashes, level)]
        while level and n * self.percent <= (self.bounds[level] - 1) * 100:  # a smaller partner may be on a lower level
            level -= 1
            found.append(self._keys_at(hashes, level))
        return np.concatenate(found)

    def _keys_at(self, hashes: np.ndarray, level: int) -> np.ndarray:
        n = len(hashes)
        if level == 0:
            return hashes[: n - -(-n * self.percent // 100) + 1]
        differences = (self.bounds[level + 1] - 1) * (100 - self.percent) // self.percent
        spare = differences * 3 // 10 + 2
        groups = differences + 1 + spare
        order = mix(hashes)
        group = (order >> np.uint64(20)) % np.uint64(groups)
        sizes = np.bincount(group.astype(np.int64), minlength=groups)
        sorted_by_group = np.argsort(group, kind="stable")
        filled = np.flatnonzero(sizes)
        sums = np.zeros(groups, np.uint64)
        sums[filled] = np.add.reduceat(order[sorted_by_group], (np.cumsum(sizes) - sizes)[filled])
        # At least spare + 1 groups are equal in both sets. Empty ones say nothing: unrelated sets would meet by them. Of the
        # others, each set may leave out less than half of those that must still be equal: the smallest tell least.
        empty = groups - len(filled)
        telling = filled[np.argsort(sizes[filled], kind="stable")[max(0, spare - empty) // 2 :]]
        found = mix(sums[telling] + np.uint64(level << 32) + telling.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        # If both have more empty groups than that, all equal ones may be empty, so they also meet by single shingles.
        return found if empty <= spare else np.concatenate([found, self._keys_at(hashes, 0)])


def count_vector(hashes: np.ndarray) -> bytes:
    """Numbers of shingles in hashed groups: a power of two of groups, with two to four shingles in each on average.

    A byte holds any number that distinct hashes come to in a group of that average.
    """
    groups = 1 << max(0, len(hashes).bit_length() - 2)
    return np.bincount((hashes % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes()


def with_partner(vectors: list[bytes], sides: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have another that they may link with, judged by count vectors. ``sides`` is as in ``join_block``."""
    groups = min(map(len, vectors))
    # Groups are remainders, so a longer vector folds into a shorter one.
    points = np.array([np.frombuffer(v, np.uint8).reshape(-1, groups).sum(0, dtype=np.int32) for v in vectors])
    size = points.sum(1)
    order = np.argsort(size, kind="stable")
    leaf_of = np.empty(len(size), np.int64)
    leaf_of[order] = np.arange(len(size)) // LEAF
    corner = np.maximum.reduceat(points[order], np.arange(0, len(size), LEAF), axis=0)
    found = np.zeros(len(size), bool)
    for i in range(len(size)):
        if found[i]:
            continue
        open_leaves = np.minimum(corner, points[i]).sum(1) * 100 >= percent * size[i]
        others = np.flatnonzero(open_leaves[leaf_of] & ((sides == 0) | (sides[i] == 0)) & (size * 100 >= percent * size[i]) & (size * percent <= 100 * size[i]))
        others = others[others != i]
        near = others[np.minimum(points[others], points[i]).sum(1) * (100 + percent) >= percent * (size[others] + size[i])]
        found[near] = True
        found[i] = len(near) > 0
    return found


def join_block(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of the component that it belongs to.

    Sets with ``sides`` 0 are compared with all, those with 1 only with the others' side 0.
    """
    size = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS) for s in sets])
    order = np.lexsort((points[:, 1] // 4, points[:, 0] // 4, np.log(size) // 0.05))
    leaves = np.arange(0, len(sets), LEAF)
    corner = np.maximum.reduceat(points[order], leaves, axis=0)
    leaf_of = np.empty(len(sets), np.int64)
    leaf_of[order] = np.arange(len(sets)) // LEAF
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(size) - size
    member = np.zeros(numbers.max() + 1, bool)
    component = np.arange(len(sets))
    for i in range(len(sets)):
        open_leaves = np.minimum(corner, points[i]).sum(1) * 100 >= percent * size[i]
        others = np.flatnonzero(open_leaves[leaf_of] & (component != component[i]) & ((sides == 0) | (sides[i] == 0)))
        others = others[others > i]
        least = percent * (size[others] + size[i])
        others = others[np.minimum(points[others], points[i]).sum(1) * (100 + percent) >= least]
        if not len(others):
            continue
        own = numbers[starts[i] : starts[i] + size[i]]
        member[own] = True
        lengths = size[others]
        places = np.repeat(starts[others] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.add.reduceat(member[numbers[places]].astype(np.int64), np.cumsum(lengths) - lengths)
        member[own] = False
        for other in others[common * 100 >= percent * (lengths + size[i] - common)]:
            a, b = sorted((component[i], component[other]))
            component[component == b] = a
    return component


def _wanted(ids: DataFrame) -> np.ndarray:
    """A bit map of set ids, of fixed size: a set whose bit is missing is not in ``ids``."""
    place = F.shiftrightunsigned("set", 64 - MAP_BITS)
    bits = ids.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
    rows = bits.toPandas()
    found = np.zeros(2 ** (MAP_BITS - 6), np.int64)
    found[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return found.view(np.uint64)


def _is_wanted(found: np.ndarray, id: int) -> bool:
    place = (id & (2**64 - 1)) >> (64 - MAP_BITS)
    return bool(int(found[place >> 6]) >> (place & 63) & 1)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, of every document."""
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch], size: int = 512) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                yield part, [shingles(text or b"", words) for text in part["text"].cast(pa.binary()).to_pylist()]

    def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in each(batches):
            yield pa.record_batch([part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), pa.array(map(count_vector, sets), pa.binary())], ["doc_id", "n_shingles", "set", "counts"])

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, seen = Meeting(percent), set()
        for _, sets in each(batches):
            ids = [set_id(s) if len(s) else None for s in sets]
            new = [(i, s) for i, s in dict(zip(ids, sets)).items() if i is not None and i not in seen]
            seen.update(i for i, _ in new)
            keys = [meeting.keys(s) for _, s in new]
            yield pa.record_batch([pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(np.repeat(np.array([i for i, _ in new], np.int64), [len(k) for k in keys]))], ["key", "set"])

    numbered = materialize(texts.mapInArrow(set_rows, f"doc_id {kind}, n_shingles long, set long, counts binary"), "shingle-sets")
    dealt = texts.mapInArrow(key_rows, "key long, set long").repartition("key")
    several = dealt.groupBy("key").agg(F.min("set").alias("least"), F.max("set").alias("most")).filter("least != most").select("key")
    shared = materialize(dealt.join(several, "key").distinct(), "shared-groups")

    ranked = shared.join(shared.groupBy("set").agg(F.count(F.lit(1)).alias("shares")), "set")
    centres = ranked.groupBy("key").agg(F.max(F.struct("shares", "set")).alias("centre")).select("key", F.col("centre.set").alias("centre"))
    cells = materialize(shared.join(centres, "key").select("centre", "set").distinct(), "cells")
    cells = materialize(_near(cells, numbered.select("set", F.col("counts").alias("content")), percent), "near-cells")
    found = docs.sparkSession.sparkContext.broadcast(_wanted(cells.select("set")))

    def content_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in each(batches):
            rows = {}
            for s in sets:
                if len(s) and (i := set_id(s)) not in seen and _is_wanted(found.value, i):
                    rows[i] = s.tobytes()
            seen.update(rows)
            yield pa.record_batch([pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.binary())], ["set", "content"])

    links = _link(cells, texts.mapInArrow(content_rows, "set long, content binary"), percent)
    first = numbered.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    named = links.join(first.withColumnRenamed("first", "a"), "set").join(first.select(F.col("set").alias("root"), F.col("first").alias("b")), "root").select("a", "b")
    groups = components(named).withColumnRenamed("node", "first")
    answers = first.join(groups, "first", "left").select("set", F.coalesce("component", "first").alias("component"))
    alone = F.col("n_shingles") == 0
    with_set = numbered.filter(~alone).join(answers, "set").select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return with_set.union(numbered.filter(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group of linked documents, the smallest doc_id stays.

    Rows without a doc_id stay.
    """
    found = similar_documents(docs, words, percent).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def _blocks(cells: DataFrame, contents: DataFrame) -> DataFrame:
    """The content of every set in each block of its cells. A large cell has a block for any two parts of it.

    The sets of a block come in one order, so a task that is repeated finds the same links.
    """
    sizes = cells.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pair: Column = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(F.col("block"), other).alias("low"), F.greatest(F.col("block"), other).alias("high")))
    members = cells.join(sizes, "centre").withColumn("block", block).select("centre", "set", "block", F.explode(pair).alias("pair"))
    rows = contents.dropDuplicates(["set"]).join(members, "set").select("centre", "pair.low", "pair.high", (F.col("block") != F.col("pair.low")).cast("int").alias("side"), "set", "content")
    return rows.repartition("centre", "low", "high").sortWithinPartitions("centre", "low", "high", "set")


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], np.ndarray, list[bytes]]]:
    """Centre, sets, sides and contents of every block with several sets."""
    at, ids, sides, contents = None, [], [], []
    for batch in batches:
        for centre, low, high, side, id, content in zip(*(column.to_pylist() for column in batch.columns)):
            if (centre, low, high) != at:
                if len(ids) > 1:
                    yield at[0], ids, np.array(sides), contents
                at, ids, sides, contents = (centre, low, high), [], [], []
            ids.append(id)
            sides.append(side)
            contents.append(content)
    if len(ids) > 1:
        yield at[0], ids, np.array(sides), contents


def _pairs(rows: Iterator[tuple[int, int]], names: list[str]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 10_000):
        yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*part)], names)


def _near(cells: DataFrame, vectors: DataFrame, percent: int) -> DataFrame:
    """The rows of ``cells`` (centre, set) whose set may link with another of its cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = ((centre, ids[i]) for centre, ids, sides, counts in _each_block(batches) for i in np.flatnonzero(with_partner(counts, sides, percent)).tolist())
        return _pairs(near, ["centre", "set"])

    return _blocks(cells, vectors).mapInArrow(run, "centre long, set long").distinct()


def _link(cells: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """(set, root): links that connect the sets of each cell."""

    def connected(ids: list[int], sides: np.ndarray, contents: list[bytes]) -> Iterator[tuple[int, int]]:
        roots = join_block([np.frombuffer(c, np.uint64) for c in contents], sides, percent)
        return ((ids[i], ids[root]) for i, root in enumerate(roots.tolist()) if i != root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs((link for _, *block in _each_block(batches) for link in connected(*block)), ["set", "root"])

    return _blocks(cells, contents).mapInArrow(run, "set long, root long").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest connected node, for links (a, b).

    Each round, a node takes the smallest label among its own and its neighbours', and then that label's own
    label, so labels travel twice as far each time. Every round is written to the shared folder. So are the links
    before they are mirrored: both directions of a link must come from one computation, or a node could be lost.
    """
    once = materialize(links.filter("a != b"), "links")
    both = materialize(once.union(once.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        next_label = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        after = materialize(next_label.join(jump, "new").select("node", "old", F.least("new", "further").alias("component")), "components")
        if after.filter("component != old").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
