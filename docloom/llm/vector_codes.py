"""Compress vectors to one byte for each part, with codebooks learnt from all vectors.

A component x counts as floor(1024 * x). Vectors are cut into equal parts, and each position of a part has a codebook,
which starts with the vectors of the smallest ids. A round assigns every part to its nearest entry and then moves each
entry to the mean of its members.

The parts live with their entries. Each of many tasks owns some members of an entry, so an entry that holds a third of all
rows has many owners. An owner adds up the members that it has, and only the sums leave it. When the entries have moved, an
owner looks for the nearest entry of each member, and only members that change to an entry of other owners are shuffled.

Rows without a complete vector are left out: null, empty, or with a null, infinite or undefined component. So are those of
another length than the vector of the smallest id. Components beyond 2,048 count as 2,048, also below zero: up to there, all
distances are exact. Of equally near entries the first one counts. Repeated rows and ids stay, each on its own. A table
without vectors gives no codebooks and no codes. Further columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.sources.tables import materialize

SCALE, LARGEST = 1024, 2048.0
PARTS, ENTRIES, ROUNDS = 4, 256, 4
AT_A_TIME = 4096
#: Tasks that add the rows of one group to its total.
SALTS = 64
#: Position, entry, and a row for each member.
Block = tuple[int, int, np.ndarray]


def whole_numbers(vector: Column) -> Column:
    """The components as whole numbers; null for a vector that is not complete."""
    complete = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    limited = lambda x: F.least(F.greatest(x.cast("double"), F.lit(-LARGEST)), F.lit(LARGEST))
    return F.when(complete, F.transform(vector, lambda x: F.floor(limited(x) * SCALE).cast("int")))


def _complete(vectors: DataFrame, column: str, keep: tuple[str, ...]) -> DataFrame:
    found = vectors.select("vec_id", *keep, whole_numbers(F.col(column)).alias("components")).filter("components is not null")
    first = found.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components").alias("n")).first()
    return found.filter(F.size("components") == (first["n"] if first else 0))


def _matrix(components: pa.ListArray) -> np.ndarray:
    return components.flatten().to_numpy().reshape(len(components), -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the index of its nearest entry, and the squared distance to it."""
    found, least = [], []
    entries = entries.astype(float)
    for at in range(0, len(parts), AT_A_TIME):
        some = parts[at : at + AT_A_TIME].astype(float)
        distances = (some**2).sum(1)[:, None] - 2 * some @ entries.T + (entries**2).sum(1)
        found.append(distances.argmin(1))
        least.append(distances.min(1).astype(np.int64))
    return np.concatenate(found), np.concatenate(least)


def _by_entry(position: int, entries: np.ndarray, parts: np.ndarray) -> Iterator[Block]:
    order = np.argsort(entries, kind="stable")
    names, starts = np.unique(entries[order], return_index=True)
    for entry, members in zip(names.tolist(), np.split(parts[order], starts[1:])):
        yield position, entry, members


class Owners:
    """Which tasks own the members of each entry: the more members, the more tasks."""

    def __init__(self, members: dict[tuple[int, int], int], tasks: int):
        self.first, before, total = {}, 0, sum(members.values())
        for name in sorted(members):
            self.first[name] = (before * tasks // total, -(-members[name] * tasks // total))
            before += members[name]
        self.tasks = tasks

    def of(self, position: int, entry: int, salt: int) -> int:
        first, tasks = self.first.get((position, entry), (position + entry, 1))
        return (first + salt % tasks) % self.tasks


def _sums(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[tuple[int, int], tuple[int, np.ndarray]]]:
    found: dict = {}
    for _, (position, entry, members) in blocks:
        count, total = found.get((position, entry), (0, 0))
        found[position, entry] = count + len(members), total + members.sum(0, dtype=np.int64)
    return iter(found.items())


def _means(books: list[np.ndarray], resident: RDD) -> tuple[list[np.ndarray], dict[tuple[int, int], int]]:
    """The codebooks with every used entry at the mean of its members, and the number of members."""
    sums = dict(resident.mapPartitions(_sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect())
    books = [book.copy() for book in books]
    for (position, entry), (count, total) in sums.items():
        books[position][entry] = total // count
    return books, {name: count for name, (count, _) in sums.items()}


def _reassigned(books: list[np.ndarray], owners: Owners):
    """Looks at the members of one owner again, and says who owns each of them now."""

    def run(task: int, blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, Block]]:
        together = defaultdict(list)
        for _, (position, entry, members) in blocks:
            together[position, entry].append(members)
        moved = defaultdict(list)
        for (position, entry), members in together.items():
            members = np.concatenate(members)
            for _, now, some in _by_entry(position, nearest(members, books[position])[0], members):
                if now == entry:
                    yield task, (position, entry, some)
                else:
                    moved[position, now].append(some)
        for (position, now), members in moved.items():
            yield owners.of(position, now, task), (position, now, np.concatenate(members))

    return run


def learn(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebook of every position: a row for each entry."""
    spark = vectors.sparkSession
    complete = _complete(vectors, column, ())
    first = complete.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).collect()
    if not first:
        return []
    books = [np.array(part, np.int64) for part in np.array_split(np.array([row["components"] for row in first]), parts, axis=1)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for position, some in enumerate(np.array_split(_matrix(batch["components"]), parts, axis=1)):
                blocks += [(p, entry, len(m), m.tobytes()) for p, entry, m in _by_entry(position, nearest(some, books[position])[0], some)]
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
            if blocks:
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*blocks), kinds)], ["position", "entry", "members", "parts"])

    assigned = materialize(complete.select("components").mapInArrow(assign, "position int, entry int, members long, parts binary"), "vector-parts")
    counted = assigned.groupBy("position", "entry").agg(F.sum("members").alias("members")).collect()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = Owners({(row["position"], row["entry"]): row["members"] for row in counted}, tasks)
    widths = [book.shape[1] for book in books]

    def blocks(task: int, rows: Iterator) -> Iterator[tuple[int, Block]]:
        for n, (position, entry, packed) in enumerate(rows):
            yield owners.of(position, entry, task + n), (position, entry, np.frombuffer(packed, np.int32).reshape(-1, widths[position]))

    resident = assigned.select("position", "entry", "parts").rdd.mapPartitionsWithIndex(blocks).partitionBy(tasks, int)
    before = None
    for left in reversed(range(rounds)):
        books, members = _means(books, resident)
        if before:
            before.unpersist()
        if left:
            looked = resident.mapPartitionsWithIndex(_reassigned(books, Owners(members, tasks)), True).persist(StorageLevel.MEMORY_AND_DISK)
            stay = looked.mapPartitionsWithIndex(lambda task, blocks: (x for x in blocks if x[0] == task), True)
            move = looked.mapPartitionsWithIndex(lambda task, blocks: (x for x in blocks if x[0] != task))
            resident, before = stay.union(move.partitionBy(tasks, int)), looked
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], column: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, the columns ``keep``, ``code`` (two hex digits for each part) and ``error`` (squared distance to the entries)."""
    complete = _complete(vectors, column, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(some, book) for some, book in zip(np.array_split(_matrix(batch["components"]), len(books), axis=1), books)]
            codes = np.column_stack([entries for entries, _ in found]).astype(np.uint8)
            columns = [*batch.columns[:-1], pa.array([code.tobytes().hex() for code in codes]), pa.array(sum(errors for _, errors in found))]
            yield pa.record_batch(columns, [*batch.schema.names[:-1], "code", "error"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in complete.dtypes[:-1])
    return complete.mapInArrow(run, f"{kinds}, code string, error long")


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """Adds ``{group}_error``: the errors of all rows with the same value of ``group`` together, nulls being equal."""
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS))).withColumn("_group", F.struct(group))
    sums = salted.groupBy("_group", "_salt").agg(F.sum("error").alias("sum"))
    totals = sums.groupBy("_group").agg(F.sum("sum").alias(f"{group}_error"), F.collect_list("_salt").alias("_salts"))
    return salted.join(totals.withColumn("_salt", F.explode("_salts")).drop("_salts"), ["_group", "_salt"]).drop("_group", "_salt")


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
