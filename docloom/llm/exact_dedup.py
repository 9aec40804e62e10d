"""Group identical texts with an extendible-hash index on shared files.

The index key of a text is a 64-bit hash. A directory maps the key's leading bits to buckets: it
starts with one bucket, and doubles as long as some bucket holds more than ``capacity`` texts, up to
``MAX_BITS``. Each bucket is a range of keys that one task owns. The owner goes through its texts in key
order, chains the different texts that share a key, compares them byte by byte, and writes one entry for
each text. The entries stay in the shared folder, in one folder per bucket, with the directory beside them.
``look_up`` finds texts in a stored index and reads only the buckets that they fall in.

Copies within a batch of rows are merged before anything moves, so a text that makes up a third of a corpus
reaches its owner as one row per batch, and the texts themselves move once.

Null texts count as empty; documents that share a ``doc_id`` are separate rows. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.sources.tables import new_run_dir

MAX_BITS = 16
#: Texts in a bucket before it is split.
CAPACITY = 2_000
_DIRECTORY = "buckets array<int>"
_ENTRY = "bucket int, key long, text_sha256 string, keep_id long, group_size long"


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _prefix(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_BITS).cast("int")


def directory(counts: dict[int, int], capacity: int) -> list[int]:
    """Bucket of each possible prefix of MAX_BITS bits, from the number of texts by prefix.

    An overfull bucket splits in two by its next bit until it fits or has no bits left.
    """
    total = [0]
    for prefix in range(1 << MAX_BITS):
        total.append(total[-1] + counts.get(prefix, 0))
    buckets, open_ranges, bucket = [0] * (1 << MAX_BITS), [(0, 1 << MAX_BITS)], 0
    while open_ranges:
        start, end = open_ranges.pop()
        if total[end] - total[start] > capacity and end - start > 1:
            open_ranges += [((start + end) // 2, end), (start, (start + end) // 2)]
        else:
            buckets[start:end] = [bucket] * (end - start)
            bucket += 1
    return buckets


def build_index(docs: DataFrame, capacity: int = CAPACITY, key=_key, path: str | None = None) -> DataFrame:
    """Write the index of all texts and return its entries: bucket, key, text_sha256, keep_id, group_size.

    ``keep_id`` is the largest doc_id among the copies of a text. The index goes to the new folder ``path``, by default one
    of its own in the shared folder.
    """
    spark = docs.sparkSession
    path = path or f"{new_run_dir(spark, 'text-index')}/index"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", key(F.col("text")))
    counts = {r["prefix"]: r["count"] for r in texts.select("key").distinct().groupBy(_prefix(F.col("key")).alias("prefix")).count().collect()}
    buckets = directory(counts, capacity)
    shared = spark.sparkContext.broadcast(buckets)

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for doc_id, text, key in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["key"].to_pylist()):
                entry = found.setdefault(text, [key, None, 0])
                entry[1] = _larger(entry[1], doc_id)
                entry[2] += 1
            keys, ids, sizes = zip(*found.values()) if found else ((), (), ())
            prefixes = [shared.value[(key & (2**64 - 1)) >> (64 - MAX_BITS)] for key in keys]
            yield pa.record_batch([pa.array(prefixes, pa.int32()), pa.array(keys, pa.int64()), pa.array(list(found), pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["bucket", "key", "text", "keep_id", "group_size"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, chain = None, {}
        for batch in batches:
            done = []
            for bucket, key, text, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
                if (bucket, key) != at:
                    done += _entries(at, chain)
                    at, chain = (bucket, key), {}
                entry = chain.setdefault(text, [None, 0])
                entry[0] = _larger(entry[0], keep_id)
                entry[1] += size
            yield _batch(done)
        yield _batch(_entries(at, chain))

    merged = texts.mapInArrow(merge_copies, "bucket int, key long, text binary, keep_id long, group_size long")
    owned = merged.repartition(max(buckets) + 1, "bucket").sortWithinPartitions("bucket", "key").mapInArrow(own, _ENTRY)
    owned.write.partitionBy("bucket").parquet(f"{path}/entries")
    spark.createDataFrame([(buckets,)], _DIRECTORY).write.parquet(f"{path}/directory")
    return stored_entries(spark, path)


def stored_entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries of the index in the folder ``path``."""
    return spark.read.schema(_ENTRY).parquet(f"{path}/entries")


def look_up(texts: DataFrame, path: str, key=_key) -> DataFrame:
    """The rows of ``texts`` with ``keep_id`` and ``group_size`` of their text in a stored index, null for a text that it lacks.

    A null text counts as empty.
    """
    spark = texts.sparkSession
    buckets = spark.read.schema(_DIRECTORY).parquet(f"{path}/directory").first()["buckets"]
    text = F.coalesce("text", F.lit(""))
    asked = texts.select(F.struct("*").alias("_row"), F.sha2(text, 256).alias("_text"), _prefix(key(text)).alias("_prefix"))
    wanted = {buckets[row["_prefix"]] for row in asked.select("_prefix").distinct().collect()}
    entries = stored_entries(spark, path).filter(F.col("bucket").isin(sorted(wanted)))
    entries = entries.select(F.col("text_sha256").alias("_entry"), F.struct("keep_id", "group_size").alias("_found"))
    return asked.join(entries, F.col("_text") == F.col("_entry"), "left").select("_row.*", "_found.*")


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _entries(at: tuple[int, int] | None, chain: dict[bytes, list]) -> list[tuple]:
    return [(*at, sha256(text).hexdigest(), *entry) for text, entry in chain.items()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64())
    columns = zip(*rows) if rows else [[]] * 5
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "key", "text_sha256", "keep_id", "group_size"])


def groups(docs: DataFrame, capacity: int = CAPACITY, key=_key) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Of rows that share the largest doc_id of a group, all are kept.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    entries = build_index(docs, capacity, key).select("text_sha256", "keep_id", "group_size")
    return rows.join(entries, "text_sha256").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def unique_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``docs`` with one row for each text: the one with the largest doc_id."""
    entries = build_index(docs, capacity).select(F.col("text_sha256").alias("_entry"), F.col("keep_id").alias("_keep"))
    hashed = docs.select(F.struct("*").alias("_row"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("_text"))
    kept = hashed.join(entries, F.col("_text") == F.col("_entry")).filter(F.col("_row.doc_id").eqNullSafe(F.col("_keep")))
    return kept.dropDuplicates(["_text"]).select("_row.*")
