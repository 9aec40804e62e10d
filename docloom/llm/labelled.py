"""Choose the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Documents are drawn in steps of one in this many.
FINEST = 2**48


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of ids that no classifier learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def training_rows(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """(key, text, label) of about ``at_most`` labelled documents outside the held-out fold.

    Documents are drawn by a hash of their id, so the same table gives the same rows. Rows
    without a label are left out; null texts count as empty.
    """
    known = labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, at_most / max(1, known.count()))
    key = F.xxhash64("doc_id", F.lit(1))
    drawn = known.filter(F.pmod(key, F.lit(FINEST)) < int(share * FINEST)).select(F.col("doc_id").alias("_labelled"), "label")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(drawn, F.col("doc_id") == F.col("_labelled")).select(key.alias("key"), "text", "label")
