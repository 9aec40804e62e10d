"""Jobs that create, profile, drop and export stored copies of the user collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.text import clean_labels
from docloom.operators.reindex import reindex
from docloom.sources import collections as C
from docloom.sources.tables import doc_actions, new_run_dir, user_docs


def collection_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the collection as a new table keyed by _id (never overwriting) and return it read back."""
    return C.create_table(user_docs(spark, data_dir), C.fresh_name("user_copy"))


def collection_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field's type and how many documents carry a value for it."""
    return C.describe(user_docs(spark, data_dir))


def collection_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy, drop it with its files, and confirm it existed before and is gone after."""
    name = C.fresh_name("user_drop")
    C.create_table(user_docs(spark, data_dir), name)
    return C.drop_table(spark, name)


def collection_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy, let it be read as ``user_read`` and ``user_search``, and count the documents read through each alias."""
    name = C.fresh_name("user_aliased")
    C.create_table(user_docs(spark, data_dir), name)
    for alias in ("user_read", "user_search"):
        C.add_alias(spark, name, alias)
    counts = [spark.table(alias).agg(F.count(F.lit(1)).alias("documents")).select(F.lit(alias).alias("alias"), "documents") for alias in C.aliases(spark, name)]
    return reduce(DataFrame.union, counts)


def collection_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the collection behind ``user_live`` with clean tags, catch up with the change log, then switch the alias."""
    old = C.fresh_name("user_before")
    C.create_table(user_docs(spark, data_dir), old)
    C.add_alias(spark, old, "user_live")
    return reindex(spark, "user_live", C.fresh_name("user_clean"), {"tags": clean_labels}, lambda: doc_actions(spark, data_dir))


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every document as one JSON object per line to a fresh folder; return ``_id, json``."""
    run = new_run_dir(spark, "json_export")
    return C.export_json(user_docs(spark, data_dir), f"{run}/json")
