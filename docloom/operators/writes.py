"""Set-based keyed writes: upsert, partial update, delete, bulk loads and diffs.

Each takes the stored collection and a DataFrame of actions and returns the
new collection (plus an outcome report where the write reports one). One
action per id is chosen with a ``min``/``max`` over ``struct(seq, ...)``,
a partial aggregate, so a hot id is combined on the map side rather than
funnelled into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.ids import assign_ids
from docloom.operators.replay import doc_fields


def _pick(actions: DataFrame, op: str, first: bool, cols: list[str]) -> DataFrame:
    """One action per non-null ``_id`` with ``op`` exactly as given: smallest or largest seq."""
    pick = F.min if first else F.max
    sel = actions.filter((F.col("op") == op) & F.col("_id").isNotNull())
    return sel.groupBy("_id").agg(pick(F.struct("seq", *cols)).alias("a"))


def upsert(base: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace or insert whole documents; ``chosen`` has ``_id`` and ``a.doc``.

    Returns (collection, report of ``_id, result`` with created or updated).
    """
    fields = doc_fields(base)
    b = base.withColumn("_stored", F.lit(True))
    j = b.join(chosen, "_id", "full_outer")
    written = F.col("a").isNotNull()
    coll = j.select("_id", *[F.when(written, F.col("a.doc")[f]).otherwise(F.col(f)).alias(f) for f in fields])
    report = j.filter(written).select(
        "_id", F.when(F.col("_stored").isNull(), "created").otherwise("updated").alias("result")
    )
    return coll, report


def upsert_first_index(base: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per id, the earliest ``index`` action replaces or inserts the document."""
    return upsert(base, _pick(actions, "index", True, ["doc"]))


def update_first(base: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per id, the earliest ``update`` sets its listed fields on an existing document.

    Returns (collection, report of ``_id, result``: updated, noop or document_missing).
    """
    fields = doc_fields(base)
    chosen = _pick(actions, "update", True, ["doc", "set_fields"])
    b = base.withColumn("_stored", F.lit(True))
    j = b.join(chosen, "_id", "left")
    sets = F.coalesce(F.col("a.set_fields"), F.array().cast("array<string>"))
    new = {f: F.when(F.col("a").isNotNull() & F.array_contains(sets, f), F.col("a.doc")[f]).otherwise(F.col(f)) for f in fields}
    coll = j.select("_id", *[new[f].alias(f) for f in fields])
    r = b.join(chosen, "_id", "right")
    rsets = F.coalesce(F.col("a.set_fields"), F.array().cast("array<string>"))
    changed = reduce(
        lambda acc, f: acc | (F.array_contains(rsets, f) & ~F.col(f).eqNullSafe(F.col("a.doc")[f])), fields, F.lit(False)
    )
    report = r.select(
        "_id",
        F.when(F.col("_stored").isNull(), "document_missing").when(changed, "updated").otherwise("noop").alias("result"),
    )
    return coll, report


def delete_named(base: DataFrame, actions: DataFrame) -> DataFrame:
    """The collection without every id some ``delete`` action names."""
    # Distinct first (deduplicated on the map side), so a hot id is one key of the anti join.
    ids = actions.filter((F.col("op") == "delete") & F.col("_id").isNotNull()).select("_id").distinct()
    return base.join(ids, "_id", "left_anti")


def bulk_index(base: DataFrame, actions: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """All ``index`` actions in one bulk: per id the latest wins; id-less ones insert new documents.

    Generated ids avoid those in ``taken``, by default every id that is stored or named by an action.
    """
    fields = doc_fields(base)
    taken = base.select("_id").union(actions.select("_id")) if taken is None else taken
    coll, _ = upsert(base, _pick(actions, "index", False, ["doc"]))
    idless = actions.filter((F.col("op") == "index") & F.col("_id").isNull()).dropDuplicates(["seq"])
    ids = assign_ids(idless, "seq", "action", taken, out_col="_gen")
    new = idless.join(ids, "seq").select(F.col("_gen").alias("_id"), *[F.col("doc")[f].alias(f) for f in fields])
    return coll.unionByName(new)


def bulk_delete(base: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deletes in seq order: the first delete of a stored id is ``deleted``, the rest ``not_found``.

    Returns (collection, report of ``seq, _id, result``).
    """
    d = actions.filter((F.col("op") == "delete") & F.col("_id").isNotNull()).select("seq", "_id").dropDuplicates(["seq"])
    # The first delete of each id (a partial aggregate), joined back on the unique seq,
    # so a hot id never becomes a hot join key.
    first = d.groupBy("_id").agg(F.min("seq").alias("seq"))
    stored = base.select("_id", F.lit(True).alias("_stored"))
    deleted = first.join(stored, "_id").select("seq", F.lit("deleted").alias("result"))
    report = d.join(deleted, "seq", "left").select(
        "seq", "_id", F.coalesce(F.col("result"), F.lit("not_found")).alias("result")
    )
    return base.join(first.select("_id"), "_id", "left_anti"), report


def diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """``_id, change``: added, removed or changed (null equals null, lists element-wise)."""
    fields = doc_fields(before)
    b = before.select("_id", F.struct(*fields).alias("b"))
    a = after.select("_id", F.struct(*fields).alias("a"))
    j = b.join(a, "_id", "full_outer")
    change = (
        F.when(F.col("b").isNull(), "added")
        .when(F.col("a").isNull(), "removed")
        .when(~F.col("a").eqNullSafe(F.col("b")), "changed")
    )
    return j.select("_id", change.alias("change")).filter(F.col("change").isNotNull())
