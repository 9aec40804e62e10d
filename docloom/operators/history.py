"""What a change log did to each document over time, and shorter logs that do the same.

``version_history`` lists every state that a document has had, with the range of ``seq`` in which it held. ``compact`` merges
all actions on a document into one. Both build on the summaries of ``replay``, so a document that receives a third of all
actions is merged on the map side or scanned in chunks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.operators import replay as R
from docloom.sources.tables import materialize


def version_history(base: DataFrame, actions: DataFrame, taken: DataFrame | None = None, chunk_rows: int = R.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every version of every document: ``_id, from_seq, to_seq, from_ts`` and its fields.

    A stored document is a version without ``from_seq``. Each action that creates a document or changes one of its values
    begins a version, which lasts until the action ``to_seq`` changes or removes the document, or until now (null).
    """
    fields = R.doc_fields(base)
    known = base.select("_id").union(actions.select("_id")) if taken is None else taken
    valid = R.prepare_actions(actions, known).filter("valid")
    doc, op = F.col("doc"), F.col("op")
    written = lambda f: (op == "index") | ((op == "update") & F.array_contains("set_fields", f))
    now = {f: F.when(written(f), doc[f]).otherwise(F.col(f"was_{f}")) for f in fields}
    lives = (op == "index") | ((op == "update") & F.col("alive"))
    differs = reduce(Column.__or__, (~F.col(f"was_{f}").eqNullSafe(value) for f, value in now.items()))
    stored = F.col("seq") == R.BASE_SEQ
    steps = R.states_before(base, valid, chunk_rows, stored=True).filter(stored | (lives != F.col("alive")) | (lives & differs))
    steps = steps.select("target", "chunk", "seq", F.when(~stored, F.col("seq")).alias("from_seq"), "ts", lives.alias("lives"), *[v.alias(f) for f, v in now.items()])
    within = F.expr("lead(from_seq) ignore nulls over (partition by target, chunk order by seq)")
    steps = materialize(steps.withColumn("within", within).drop("seq"), "history-steps")

    # The next step of a busy document may be the first one of its next chunk with any.
    chunks = steps.filter("chunk != 0").groupBy("target", "chunk").agg(F.min("from_seq").alias("first"))
    chunks = chunks.select("target", "chunk", F.lead("first").over(Window.partitionBy("target").orderBy("chunk")).alias("following"))
    return steps.filter("lives").join(F.broadcast(chunks), ["target", "chunk"], "left").select(
        F.col("target").alias("_id"), "from_seq", F.coalesce("within", "following").alias("to_seq"), F.col("ts").alias("from_ts"), *fields
    )


def state_at(history: DataFrame, seq: int) -> DataFrame:
    """The collection as it was after the action ``seq``."""
    held = (F.col("from_seq").isNull() | (F.col("from_seq") <= seq)) & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))
    return history.filter(held).drop("from_seq", "to_seq", "from_ts")


def compact(actions: DataFrame) -> DataFrame:
    """A log with at most one action for each document, which changes any collection as ``actions`` does.

    The last ``index`` of a document takes up all later updates, its last ``delete`` stays as it is, and a document with
    neither gets one update of all fields that some update sets. Actions carry ``seq``, ``batch_id`` and ``ts`` of the last
    one they replace. Every ``index`` without an ``_id`` stays. Actions that change nothing on any collection are left out.
    """
    fields = list(actions.schema["doc"].dataType.names)
    valid = actions.filter(R.is_valid(F.col("op"), F.col("_id")))
    last = F.struct("seq", "batch_id", "ts")
    merged = valid.filter("_id is not null").select("_id", last.alias("last"), *R.action_lattice(valid, fields)).groupBy("_id").agg(
        F.max("last").alias("last"), F.max("reset").alias("reset"), *[F.max(f"set_{f}").alias(f"set_{f}") for f in fields]
    )
    reset, sets = F.col("reset"), {f: F.col(f"set_{f}") for f in fields}
    changed = F.array_compact(F.array(*[F.when(value.isNotNull(), F.lit(f)) for f, value in sets.items()]))
    patch = F.struct(*[value["v"].alias(f) for f, value in sets.items()])
    op = F.when(reset.isNull(), "update").when(reset["alive"], "index").otherwise("delete")
    doc = F.when(reset.isNull(), patch).when(reset["alive"], F.struct(*R.field_values(fields, reset, sets)))
    merged = merged.filter(reset.isNotNull() | (F.size(changed) > 0))
    one = merged.select("last.*", op.alias("op"), "_id", doc.alias("doc"), F.when(reset.isNull(), changed).alias("set_fields"))
    new = valid.filter("_id is null").dropDuplicates(["seq"])
    whole = F.struct(*[F.col("doc")[f].alias(f) for f in fields]).alias("doc")
    nothing = F.lit(None).cast("array<string>").alias("set_fields")
    return one.unionByName(new.select("seq", "batch_id", "ts", "op", "_id", whole, nothing))
