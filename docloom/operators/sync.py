"""The fewest bulk actions that turn one state of a collection into another.

A document that is missing gets an ``index`` with its whole body, one that should go a ``delete``, and one with other
values an ``update`` of just the fields that differ. ``as_change_log`` makes the actions a log for the replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.operators import replay as R


def action_between(before: Column, after: Column, fields: list[str]) -> list[Column]:
    """``op``, ``doc`` and ``set_fields`` that turn one state of a document into another; ``op`` is null if they are equal.

    A state is a struct of the fields, or null where the document does not exist.
    """
    differs = {f: ~before[f].eqNullSafe(after[f]) for f in fields}
    changed = F.array_compact(F.array(*[F.when(differs[f], F.lit(f)) for f in fields]))
    op = F.when(before.isNull(), F.when(after.isNotNull(), "index")).when(after.isNull(), "delete").when(F.size(changed) > 0, "update")
    patch = F.struct(*[F.when(differs[f], after[f]).alias(f) for f in fields])
    return [op.alias("op"), F.when(op == "index", after).when(op == "update", patch).alias("doc"), F.when(op == "update", changed).alias("set_fields")]


def export_actions(base: DataFrame, parsed: DataFrame) -> DataFrame:
    """What makes a collection equal to a full export: ``op, _id, line_id, doc, set_fields``.

    ``parsed`` has the export's typed lines (``ingest.parse_lines``). The last accepted line of an ``_id`` is the wanted
    document. A stored document that only rejected lines name stays as it is. An accepted line without an ``_id`` is a new
    document.
    """
    fields = R.doc_fields(base)
    body, accepted = F.struct(*fields), F.when(F.col("accepted"), F.col("line_id"))
    wanted = parsed.filter("_id is not null").groupBy("_id").agg(
        F.max(accepted).alias("line_id"), F.max_by(body, accepted).alias("wanted"), F.lit(True).alias("named")
    )
    both = base.select("_id", body.alias("stored")).join(wanted, "_id", "full_outer").filter("named is null or line_id is not null")
    found = both.select("_id", "line_id", *action_between(F.col("stored"), F.col("wanted"), fields)).filter("op is not null")
    nothing = F.lit(None).cast("array<string>").alias("set_fields")
    new = parsed.filter("accepted and _id is null").select("_id", "line_id", F.lit("index").alias("op"), body.alias("doc"), nothing)
    return found.unionByName(new).select("op", "_id", "line_id", "doc", "set_fields")


def late_write_repairs(base: DataFrame, actions: DataFrame) -> DataFrame:
    """What undoes the harm of actions that arrived late: ``_id, op, doc, set_fields``.

    A document is harmed if a replay in the order of arrival (``seq``) leaves it other than one in the order in which
    clients issued the actions (``ts``, then ``seq``). The result turns the former state into the latter.
    """
    fields = R.doc_fields(base)
    named = actions.filter(R.is_valid(F.col("op"), F.col("_id")) & F.col("_id").isNotNull())
    never = F.lit(None).cast(actions.schema["ts"].dataType)
    orders = {
        "arrived": (F.col("seq"), F.lit(R.BASE_SEQ)),
        "issued": (F.struct("ts", "seq"), F.struct(never.alias("ts"), F.lit(R.BASE_SEQ).alias("seq"))),
    }
    both, states = None, []
    for name, (order, oldest) in orders.items():
        merged = R.summarize(named.withColumn("seq", order), fields, ("_id",))
        merged = merged.select("_id", F.struct("reset", *[f"set_{f}" for f in fields]).alias(name))
        both = merged if both is None else both.join(merged, "_id")
        reset = F.coalesce(F.col(name)["reset"], F.when(F.col("is_stored"), R.base_reset(base, fields, oldest)))
        values = R.field_values(fields, reset, {f: F.col(name)[f"set_{f}"] for f in fields})
        states.append(F.when(reset["alive"], F.struct(*values)).alias(name))
    documents = both.join(base.withColumn("is_stored", F.lit(True)), "_id", "left").select("_id", *states)
    return documents.select("_id", *action_between(F.col("arrived"), F.col("issued"), fields)).filter("op is not null")


def as_change_log(found: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Give actions the columns of a change log and a place behind every action of the log ``after``.

    They are one batch, issued with the last action of that log, or now without one. Numbers differ from run to run, so
    write the result once and read it from there.
    """
    if after is None:
        last = {"seq": F.lit(0), "batch_id": F.lit(0), "ts": F.localtimestamp()}
    else:
        last = after.agg(F.struct(*[F.max(c).alias(c) for c in ("seq", "batch_id", "ts")]).alias("last")).scalar()
    return found.select(
        (F.coalesce(last["seq"], F.lit(0)) + 1 + F.monotonically_increasing_id()).alias("seq"),
        (F.coalesce(last["batch_id"], F.lit(0)) + 1).cast("long").alias("batch_id"),
        F.coalesce(last["ts"], F.localtimestamp()).alias("ts"),
        *found.columns,
    )
