"""Ordered replay of keyed changes (index, update, delete) onto a collection.

State model. The effect of any sequence of actions on one document is
captured by a small summary that merges with ``max``:

* ``reset``: the latest ``index`` or ``delete`` (or the stored document,
  which counts as an index older than every action), as
  ``struct(seq, alive, field values...)``;
* ``set_<field>``: for each field, the latest ``update`` that set it, as
  ``struct(seq, value)``.

The document after the actions is alive iff ``reset.alive``, and each field
is ``set_<field>.value`` when that update is newer than the reset, else the
reset's value. An update of a missing document, or one older than the latest
reset, has no effect, exactly as in an in-order replay. Because the merge is
``max`` on ``seq``, it is associative, commutative and idempotent: the final
collection is a plain partial-then-final aggregation per ``_id`` (a hot
document is pre-aggregated on every map task), redelivered copies change
nothing, and the result does not depend on batching, arrival order or
partitioning.

The per-action outcome needs the state just before each action: a prefix
scan. The stored document counts as an index action older than all others, so
one window over the actions of an id does it. The actions of a busy document are
cut into ranges of ``seq`` ("chunks"): each is summarised by the same
aggregation, and a window over the few summaries gives the document with which
a chunk starts. No task ever holds more than one chunk of one document's
actions, however hot the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators.ids import assign_ids
from docloom.sources.tables import materialize

VALID_OPS = ("index", "update", "delete")
# Sequence number that orders the stored document before every action.
BASE_SEQ = -(2**63)
# Actions per chunk of the outcome scan; bounds the rows one task scans for one document.
DEFAULT_CHUNK_ROWS = 1_000_000


def doc_fields(base: DataFrame) -> list[str]:
    return [c for c in base.columns if c != "_id"]


def is_valid(op: Column, doc_id: Column) -> Column:
    return op.isin(*VALID_OPS) & (doc_id.isNotNull() | (op == "index"))


def with_targets(actions: DataFrame, taken: DataFrame | None, kind: str = "action", once: bool = False) -> DataFrame:
    """Add ``valid`` and ``target`` (the ``_id``, or a generated id for an index without one).

    ``once`` also leaves one row for each ``seq``.
    """
    a = actions.withColumn("valid", is_valid(F.col("op"), F.col("_id")))
    needs = F.col("valid") & F.col("_id").isNull()
    idless = a.filter(needs)
    ids = assign_ids(idless, "seq", kind, taken, out_col="target")
    if once:
        # Copies of an action meet by ``seq``, so the ids can join there without moving the actions again.
        return a.join(ids, "seq", "left").withColumn("target", F.coalesce("_id", "target")).dropDuplicates(["seq"])
    generated = idless.join(ids, "seq", "left")
    keyed = a.filter(~needs).withColumn("target", F.col("_id"))
    return keyed.unionByName(generated)


def base_reset(base: DataFrame, fields: list[str], seq: Column | int = BASE_SEQ) -> Column:
    return F.struct(F.lit(seq).alias("seq"), F.lit(True).alias("alive"), *[F.col(f).alias(f) for f in fields])


def action_lattice(actions: DataFrame, fields: list[str]) -> list[Column]:
    """The summary columns of single valid actions: ``reset`` and ``set_<field>``."""
    op = F.col("op")
    reset = F.when(
        op.isin("index", "delete"),
        F.struct(
            F.col("seq").alias("seq"),
            (op == "index").alias("alive"),
            *[F.when(op == "index", F.col("doc")[f]).alias(f) for f in fields],
        ),
    ).alias("reset")
    sets = F.coalesce(F.col("set_fields"), F.array().cast("array<string>"))
    cols = [reset]
    for f in fields:
        cols.append(
            F.when((op == "update") & F.array_contains(sets, f), F.struct(F.col("seq").alias("seq"), F.col("doc")[f].alias("v"))).alias(
                f"set_{f}"
            )
        )
    return cols


def merge_aggs(fields: list[str], reset: str = "reset") -> list[Column]:
    """Aggregates that merge summaries into one."""
    return [F.max(reset).alias("reset")] + [F.max(f"set_{f}").alias(f"set_{f}") for f in fields]


def field_values(fields: list[str], reset: Column, sets: dict[str, Column]) -> list[Column]:
    """Field values of a summary (valid only where ``reset.alive``)."""
    return [F.when(sets[f]["seq"] > reset["seq"], sets[f]["v"]).otherwise(reset[f]).alias(f) for f in fields]


def summarize(valid_actions: DataFrame, fields: list[str], keys: tuple[str, ...] = ("target",)) -> DataFrame:
    """Per key: the merged summary of its actions (partial aggregation before the shuffle)."""
    lat = valid_actions.select(*keys, *action_lattice(valid_actions, fields))
    return lat.groupBy(*keys).agg(*merge_aggs(fields))


def apply_summaries(base: DataFrame, summaries: DataFrame, fields: list[str]) -> DataFrame:
    """Collection after merging per-id summaries (keyed ``target``) into the stored rows."""
    b = base.select("_id", base_reset(base, fields).alias("base_reset"))
    s = summaries.withColumnRenamed("target", "_id")
    j = b.join(s, "_id", "full_outer")
    reset = F.greatest(F.col("base_reset"), F.col("reset"))
    sets = {f: F.col(f"set_{f}") for f in fields}
    j = j.withColumn("_r", reset)
    return j.filter(F.col("_r.alive")).select("_id", *field_values(fields, F.col("_r"), sets))


def prepare_actions(actions: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """One row per action (distinct ``seq``) with ``valid`` and ``target``, written once and read back."""
    return materialize(with_targets(actions, taken, once=True), "replay-actions")


def _known_ids(base: DataFrame, actions: DataFrame) -> DataFrame:
    return base.select("_id").union(actions.select("_id"))


def final_state(base: DataFrame, actions: DataFrame, taken: DataFrame | None = None, prepared: bool = False) -> DataFrame:
    """The collection after every valid action, applied per id in ``seq`` order.

    ``prepared`` marks actions that already went through ``prepare_actions``. Generated ids avoid those in
    ``taken``, by default every id that is stored or named by an action.
    """
    fields = doc_fields(base)
    a = actions if prepared else with_targets(actions, _known_ids(base, actions) if taken is None else taken)
    summaries = summarize(a.filter("valid"), fields)
    return apply_summaries(base, summaries, fields)


def _busy(valid: DataFrame, chunk_rows: int) -> DataFrame:
    """Documents with more actions than a tenth of a chunk, and the chunks (``lo, width``) of a log that has several.

    There is at most one such document for each ``chunk_rows / 10`` actions.
    """
    each = valid.groupBy("target").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    often = F.collect_list(F.when(F.col("n") > chunk_rows / 10, F.col("target")))
    log = each.agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), often.alias("often")).filter(F.col("n") > chunk_rows)
    width = F.ceil((F.col("hi") - F.col("lo") + 1) / F.ceil(F.col("n") / chunk_rows))
    return log.select(F.explode("often").alias("target"), "lo", width.alias("width"))


def states_before(base: DataFrame, valid: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, stored: bool = False) -> DataFrame:
    """Every valid action (distinct ``seq``) with its ``chunk`` and its document as it was just before.

    ``alive`` tells whether the document existed, ``was_<field>`` has its values (only where it did). Only the actions of
    busy documents have a ``chunk`` other than 0. Invalid actions may be there too: they change nothing, and one without a
    target has its ``seq`` as chunk, so that each stands alone. ``stored`` adds the stored documents, as index actions at ``BASE_SEQ``.
    """
    fields = doc_fields(base)
    own = ["target", "seq", "batch_id", "ts", "op", "doc", "set_fields"]
    rows = valid.withColumn("doc", F.struct(*[F.col("doc")[f].alias(f) for f in fields])).select(own)

    def as_action(documents: DataFrame, *keys: str) -> DataFrame:
        given = {"seq": F.lit(BASE_SEQ), "op": F.lit("index"), "doc": F.struct(*fields)}
        return documents.select(*keys, *[given.get(c, F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in own[1:]])

    rows = rows.unionByName(as_action(base.withColumnRenamed("_id", "target"), "target"))
    busy = F.broadcast(_busy(valid, chunk_rows))
    place = F.when(F.col("seq") > BASE_SEQ, F.floor((F.col("seq") - F.col("lo")) / F.col("width")) + 1).otherwise(-1)
    chunk = F.when(F.col("target").isNull(), F.col("seq")).when(F.col("lo").isNull(), 0).otherwise(place).cast("long").alias("chunk")

    sums = summarize(rows.join(busy, "target").select(*own, chunk), fields, ("target", "chunk"))
    prior = Window.partitionBy("target").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("target", "chunk", *[F.max(c).over(prior).alias(c) for c in ("reset", *[f"set_{f}" for f in fields])])
    starts = sums.filter("chunk > 0 and reset.alive").select("target", "chunk", *field_values(fields, F.col("reset"), {f: F.col(f"set_{f}") for f in fields}))
    x = rows.join(busy, "target", "left").select(*own, chunk).unionByName(as_action(starts, "target", "chunk"))

    # The summaries repeat the values of ``doc``, so they are made after the actions have moved.
    x = x.repartition("target", "chunk").select("*", *action_lattice(x, fields))
    inner = Window.partitionBy("target", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    x = x.select(*own, "chunk", *[F.max(c).over(inner).alias(c) for c in ("reset", *[f"set_{f}" for f in fields])])
    x = x.filter((F.col("seq") > BASE_SEQ) | (F.lit(stored) & (F.col("chunk") <= 0)))
    before = field_values(fields, F.col("reset"), {f: F.col(f"set_{f}") for f in fields})
    return x.select(
        "target", "chunk", "seq", "batch_id", "ts", "op", "doc", F.coalesce("set_fields", F.array().cast("array<string>")).alias("set_fields"),
        F.coalesce(F.col("reset.alive"), F.lit(False)).alias("alive"), *[value.alias(f"was_{f}") for f, value in zip(fields, before)],
    )


def _comparable(value: Column, kind: T.DataType) -> Column:
    """A value that is equal for equal values only, and short: a text of 32 bytes or more becomes its SHA-256 digest."""
    if not isinstance(kind, T.StringType):
        return value
    return F.when(F.octet_length(value) < 32, value.cast("binary")).otherwise(F.unhex(F.sha2(value, 256)))


def replay_report(
    base: DataFrame,
    actions: DataFrame,
    taken: DataFrame | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    prepared: bool = False,
) -> DataFrame:
    """One row per action (distinct ``seq``): ``seq, batch_id, ts, op, _id, result, failed``.

    Results: ``created``/``updated`` for index, ``updated``/``noop``/
    ``document_missing`` for update, ``deleted``/``not_found`` for delete,
    ``invalid`` for an unknown op or a missing id. Failed: document_missing
    and invalid.
    """
    fields = doc_fields(base)
    # Deduplicated actions with their targets are read several times below: computed once.
    a = actions if prepared else prepare_actions(actions, _known_ids(base, actions) if taken is None else taken)
    # The outcomes only depend on which values are equal, so long texts need not move.
    doc = F.struct(*[_comparable(F.col("doc")[f], base.schema[f].dataType).alias(f) for f in fields])
    known = a.filter("valid is not null").withColumn("doc", F.when(F.col("valid"), doc))
    x = states_before(base.select("_id", *[_comparable(F.col(f), base.schema[f].dataType).alias(f) for f in fields]), known, chunk_rows)
    alive, sets = F.col("alive"), F.col("set_fields")
    changed = reduce(
        lambda acc, f: acc | (F.array_contains(sets, f) & ~F.col(f"was_{f}").eqNullSafe(F.col("doc")[f])), fields, F.lit(False)
    )
    op = F.col("op")
    result = (
        F.when(~is_valid(op, F.col("target")), "invalid")
        .when(op == "index", F.when(alive, "updated").otherwise("created"))
        .when(op == "delete", F.when(alive, "deleted").otherwise("not_found"))
        .otherwise(F.when(~alive, "document_missing").when(changed, "updated").otherwise("noop"))
    )
    out = x.select("seq", "batch_id", "ts", "op", F.col("target").alias("_id"), result.alias("result"))
    return out.withColumn("failed", F.col("result").isin("document_missing", "invalid"))
