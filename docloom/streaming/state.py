"""What a stream of changes has done so far to a collection and to its search index.

A batch of actions becomes one summary for each document (see ``replay``) and is written as a version; versions merge with
``max``. Documents that were created without an ``_id`` are known by the ``seq`` of their action (``made_by``). They get their
ids when the collection is read, so no id that a client sends later can meet one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators import postings as P
from docloom.operators import replay as R
from docloom.operators.ids import assign_ids
from docloom.streaming import versions as V

KEY = ["_id", "made_by"]
#: Number of the version that holds the index of the stored collection.
STORED = -1


def _made_by() -> Column:
    return F.when(F.col("_id").isNull(), F.col("seq")).alias("made_by")


def _merged(changes: DataFrame) -> DataFrame:
    aggs = R.merge_aggs([c.removeprefix("set_") for c in changes.columns if c.startswith("set_")])
    if "since" in changes.columns:
        aggs.append(F.max("since").alias("since"))
    return changes.groupBy(*KEY).agg(*aggs)


def add(spark: SparkSession, valid: DataFrame, changes: str, epoch: int, dated: bool = False) -> None:
    """Write a batch of valid actions to the folder ``changes``. ``dated`` also keeps each document's last batch, in ``since``."""
    fields = valid.schema["doc"].dataType.names
    since = [F.lit(epoch).alias("since")] if dated else []
    found = _merged(valid.select("_id", _made_by(), *R.action_lattice(valid, fields), *since))
    if earlier := V.read(spark, changes, V.taken_up(epoch)):
        found = _merged(found.unionByName(earlier.drop("v")))
    V.write_version(found, changes, epoch)


def _changes(spark: SparkSession, changes: str, epoch: int) -> DataFrame:
    """One summary for each document that a batch up to ``epoch`` has changed."""
    parts = V.whole(epoch)
    found = V.read(spark, changes, parts).drop("v")
    return _merged(found) if len(parts) > 1 else found  # a single version is merged already


def _documents(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The documents with ``made_by``; those that have it have no ``_id`` yet."""
    fields = R.doc_fields(base)
    named = changes.filter("made_by is null").drop("made_by").withColumnRenamed("_id", "target")
    new = changes.filter("made_by is not null").select(*KEY, *[F.col("reset")[f].alias(f) for f in fields])
    return R.apply_summaries(base, named, fields).withColumn("made_by", F.lit(None).cast("long")).unionByName(new)


def _with_ids(rows: DataFrame, taken: DataFrame, kind: str) -> DataFrame:
    """Gives an id to the rows that have ``made_by``."""
    ids = assign_ids(rows.filter("made_by is not null"), "made_by", kind, taken, out_col="new_id")
    # Most rows have no ``made_by``. Their ``_id`` spreads them over the tasks; in a row with ``made_by`` it is null and adds nothing.
    spread = rows.withColumn("at", F.xxhash64("made_by", "_id"))
    found = spread.join(ids.withColumn("at", F.xxhash64("made_by")), ["made_by", "at"], "left")
    return found.withColumn("_id", F.coalesce("_id", "new_id")).drop("new_id", "made_by", "at")


def collection(spark: SparkSession, base: DataFrame, changes: str, kind: str = "action") -> DataFrame:
    """The stored collection ``base`` with all changes so far. ``kind`` begins the generated ids."""
    done = V.versions(spark, changes)
    if not done:
        return base
    found = _changes(spark, changes, done[-1])
    return _with_ids(_documents(base, found), base.select("_id").union(found.select("_id")), kind).select(base.columns)


# ---- search index ------------------------------------------------------------------------


def _write_index(postings: DataFrame, out_dir: str, epoch: int) -> None:
    # In the order of the terms, so that a search for some of them reads few row groups. The documents of a frequent term go to several tasks.
    V.write_version(postings.repartitionByRange("field", "term", *KEY).sortWithinPartitions("field", "term"), f"{out_dir}/index", epoch)


def _same_document(one: str, other: str) -> Column:
    return reduce(Column.__and__, (F.col(f"{one}.{key}").eqNullSafe(F.col(f"{other}.{key}")) for key in KEY))


def _latest(postings: DataFrame, changed: DataFrame) -> DataFrame:
    """Postings that no later batch has replaced, with the ``new_id`` of their document.

    ``changed`` has the last batch of each changed document, in ``since``, and its ``new_id``.
    """
    found = postings.alias("p").join(changed.alias("c"), _same_document("p", "c"), "left")
    return found.filter(F.col("p.since") == F.coalesce("c.since", F.lit(STORED))).select("p.*", "c.new_id")


def _postings(docs: DataFrame, fields: list[str], epoch: int) -> DataFrame:
    """Postings of documents that are known by ``_id`` or ``made_by``, marked with the batch that indexed them."""
    key = F.struct(*KEY).alias("_id")
    found = P.postings(docs.select(key, *fields), fields)
    return found.select("field", "term", "_id._id", "_id.made_by", "tf", F.col("dl").cast("long").alias("dl"), F.lit(epoch).alias("since"))


def index_stored(spark: SparkSession, base: DataFrame, out_dir: str, fields: list[str]) -> None:
    """Index the whole stored collection, unless an earlier start has done so."""
    if STORED not in V.versions(spark, f"{out_dir}/index"):
        _write_index(_postings(base.withColumn("made_by", F.lit(None).cast("long")), fields, STORED), out_dir, STORED)


def _changed_by(spark: SparkSession, changes: str, epoch: int) -> DataFrame:
    """The summaries of the documents that batch ``epoch`` has changed, with all changes so far."""
    newest, *older = V.whole(epoch)
    found = V.read(spark, changes, [newest]).filter(F.col("since") == epoch).drop("v")
    if not older:
        return found
    known = V.read(spark, changes, older).drop("v").alias("k").join(found.select(*KEY).alias("f"), _same_document("k", "f"), "left_semi")
    return _merged(found.unionByName(known))


def index_changed(spark: SparkSession, base: DataFrame, out_dir: str, fields: list[str], epoch: int) -> None:
    """Index the documents that batch ``epoch`` has changed, as they are with all changes so far."""
    changes = _changed_by(spark, f"{out_dir}/changes", epoch)
    named = changes.filter("_id is not null").select("_id")
    found = _postings(_documents(base.join(named, "_id", "left_semi"), changes), fields, epoch)
    if earlier := V.read(spark, f"{out_dir}/index", V.taken_up(epoch)):
        changed = _changes(spark, f"{out_dir}/changes", epoch).select(*KEY, "since", F.lit(None).alias("new_id"))
        found = _latest(earlier.drop("v"), changed).drop("new_id").unionByName(found)
    _write_index(found, out_dir, epoch)


def index(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """The current index: ``field, term, _id, tf, dl``."""
    columns = ["field", "term", "_id", "tf", "dl"]
    epoch = V.versions(spark, f"{out_dir}/index")[-1]
    found = V.read(spark, f"{out_dir}/index", [STORED, *V.whole(epoch)]).drop("v")
    if epoch == STORED:
        return found.select(columns)
    changed = _changes(spark, f"{out_dir}/changes", epoch).select(*KEY, "since")
    # A document has many postings, so it gets its id before they are joined.
    taken = base.select("_id").union(changed.select("_id"))
    changed = _with_ids(changed.withColumn("key", F.struct(*KEY)), taken, "action").select("key.*", "since", F.col("_id").alias("new_id"))
    return _latest(found, changed).withColumn("_id", F.coalesce("new_id", "_id")).select(columns)
