"""Jobs that apply the bulk change log to the user collection.

The change log holds index, update and delete actions ordered by ``seq``;
copies of a row (same ``seq``) are redeliveries of one action. Jobs that
"write the new collection" publish it under a fresh folder of the shared
work root and return the rows read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators import history as H
from docloom.operators import replay as R
from docloom.operators import sync as S
from docloom.operators import writes as W
from docloom.sources.collections import create_table, fresh_name, publish, save_table, write_rows
from docloom.sources.tables import doc_actions, new_run_dir, user_docs

# Point in time for the as-of rebuild: actions issued before it are applied.
AS_OF_CUTOFF = dt.datetime(2026, 4, 15, 0, 0, 0)


def ids_in_use(base: DataFrame, *logs: DataFrame) -> DataFrame:
    """Every id already in use: stored ids and the non-null ids named by the logs."""
    out = base.select("_id")
    for log in logs:
        out = out.unionByName(log.select("_id").filter(F.col("_id").isNotNull()))
    return out


def doc_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every id the change log names: found flag and the stored fields."""
    base = user_docs(spark, data_dir)
    keys = doc_actions(spark, data_dir).select("_id").filter(F.col("_id").isNotNull()).distinct()
    stored = base.withColumn("found", F.lit(True))
    j = keys.join(stored, "_id", "left")
    return j.select("_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), *R.doc_fields(base))


def doc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the earliest index action replaces or inserts the document; reports created/updated."""
    run = new_run_dir(spark, "doc_upsert")
    coll, report = W.upsert_first_index(user_docs(spark, data_dir), doc_actions(spark, data_dir))
    write_rows(report, f"{run}/report")
    return publish(coll, f"{run}/collection")


def doc_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the earliest update patches an existing document; reports updated/noop/document_missing."""
    run = new_run_dir(spark, "doc_update")
    coll, report = W.update_first(user_docs(spark, data_dir), doc_actions(spark, data_dir))
    write_rows(report, f"{run}/report")
    return publish(coll, f"{run}/collection")


def doc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every document that some delete action names."""
    run = new_run_dir(spark, "doc_delete")
    return publish(W.delete_named(user_docs(spark, data_dir), doc_actions(spark, data_dir)), f"{run}/collection")


def bulk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index action in one bulk: the last write to an id wins; id-less ones insert."""
    base, log = user_docs(spark, data_dir), doc_actions(spark, data_dir)
    run = new_run_dir(spark, "bulk_index")
    return publish(W.bulk_index(base, log, ids_in_use(base, log)), f"{run}/collection")


def bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes in seq order with each one's outcome (deleted or not_found)."""
    run = new_run_dir(spark, "bulk_delete")
    coll, report = W.bulk_delete(user_docs(spark, data_dir), doc_actions(spark, data_dir))
    publish(coll, f"{run}/collection")
    return write_rows(report, f"{run}/report")


def replayed(spark: SparkSession, data_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """The collection after the whole log (or the actions issued before ``before``)."""
    base, log = user_docs(spark, data_dir), doc_actions(spark, data_dir)
    taken = ids_in_use(base, log)
    if before is not None:
        log = log.filter(F.col("ts") < F.lit(before))
    return R.final_state(base, log, taken)


def bulk_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole log of interleaved actions; the final collection."""
    return replayed(spark, data_dir)


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection with only the actions issued before the cutoff applied, still in seq order."""
    return replayed(spark, data_dir, AS_OF_CUTOFF)


def replay_outcomes(spark: SparkSession, data_dir: str, chunk_rows: int = R.DEFAULT_CHUNK_ROWS) -> DataFrame:
    base, log = user_docs(spark, data_dir), doc_actions(spark, data_dir)
    return R.replay_report(base, log, ids_in_use(base, log), chunk_rows=chunk_rows)


def bulk_replay_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole log, write the new collection and the per-action report; return the report."""
    run = new_run_dir(spark, "bulk_replay_apply")
    base, log = user_docs(spark, data_dir), doc_actions(spark, data_dir)
    # The collection and the report share one prepared copy of the actions.
    actions = R.prepare_actions(log, ids_in_use(base, log))
    create_table(R.final_state(base, actions, prepared=True), fresh_name("user_replayed"))
    report = write_rows(R.replay_report(base, actions, prepared=True), f"{run}/report")
    return report.select("seq", "op", "_id", "result", "failed")


def bulk_outcome_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bulk request: its actions and how many ended with each outcome."""
    rep = replay_outcomes(spark, data_dir)
    kinds = ["created", "updated", "noop", "deleted", "not_found", "document_missing", "invalid"]
    return rep.groupBy("batch_id").agg(
        F.count("*").alias("actions"),
        *[F.count_if(F.col("result") == k).alias(k) for k in kinds],
        F.count_if(F.col("result").isin("document_missing", "invalid")).alias("errors"),
    )


def doc_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id named in the log: how often, how and when it is written (copies count once)."""
    log = doc_actions(spark, data_dir).filter(F.col("_id").isNotNull()).select("_id", "seq", "op", "ts")
    once = log.dropDuplicates(["seq"])
    op = F.col("op")
    return once.groupBy("_id").agg(
        F.count("*").alias("actions"),
        F.count_if(op == "index").alias("index_count"),
        F.count_if(op == "update").alias("update_count"),
        F.count_if(op == "delete").alias("delete_count"),
        F.count_if(~op.isin("index", "update", "delete")).alias("other_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def collection_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents added, removed or changed by replaying the whole log."""
    return W.diff(user_docs(spark, data_dir), bulk_mixed(spark, data_dir))


def doc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that a document has had, stored as a table from which any past state can be read."""
    base, log = user_docs(spark, data_dir), doc_actions(spark, data_dir)
    return save_table(H.version_history(base, log, ids_in_use(base, log)), fresh_name("user_history"))


def bulk_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with at most one action for each document, stored as a table to archive or resend."""
    return save_table(H.compact(doc_actions(spark, data_dir)), fresh_name("compact_log"))


def late_write_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs of the documents in which a late change overwrote one issued after it, stored as a log that continues the first."""
    log = doc_actions(spark, data_dir)
    repairs = S.late_write_repairs(user_docs(spark, data_dir), log)
    return save_table(S.as_change_log(repairs, log), fresh_name("late_write_repairs")).select("_id", "op", "doc", "set_fields")
