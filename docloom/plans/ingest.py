"""Jobs that load raw JSON lines into the user collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators import sync as S
from docloom.plans.changes import ids_in_use
from docloom.sources import ingest as I
from docloom.sources.collections import create_table, fresh_name, save_table, write_rows
from docloom.sources.tables import doc_actions, ingest_lines, materialize, new_run_dir, user_docs


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line typed into the collection's fields, with an accepted flag."""
    p = I.parse_lines(ingest_lines(spark, data_dir))
    return p.select("line_id", "_id", "accepted", "name", "age", "sex", "bio", "tags")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be loaded, with the reason (malformed or bad_value)."""
    return I.rejects(ingest_lines(spark, data_dir))


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged schema of all JSON bodies: each top-level field, its type and first appearance."""
    return I.infer_schema(ingest_lines(spark, data_dir))


def ingest_ids_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = ingest_lines(spark, data_dir)
    return ids_in_use(user_docs(spark, data_dir), lines, doc_actions(spark, data_dir))


def doc_auto_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated id for every line without one: unique, unused and stable across runs."""
    return I.auto_ids(ingest_lines(spark, data_dir), ingest_ids_in_use(spark, data_dir))


def json_ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, quarantine, id and upsert every line; write the collection and per-line outcomes."""
    run = new_run_dir(spark, "json_ingest_load")
    lines = ingest_lines(spark, data_dir)
    parsed = materialize(I.parse_lines(lines), "parsed-lines")  # read by the quarantine, the collection and the outcomes
    write_rows(parsed.filter(~F.col("accepted")).select("line_id", "batch_id", "body", "reason"), f"{run}/quarantine")
    coll, outcome = I.load(user_docs(spark, data_dir), parsed, ingest_ids_in_use(spark, data_dir))
    write_rows(outcome, f"{run}/outcome")
    return create_table(coll, fresh_name("user_loaded"))


def schema_evolve_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every line with all the fields that it brings; the new collection has a typed column for each, read back as JSON."""
    run = new_run_dir(spark, "schema_evolve_load")
    lines = ingest_lines(spark, data_dir)
    write_rows(I.rejects(lines), f"{run}/quarantine")
    coll, outcome = I.load_all_fields(user_docs(spark, data_dir), lines, ingest_ids_in_use(spark, data_dir))
    write_rows(outcome, f"{run}/outcome")
    loaded = create_table(coll, fresh_name("user_evolved"))
    return loaded.select("_id", I.as_json(loaded).alias("source"))


def collection_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the lines as a full export: the fewest actions that make the collection equal to it, stored as a change log."""
    run = new_run_dir(spark, "collection_sync")
    parsed = materialize(I.parse_lines(ingest_lines(spark, data_dir)), "parsed-lines")  # read by the quarantine and twice by the comparison
    write_rows(parsed.filter(~F.col("accepted")).select("line_id", "batch_id", "body", "reason"), f"{run}/quarantine")
    actions = S.export_actions(user_docs(spark, data_dir), parsed)
    return save_table(S.as_change_log(actions), fresh_name("user_sync")).select(actions.columns)
