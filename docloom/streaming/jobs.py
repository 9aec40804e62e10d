"""Structured Streaming jobs over the change log, the raw lines and the search log.

Sources are folders (or files) of Parquet read with ``readStream``; progress
lives in a checkpoint folder, so a stopped job resumes at the first
micro-batch it had not committed. Outputs are written per micro-batch with
``foreachBatch`` as versioned folders (see ``versions``), which makes every
batch's output idempotent under replay.

What a change does to the collection is kept as the mergeable summaries of the
replay operator (see ``state``): merging a batch is a ``max`` per document, so the
result is independent of arrival order, batch boundaries and redelivered
copies, and equals a one-shot replay in ``seq`` order. A batch writes its own
changes; readers get the collection by merging them into the stored one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators import batch_search as B
from docloom.operators import replay as R
from docloom.operators.ids import assign_ids
from docloom.sources import ingest as I
from docloom.streaming import state as S
from docloom.streaming import versions as V

#: Keeps the counts and keys of large windows on disk instead of in the executors' memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StopAfterBatches(RuntimeError):
    """Raised after a given number of micro-batches wrote their outputs (simulates a crash)."""


def _run_stream(
    spark: SparkSession,
    source: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_batches: int | None = None,
    output_mode: str = "append",
) -> None:
    seen = {"n": 0}

    def on_batch(df: DataFrame, epoch: int) -> None:
        batch_fn(df, epoch)
        seen["n"] += 1
        if max_batches is not None and seen["n"] >= max_batches:
            raise StopAfterBatches(f"stopped after {seen['n']} micro-batches")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # the query keeps the settings that it starts with
    q = (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    spark.conf.set(STATE_STORE, before)
    try:
        q.awaitTermination()
    except Exception as exc:
        if max_batches is not None and "StopAfterBatches" in str(exc):
            raise StopAfterBatches(str(exc)) from exc
        raise


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or a single Parquet file (its folder, filtered by name)."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if V.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(parent)
    return r.parquet(path)


# ---- change log -> collection ------------------------------------------------------------


def _valid(actions: DataFrame) -> DataFrame:
    return actions.filter(R.is_valid(F.col("op"), F.col("_id")))


def replay_stream(
    spark: SparkSession,
    actions_path: str,
    base: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Keep the collection current from a stream of actions; return it as of the last micro-batch.

    ``out_dir`` holds the checkpoint and the changes. While the job runs, ``state.collection`` reads the current
    collection from there.
    """
    stream = read_stream(spark, actions_path, spark.read.parquet(actions_path).schema, files_per_batch)
    changes = f"{out_dir}/changes"

    def batch(df: DataFrame, epoch: int) -> None:
        S.add(spark, _valid(df), changes, epoch)

    _run_stream(spark, stream, batch, f"{out_dir}/checkpoint", max_batches)
    return S.collection(spark, base, changes)


def report_stream(
    spark: SparkSession,
    actions_path: str,
    base: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Report the outcome of every action of a stream, as a one-shot replay would; return the report.

    An action that arrives after later ones of its document changes what those did. So a micro-batch also reports anew
    the known actions that follow its own on the same documents, and nothing else. ``report`` reads what holds so far.
    """
    stream = read_stream(spark, actions_path, spark.read.parquet(actions_path).schema, files_per_batch)
    log, outcomes = f"{out_dir}/log", f"{out_dir}/outcomes"

    def batch(df: DataFrame, epoch: int) -> None:
        done = V.read(spark, log, [v for v in V.versions(spark, log) if v < epoch])
        new = df.dropDuplicates(["seq"])
        if done:  # copies of known actions change nothing
            new = new.join(done.select("seq"), "seq", "left_anti").select(df.columns)
        new = spark.read.parquet(V.write_version(new, log, epoch))
        touched = _valid(new).filter("_id is not null").groupBy("_id").agg(F.min("seq").alias("first"))
        known = _valid((done.drop("v").unionByName(new) if done else new)).join(touched, "_id").withColumn("target", F.col("_id"))
        # The documents as they were before the batch's first action on them, and all that happened to them since.
        before = R.summarize(known.filter("seq < first"), R.doc_fields(base))
        start = R.apply_summaries(base.join(touched, "_id", "left_semi"), before, R.doc_fields(base))
        found = R.replay_report(start, known.filter("seq >= first").withColumn("valid", F.lit(True)), prepared=True)
        alone = new.filter(F.col("_id").isNull() | ~F.coalesce(R.is_valid(F.col("op"), F.col("_id")), F.lit(False)))
        result = F.when(F.col("op") == "index", "created").otherwise("invalid")
        alone = alone.select("seq", "op", "_id", result.alias("result")).withColumn("failed", F.col("result") == "invalid")
        V.write_version(found.select(alone.columns).unionByName(alone), outcomes, epoch)

    _run_stream(spark, stream, batch, f"{out_dir}/checkpoint", max_batches)
    return report(spark, base, outcomes)


def report(spark: SparkSession, base: DataFrame, outcomes: str) -> DataFrame:
    """``seq, op, _id, result, failed`` of every action reported so far, as the latest batch has corrected it."""
    written = V.read(spark, outcomes, V.versions(spark, outcomes))
    if not written:
        return spark.createDataFrame([], "seq long, op string, _id string, result string, failed boolean")
    latest = written.groupBy("seq").agg(F.max_by(F.struct("op", "_id", "result", "failed"), "v").alias("r")).select("seq", "r.*")
    made = latest.filter("_id is null and result = 'created'")
    ids = assign_ids(made, "seq", "action", base.select("_id").union(latest.select("_id")), out_col="made")
    return latest.join(ids, "seq", "left").select("seq", "op", F.coalesce("_id", "made").alias("_id"), "result", "failed")


def index_stream(
    spark: SparkSession,
    actions_path: str,
    base: DataFrame,
    out_dir: str,
    fields: list[str],
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Keep a stored search index of some text fields current from a stream of actions; return it.

    The stored collection is indexed once. A micro-batch then indexes the documents that it changes. ``state.index`` reads
    the current index, and ``postings.search_index`` searches it.
    """
    stream = read_stream(spark, actions_path, spark.read.parquet(actions_path).schema, files_per_batch)
    S.index_stored(spark, base, out_dir, fields)

    def batch(df: DataFrame, epoch: int) -> None:
        S.add(spark, _valid(df), f"{out_dir}/changes", epoch, dated=True)
        S.index_changed(spark, base, out_dir, fields, epoch)

    _run_stream(spark, stream, batch, f"{out_dir}/checkpoint", max_batches)
    return S.index(spark, base, out_dir)


# ---- raw lines -> collection -------------------------------------------------------------


def ingest_stream(
    spark: SparkSession,
    lines_path: str,
    base: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Type, quarantine and upsert raw JSON lines from a stream; return the collection as of the last micro-batch.

    Per id the line with the largest ``line_id`` wins, whatever the arrival
    order; rejected lines go to ``quarantine/v=<epoch>``.
    """
    stream = read_stream(spark, lines_path, spark.read.parquet(lines_path).schema, files_per_batch)
    changes = f"{out_dir}/changes"

    def batch(df: DataFrame, epoch: int) -> None:
        parsed = I.parse_lines(df)
        V.write_version(parsed.filter(~F.col("accepted")).select("line_id", "batch_id", "body", "reason"), f"{out_dir}/quarantine", epoch)
        # An accepted line writes a whole document, as an index action does.
        doc = F.struct(*R.doc_fields(base)).alias("doc")
        nothing = F.lit(None).cast("array<string>").alias("set_fields")
        written = parsed.filter("accepted").select(F.col("line_id").alias("seq"), F.lit("index").alias("op"), "_id", doc, nothing)
        S.add(spark, written, changes, epoch)

    _run_stream(spark, stream, batch, f"{out_dir}/checkpoint", max_batches)
    return S.collection(spark, base, changes, kind="line")


# ---- search log -> answers ---------------------------------------------------------------


def search_stream(
    spark: SparkSession,
    requests_path: str,
    docs: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Answer streamed search requests against a static collection; return every answer written.

    Each micro-batch's pages go to ``answers/v=<epoch>``; corpus statistics
    always cover the whole collection.
    """
    schema = spark.read.parquet(requests_path).schema
    stream = read_stream(spark, requests_path, schema, files_per_batch)
    root = f"{out_dir}/answers"
    collection = B.analyse(docs)

    def batch(df: DataFrame, epoch: int) -> None:
        V.write_version(B.pages(B.run(collection, df)).drop("sig"), root, epoch)

    _run_stream(spark, stream, batch, f"{out_dir}/checkpoint", max_batches)
    found = V.read(spark, root, V.versions(spark, root))
    return found.drop("v") if found else spark.createDataFrame([], "query_id bigint, rank int, _id string, _score double")


# ---- windowed counts ---------------------------------------------------------------------


def _latest_counts(spark: SparkSession, root: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    found = V.read(spark, root, V.versions(spark, root))
    if not found:
        return spark.createDataFrame([], schema)
    latest = found.groupBy(*keys).agg(F.max_by(F.struct(*values), "v").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def action_counts_windowed(
    spark: SparkSession, actions_path: str, out_dir: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Hourly event-time counts of distinct actions per op, updated as late rows arrive.

    Copies are dropped by ``seq`` with streaming deduplication; counts are a
    stateful aggregation in update mode, so a late action updates its own
    (earlier) window. No watermark: no row is ever dropped as too late.
    """
    schema = spark.read.parquet(actions_path).schema
    s = read_stream(spark, actions_path, schema, files_per_batch)
    counts = (
        s.select("seq", "ts", "op")
        .dropDuplicates(["seq"])
        .groupBy(F.window("ts", "1 hour"), F.col("op"))
        .agg(F.count("*").alias("actions"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "op", "actions")
    )
    root = f"{out_dir}/updates"
    _run_stream(spark, counts, lambda df, e: V.write_version(df, root, e), f"{out_dir}/checkpoint", max_batches, "update")
    return _latest_counts(
        spark, root, ["window_start", "op"], ["window_end", "actions"],
        "window_start timestamp_ntz, op string, window_end timestamp_ntz, actions bigint",
    ).select("window_start", "window_end", "op", "actions")


def search_volume_windowed(
    spark: SparkSession, requests_path: str, out_dir: str, files_per_batch: int | None = None, max_batches: int | None = None
) -> DataFrame:
    """Ten-minute counts of requests per field and mode, with how many had an empty query."""
    schema = spark.read.parquet(requests_path).schema
    s = read_stream(spark, requests_path, schema, files_per_batch)
    empty = F.col("q").isNull() | (F.regexp_replace(F.col("q"), r"^\s+|\s+$", "") == "")
    counts = (
        s.groupBy(F.window("ts", "10 minutes"), F.col("field"), F.col("mode"))
        .agg(F.count("*").alias("requests"), F.count_if(empty).alias("empty_q"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "field",
            "mode",
            "requests",
            "empty_q",
        )
    )
    root = f"{out_dir}/updates"
    _run_stream(spark, counts, lambda df, e: V.write_version(df, root, e), f"{out_dir}/checkpoint", max_batches, "update")
    return _latest_counts(
        spark, root, ["window_start", "field", "mode"], ["window_end", "requests", "empty_q"],
        "window_start timestamp_ntz, field string, mode string, window_end timestamp_ntz, requests bigint, empty_q bigint",
    ).select("window_start", "window_end", "field", "mode", "requests", "empty_q")
