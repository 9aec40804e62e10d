"""Streaming jobs equal their one-shot versions across micro-batches, stops and restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from docloom.operators import postings as P
from docloom.operators import replay as R
from docloom.operators import search as Q
from docloom.operators.query import Match
from docloom.sources import ingest as I
from docloom.streaming import jobs as J
from docloom.streaming import state as S
from tests.compare import assert_same_rows
from tests.test_writes import actions, base_df, doc


def split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, later files holding later rows of ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:03d}"))
    src = os.path.join(folder, "all")
    os.makedirs(src)
    for p in range(1, parts + 1):
        d = os.path.join(folder, f"part{p:03d}")
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(src, f"{p:03d}-{f}"))
    return src


def keyed(rows):
    return [(r["_id"], r["name"], r["age"], r["sex"], r["bio"], tuple(r["tags"] or ()) if r["tags"] is not None else None)
            for r in rows if not r["_id"].startswith(("action-", "line-"))]


def unkeyed(rows):
    return [(r["name"], r["age"]) for r in rows if r["_id"].startswith(("action-", "line-"))]


def test_replay_stream_survives_restart(spark, odd):
    base = spark.read.parquet(f"{odd}/user_docs.parquet")
    log = spark.read.parquet(f"{odd}/doc_actions.parquet")
    work = tempfile.mkdtemp(prefix="replay-stream-")
    src = split(log, work, 4, F.rand(7))
    out = os.path.join(work, "out")
    with pytest.raises(J.StopAfterBatches):
        J.replay_stream(spark, src, base, out, files_per_batch=1, max_batches=2)
    final = J.replay_stream(spark, src, base, out, files_per_batch=1).collect()
    expected = R.final_state(base, log).collect()
    assert_same_rows(keyed(final), keyed(expected))
    assert sorted(unkeyed(final), key=repr) == sorted(unkeyed(expected), key=repr)


def test_ingest_stream_equals_batch_load(spark, sf001):
    base = spark.read.parquet(f"{sf001}/user_docs.parquet")
    lines = spark.read.parquet(f"{sf001}/ingest_lines.parquet")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    src = split(lines, work, 3, F.col("received_at"))
    out = os.path.join(work, "out")
    with pytest.raises(J.StopAfterBatches):
        J.ingest_stream(spark, src, base, out, files_per_batch=1, max_batches=1)
    final = J.ingest_stream(spark, src, base, out, files_per_batch=1).collect()
    expected, _ = I.load(base, I.parse_lines(lines), base.select("_id"))
    assert_same_rows(keyed(final), keyed(expected.collect()))


def test_windowed_counts_survive_restart(spark, odd):
    log = spark.read.parquet(f"{odd}/doc_actions.parquet")
    work = tempfile.mkdtemp(prefix="window-stream-")
    src = split(log, work, 3, F.col("seq"))
    out = os.path.join(work, "out")
    with pytest.raises(J.StopAfterBatches):
        J.action_counts_windowed(spark, src, out, files_per_batch=1, max_batches=1)
    got = J.action_counts_windowed(spark, src, out, files_per_batch=1).collect()
    once = log.dropDuplicates(["seq"]).groupBy(F.window("ts", "1 hour"), "op").agg(F.count("*").alias("actions"))
    expected = once.select("window.start", "window.end", "op", "actions").collect()
    assert_same_rows(got, expected)


def test_search_volume_windows_survive_restart(spark, odd):
    reqs = spark.read.parquet(f"{odd}/search_requests.parquet")
    work = tempfile.mkdtemp(prefix="volume-stream-")
    src = split(reqs, work, 3, F.col("query_id"))
    out = os.path.join(work, "out")
    with pytest.raises(J.StopAfterBatches):
        J.search_volume_windowed(spark, src, out, files_per_batch=1, max_batches=2)
    got = J.search_volume_windowed(spark, src, out, files_per_batch=1).collect()
    empty = F.col("q").isNull() | (F.trim(F.col("q")) == "")
    batch = reqs.groupBy(F.window("ts", "10 minutes"), "field", "mode").agg(
        F.count("*").alias("requests"), F.count_if(empty).alias("empty_q")
    )
    expected = batch.select("window.start", "window.end", "field", "mode", "requests", "empty_q").collect()
    assert_same_rows(got, expected)


def test_reports_are_corrected_when_actions_arrive_late(spark, odd):
    base, log = spark.read.parquet(f"{odd}/user_docs.parquet"), spark.read.parquet(f"{odd}/doc_actions.parquet")
    work = tempfile.mkdtemp(prefix="report-stream-")
    src, out = split(log, work, 5, F.rand(3)), os.path.join(work, "out")
    with pytest.raises(J.StopAfterBatches):
        J.report_stream(spark, src, base, out, files_per_batch=1, max_batches=3)
    got = J.report_stream(spark, src, base, out, files_per_batch=1).collect()
    expected = R.replay_report(base, log).select("seq", "op", "_id", "result", "failed").collect()
    assert_same_rows(got, expected)


def test_the_stored_index_equals_one_built_anew(spark, odd):
    base, log = spark.read.parquet(f"{odd}/user_docs.parquet"), spark.read.parquet(f"{odd}/doc_actions.parquet")
    work = tempfile.mkdtemp(prefix="index-stream-")
    src, out, fields = split(log, work, 5, F.rand(4)), os.path.join(work, "out"), ["name", "sex", "bio"]
    with pytest.raises(J.StopAfterBatches):
        J.index_stream(spark, src, base, out, fields, files_per_batch=1, max_batches=2)
    index = J.index_stream(spark, src, base, out, fields, files_per_batch=1).cache()
    final = R.final_state(base, log).cache()
    columns = ["field", "term", "_id", "tf", "dl"]
    assert_same_rows(index.select(columns).collect(), P.postings(final, fields).select(columns).collect())
    expected = Q.search(final, Match("name", "王 李"), size=20).hits.select("rank", "_id", "_score").collect()
    assert_same_rows(P.search_index(index, "name", "王 李", 20).collect(), expected)


def test_a_client_may_send_the_id_that_a_document_got(spark):
    """Actions and ids are made up. The second action names the id that the first one's document has by then."""
    base = base_df(spark, {})
    for rows in ([(5, None), (6, "action-5-1")], [(6, "action-5-1"), (5, None)]):
        work = tempfile.mkdtemp(prefix="given-ids-")
        for n, (seq, _id) in enumerate([*rows, rows[0]]):
            actions(spark, [(seq, "index", _id, doc(f"n{seq}"), None)]).coalesce(1).write.mode("append").parquet(f"{work}/log")
            got = J.replay_stream(spark, f"{work}/log", base, f"{work}/out").collect()
            assert len(got) == len({r["_id"] for r in got}) == min(n + 1, 2)
        assert {r["_id"] for r in got if r["name"] == "n6"} == {"action-5-1"}


def test_documents_with_an_id_are_spread_over_the_tasks_when_others_get_theirs(spark):
    rows = spark.range(2_000).selectExpr("if(id < 20, null, string(id)) as _id", "if(id < 20, id, null) as made_by", "id as age")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = S._with_ids(rows, rows.select("_id"), "line").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r["_id"]: r["age"] for r in found} == {f"line-{i}-1" if i < 20 else str(i): i for i in range(2_000)}
    assert max(Counter(r["task"] for r in found).values()) < 500


def test_the_postings_of_one_frequent_term_are_written_by_several_tasks(spark, tmp_path):
    postings = spark.range(0, 20_000, 1, 4).selectExpr("'sex' as field", "'x' as term", "cast(id as string) as _id", "cast(null as long) as made_by", "1L as tf", "1L as dl", "-1 as since")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions stay apart
    S._write_index(postings, str(tmp_path), S.STORED)
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    written = spark.read.parquet(f"{tmp_path}/index/v={S.STORED}")
    sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 5_000


def test_an_index_batch_reads_its_actions_once(spark, tmp_path, monkeypatch):
    """The actions are made up: one comes twice, one has no id, and one removes a stored document."""
    rows = [(1, "index", "a", doc("new name"), None), (1, "index", "a", doc("new name"), None), (2, "index", None, doc("x x"), None), (3, "delete", "b", None, None)]
    actions(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/log")
    base = base_df(spark, {i: dict(zip(["name", "age", "sex", "bio", "tags"], doc(i))) for i in "abc"})
    read, open_stream = spark.sparkContext.accumulator(0), J.read_stream

    @F.udf("long")
    def counted(seq):
        read.add(1)
        return seq

    monkeypatch.setattr(J, "read_stream", lambda *args: open_stream(*args).withColumn("seq", counted.asNondeterministic()("seq")))
    found = J.index_stream(spark, f"{tmp_path}/log", base, f"{tmp_path}/out", ["name"]).select("term", "_id", "tf", "dl").collect()
    assert_same_rows(found, [("new", "a", 1, 2), ("name", "a", 1, 2), ("x", "action-2-1", 2, 2), ("c", "c", 1, 1)])
    assert read.value == len(rows)
