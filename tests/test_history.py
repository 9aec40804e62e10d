"""Version histories and compacted logs against a plain replay of random logs, which the tests make up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docloom.operators import history as H
from docloom.operators import replay as R
from tests.compare import assert_same_rows
from tests.test_writes import FIELDS, actions, base_df, doc, sequential

BASE = {i: dict(zip(FIELDS, doc(i, 1, tags=["x"]))) for i in "abc"}


def random_log(seed, size=250):
    rng = random.Random(seed)
    value = lambda: doc(rng.choice([None, "n", "m"]), rng.choice([None, 1, 2]), tags=rng.choice([None, [], ["x"], ["x", None]]))
    rows = []
    for seq in range(10, 10 + size):
        op = rng.choice(["index", "update", "update", "update", "delete", "Index", None])
        target = rng.choice(["a", "a", "a", "b", "c", "new", "late", "quiet", None])
        op = "update" if target == "quiet" and op in ("index", "delete") else op
        sets = rng.choice([None, [], ["name"], ["tags", "age"], ["age", "age", "unknown"]]) if op == "update" else None
        rows.append((seq, op, target, None if op == "delete" or rng.random() < 0.05 else value(), sets))
    return rows + rng.sample(rows, 20)  # redelivered copies


def versions(base, rows):
    """What each id held after every action that changed it."""
    found = defaultdict(lambda: [(None, None)])
    found.update({i: [(None, tuple(v.values()))] for i, v in base.items()})
    seen = []
    for row in sorted({r[0]: r for r in rows}.values(), key=lambda r: r[0]):
        seen.append(row)
        if row[2] is not None and row[1] in R.VALID_OPS:
            state = sequential(base, [r for r in seen if r[2] == row[2]])[0].get(row[2])
            now = tuple(state.values()) if state else None
            if now != found[row[2]][-1][1]:
                found[row[2]].append((row[0], now))
    for i, steps in found.items():
        for (start, values), (end, _) in zip(steps, [*steps[1:], (None, None)]):
            if values:
                yield (i, start, end, *values)
    yield from ((None, r[0], None, *(r[3] or doc())) for r in seen if r[1] == "index" and r[2] is None)


@pytest.mark.parametrize("seed,chunk_rows", [(1, 1_000_000), (2, 7), (6, 150)])
def test_versions_equal_a_plain_replay(spark, seed, chunk_rows):
    rows = random_log(seed)
    base, log = base_df(spark, BASE), actions(spark, rows)
    history = H.version_history(base, log, chunk_rows=chunk_rows).cache()
    got = [(None if r["_id"].startswith("action-") else r["_id"], r["from_seq"], r["to_seq"], *(r[f] for f in FIELDS)) for r in history.collect()]
    assert_same_rows(got, list(versions(BASE, rows)))
    assert_same_rows(history.filter("to_seq is null").select("_id", *FIELDS).collect(), R.final_state(base, log).collect())
    assert_same_rows(history.filter("from_seq is null").select("_id", *FIELDS).collect(), base.collect())
    early = H.state_at(history, 100).filter("_id not like 'action-%'").collect()
    expected = sequential(BASE, [r for r in rows if r[0] <= 100])[0]
    assert {r["_id"]: tuple(r[f] for f in FIELDS) for r in early} == {i: tuple(v.values()) for i, v in expected.items()}


def test_the_scan_reads_actions_twice_and_keeps_stored_rows_that_share_an_id(spark):
    """Once to find busy documents and once for the states; only busy documents need summaries. The rows are made up."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(seq):
        read.add(1)
        return seq

    base = base_df(spark, BASE).union(base_df(spark, {"a": BASE["a"]}))
    log = actions(spark, [(4, "update", "a", doc("n"), ["name"]), (7, "delete", "a", None, None), (9, "update", "b", None, ["age"])])
    valid = log.withColumn("target", F.col("_id")).withColumn("seq", counted.asNondeterministic()("seq"))
    found = R.states_before(base, valid).select("seq", "alive", "was_name", "was_age").collect()
    assert_same_rows(found, [(4, True, "a", 1), (7, True, "n", 1), (9, True, "b", 1)])
    assert read.value == 2 * 3
    ends = H.version_history(base, log).select("_id", "from_seq", "to_seq").collect()
    assert_same_rows(ends, [("a", None, 4), ("a", None, 4), ("a", 4, 7), ("b", None, 9), ("b", 9, None), ("c", None, None)])


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_a_compacted_log_changes_any_collection_as_the_whole_log_does(spark, seed):
    rows = random_log(seed, 30 * seed)
    log = actions(spark, rows)
    short = H.compact(log).cache()
    named = [r for r in short.collect() if r["_id"] is not None]
    assert short.schema == log.schema and len({r["_id"] for r in named}) == len(named) <= 6
    for r in named:
        assert r["seq"] == max(seq for seq, op, i, _, _ in rows if i == r["_id"] and op in R.VALID_OPS)
        assert (r["doc"] is None) == (r["op"] == "delete") and (r["set_fields"] is None) == (r["op"] != "update")
        assert r["op"] != "update" or r["set_fields"] == [f for f in FIELDS if f in r["set_fields"]] != []
    for some in ({}, BASE, {i: dict(zip(FIELDS, doc("other", 9, "s", "b"))) for i in ("a", "new", "quiet", "untouched")}):
        base = base_df(spark, some)
        plain = lambda state: [(None if r["_id"].startswith("action-") else r["_id"], *(r[f] for f in FIELDS)) for r in state.collect()]
        assert_same_rows(plain(R.final_state(base, short)), plain(R.final_state(base, log)))
