"""Keyed and bulk writes against a sequential model, on built and random change logs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators import replay as R
from docloom.operators import writes as W
from docloom.sources.tables import COLLECTION_SCHEMA, DOC_SCHEMA
from tests.compare import assert_same_rows

FIELDS = ["name", "age", "sex", "bio", "tags"]
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("doc", DOC_SCHEMA),
        T.StructField("set_fields", T.ArrayType(T.StringType())),
    ]
)


def doc(name=None, age=None, sex=None, bio=None, tags=None):
    return (name, age, sex, bio, tags)


def actions(spark, rows):
    return spark.createDataFrame([(s, 1, None, op, i, d, sf) for s, op, i, d, sf in rows], ACTION_SCHEMA)


def sequential(base, rows):
    """Plain in-order replay: the specification the set-based replay must equal."""
    state = {k: dict(v) for k, v in base.items()}
    results = {}
    for seq, op, _id, d, sf in sorted({r[0]: r for r in rows}.values()):
        if op not in R.VALID_OPS or (_id is None and op != "index"):
            results[seq] = "invalid"
        elif op == "index" and _id is None:
            results[seq] = "created"
        elif op == "index":
            results[seq] = "updated" if _id in state else "created"
            state[_id] = dict(zip(FIELDS, d or doc()))
        elif op == "delete":
            results[seq] = "deleted" if _id in state else "not_found"
            state.pop(_id, None)
        elif _id not in state:
            results[seq] = "document_missing"
        else:
            new = dict(zip(FIELDS, d or doc()))
            changed = any(state[_id][f] != new[f] for f in (sf or []) if f in FIELDS)
            for f in sf or []:
                if f in FIELDS:
                    state[_id][f] = new[f]
            results[seq] = "updated" if changed else "noop"
    return state, results


def base_df(spark, base):
    return spark.createDataFrame([(k, *[v[f] for f in FIELDS]) for k, v in base.items()], COLLECTION_SCHEMA)


# A mixed bulk request on top of a collection holding only 1001.
MIXED = [
    (1, "delete", "1002", None, None),
    (2, "delete", "1003", None, None),
    (3, "index", "1001", doc("张三", 18), None),
    (4, "index", "1002", doc("李四", 20), None),
    (5, "index", "1003", doc("王五", 22), None),
    (6, "update", "1001", doc("李四", 18), ["name", "age"]),
    (7, "index", "1004", doc("赵六", 24), None),
    (8, "update", "1005", doc("七七", 24), ["name", "age"]),
    (9, "update", "1006", doc("八八", 24), ["name", "age"]),
]


def test_mixed_bulk_request(spark):
    base = {"1001": dict(zip(FIELDS, doc("张三", 18)))}
    rep = R.replay_report(base_df(spark, base), actions(spark, MIXED))
    got = {r["seq"]: r["result"] for r in rep.collect()}
    assert got == {1: "not_found", 2: "not_found", 3: "updated", 4: "created", 5: "created", 6: "updated",
                   7: "created", 8: "document_missing", 9: "document_missing"}
    final = R.final_state(base_df(spark, base), actions(spark, MIXED))
    assert sorted((r["_id"], r["name"], r["age"]) for r in final.collect()) == [
        ("1001", "李四", 18), ("1002", "李四", 20), ("1003", "王五", 22), ("1004", "赵六", 24)]


def test_patch_null_clears_absent_keeps_and_repeat_is_noop(spark):
    base = {"1": dict(zip(FIELDS, doc("a", 1, "男", "x", ["t"])))}
    log = [
        (1, "update", "1", doc(None, 5), ["name", "age"]),
        (2, "update", "1", doc(None, 5), ["name", "age"]),
        (3, "index", "1", doc("b"), None),
        (4, "delete", "1", None, None),
        (5, "update", "1", doc("c"), ["name"]),
    ]
    rep = {r["seq"]: r["result"] for r in R.replay_report(base_df(spark, base), actions(spark, log)).collect()}
    assert rep == {1: "updated", 2: "noop", 3: "updated", 4: "deleted", 5: "document_missing"}
    mid = R.final_state(base_df(spark, base), actions(spark, log[:3])).first()
    assert (mid["name"], mid["age"], mid["sex"]) == ("b", None, None)


def random_log(rng, n, ids, with_copies=True):
    ops = ["index", "update", "delete", "Index", "upsert", ""]
    rows = []
    for seq in range(1, n + 1):
        op = rng.choices(ops, weights=[5, 6, 3, 1, 1, 1])[0]
        _id = rng.choice(ids + [None]) if rng.random() < 0.05 else rng.choice(ids)
        d = doc(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), None, None, rng.choice([["x"], [], None]))
        sf = rng.sample(FIELDS, rng.randint(0, 2)) if op == "update" else None
        rows.append((seq * 10, op, _id, d if op != "delete" else None, sf))
    if with_copies:
        rows += [rows[rng.randrange(len(rows))] for _ in range(n // 20)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_sequential_model(spark, seed):
    rng = random.Random(seed)
    ids = [f"d{i}" for i in range(12)] + ["hot"] * 12
    base = {f"d{i}": dict(zip(FIELDS, doc("s", i))) for i in range(0, 12, 2)}
    log = random_log(rng, 400, ids)
    state, results = sequential(base, log)
    b, a = base_df(spark, base), actions(spark, log)
    final = R.final_state(b, a)
    keyed = [r for r in final.collect() if not r["_id"].startswith("action-")]
    assert_same_rows([(r["_id"], *[r[f] for f in FIELDS]) for r in keyed], [(k, *[v[f] for f in FIELDS]) for k, v in state.items()])
    for chunk_rows in (R.DEFAULT_CHUNK_ROWS, 7):
        rep = {r["seq"]: r["result"] for r in R.replay_report(b, a, chunk_rows=chunk_rows).collect()}
        assert rep == results


def test_split_batches_and_repartitioning_do_not_change_result(spark):
    rng = random.Random(9)
    ids = [f"d{i}" for i in range(8)] + ["hot"] * 8
    base = {f"d{i}": dict(zip(FIELDS, doc("s", i))) for i in range(4)}
    log = random_log(rng, 200, ids, with_copies=False)
    b, a = base_df(spark, base), actions(spark, log)
    whole = R.final_state(b, a.repartition(7)).collect()
    mid = R.final_state(b, a.filter(F.col("seq") <= 1000))
    mid_rows = spark.createDataFrame(mid.collect(), mid.schema)
    second = R.final_state(mid_rows, a.filter(F.col("seq") > 1000)).collect()
    assert_same_rows(whole, second)


def test_single_kind_writes(spark):
    base = {"1": dict(zip(FIELDS, doc("a", 1))), "2": dict(zip(FIELDS, doc("b", 2)))}
    log = [
        (1, "index", "1", doc("x", 9), None),
        (2, "index", "1", doc("y", 8), None),
        (3, "index", "3", doc("z"), None),
        (4, "update", "2", doc(None, 2), ["age"]),
        (5, "update", "9", doc("q"), ["name"]),
        (6, "delete", "2", None, None),
        (7, "delete", "2", None, None),
        (8, "index", None, doc("new"), None),
    ]
    b, a = base_df(spark, base), actions(spark, log)
    coll, rep = W.upsert_first_index(b, a)
    assert sorted((r["_id"], r["name"]) for r in coll.collect()) == [("1", "x"), ("2", "b"), ("3", "z")]
    assert sorted((r["_id"], r["result"]) for r in rep.collect()) == [("1", "updated"), ("3", "created")]
    coll, rep = W.update_first(b, a)
    assert sorted((r["_id"], r["result"]) for r in rep.collect()) == [("2", "noop"), ("9", "document_missing")]
    assert sorted(r["_id"] for r in W.delete_named(b, a).collect()) == ["1"]
    bulk = W.bulk_index(b, a, b.select("_id"))
    assert sorted(r["name"] for r in bulk.collect()) == ["b", "new", "y", "z"]
    coll, rep = W.bulk_delete(b, a)
    assert sorted((r["seq"], r["result"]) for r in rep.collect()) == [(6, "deleted"), (7, "not_found")]


def test_generated_ids_are_stable_and_unused(spark):
    log = [(1, "index", None, doc("same"), None), (2, "index", None, doc("same"), None)]
    a = actions(spark, log)
    first = R.with_targets(a, None).select("seq", "target").collect()
    second = R.with_targets(a.repartition(3), None).select("seq", "target").collect()
    assert sorted(first) == sorted(second)
    taken_id = dict((r["seq"], r["target"]) for r in first)[1]
    taken = spark.createDataFrame([(taken_id,)], "_id string")
    moved = dict((r["seq"], r["target"]) for r in R.with_targets(a, taken).collect())
    assert moved[1] != taken_id and len(set(moved.values())) == 2


def test_diff(spark):
    before = base_df(spark, {"1": dict(zip(FIELDS, doc("a"))), "2": dict(zip(FIELDS, doc("b"))), "3": dict(zip(FIELDS, doc("c", tags=["x"])))})
    after = base_df(spark, {"1": dict(zip(FIELDS, doc("a"))), "3": dict(zip(FIELDS, doc("c", tags=["y"]))), "4": dict(zip(FIELDS, doc()))})
    assert sorted((r["_id"], r["change"]) for r in W.diff(before, after).collect()) == [("2", "removed"), ("3", "changed"), ("4", "added")]


def test_replaying_over_its_own_output_loses_no_document(spark):
    log = actions(spark, [(1, "index", None, doc("same"), None), (2, "index", None, doc("same"), None)])
    state = base_df(spark, {})
    for k in range(1, 6):
        rows = R.final_state(state, log).collect()
        assert len({r["_id"] for r in rows} - {None}) == len(rows) == 2 * k
        state = spark.createDataFrame(rows, COLLECTION_SCHEMA)
    assert W.bulk_index(state, log, state.select("_id")).count() == 12


def test_loading_a_bulk_over_its_own_output_makes_new_ids(spark):
    log = actions(spark, [(1, "index", None, doc("a"), None), (2, "index", "x", doc("b"), None)])
    once = W.bulk_index(base_df(spark, {}), log)
    assert sorted(r["_id"] for r in W.bulk_index(once, log).collect()) == ["action-1-1", "action-1-2", "x"]


def test_the_report_compares_long_texts_without_moving_them(spark, monkeypatch):
    long = "x" * 5_000
    log = [(1, "update", "a", doc(bio=long), ["bio"]), (2, "update", "a", doc(bio=long + "y"), ["bio"]), (3, "index", "b", doc(bio=long), None), (4, "update", "b", doc(bio=long), ["bio"])]
    moved, scan = [], R.states_before
    monkeypatch.setattr(R, "states_before", lambda base, valid, rows: moved.extend([base.select("bio"), valid.select("doc.bio")]) or scan(base, valid, rows))
    report = R.replay_report(base_df(spark, {"a": dict(zip(FIELDS, doc(bio=long)))}), actions(spark, log)).collect()
    assert {r["seq"]: r["result"] for r in report} == {1: "noop", 2: "updated", 3: "created", 4: "noop"}
    assert all(r["size"] <= 32 for values in moved for r in values.select(F.octet_length("bio").alias("size")).collect())


def test_copies_are_dropped_in_one_pass_that_also_gives_ids(spark, monkeypatch):
    """The actions are made up: two come twice, and three have no id."""
    log = [(1, "index", None, doc("a"), None), (1, "index", None, doc("a"), None), (2, "delete", None, None, None), (3, "index", "x", doc("b"), None), (3, "index", "x", doc("b"), None), (4, "Index", None, doc("c"), None)]
    prepared = []
    monkeypatch.setattr(R, "materialize", lambda df, job: prepared.append(df) or df)
    found = R.prepare_actions(actions(spark, log), spark.createDataFrame([("action-1-1",), (None,)], "_id string"))
    assert sorted((r["seq"], r["valid"], r["target"]) for r in found.collect()) == [(1, True, "action-1-2"), (2, False, None), (3, True, "x"), (4, False, None)]
    assert prepared[0]._jdf.queryExecution().optimizedPlan().toString().count("first(doc") == 1


def test_invalid_actions_without_an_id_are_reported_by_several_tasks(spark):
    """The actions are made up. They have no document in common, so none of them waits for the others."""
    log = actions(spark, [(seq, "delete", None, None, None) for seq in range(2_000)] + [(2_000, "Index", "a", doc("b"), None), (2_001, "delete", "a", None, None)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions stay apart
    report = R.replay_report(base_df(spark, {"a": dict(zip(FIELDS, doc("a")))}), log).withColumn("task", F.spark_partition_id()).collect()
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {(r["_id"], r["result"]) for r in report if r["seq"] >= 2_000} == {("a", "invalid"), ("a", "deleted")}
    invalid = [r["task"] for r in report if (r["_id"], r["result"], r["failed"]) == (None, "invalid", True)]
    assert len(invalid) == 2_000 and max(invalid.count(task) for task in set(invalid)) < 500
