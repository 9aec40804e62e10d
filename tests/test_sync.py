"""Actions that bring a collection to another state, against plain Python and the replay of random logs that the tests make up."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from docloom.functions.text import clean_labels
from docloom.operators import replay as R
from docloom.operators import sync as S
from docloom.operators.reindex import reindex
from docloom.plans import changes, collections, ingest
from docloom.sources import collections as C
from docloom.sources.ingest import parse_lines
from tests.compare import assert_same_rows
from tests.test_history import BASE, random_log
from tests.test_writes import ACTION_SCHEMA, FIELDS, base_df, doc, sequential


def timed(spark, rows, hours):
    """Actions with a time of issue for each seq, in hours after the first of January."""
    start = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(s, 1, start + dt.timedelta(hours=hours[s]), op, i, d, sf) for s, op, i, d, sf in rows], ACTION_SCHEMA)


def states(df):
    return {r["_id"]: tuple(r[f] for f in FIELDS) for r in df.collect() if not r["_id"].startswith("action-")}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repairs_turn_the_arrival_state_into_the_issue_state(spark, seed):
    rng = random.Random(seed)
    rows = random_log(seed, 60)
    hours = {r[0]: r[0] - (rng.choice([0, 0, 30])) for r in rows}
    base, log = base_df(spark, BASE), timed(spark, rows, hours)
    repairs = S.late_write_repairs(base, log).cache()
    place = {s: n for n, s in enumerate(sorted(hours, key=lambda s: (hours[s], s)))}
    arrived, issued = (sequential(BASE, r)[0] for r in (rows, [(place[r[0]], *r[1:]) for r in rows]))
    changed = {i for i in arrived.keys() | issued.keys() if arrived.get(i) != issued.get(i)}
    assert sorted(r["_id"] for r in repairs.collect()) == sorted(changed)
    for r in repairs.collect():
        assert r["op"] == ("index" if r["_id"] not in arrived else "delete" if r["_id"] not in issued else "update")
        if r["op"] == "update":
            assert r["set_fields"] == [f for f in FIELDS if arrived[r["_id"]][f] != issued[r["_id"]][f]]
            assert all(r["doc"][f] is None for f in FIELDS if f not in r["set_fields"])
    # The repairs are a log of their own, and also the end of the one that they mend.
    after = spark.createDataFrame(S.as_change_log(repairs, log).select(log.columns).collect(), ACTION_SCHEMA)
    wanted = {i: tuple(v.values()) for i, v in issued.items()}
    assert states(R.final_state(R.final_state(base, log), after)) == states(R.final_state(base, log.union(after))) == wanted


def test_actions_issued_in_order_need_no_repair(spark):
    rows = random_log(4, 80)
    assert S.late_write_repairs(base_df(spark, BASE), timed(spark, rows, {r[0]: r[0] // 9 for r in rows})).isEmpty()


def exported(spark, lines):
    bodies = [(n, 1, i, body if isinstance(body, str) else json.dumps(body)) for n, i, body in lines]
    return parse_lines(spark.createDataFrame(bodies, "line_id long, batch_id long, _id string, body string"))


def test_an_export_gives_the_fewest_actions(spark):
    base = base_df(spark, {i: dict(zip(FIELDS, doc(i, 1, tags=["x"]))) for i in ("same", "changed", "gone", "broken")})
    lines = exported(spark, [
        (1, "same", {"name": "old"}), (2, "same", {"name": "same", "age": "1", "tags": ["x"]}), (3, "changed", {"name": "changed", "age": 2}),
        (4, "broken", '{"name":'), (5, "new", {"sex": "女"}), (6, "never", {"age": "x"}), (7, None, {"name": "n"}), (8, None, {"name": "n"}), (9, "new", "[]"),
    ])
    found = S.export_actions(base, lines).cache()
    assert_same_rows(found.collect(), [
        ("update", "changed", 3, doc(age=2), ["age", "tags"]), ("delete", "gone", None, None, None), ("index", "new", 5, doc(sex="女"), None),
        ("index", None, 7, doc("n"), None), ("index", None, 8, doc("n"), None),
    ])
    log = spark.createDataFrame(S.as_change_log(found).drop("line_id").select(ACTION_SCHEMA.names).collect(), ACTION_SCHEMA)
    assert log.select("seq").distinct().count() == 5
    again = S.export_actions(R.final_state(base, log), lines).filter("_id is not null").collect()
    assert {r["_id"][:7] for r in again} == {"action-"}  # only documents that the export cannot name


def test_tags_are_cleaned(spark):
    lists = [None, [], [None, "  "], ["b ", " B", "a\t", "TRAVEL", "é", "z"]]
    df = spark.createDataFrame([(t,) for t in lists], "tags array<string>")
    assert [r[0] for r in df.select(clean_labels("tags")).collect()] == [None, [], [], ["a\t", "b", "travel", "z", "é"]]


def test_readers_keep_the_old_collection_until_the_new_one_is_complete(spark):
    old, new, alias = (C.fresh_name(n) for n in ("old", "new", "live"))
    base = base_df(spark, {i: dict(zip(FIELDS, doc(i, tags=["B ", "b", None]))) for i in ("kept", "changed")})
    C.create_table(base, old)
    C.add_alias(spark, old, alias)

    def fail():
        raise OSError("the log cannot be read")

    with pytest.raises(OSError):
        reindex(spark, alias, new, {"tags": clean_labels}, fail)
    assert C.alias_of(spark, alias) == old and not spark.catalog.tableExists(new)
    log = spark.createDataFrame([(1, 1, None, "update", "changed", doc(tags=["C", "a"]), ["tags"]), (2, 1, None, "delete", "none", None, None)], ACTION_SCHEMA)
    assert_same_rows(reindex(spark, alias, new, {"tags": clean_labels}, lambda: log).select("_id", "tags").collect(), [("kept", ["b"]), ("changed", ["a", "c"])])
    assert C.alias_of(spark, alias) == new
    assert_same_rows(spark.table(old).collect(), base.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_over_the_stored_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    final = changes.bulk_mixed(spark, path)
    clean = lambda tags: None if tags is None else sorted({t.strip(" ").lower() for t in tags if t is not None} - {""})
    generated = F.col("_id").startswith("action-")
    expected = [(*r[:5], clean(r["tags"])) for r in final.filter(~generated).collect()]
    assert_same_rows(collections.collection_reindex(spark, path).filter(~generated).collect(), expected)
    repairs = changes.late_write_repair(spark, path)
    assert repairs.columns == ["_id", "op", "doc", "set_fields"] and repairs.select("_id").distinct().count() == repairs.count()
    actions = ingest.collection_sync(spark, path)
    assert actions.columns == ["op", "_id", "line_id", "doc", "set_fields"]
    assert not actions.filter("op = 'delete' and line_id is not null or op != 'delete' and doc is null").count()
