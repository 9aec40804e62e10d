"""Strict typing of raw JSON lines, reject reasons, schema inference and generated ids.

The bodies below are made up for the test, including the deliberately broken ones.
"""

import json

from docloom.sources import ingest as I
from docloom.sources.collections import create_table, fresh_name

LINES = [
    (1, 1, "a", '{"name": "张三", "age": 28, "sex": "男"}'),
    (2, 1, None, ' \n{"name": "\\u674e\\u56db", "age": "28"}\n '),
    (3, 1, None, '{"name": "x", "age": "x"}'),
    (4, 1, None, '{"name": "x", "age": 28.5}'),
    (5, 1, None, '{"name": "cut'),
    (6, 1, None, ""),
    (7, 1, None, '[{"name": "array"}]'),
    (8, 2, None, '{"Name": "upper", "tags": [], "city": "c", "vip": true}'),
    (9, 2, None, '{"name": 5}'),
    (10, 2, None, '{"tags": ["a", 1]}'),
    (11, 2, "a", '{"name": "  Spaced  ", "age": null, "address": {"zip": "1", "city": "x"}}'),
    (12, 2, None, '{"name": "张三", "age": 28, "sex": "男"}'),
    (13, 2, None, '{"name": "a"},1],{"b": 2}'),  # closes the parser's own array
    (14, 2, None, '{"name": "a"},1] }'),
]
SCHEMA = "line_id bigint, batch_id bigint, _id string, body string"


def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_typing_and_reasons(spark):
    got = {r["line_id"]: r for r in I.parse_lines(lines(spark)).collect()}
    assert got[1]["accepted"] and got[1]["age"] == 28 and got[1]["name"] == "张三"
    assert got[2]["accepted"] and got[2]["name"] == "李四" and got[2]["age"] == 28
    assert got[8]["accepted"] and got[8]["name"] is None and got[8]["tags"] == []
    assert got[11]["name"] == "  Spaced  " and got[11]["age"] is None
    reasons = {k: r["reason"] for k, r in got.items() if not r["accepted"]}
    assert reasons == {3: "bad_value", 4: "bad_value", 5: "malformed", 6: "malformed", 7: "malformed", 9: "bad_value", 10: "bad_value", 13: "malformed", 14: "malformed"}
    assert {r["line_id"]: r["reason"] for r in I.rejects(lines(spark)).collect()} == reasons
    assert all(got[k]["name"] is None for k in reasons)


def test_schema_inference(spark):
    got = {r["field"]: (r["type"], r["first_line_id"], r["lines"]) for r in I.infer_schema(lines(spark)).collect()}
    assert got["name"] == ("STRING", 1, 7)
    assert got["age"][0] == "BIGINT" and "b" not in got
    assert got["Name"] == ("STRING", 8, 1)
    assert got["vip"] == ("BOOLEAN", 8, 1)
    assert got["address"] == ("STRUCT<city: STRING, zip: STRING>", 11, 1)


def test_load_latest_line_wins_and_identical_bodies_stay_apart(spark):
    base = spark.createDataFrame([("a", "old", 1, None, None, None)], "_id string, name string, age bigint, sex string, bio string, tags array<string>")
    parsed = I.parse_lines(lines(spark))
    coll, outcome = I.load(base, parsed, base.select("_id"))
    rows = {r["_id"]: r for r in coll.collect()}
    assert rows["a"]["name"] == "  Spaced  "
    generated = [r for k, r in rows.items() if k != "a"]
    assert sorted(r["name"] or "" for r in generated) == ["", "张三", "李四"]
    res = {r["line_id"]: r["result"] for r in outcome.collect()}
    assert res[1] == "updated" and res[11] == "updated" and res[3] == "rejected" and res[12] == "created"


def test_auto_ids_stable_and_distinct(spark):
    df = lines(spark)
    a = sorted(I.auto_ids(df, df.select("_id").filter("_id is not null")).collect())
    b = sorted(I.auto_ids(df.repartition(5), df.select("_id").filter("_id is not null")).collect())
    assert a == b and len({r["_id"] for r in a}) == len(a) == 12


def test_only_a_single_object_is_accepted(spark):
    bodies = ['{"name":"a"} trailing', '{"name":"a"}{"name":"b"}', '{"name":"a"}]', '{"name":"a"},{"name":"b"}', '{"name":"a"}, 1', None]
    broken = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)], SCHEMA)
    assert [r["reason"] for r in I.rejects(broken).collect()] == ["malformed"] * len(bodies)
    assert I.infer_schema(broken).count() == 0
    line_end = spark.createDataFrame([(1, 1, None, '{"age": "28\\n"}')], SCHEMA)
    assert [r["reason"] for r in I.rejects(line_end).collect()] == ["bad_value"]


def test_type_names_leave_keys_alone(spark):
    body = '{"o": {"INT": "s", "VOID": 1, "list": [1], "x: INT>": 2.5}}'
    (row,) = I.infer_schema(spark.createDataFrame([(1, 1, None, body)], SCHEMA)).collect()
    assert row["type"].startswith("STRUCT<INT: STRING, VOID: BIGINT, list: ARRAY<BIGINT>") and "x: INT>" in row["type"]


def test_every_field_that_lines_bring_becomes_a_typed_column(spark):
    bodies = [
        '{"name": "a", "city": "x", "n": 1}',
        '{"Name": "B", "n": 2.5, "mixed": "text", "address": {"zip": "1", "city": null}}',
        '{"mixed": {"k": [1, true]}, "a.b`c": false, "_id": "own", "": "blank"}',
        '{"mixed": 7, "twice": {"k": 1, "K": "2"}, "list": [{"p": 1}, {"q": "z"}]}',
        '{"age": 1.5, "lost": "rejected"}',
        '{"city": null, "vip": true}',
    ]
    rows = [(i, 1, None if i == 1 else f"id{i}", body) for i, body in enumerate(bodies, 1)] + [(9, 1, "id6", '{"vip": false}')]
    base = spark.createDataFrame([("old", "o", 1, None, None, ["t"]), ("id2", "replaced", 1, None, None, None)], "_id string, name string, age bigint, sex string, bio string, tags array<string>")
    found, outcome = I.load_all_fields(base, spark.createDataFrame(rows, SCHEMA), base.select("_id"))
    stored = create_table(found, fresh_name("evolved"))
    kinds = {f.name: f.dataType.simpleString() for f in stored.schema}
    assert kinds["city"] == "string" and kinds["n"] == "double" and kinds["vip"] == "boolean" and kinds["Name_2"] == "string"
    assert kinds["address"] == "struct<city:string,zip:string>" and kinds["mixed"] == "string"
    got = {r["_id"]: json.loads(r["s"]) for r in stored.select("_id", I.as_json(stored).alias("s")).collect()}
    made = next(i for i in got if i not in {"old", *(f"id{n}" for n in range(9))})
    assert got.pop(made) == {"name": "a", "city": "x", "n": 1}
    assert got == {
        "old": {"name": "o", "age": 1, "tags": ["t"]},
        "id2": {"Name": "B", "n": 2.5, "mixed": "text", "address": {"zip": "1"}},
        "id3": {"mixed": '{"k":[1,true]}', "a.b`c": False, "_id": "own", "": "blank"},
        "id4": {"mixed": "7", "twice": {"k": 1, "K": "2"}, "list": [{"p": 1}, {"q": "z"}]},
        "id6": {"vip": False},
    }
    assert {r["line_id"]: r["result"] for r in outcome.collect()} == {1: "created", 2: "updated", 3: "created", 4: "created", 5: "rejected", 6: "created", 9: "updated"}
