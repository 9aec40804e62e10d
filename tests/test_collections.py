"""Collection lifecycle: create without overwriting, describe, drop with its files."""

import pytest

from docloom.sources import collections as C
from docloom.sources.tables import COLLECTION_SCHEMA

ROWS = [("1", "a", 1, None, "x", []), ("2", None, None, None, "  ", ["t", "t"]), ("3", None, None, None, None, None)]


def test_create_describe_drop(spark):
    df = spark.createDataFrame(ROWS, COLLECTION_SCHEMA)
    back = C.create_table(df, "lifecycle_users")
    assert sorted(map(tuple, back.collect())) == sorted(tuple(r) for r in ROWS)
    with pytest.raises(FileExistsError):
        C.create_table(df, "lifecycle_users")
    prof = {r["field"]: (r["type"], r["position"], r["populated"], r["total"]) for r in C.describe(back).collect()}
    assert prof == {
        "_id": ("STRING", 1, 3, 3), "name": ("STRING", 2, 1, 3), "age": ("BIGINT", 3, 1, 3),
        "sex": ("STRING", 4, 0, 3), "bio": ("STRING", 5, 2, 3), "tags": ("ARRAY<STRING>", 6, 2, 3),
    }
    assert tuple(C.drop_table(spark, "lifecycle_users").first()) == (True, 3, False)
    assert tuple(C.drop_table(spark, "lifecycle_users").first()) == (False, None, False)


def test_empty_collection_creates_empty_table(spark):
    empty = spark.createDataFrame([], COLLECTION_SCHEMA)
    back = C.create_table(empty, "lifecycle_empty")
    assert back.count() == 0 and back.columns == empty.columns
    C.drop_table(spark, "lifecycle_empty")


def test_aliases_show_later_writes_and_never_replace_a_collection(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", None)], "_id string, name string")
    for name in ("alias_a", "alias_b"):
        C.create_table(rows, name, buckets=2)
    C.add_alias(spark, "alias_a", "alias_read")
    C.add_alias(spark, "alias_b", "alias_other")
    spark.createDataFrame([("3", "c")], "_id string, name string").write.insertInto("alias_a")
    assert sorted(spark.table("alias_read").collect()) == sorted(spark.table("alias_a").collect()) and spark.table("alias_read").count() == 3
    with pytest.raises(Exception, match="alias_b"):
        C.add_alias(spark, "alias_a", "alias_b")
    assert spark.table("alias_b").count() == 2
    assert C.aliases(spark, "alias_a") == ["alias_read"] and C.aliases(spark, "alias_b") == ["alias_other"]
    C.remove_alias(spark, "alias_read")
    assert C.aliases(spark, "alias_a") == [] and spark.table("alias_a").count() == 3
