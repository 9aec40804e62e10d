"""Search, scoring, paging and aggregation on small collections built here.

Small user collections: ids 1001 to 1006 with Chinese names and ages.
``users4`` is the state after a mixed bulk request; ``users6`` also holds the
two documents that the request's last patches aim at.
"""

import pytest
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.operators import query as Q
from docloom.operators import search as S
from docloom.sources.tables import COLLECTION_SCHEMA

USERS4 = [("1001", "李四", 18), ("1002", "李四", 20), ("1003", "王五", 22), ("1004", "赵六", 24)]
USERS6 = USERS4 + [("1005", "七七", 24), ("1006", "八八", 24)]


def users(spark, rows):
    full = [(i, n, a, None, None, None) for i, n, a in rows]
    return spark.createDataFrame(full, COLLECTION_SCHEMA)


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_tokens_split_han_and_runs(spark):
    row = spark.range(1).select(text.tokens(F.lit("Héllo 王五 don't 3.14 a_b")).alias("t")).first()
    assert row["t"] == ["héllo", "王", "五", "don", "t", "3", "14", "a", "b"]


def test_match_all_and_terms_paging(spark):
    r = S.search(users(spark, USERS4), Q.MatchAll())
    assert r.summary.first()["total"] == 4
    r = S.search(users(spark, USERS6), Q.Terms("age", [24, 22, 18]), sort=[S.SortField("age")], size=5)
    assert [x["_id"] for x in r.hits.orderBy("rank").collect()] == ["1001", "1003", "1004", "1005", "1006"]
    assert r.summary.first()["max_score"] is None


def test_bool_must_mustnot_should(spark):
    q = Q.Bool(must=[Q.Match("age", 22)], must_not=[Q.Match("name", "张三")], should=[Q.Match("sex", "男")])
    r = S.search(users(spark, USERS4), q)
    rows = r.hits.collect()
    assert [(x["_id"], x["_score"]) for x in rows] == [("1003", 1.0)]


def test_range_with_text_bounds(spark):
    docs = users(spark, USERS6 + [("2000", "甲", 3), ("2001", "乙", 200)])
    r = S.search(docs, Q.Range("age", gte="20", lte="40"))
    assert ids(r.matched) == ["1002", "1003", "1004", "1005", "1006"]
    with pytest.raises(ValueError):
        S.search(docs, Q.Range("age", gte="abc"))


@pytest.mark.parametrize(
    "rows,query,expected",
    [
        (USERS4, "王五", {"1003": 2.407946}),
        (USERS6, "王五", {"1003": 3.080890}),
        (USERS4, "李", {"1001": 0.693147, "1002": 0.693147}),
        (USERS6, "李", {"1001": 1.029619, "1002": 1.029619}),
        (USERS6, "八", {"1006": 2.118112}),
    ],
)
def test_bm25_values(spark, rows, query, expected):
    r = S.search(users(spark, rows), Q.Match("name", query))
    got = {x["_id"]: x["_score"] for x in r.matched.collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_fuzzy_one_edit_scores_zero_but_hits(spark):
    r = S.search(users(spark, USERS4), Q.Fuzzy("name", "王五"))
    rows = r.hits.collect()
    assert [(x["_id"], x["_score"]) for x in rows] == [("1003", 0.0)]


def test_fuzzy_swap_counts_as_one_edit(spark):
    docs = spark.createDataFrame([("1", None, None, None, "that thatch", None)], COLLECTION_SCHEMA)
    r = S.search(docs, Q.Fuzzy("bio", "taht"))
    assert ids(r.matched) == ["1"]


def test_highlight_whole_tokens_only(spark):
    docs = users(spark, USERS6)
    r = S.search(docs, Q.Term("name", "八"))
    hl = S.with_highlight(r.matched, r.highlight_terms, ["name"]).first()["highlight"]
    assert hl == {"name": ["<font color='red'>八</font><font color='red'>八</font>"]}
    one = spark.createDataFrame([("1", None, None, None, "That thatch, that.", None)], COLLECTION_SCHEMA)
    r = S.search(one, Q.Term("bio", "that"))
    hl = S.with_highlight(r.matched, r.highlight_terms, ["bio"]).first()["highlight"]["bio"][0]
    assert hl == "<font color='red'>That</font> thatch, <font color='red'>that</font>."


def test_must_not_keeps_null_fields_and_should_alone_needs_one(spark):
    docs = users(spark, USERS4 + [("3000", None, None)])
    r = S.search(docs, Q.Bool(must_not=[Q.Match("name", "李"), Q.Match("age", 22)]))
    assert ids(r.matched) == ["1004", "3000"]
    r = S.search(docs, Q.Bool(should=[Q.Match("name", "赵"), Q.Match("age", 18)]))
    assert ids(r.matched) == ["1001", "1004"]


def test_terms_text_is_not_analysed(spark):
    docs = spark.createDataFrame(
        [("1", "Red widget", None, None, None, None), ("2", "张伟", None, None, None, None)], COLLECTION_SCHEMA
    )
    assert ids(S.search(docs, Q.Terms("name", ["Red", "张三"])).matched) == []
    assert ids(S.search(docs, Q.Match("name", "张三")).matched) == ["2"]


def test_page_past_end_and_empty_collection(spark):
    docs = users(spark, USERS4)
    r = S.search(docs, Q.MatchAll(), from_=100, size=10)
    assert r.hits.count() == 0 and r.summary.first()["total"] == 4
    empty = spark.createDataFrame([], COLLECTION_SCHEMA)
    r = S.search(empty, Q.Match("name", "王"))
    assert r.summary.first()["total"] == 0 and r.summary.first()["max_score"] is None
    assert S.metric(empty, "max", "age", "m").first()["m"] is None
    assert S.terms_buckets(empty, "age").count() == 0


def test_aggregations(spark):
    docs = users(spark, USERS6)
    assert S.metric(docs, "max", "age", "maxAge").first()["maxAge"] == 24.0
    buckets = [(r["key"], r["doc_count"]) for r in S.terms_buckets(docs, "age").orderBy("rank").collect()]
    assert buckets == [(24, 3), (18, 1), (20, 1), (22, 1)]


def test_get_reports_stored_and_missing_ids(spark):
    docs = spark.createDataFrame([("1", "a"), ("2", "b")], "_id string, name string")
    got = S.get(docs, ["2", "9", "2"]).collect()
    assert sorted((r["_id"], r["name"], r["found"]) for r in got) == [("2", "b", True), ("9", None, False)]
