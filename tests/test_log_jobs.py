"""Search-log reports and the JSON export, checked against brute force on the smallest tables."""

import collections
import json
import os

import duckdb
from docloom.plans import collections as C
from docloom.plans import log_analytics as L
from tests.test_batch_search import brute_force, one_edit, toks


def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_query_term_suggest(spark, data_root):
    d = folder(data_root)
    bios = [toks(b) for (b,) in duckdb.sql(f"select bio from '{d}/user_docs.parquet'").fetchall()]
    df = collections.Counter(t for b in bios for t in set(b))
    qs = {t for (q,) in duckdb.sql(f"select q from '{d}/search_requests.parquet' where field = 'bio'").fetchall() for t in toks(q)}
    expected = {}
    for t in qs - set(df):
        cands = sorted((-df[c], c) for c in df if one_edit(c, t) is not None)
        expected[t] = (cands[0][1], -cands[0][0]) if cands else (None, None)
    got = {r["token"]: (r["suggestion"], r["suggestion_df"]) for r in L.query_term_suggest(spark, d).collect()}
    assert got == expected


def test_json_export_round_trip(spark, data_root):
    d = folder(data_root)
    got = {r["_id"]: json.loads(r["json"]) for r in C.json_export(spark, d).collect()}
    rows = duckdb.sql(f"select _id, name, age, sex, bio, tags from '{d}/user_docs.parquet'").fetchall()
    assert len(got) == len(rows)
    for _id, *vals in rows:
        want = {k: v for k, v in zip(("name", "age", "sex", "bio", "tags"), vals) if v is not None}
        assert got[_id] == want


def test_repeated_searches(spark, data_root):
    d = folder(data_root)
    rows = L.repeated_searches(spark, d).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["requests"] for r in rows] == sorted((r["requests"] for r in rows), reverse=True)
    expected = brute_force(d)
    reqs = duckdb.sql(
        f"select query_id, field, mode, q from '{d}/search_requests.parquet' where age_from is null and age_to is null"
    ).fetchall()
    totals = {(f, m, q): expected[qid][0] for qid, f, m, q in reqs}
    for r in rows:
        if r["age_from"] is None and r["age_to"] is None and r["mode"] != "match":
            assert r["total"] == totals[(r["field"], r["mode"], r["q"])]
