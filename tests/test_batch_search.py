"""Batch search equals a brute-force search of every request, request by request."""

import collections
import math
import os
import tempfile

import duckdb
import regex
from docloom.plans import changes, log_analytics

TOKEN = regex.compile(r"\p{Han}|[[\p{L}\p{Nd}\p{M}]--\p{Han}]+", regex.V1)
FIELDS = ("name", "sex", "bio")


def toks(s):
    return [] if s is None else TOKEN.findall(s.lower())


def one_edit(a, b):
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        diff = [i for i in range(len(a)) if a[i] != b[i]]
        if len(diff) == 1:
            return 1
        if len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]:
            return 1
        return None
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return 1 if any(long_[:i] + long_[i + 1:] == short for i in range(len(long_))) else None


def brute_force(folder):
    docs = duckdb.sql(f"select _id, name, age, sex, bio from '{folder}/user_docs.parquet'").fetchall()
    tk = {f: {r[0]: toks(r[1 + ("name", "age", "sex", "bio").index(f)]) for r in docs} for f in FIELDS}
    age = {r[0]: r[2] for r in docs}
    stats = {}
    for f in FIELDS:
        n = sum(1 for v in tk[f].values() if v)
        df = collections.Counter(t for v in tk[f].values() for t in set(v))
        stats[f] = (n, sum(len(v) for v in tk[f].values()) / n, df)

    def bm25(f, t, d):
        n, avg, df = stats[f]
        tf, dl = tk[f][d].count(t), len(tk[f][d])
        return math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avg))

    reqs = duckdb.sql(f"select query_id, field, mode, q, age_from, age_to, page_from, page_size from '{folder}/search_requests.parquet'").fetchall()
    out = {}
    for qid, f, mode, q, af, at, pf, ps in reqs:
        if any(b is not None and not regex.fullmatch(r"[+-]?[0-9]+", b) for b in (af, at)):
            out[qid] = (0, None, [])
            continue
        lo, hi = (int(af) if af is not None else None), (int(at) if at is not None else None)
        scores = {}
        if q is not None and f in FIELDS:
            if mode == "match":
                qt = list(dict.fromkeys(toks(q)))
                scores = {d: sum(bm25(f, t, d) for t in qt if t in v) for d, v in tk[f].items() if set(qt) & set(v)}
            elif mode == "term" and q:
                scores = {d: 1.0 for d, v in tk[f].items() if q in v}
            elif mode == "fuzzy" and toks(q):
                cand = sorted((-max(0.0, 1 - e / min(len(q), len(t))), t) for t in stats[f][2] if (e := one_edit(t, q)) is not None)
                kept = {t: -s for s, t in cand[:50]}
                scores = {d: sum(kept[t] * bm25(f, t, d) for t in set(v) & set(kept)) for d, v in tk[f].items() if set(v) & set(kept)}
        scores = {d: s for d, s in scores.items()
                  if (lo is None or (age[d] is not None and age[d] >= lo)) and (hi is None or (age[d] is not None and age[d] <= hi))}
        order = sorted(scores, key=lambda d: (-round(scores[d], 6), d))
        start, size = pf or 0, 10 if ps is None else ps
        page = [(start + i + 1, d, round(scores[d], 6)) for i, d in enumerate(order[start:start + size])]
        out[qid] = (len(scores), max(scores.values()) if scores else None, page)
    return out


def test_pages_after_a_cursor_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    calls = spark.read.parquet(f"{folder}/page_calls.parquet")
    cursors = {r["call_id"]: (r["after_score"], r["after_id"], 10 if r["page_size"] is None else r["page_size"]) for r in calls.collect()}
    asked = calls.selectExpr("call_id as query_id", "field", "mode", "q", "age_from", "age_to", "null as page_from", "1000000 as page_size")
    with tempfile.TemporaryDirectory() as work:
        asked.toPandas().to_parquet(f"{work}/search_requests.parquet")
        os.symlink(f"{folder}/user_docs.parquet", f"{work}/user_docs.parquet")
        ranking = {call: page for call, (_, _, page) in brute_force(work).items()}
    got = collections.defaultdict(list)
    for r in log_analytics.search_after_page(spark, folder).collect():
        got[r["call_id"]].append((r["rank"], r["_id"], r["_score"]))
    found = 0
    for call, (score, last, size) in cursors.items():
        hits = [(d, s) for _, d, s in ranking[call]]
        if score is not None and last is not None and not math.isnan(score):
            hits = [(d, s) for d, s in hits if s < score or (s == score and d > last)]
        expected = [(i, d) for i, (d, _) in enumerate(hits[:size], 1)]
        assert [(rank, d) for rank, d, _ in sorted(got.get(call, []))] == expected, call
        found += len(expected)
    assert found > 300


def test_impact_equals_comparing_the_hits_of_both_states(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    replayed = changes.bulk_mixed(spark, folder).toPandas()
    with tempfile.TemporaryDirectory() as work:
        asked = spark.read.parquet(f"{folder}/search_requests.parquet").toPandas().assign(page_from=None, page_size=1_000_000)
        asked["page_from"] = asked["page_from"].astype("Int32")
        hits = []
        for name, docs in (("before", spark.read.parquet(f"{folder}/user_docs.parquet").toPandas()), ("after", replayed)):
            os.mkdir(f"{work}/{name}")
            docs.to_parquet(f"{work}/{name}/user_docs.parquet")
            asked.to_parquet(f"{work}/{name}/search_requests.parquet")
            hits.append({query: {d for _, d, _ in page} for query, (_, _, page) in brute_force(f"{work}/{name}").items()})
    expected = [(q, len(was), len(now := hits[1][q]), len(was - now), len(now - was)) for q, was in hits[0].items()]
    got = [tuple(r) for r in log_analytics.search_impact(spark, folder).collect()]
    assert sorted(got) == sorted(expected) and sum(r[3] for r in got) > 100 < sum(r[4] for r in got)
