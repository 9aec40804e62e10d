"""Query clauses compiled to a predicate column and a score column.

A clause never collects documents. Text scoring needs statistics of the whole
collection (rows with tokens, total length and per-term document
frequencies); they come from one aggregate over the collection whose single
row is fetched once and inlined as literals, so the search itself is a scan,
filter and score in a single stage. A fuzzy clause likewise fetches its at
most 50 expansion terms once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.functions import text

# Fuzzy search keeps this many expansion terms per clause, as the search API does by default.
MAX_EXPANSIONS = 50


def analyze(spark: SparkSession, query: str) -> list[str]:
    """Distinct tokens of a query string, in order, analysed exactly as indexed text."""
    if query is None:
        return []
    row = spark.range(1).select(F.array_distinct(text.tokens(F.lit(query))).alias("t")).first()
    return list(row["t"] or [])


def _is_numeric(docs: DataFrame, field_name: str) -> bool:
    return isinstance(docs.schema[field_name].dataType, T.NumericType)


def _integer_literal(value) -> int:
    """A range or match bound sent as text must be an integer for an integer field."""
    if isinstance(value, bool):
        raise ValueError(f"not an integer bound: {value!r}")
    if isinstance(value, int):
        return value
    s = str(value)
    body = s[1:] if s[:1] in "+-" else s
    if not body.isascii() or not body.isdigit():
        raise ValueError(f"not an integer bound: {value!r}")
    return int(s)


@dataclass
class Compiled:
    predicate: Column
    score: Column
    # field name -> array<string> column of the terms a hit may highlight
    terms: dict[str, Column] = field(default_factory=dict)


class Clause:
    def compile(self, docs: DataFrame, scored: bool = True) -> Compiled:
        """Predicate, score and highlight terms. Without ``scored`` no statistics are gathered and the score is 0."""
        raise NotImplementedError


def _field_stats(docs: DataFrame, field_name: str, terms: list[str], df: list[int] | None = None) -> dict:
    """Rows with tokens, total tokens and the df of each term for one field: one aggregate row.

    A known ``df`` is not counted again.

    The row is fetched once and its numbers become literals of the scoring
    expression, so the scan is not repeated for every place a statistic is used.
    """
    tk = text.tokens(F.col(field_name))
    scan = docs.select(tk.alias("tk")).select("tk", text.token_count(F.col("tk")).alias("dl"))
    parts = [
        F.count_if(F.col("dl") > 0).alias("n"),
        F.coalesce(F.sum("dl"), F.lit(0)).alias("total"),
    ]
    parts += [F.count_if(F.array_contains("tk", t)).alias(f"df{i}") for i, t in enumerate(terms if df is None else [])]
    row = scan.agg(*parts).first()
    n, total = int(row["n"]), int(row["total"])
    return {"n": n, "avgdl": (total / n) if n else 1.0, "df": df or [int(row[f"df{i}"]) for i in range(len(terms))]}


def bm25_terms_score(tk: Column, stats: dict, terms: list[str], weights: list[float] | None = None) -> Column:
    """Sum over ``terms`` of (weight x) BM25 in the field whose tokens are ``tk``."""
    dl = text.token_count(tk)
    n, avgdl = F.lit(float(stats["n"])), F.lit(float(stats["avgdl"]))
    parts = []
    for i, t in enumerate(terms):
        tf = text.term_frequency(tk, t)
        w = text.bm25(tf, dl, F.lit(float(stats["df"][i])), n, avgdl)
        if weights is not None:
            w = F.lit(weights[i]) * w
        parts.append(F.when(tf > 0, w).otherwise(F.lit(0.0)))
    return reduce(lambda a, b: a + b, parts, F.lit(0.0))


@dataclass
class MatchAll(Clause):
    def compile(self, docs, scored=True):
        return Compiled(F.lit(True), F.lit(1.0))


@dataclass
class Term(Clause):
    """Exact, unanalysed term: equals a token of a text field, or equals a number."""

    field: str
    value: object

    def compile(self, docs, scored=True):
        if _is_numeric(docs, self.field):
            return Compiled(F.col(self.field) == F.lit(_integer_literal(self.value)), F.lit(1.0))
        tk = text.tokens(F.col(self.field))
        return Compiled(
            F.array_contains(tk, F.lit(str(self.value))),
            F.lit(1.0),
            {self.field: F.array(F.lit(str(self.value)))},
        )


@dataclass
class Terms(Clause):
    """Any of several exact values; the list is not analysed and acts as a set."""

    field: str
    values: list

    def compile(self, docs, scored=True):
        values = list(dict.fromkeys(self.values))
        if not values:
            return Compiled(F.lit(False), F.lit(1.0))
        if _is_numeric(docs, self.field):
            return Compiled(F.col(self.field).isin([_integer_literal(v) for v in values]), F.lit(1.0))
        tk = text.tokens(F.col(self.field))
        arr = F.array(*[F.lit(str(v)) for v in values])
        return Compiled(F.arrays_overlap(tk, arr), F.lit(1.0), {self.field: arr})


@dataclass
class Match(Clause):
    """Full-text match: a row matches when it shares a token with the query; BM25 score.

    On a numeric field the query is a number and the match is equality.
    """

    field: str
    query: object

    def compile(self, docs, scored=True):
        if _is_numeric(docs, self.field):
            return Compiled(F.col(self.field) == F.lit(_integer_literal(self.query)), F.lit(1.0))
        terms = analyze(docs.sparkSession, str(self.query))
        if not terms:
            return Compiled(F.lit(False), F.lit(0.0))
        tk = text.tokens(F.col(self.field))
        arr = F.array(*[F.lit(t) for t in terms])
        score = bm25_terms_score(tk, _field_stats(docs, self.field, terms), terms) if scored else F.lit(0.0)
        return Compiled(F.arrays_overlap(tk, arr), score, {self.field: arr})


@dataclass
class Range(Clause):
    """Inclusive or exclusive bounds; text bounds are converted to the field's integer type."""

    field: str
    gte: object = None
    lte: object = None
    gt: object = None
    lt: object = None

    def compile(self, docs, scored=True):
        c = F.col(self.field)
        conv = _integer_literal if _is_numeric(docs, self.field) else (lambda v: v)
        conds = []
        if self.gte is not None:
            conds.append(c >= F.lit(conv(self.gte)))
        if self.lte is not None:
            conds.append(c <= F.lit(conv(self.lte)))
        if self.gt is not None:
            conds.append(c > F.lit(conv(self.gt)))
        if self.lt is not None:
            conds.append(c < F.lit(conv(self.lt)))
        pred = reduce(lambda a, b: a & b, conds, c.isNotNull())
        return Compiled(pred, F.lit(1.0))


def fuzzy_expansions(docs: DataFrame, field_name: str, value: str, max_expansions: int = MAX_EXPANSIONS) -> DataFrame:
    """Tokens of a field within one edit of ``value``: (term, edits, sim, df), best first.

    Only tokens whose length is within one of the value's are compared, the
    comparison runs before any shuffle, and the per-term document count is a
    partial (map-side) aggregate, so a very common term costs no hot task.
    """
    v = F.lit(value)
    tk = F.array_distinct(text.tokens(F.col(field_name)))
    terms = docs.select(F.explode(tk).alias("term"))
    near = terms.filter(F.abs(F.length("term") - F.lit(len(value))) <= 1).withColumn(
        "edits", text.edits_within_one(F.col("term"), v)
    )
    cands = near.filter(F.col("edits").isNotNull()).groupBy("term", "edits").agg(F.count("*").alias("df"))
    cands = cands.withColumn("sim", text.similarity(F.col("edits"), F.col("term"), v))
    return cands.orderBy(F.desc("sim"), F.asc("term")).limit(max_expansions)


@dataclass
class Fuzzy(Clause):
    """Tokens within one edit of the unanalysed value; score sums similarity x BM25 of each kept term."""

    field: str
    value: str
    max_expansions: int = MAX_EXPANSIONS

    def compile(self, docs, scored=True):
        if not analyze(docs.sparkSession, self.value):
            return Compiled(F.lit(False), F.lit(0.0))
        # At most ``max_expansions`` rows: fetched once, then scored like a match
        # over fixed terms, so the per-document work stays a plain projection.
        kept = fuzzy_expansions(docs, self.field, self.value, self.max_expansions).collect()
        if not kept:
            return Compiled(F.lit(False), F.lit(0.0), {self.field: F.array().cast("array<string>")})
        terms = [r["term"] for r in kept]
        sims = [float(r["sim"]) for r in kept]
        tk = text.tokens(F.col(self.field))
        counted = [int(r["df"]) for r in kept]
        score = bm25_terms_score(tk, _field_stats(docs, self.field, terms, counted), terms, sims) if scored else F.lit(0.0)
        arr = F.array(*[F.lit(t) for t in terms])
        return Compiled(F.arrays_overlap(tk, arr), score, {self.field: arr})


@dataclass
class Bool(Clause):
    """Boolean combination. ``must`` and ``should`` clauses add their scores.

    Without ``must`` or ``filter`` clauses at least one ``should`` has to
    match; otherwise ``should`` only raises the score. A null field never
    matches a leaf, so it never excludes a row through ``must_not``.
    """

    must: list = field(default_factory=list)
    must_not: list = field(default_factory=list)
    should: list = field(default_factory=list)
    filter: list = field(default_factory=list)

    def compile(self, docs, scored=True):
        must = [c.compile(docs, scored) for c in self.must]
        must_not = [c.compile(docs, scored=False) for c in self.must_not]
        should = [c.compile(docs, scored) for c in self.should]
        filt = [c.compile(docs, scored=False) for c in self.filter]
        conds = [F.coalesce(c.predicate, F.lit(False)) for c in must + filt]
        conds += [~F.coalesce(c.predicate, F.lit(False)) for c in must_not]
        if should and not (must or filt):
            conds.append(reduce(lambda a, b: a | b, [F.coalesce(c.predicate, F.lit(False)) for c in should]))
        pred = reduce(lambda a, b: a & b, conds, F.lit(True))
        score = reduce(lambda a, b: a + b, [c.score for c in must], F.lit(0.0))
        for c in should:
            score = score + F.when(F.coalesce(c.predicate, F.lit(False)), c.score).otherwise(F.lit(0.0))
        terms: dict[str, list[Column]] = {}
        for c in must + should + filt:
            for f, arr in c.terms.items():
                terms.setdefault(f, []).append(arr)
        merged = {f: reduce(F.array_union, arrs) for f, arrs in terms.items()}
        return Compiled(pred, score, merged)
