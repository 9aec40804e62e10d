"""Run one query against a collection: hits, totals, pages and aggregations.

Hits are ordered by score (or a field) with ties on ``_id`` compared as
strings. A page is a distributed top-k (``TakeOrderedAndProject``), never a
full sort; totals and aggregations are computed over every match, not the
page, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.operators.query import Clause, MatchAll

DEFAULT_SIZE = 10
SCORE_DECIMALS = 6


@dataclass
class SortField:
    field: str
    ascending: bool = True

    def column(self) -> Column:
        c = F.col(self.field)
        return c.asc_nulls_last() if self.ascending else c.desc_nulls_last()


@dataclass
class SearchResult:
    matched: DataFrame  # every hit with _score (null under a field sort)
    hits: DataFrame  # the requested page with rank
    summary: DataFrame  # one row: total, max_score
    highlight_terms: dict


def score_order(score_col: str = "_score") -> list[Column]:
    return [F.col(score_col).desc(), F.col("_id").asc()]


def search(
    docs: DataFrame,
    query: Clause | None = None,
    *,
    sort: list[SortField] | None = None,
    from_: int = 0,
    size: int = DEFAULT_SIZE,
    round_scores: int | None = SCORE_DECIMALS,
    after: tuple[float, str] | None = None,
) -> SearchResult:
    """Search a collection. Returns lazy DataFrames; nothing is collected.

    ``after`` is the (score, _id) of the last hit seen: the page then starts behind it, ranked from 1, so that deep pages
    cost no more than the first. It holds for hits ordered by score.
    """
    if after and sort:
        raise ValueError("a cursor of score and _id needs hits ordered by score")
    compiled = (query or MatchAll()).compile(docs)
    matched = docs.filter(compiled.predicate)
    if sort:
        matched = matched.withColumn("_score", F.lit(None).cast("double"))
        order = [s.column() for s in sort] + [F.col("_id").asc()]
        summary = matched.agg(F.count("*").alias("total"), F.lit(None).cast("double").alias("max_score"))
    else:
        raw = compiled.score.cast("double")
        matched = matched.withColumn("_raw_score", raw)
        score = F.round(F.col("_raw_score"), round_scores) if round_scores is not None else F.col("_raw_score")
        summary = matched.agg(F.count("*").alias("total"), F.max("_raw_score").alias("max_score"))
        matched = matched.withColumn("_score", score).drop("_raw_score")
        order = score_order()
    behind = matched
    if after:
        behind = matched.filter((F.col("_score") < after[0]) | ((F.col("_score") == after[0]) & (F.col("_id") > after[1])))
    hits = page(behind, order, from_, size)
    return SearchResult(matched, hits, summary, compiled.terms)


def get(docs: DataFrame, ids: list[str]) -> DataFrame:
    """The documents with the given ids: one row for each distinct id, with ``found`` and null fields if it is not stored.

    The ids reach the scan as a filter.
    """
    wanted = docs.sparkSession.createDataFrame([(i,) for i in dict.fromkeys(ids)], "_id string")
    stored = docs.filter(F.col("_id").isin(list(ids))).withColumn("found", F.lit(True))
    return wanted.join(stored, "_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))


def page(matched: DataFrame, order: list[Column], from_: int, size: int) -> DataFrame:
    """Rows ``from_ + 1`` to ``from_ + size`` of an ordering, with their 1-based rank.

    The limit runs first as a distributed top-k; numbering then touches at
    most ``size`` rows.
    """
    if size <= 0:
        return matched.limit(0).withColumn("rank", F.lit(None).cast("int"))
    top = matched.orderBy(*order).offset(from_).limit(size) if from_ > 0 else matched.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return top.withColumn("rank", (F.row_number().over(w) + F.lit(from_)).cast("int"))


def with_highlight(hits: DataFrame, terms: dict, fields: list[str]) -> DataFrame:
    """Add ``highlight``: field name -> [whole field with matched tokens wrapped]."""
    entries = []
    for f in fields:
        if f not in terms:
            continue
        arr = terms[f]
        tk = text.tokens(F.col(f))
        has = F.coalesce(F.arrays_overlap(tk, arr), F.lit(False))
        entries.append(F.when(has, F.struct(F.lit(f).alias("k"), F.array(text.highlight(F.col(f), arr)).alias("v"))))
    if not entries:
        return hits.withColumn("highlight", F.create_map().cast("map<string,array<string>>"))
    structs = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return hits.withColumn("highlight", F.map_from_entries(structs))


# ---- aggregations over the matches -------------------------------------------------------


def metric(matched: DataFrame, kind: str, field_name: str, name: str) -> DataFrame:
    """One-row metric (max, min, avg, sum, value_count) as a double; null on empty input."""
    fn = {"max": F.max, "min": F.min, "avg": F.avg, "sum": F.sum, "value_count": F.count}[kind]
    return matched.agg(fn(F.col(field_name)).cast("double").alias(name))


def terms_buckets(matched: DataFrame, field_name: str, size: int = 10) -> DataFrame:
    """Top buckets of a field's whole values: ``rank``, ``key``, ``doc_count``.

    Null keys form no bucket. Counting is a partial-then-final hash
    aggregate; the cut to ``size`` buckets is a top-k over the (small) bucket
    table, ordered by count descending, then key ascending.
    """
    counts = matched.filter(F.col(field_name).isNotNull()).groupBy(F.col(field_name).alias("key")).agg(
        F.count("*").alias("doc_count")
    )
    order = [F.col("doc_count").desc(), F.col("key").asc()]
    top = counts.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key", "doc_count")
