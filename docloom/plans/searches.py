"""Searches and aggregations over the user collection.

Each job takes a Spark session and the folder holding the store's tables,
and returns a lazy DataFrame. They mirror the requests a search client sends
against the ``user`` collection: term and range filters, full-text and fuzzy
matching with BM25, boolean combinations, field sorts, pages, highlighting
and metric or bucket aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.operators import postings as P
from docloom.operators import query as Q
from docloom.operators import export_pages
from docloom.operators import search as S
from docloom.operators.ranking import global_rank
from docloom.sources.tables import TEXT_FIELDS, new_run_dir, user_docs

# Boolean search of the user collection: must age 22, must_not name 张三, should sex 男.
AGE22_BOOL = Q.Bool(must=[Q.Match("age", 22)], must_not=[Q.Match("name", "张三")], should=[Q.Match("sex", "男")])
# Ages of the numeric terms filter.
AGE_LIST = [24, 22, 18]
RELEVANCE_QUERY = "that data café"


def _hits(result: S.SearchResult, *cols: str) -> DataFrame:
    return result.matched.select(*cols)


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a hit with the constant score 1."""
    return _hits(S.search(user_docs(spark, data_dir), Q.MatchAll(), round_scores=None), "_id", "_score")


def terms_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose age is any of 24, 22, 18 (pushed to the Parquet scan as an IN filter)."""
    r = S.search(user_docs(spark, data_dir), Q.Terms("age", AGE_LIST), round_scores=None)
    return _hits(r, "_id", "age", "_score")


def terms_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names holding any of the exact, unanalysed terms 王, LI, 王五 and the."""
    r = S.search(user_docs(spark, data_dir), Q.Terms("name", ["王", "LI", "王五", "the"]), round_scores=None)
    return _hits(r, "_id", "_score")


def match_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """A match query on a number: age equal to 22."""
    return _hits(S.search(user_docs(spark, data_dir), Q.Match("age", 22), round_scores=None), "_id", "_score")


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-text match of 李伟 on name, scored by BM25."""
    return _hits(S.search(user_docs(spark, data_dir), Q.Match("name", "李伟"), round_scores=None), "_id", "_score")


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages between the text bounds "20" and "40", compared as integers."""
    r = S.search(user_docs(spark, data_dir), Q.Range("age", gte="20", lte="40"), round_scores=None)
    return _hits(r, "_id", "age", "_score")


def fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy search of bio for the misspelt taht, one edit, similarity-weighted BM25."""
    return _hits(S.search(user_docs(spark, data_dir), Q.Fuzzy("bio", "taht"), round_scores=None), "_id", "_score")


def bool_must(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both must clauses hold: age 22 and name matching 李; scores add."""
    q = Q.Bool(must=[Q.Match("age", 22), Q.Match("name", "李")])
    return _hits(S.search(user_docs(spark, data_dir), q, round_scores=None), "_id", "_score")


def bool_must_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only must_not clauses: drop names matching 张三 and age 22; nulls never exclude."""
    q = Q.Bool(must_not=[Q.Match("name", "张三"), Q.Match("age", 22)])
    return _hits(S.search(user_docs(spark, data_dir), q, round_scores=None), "_id", "_score")


def bool_should(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only should clauses, sex matching 男 or name matching 王; at least one holds."""
    q = Q.Bool(should=[Q.Match("sex", "男"), Q.Match("name", "王")])
    return _hits(S.search(user_docs(spark, data_dir), q, round_scores=None), "_id", "_score")


def _with_total(hits: DataFrame, summary: DataFrame) -> DataFrame:
    return hits.withColumn("total", summary.select("total").scalar())


def bool_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Must age 22, must_not name 张三, should sex 男, ranked by relevance: the default top ten with the total."""
    r = S.search(user_docs(spark, data_dir), AGE22_BOOL)
    return _with_total(r.hits, r.summary).select("rank", "_id", "_score", "total")


def hit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hits and best score of the age-22 boolean search (see ``AGE22_BOOL``), over every match."""
    return S.search(user_docs(spark, data_dir), AGE22_BOOL).summary


def fuzzy_search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy 王五 on name, one edit: top ten hits with the matched name tokens highlighted."""
    r = S.search(user_docs(spark, data_dir), Q.Fuzzy("name", "王五"), round_scores=None)
    terms = r.highlight_terms["name"]
    return r.hits.select("rank", "_id", "_score", text.highlight(F.col("name"), terms).alias("highlight"))


def range_sort_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages "20" to "40", age descending, the second page of ten, with the total."""
    r = S.search(
        user_docs(spark, data_dir),
        Q.Range("age", gte="20", lte="40"),
        sort=[S.SortField("age", ascending=False)],
        from_=10,
        size=10,
    )
    return _with_total(r.hits, r.summary).select("rank", "_id", "age", "total")


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages in 24, 22, 18, age ascending: pages of five from offsets 0 and 5."""
    docs = user_docs(spark, data_dir)
    pages = []
    for number, start in ((1, 0), (2, 5)):
        r = S.search(docs, Q.Terms("age", AGE_LIST), sort=[S.SortField("age")], from_=start, size=5)
        pages.append(r.hits.select(F.lit(number).alias("page"), "rank", "_id", "age"))
    return pages[0].unionByName(pages[1])


def sort_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole collection by age ascending (nulls last), ties by _id, numbered 1..N."""
    docs = user_docs(spark, data_dir).select("_id", "age")
    ranked = global_rank(docs, [F.col("age").asc_nulls_last(), F.col("_id").asc()])
    return ranked.select(F.col("rank").cast("bigint"), "_id", "age")


def relevance_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best bios for 'that data café' (BM25, scores rounded to 6 places)."""
    r = S.search(user_docs(spark, data_dir), Q.Match("bio", RELEVANCE_QUERY))
    return r.hits.select("rank", "_id", "_score")


def relevance_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 of every bio matching 'that data café', over whole-collection statistics."""
    r = S.search(user_docs(spark, data_dir), Q.Match("bio", RELEVANCE_QUERY), round_scores=None)
    return r.matched.select("_id", "_score")


def highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bios containing the token that, with each such token wrapped in red font tags."""
    r = S.search(user_docs(spark, data_dir), Q.Term("bio", "that"), round_scores=None)
    return S.with_highlight(r.matched, r.highlight_terms, ["bio"]).select("_id", "highlight")


def search_with_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search for 王 on name: the top ten hits plus age buckets and max age over all matches."""
    r = S.search(user_docs(spark, data_dir), Q.Match("name", "王"), round_scores=None)
    hits = r.hits.select(
        F.lit("hit").alias("section"),
        "rank",
        "_id",
        "_score",
        F.lit(None).cast("bigint").alias("agg_key"),
        F.lit(None).cast("double").alias("agg_value"),
    )
    buckets = S.terms_buckets(r.matched, "age").select(
        F.lit("age_groupby").alias("section"),
        "rank",
        F.lit(None).cast("string").alias("_id"),
        F.lit(None).cast("double").alias("_score"),
        F.col("key").cast("bigint").alias("agg_key"),
        F.col("doc_count").cast("double").alias("agg_value"),
    )
    max_age = S.metric(r.matched, "max", "age", "agg_value").select(
        F.lit("maxAge").alias("section"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("_id"),
        F.lit(None).cast("double").alias("_score"),
        F.lit(None).cast("bigint").alias("agg_key"),
        "agg_value",
    )
    return hits.unionByName(buckets).unionByName(max_age)


def filtered_terms_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex buckets of the documents aged 20 to 40: a terms aggregation over a range search."""
    r = S.search(user_docs(spark, data_dir), Q.Range("age", gte=20, lte=40), round_scores=None)
    return S.terms_buckets(r.matched, "sex")


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maxAge metric over the whole collection, as a double."""
    return S.metric(user_docs(spark, data_dir), "max", "age", "max_age")


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average age over the whole collection."""
    return S.metric(user_docs(spark, data_dir), "avg", "age", "avg_age")


def agg_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age_groupby buckets: the ten most frequent ages with their counts."""
    out = S.terms_buckets(user_docs(spark, data_dir), "age")
    return out.select("rank", F.col("key").cast("bigint").alias("key"), "doc_count")


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of bio: one row per document and distinct term with tf and field length."""
    post = P.postings(user_docs(spark, data_dir), ["bio"])
    return post.select("_id", "term", F.col("tf").cast("bigint"), F.col("dl").cast("bigint"))


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term dictionary of name and bio: document frequency and total occurrences per term."""
    return P.term_dictionary(user_docs(spark, data_dir), ["name", "bio"]).select("field", "term", "df", "cf")


def field_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text field: rows with tokens, total tokens, average and longest length."""
    st = P.field_stats(user_docs(spark, data_dir), list(TEXT_FIELDS))
    return st.select("field", "docs", "tokens", "avgdl", "max_dl")


# The hot query walked by the deep export, and its page size.
DEEP_QUERY = "王"
DEEP_PAGE_SIZE = 1000


def deep_page_rows(spark: SparkSession, data_dir: str, query: str = DEEP_QUERY) -> DataFrame:
    """Every hit of a name query with its BM25 score (6 places), numbered 1..N in rank order."""
    r = S.search(user_docs(spark, data_dir), Q.Match("name", query))
    return global_rank(r.matched.select("_id", "_score"), S.score_order())


def deep_page_export(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Export every hit of 王 on name in rank order, in pages of 1,000; a call with the folder of an earlier one resumes it."""
    work_dir = work_dir or new_run_dir(spark, "deep_page_export")
    out = export_pages.export(deep_page_rows(spark, data_dir), f"{work_dir}/export", page_size=DEEP_PAGE_SIZE)
    return out.select(F.col("rank").cast("bigint"), "page", "_id", "_score")


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, the ten bio terms that most set its documents apart from the whole collection."""
    return P.significant_terms(user_docs(spark, data_dir), "bio", "tags").withColumnsRenamed({"label": "tag", "label_docs": "tag_docs"})
