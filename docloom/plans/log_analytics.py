"""Jobs over the search request log: batch answering, tuning reports and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.operators import batch_search as B
from docloom.operators.completions import completions
from docloom.plans.changes import bulk_mixed
from docloom.sources.tables import TEXT_FIELDS, doc_actions, materialize, read_table, search_requests, user_docs


def _run(spark: SparkSession, data_dir: str) -> B.BatchSearch:
    return B.run(user_docs(spark, data_dir), search_requests(spark, data_dir))


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered: its page of hits ranked by relevance."""
    return B.pages(_run(spark, data_dir)).drop("sig")


def search_after_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls for one page of a ranked search each, which starts after the caller's (score, _id) cursor."""
    calls = read_table(spark, data_dir, "page_calls").withColumn("query_id", F.col("call_id"))
    # The cursor decides where a page starts, so the requests themselves skip nothing.
    found = B.run(user_docs(spark, data_dir), calls.withColumn("page_from", F.lit(None).cast("int")))
    return B.pages_after(found, calls)


def search_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged request: the hits that it loses and gains if the replayed collection is published."""
    return B.impact(user_docs(spark, data_dir), materialize(bulk_mixed(spark, data_dir), "replayed"), search_requests(spark, data_dir))


def batch_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: total hits and best score over all matches, and whether its bounds are valid."""
    return B.summaries(_run(spark, data_dir))


def batch_search_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per returned hit: the searched field with the matched tokens wrapped in red font tags."""
    bs = _run(spark, data_dir)
    return B.highlights(bs, user_docs(spark, data_dir), B.pages(bs))


def batch_search_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the ten most frequent ages among all its hits."""
    return B.age_buckets(_run(spark, data_dir))


def zero_hit_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that return no hit at all, with the reason."""
    return B.zero_hits(_run(spark, data_dir))


def query_term_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bio query token found in no bio: the most common bio term within one edit."""
    dictionary = B.analyse(user_docs(spark, data_dir).withColumn("age", F.lit(None)), ("bio",)).dictionary
    reqs = search_requests(spark, data_dir).filter(F.col("field") == "bio")
    tokens = reqs.select(F.explode(text.tokens(F.col("q"))).alias("token")).distinct()
    missing = tokens.join(dictionary.select(F.col("term").alias("token")), "token", "left_anti")
    queries = missing.select(F.col("token").alias("key"), F.lit("bio").alias("field"), F.col("token").alias("q"))
    order = [F.desc("df"), F.asc("term")]
    # Any term of one character is one edit from any other, so only the most frequent of them matters.
    near = B.near_terms(queries, dictionary, dictionary.filter(F.length("term") == 1).orderBy(*order).limit(1))
    top = near.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy(*order))).filter("_r = 1")
    return missing.join(top.select(F.col("key").alias("token"), F.col("term").alias("suggestion"), F.col("df").alias("suggestion_df")), "token", "left")


def _normalized_q(reqs: DataFrame) -> DataFrame:
    norm = text.normalize_query_text(F.col("q"))
    return reqs.select(norm.alias("q_norm")).filter(F.col("q_norm").isNotNull() & (F.col("q_norm") != ""))


def search_log_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent search texts after normalising case and spacing."""
    counts = _normalized_q(search_requests(spark, data_dir)).groupBy("q_norm").agg(F.count("*").alias("requests"))
    order = [F.col("requests").desc(), F.col("q_norm").asc()]
    top = counts.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "q_norm", "requests")


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-as-you-type table: for every beginning of a logged search, the ten sent most often that find something."""
    return completions(search_requests(spark, data_dir), user_docs(spark, data_dir), list(TEXT_FIELDS))


def approx_query_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised query texts sent in at least one percent of all requests.

    Counts are exact (a partial-then-final aggregate keeps one counter per
    distinct text per task), which is well within the allowed error.
    """
    reqs = search_requests(spark, data_dir)
    total = reqs.agg(F.count("*")).scalar()
    counts = _normalized_q(reqs).groupBy("q_norm").agg(F.count("*").alias("requests"))
    return counts.filter(F.col("requests") >= total * F.lit(0.01))


def approx_terms_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten whole names with document counts (exact counts, distributed top-k)."""
    docs = user_docs(spark, data_dir)
    counts = docs.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("key")).agg(F.count("*").alias("doc_count"))
    order = [F.col("doc_count").desc(), F.col("key").asc()]
    top = counts.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key", "doc_count")


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names of the collection and distinct ids the change log touches.

    Counted exactly with a two-level aggregate (distinct values per task, then
    a shuffle by value): within any tolerance, and cheaper than a sketch
    precise enough for 2%, whose 2^18 registers per task must all be merged
    in one final task.
    """
    names = user_docs(spark, data_dir).select("name").filter(F.col("name").isNotNull()).distinct()
    targets = doc_actions(spark, data_dir).select("_id").filter(F.col("_id").isNotNull()).distinct()
    n = names.agg(F.count("*").alias("v")).scalar()
    t = targets.agg(F.count("*").alias("v")).scalar()
    return spark.range(1).select(n.alias("distinct_names"), t.alias("distinct_targets"))


# Percentiles reported for age, and the sketch accuracy (rank error about 1/accuracy).
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
PERCENTILE_ACCURACY = 10_000


def approx_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age percentiles 1 to 99 of the whole collection (null when no age)."""
    docs = user_docs(spark, data_dir)
    qs = docs.agg(
        F.percentile_approx(F.col("age"), [p / 100 for p in PERCENTS], PERCENTILE_ACCURACY).alias("q")
    )
    out = qs.select(F.posexplode(F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("bigint"), len(PERCENTS)))).alias("i", "age"))
    pct = F.array(*[F.lit(float(p)) for p in PERCENTS])
    return out.select(F.element_at(pct, F.col("i") + 1).alias("percent"), F.col("age").cast("double").alias("age"))


def repeated_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 distinct searches sent most often, with their exact hit totals, to decide what to cache.

    A search is its field, mode, analysed query and integer age bounds, so
    case and spacing variants of one match query count together.
    """
    requests = search_requests(spark, data_dir)
    sent = B.prepare_requests(requests).filter(F.col("sig").isNotNull()).groupBy("sig").agg(
        F.count("*").alias("requests"),
        F.min_by(F.struct("field", "mode", "q", "lo", "hi", "query_id"), F.col("query_id")).alias("first"),
    )
    order = [F.col("requests").desc(), F.col("first.field").asc(), F.col("first.mode").asc(), F.col("first.q").asc(), F.col("sig").asc()]
    # Only the chosen searches are answered, each by its first request.
    top = materialize(sent.orderBy(*order).limit(20), "repeated-searches")
    chosen = requests.join(F.broadcast(top.select(F.col("first.query_id").alias("query_id"))), "query_id", "left_semi")
    top = top.join(B.counts(B.run(user_docs(spark, data_dir), chosen)), "sig", "left")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("first.field").alias("field"),
        F.col("first.mode").alias("mode"),
        F.col("first.q").alias("q"),
        F.col("first.lo").alias("age_from"),
        F.col("first.hi").alias("age_to"),
        "requests",
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )
