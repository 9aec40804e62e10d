"""Inverted-index building blocks: per-field tokens, postings and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.sources.tables import materialize


def field_tokens(docs: DataFrame, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document and field: ``_id``, ``field``, ``tk`` (tokens), ``dl`` plus ``keep`` columns.

    A single scan feeds every field (an ``explode`` of one struct per field).
    """
    per_field = F.array(
        *[F.struct(F.lit(f).alias("field"), text.tokens(F.col(f)).alias("tk")) for f in fields]
    )
    out = docs.select("_id", *keep, F.explode(per_field).alias("ft")).select("_id", *keep, "ft.field", "ft.tk")
    return out.withColumn("dl", text.token_count(F.col("tk")))


def postings(docs: DataFrame, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``(field, _id, term, tf, dl)``: one row per document, field and distinct term.

    Tokens are exploded and counted with a partial aggregate, so each map
    task combines a document's repeats before the shuffle on (_id, term).
    """
    ft = field_tokens(docs, fields, keep).filter(F.col("dl") > 0)
    toks = ft.select("field", "_id", "dl", *keep, F.explode("tk").alias("term"))
    return toks.groupBy("field", "_id", "term").agg(
        F.count("*").alias("tf"), F.first("dl").alias("dl"), *[F.first(c).alias(c) for c in keep]
    )


def field_stats(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Per field: ``docs`` with tokens, total ``tokens``, ``avgdl`` and ``max_dl`` (one row per field)."""
    ft = field_tokens(docs, fields)
    return ft.groupBy("field").agg(
        F.count_if(F.col("dl") > 0).alias("docs"),
        F.coalesce(F.sum("dl"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.max("dl"), F.lit(0)).cast("bigint").alias("max_dl"),
    ).withColumn("avgdl", F.try_divide(F.col("tokens").cast("double"), F.col("docs").cast("double")))


def term_dictionary(docs: DataFrame, fields: list[str]) -> DataFrame:
    """``(field, term, df, cf)``: rows holding each term and its total occurrences."""
    post = postings(docs, fields)
    return post.groupBy("field", "term").agg(F.count("*").alias("df"), F.sum("tf").cast("bigint").alias("cf"))


def significant_terms(docs: DataFrame, field: str, labels: str, size: int = 10, least: int = 3) -> DataFrame:
    """The terms of ``field`` that set the documents of each label apart: ``label, rank, term, score, doc_count, label_docs, bg_count``.

    With f as the share of the label's documents that hold a term, and b as its share of all documents, the score is
    (f - b) * f / b. A term needs f above b and at least ``least`` documents of the label. Documents whose field has no
    token do not count, and labels are compared once cleaned.
    """
    held = docs.select(text.clean_labels(labels).alias("labels"), F.array_distinct(text.tokens(field)).alias("terms")).filter(F.size("terms") > 0)
    # A null label stands for all documents and a null term for any, so one aggregate gives every count.
    or_any = lambda values: F.concat(F.array(F.lit(None).cast("string")), F.coalesce(values, F.array().cast("array<string>")))
    pairs = held.select("terms", F.explode(or_any(F.col("labels"))).alias("label")).select("label", F.explode(or_any(F.col("terms"))).alias("term"))
    counts = materialize(pairs.groupBy("label", "term").agg(F.count("*").alias("n")), "label-terms")

    every = counts.filter("label is null and term is null").select("n").scalar()
    of_label = counts.filter("label is not null and term is null").select("label", F.col("n").alias("label_docs"))
    of_term = counts.filter("label is null and term is not null").select("term", F.col("n").alias("bg_count"))
    own = counts.filter(F.col("label").isNotNull() & F.col("term").isNotNull() & (F.col("n") >= least)).withColumnRenamed("n", "doc_count")
    found = own.join(of_term, "term").join(of_label, "label").withColumn("every", every)
    found = found.filter(F.col("doc_count") * F.col("every") > F.col("bg_count") * F.col("label_docs"))
    f, b = F.col("doc_count") / F.col("label_docs"), F.col("bg_count") / F.col("every")
    best = Window.partitionBy("label").orderBy(F.desc("score"), "term")
    ranked = found.withColumn("score", F.round((f - b) * f / b, 9)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    return ranked.select("label", "rank", "term", "score", "doc_count", "label_docs", "bg_count")


def search_index(index: DataFrame, field: str, query: str, size: int = 10) -> DataFrame:
    """The ``size`` best documents for a text, from stored postings alone: ``rank, _id, _score``.

    Only postings of the query's terms are ranked; the filter on them reaches the scan.
    """
    own = index.filter(F.col("field") == field)
    # The parts tf / dl of a document add up to 1, so their sum counts the documents.
    corpus = own.agg(F.struct(F.round(F.sum(F.col("tf") / F.col("dl"))).alias("n"), F.sum("tf").alias("tokens")).alias("c")).first()["c"]
    wanted = index.sparkSession.range(1).select(text.tokens(F.lit(query)).alias("t")).first()["t"]
    found = own.filter(F.col("term").isin(wanted or []))
    held = found.groupBy("term").agg(F.count("*").alias("df"))
    average = F.lit((corpus["tokens"] or 0) / max(1.0, corpus["n"] or 0))
    scores = found.join(F.broadcast(held), "term").withColumn("s", text.bm25(F.col("tf"), F.col("dl"), F.col("df"), F.lit(corpus["n"]), average))
    best = scores.groupBy("_id").agg(F.round(F.sum("s"), 6).alias("_score")).orderBy(F.desc("_score"), "_id").limit(size)
    return best.select(F.row_number().over(Window.orderBy(F.desc("_score"), "_id")).alias("rank"), "_id", "_score")
