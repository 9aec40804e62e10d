"""The corpus operators applied to the tables of a data folder, each with its production settings.

Every function takes a session and the folder, reads the whole table and returns one row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm import bpe, exact_dedup, jaccard_join, lexical_search, mixing, packing, passages, quality, toxicity, vector_codes, warc
from docloom.llm.labelled import held_out
from docloom.sources.tables import materialize, new_run_dir, read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, to keep abuse out of the training data."""
    docs = _documents(spark, data_dir)
    return _judged(toxicity.score(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels"))), 0.5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_join.similar_documents(_documents(spark, data_dir), words=4, percent=85)


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of each stays."""
    return exact_dedup.groups(_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the tokens and of the text decoded from them."""
    return bpe.round_trip(_documents(spark, data_dir), bpe.tokenizer_file())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return passages.remove_repeated(_documents(spark, data_dir)).drop("kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the WARC bundles that this call writes."""
    folder = new_run_dir(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return warc.read(warc.write(read_table(spark, data_dir, "pages"), folder)).drop("url", "payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, judged line by line."""
    docs = _documents(spark, data_dir)
    return _judged(quality.score(docs, quality.fit(docs, read_table(spark, data_dir, "labels"))), 0.3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes of each document, at target weights for the sources."""
    return mixing.mix(_documents(spark, data_dir))


def vector_codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with what the codes lose for it and for its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = vector_codes.learn(vectors)
    coded = materialize(vector_codes.encode(vectors, books, keep=("label",)), "vector-codes")
    coded = vector_codes.with_group_error(coded, "label")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see what of it the corpus holds."""
    return lexical_search.search(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack(_documents(spark, data_dir), bpe.tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
