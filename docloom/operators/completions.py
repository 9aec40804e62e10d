"""What to offer while a user is still typing a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions import text
from docloom.operators.postings import field_tokens
from docloom.sources.tables import materialize


def completions(requests: DataFrame, docs: DataFrame, fields: list[str], size: int = 10) -> DataFrame:
    """For every beginning of a logged search, the searches sent most often: ``field, prefix, rank, completion, requests``.

    Searches that differ only by case or spacing are one. Those without a token that ``docs`` have in the same field
    would find nothing and are left out.
    """
    sent = requests.select("field", text.normalize_query_text("q").alias("completion")).filter("completion != ''")
    sent = materialize(sent.groupBy("field", "completion").agg(F.count("*").alias("requests")), "sent-searches")
    words = sent.select("*", F.explode(F.array_distinct(text.tokens("completion"))).alias("term"))
    stored = field_tokens(docs, fields).select("field", F.explode(F.array_distinct("tk")).alias("term")).distinct()
    # Written first, so that Spark can split the searches of a frequent word among tasks.
    known = materialize(stored.join(words.select("field", "term").distinct(), ["field", "term"], "left_semi"), "known-words")
    useful = words.join(known, ["field", "term"], "left_semi").select("field", "completion", "requests").distinct()

    lengths = F.sequence(F.lit(1), F.length("completion"))
    typed = useful.select("*", F.explode(F.transform(lengths, lambda n: F.substring("completion", F.lit(1), n))).alias("prefix"))
    # Each task keeps the best of every prefix before rows move, so a common first letter is no hot key.
    best = Window.partitionBy("field", "prefix").orderBy(F.desc("requests"), "completion")
    ranked = typed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)
    return ranked.select("field", "prefix", "rank", "completion", "requests")
