"""Resumable export of a ranked hit list, page by page.

The ranking is computed once (``global_rank``, distributed) and written in rank
order. Each step then writes the next run of pages, a folder for each page. A
step that is complete on the file system is the cursor: a stopped export goes on
behind the last one, and one that was cut off is written again as a whole. So every
hit is written exactly once, and the union of the pages equals one full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.streaming import versions as V


def export(ranked: DataFrame, out_dir: str, page_size: int = 1000, pages_per_step: int = 100, max_steps: int | None = None) -> DataFrame:
    """Write ``ranked`` (with ``rank``) below ``out_dir`` step by step; return all written rows with their ``page``.

    ``max_steps`` stops early, as an interruption would; calling again resumes.
    """
    spark = ranked.sparkSession
    # The ranking is written once, so each step's rank filter is answered from Parquet statistics.
    if not V.versions(spark, f"{out_dir}/ranked"):
        V.write_version(ranked, f"{out_dir}/ranked", 0)
    ranked = spark.read.parquet(f"{out_dir}/ranked/v=0")
    pages = F.ceil(F.col("rank") / F.lit(page_size)).cast("int")
    last = ranked.agg(F.max(pages)).first()[0] or 0
    done = len(V.versions(spark, f"{out_dir}/pages"))
    steps = range(done, -(-last // pages_per_step))
    for step in steps[:max_steps]:
        low, high = (page_size * pages_per_step * n for n in (step, step + 1))
        rows = ranked.filter((F.col("rank") > low) & (F.col("rank") <= high)).withColumn("page", pages)
        rows.repartition("page").write.mode("overwrite").partitionBy("page").parquet(f"{out_dir}/pages/v={step}")
    written = V.read(spark, f"{out_dir}/pages", V.versions(spark, f"{out_dir}/pages"))
    return written.drop("v") if written else ranked.limit(0).withColumn("page", F.lit(None).cast("int"))
