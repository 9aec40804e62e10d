"""Generated document ids.

An id is ``<kind>-<key>-<n>``: where the document comes from (such as ``action`` or ``line``), its
unique key there (``seq`` or ``line_id``), and one more than the highest ``n`` already taken for that key. The
same input therefore always gets the same ids, whatever the partitioning and whatever task is retried, and
loading the same source again over its own output never runs out of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_ids(keys: DataFrame, key_col: str, kind: str, taken: DataFrame | None, out_col: str = "_gen_id") -> DataFrame:
    """Map each ``key_col`` value of ``keys`` to a generated id not present in ``taken._id``.

    ``taken`` holds every id already in use (one column ``_id``). Only those of this ``kind`` are read.
    """
    found = keys.select(F.col(key_col).alias("_key")).distinct()
    if taken is None:
        numbered = found.withColumn("_last", F.lit(0))
    else:
        form = rf"^{kind}-(-?[0-9]+)-([0-9]+)\z"
        own = taken.filter(F.col("_id").startswith(f"{kind}-")).select(
            F.regexp_extract("_id", form, 1).alias("_used"), F.regexp_extract("_id", form, 2).try_cast("decimal(38,0)").alias("_n")
        )
        last = own.filter("_n is not null").groupBy("_used").agg(F.max("_n").alias("_last"))
        numbered = found.join(last, F.col("_key").cast("string") == F.col("_used"), "left")
    n = F.coalesce(F.col("_last"), F.lit(0)) + 1
    return numbered.select(F.col("_key").alias(key_col), F.concat_ws("-", F.lit(kind), F.col("_key").cast("string"), n.cast("string")).alias(out_col))
