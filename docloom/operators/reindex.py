"""Rebuild a collection that is in use, and switch its readers over at the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators.replay import final_state
from docloom.sources.collections import add_alias, create_table
from docloom.sources.tables import materialize


def reindex(spark: SparkSession, alias: str, name: str, convert: dict[str, Callable[[Column], Column]], arrived: Callable[[], DataFrame]) -> DataFrame:
    """Copy the collection behind ``alias`` to the new collection ``name`` and let the alias lead there.

    ``convert`` has a function for each field that changes. ``arrived`` is called once the copy is written, and gives the
    log of all changes since it began; they are converted too. The alias moves last, so readers see the old collection until
    the new one is complete, also if a step fails. The old collection stays, to go back to.
    """
    copy = materialize(spark.table(alias).withColumns({f: new(F.col(f)) for f, new in convert.items()}), "reindex-copy")
    changes = arrived()
    for f, new in convert.items():
        changes = changes.withColumn("doc", F.col("doc").withField(f, new(F.col("doc")[f])))
    create_table(final_state(copy, changes), name)
    add_alias(spark, name, alias)
    return spark.table(alias)
