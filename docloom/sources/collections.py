"""Stored collections: keyed tables in the catalog or Parquet folders.

A collection is stored bucketed and sorted by ``_id``. Later joins on
``_id`` against another collection with the same bucket count need no
shuffle of the stored side, and a key lookup reads one bucket. Writes never
overwrite: a change produces a new table or folder and the old one stays
readable until it is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: View property that names the collection behind an alias.
ALIAS_OF = "docloom.alias_of"


def _buckets(spark: SparkSession, buckets: int | None) -> int:
    return buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_table(df: DataFrame, name: str, buckets: int | None = None) -> DataFrame:
    """Save ``df`` as a new catalog table bucketed and sorted by ``_id``; fail if the name is taken.

    An empty DataFrame creates an empty table with the same columns.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    n = _buckets(spark, buckets)
    (
        df.repartition(n, "_id")  # one task, and so one file, for each bucket
        .write.mode("errorifexists")
        .format("parquet")
        .bucketBy(n, "_id")
        .sortBy("_id")
        .saveAsTable(name)
    )
    return spark.table(name)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Save rows that are no collection, such as a log or a history, as a new catalog table; fail if the name is taken."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def fresh_name(prefix: str) -> str:
    """A table name that nothing uses yet."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def add_alias(spark: SparkSession, name: str, alias: str) -> None:
    """Let a stored collection be read under a further name; fail if a collection has that name.

    The alias is a view, so no rows are copied and later writes show through it. An alias of another collection
    moves to this one; a view that is no alias stays.
    """
    if spark.catalog.tableExists(alias) and not alias_of(spark, alias):
        raise FileExistsError(f"{alias} is a table or view of its own")
    spark.sql(f"CREATE OR REPLACE VIEW {alias} TBLPROPERTIES ('{ALIAS_OF}' = '{name}') AS SELECT * FROM {name}")


def remove_alias(spark: SparkSession, alias: str) -> None:
    """Remove an alias; its collection stays as it is."""
    spark.sql(f"DROP VIEW IF EXISTS {alias}")


def alias_of(spark: SparkSession, name: str) -> str | None:
    """The collection behind an alias; None if ``name`` is no alias."""
    if spark.catalog.getTable(name).tableType != "VIEW":
        return None
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(ALIAS_OF)


def aliases(spark: SparkSession, name: str) -> list[str]:
    """The aliases of one collection, by name."""
    views = [row["viewName"] for row in spark.sql("SHOW VIEWS").filter("not isTemporary").collect()]
    return sorted(view for view in views if alias_of(spark, view) == name)


def drop_table(spark: SparkSession, name: str) -> DataFrame:
    """Drop a managed collection table and its files.

    One row: ``existed_before``, ``rows_before`` (null if absent) and ``exists_after``.
    """
    existed = spark.catalog.tableExists(name)
    rows = spark.table(name).count() if existed else None
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    after = spark.catalog.tableExists(name)
    return spark.createDataFrame(
        [(existed, rows, after)], "existed_before boolean, rows_before bigint, exists_after boolean"
    )


def ddl_type(dt: T.DataType) -> str:
    """Spark SQL DDL name of a type: STRING, BIGINT, ARRAY<STRING>, STRUCT<a: INT>, ..."""
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{ddl_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{ddl_type(dt.keyType)}, {ddl_type(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        return "STRUCT<" + ", ".join(f"{f.name}: {ddl_type(f.dataType)}" for f in dt.fields) + ">"
    return dt.simpleString().upper()


def describe(df: DataFrame) -> DataFrame:
    """One row per column: ``field, type`` (SQL DDL), ``position``, ``populated`` (non-null rows), ``total``.

    A single aggregate pass counts every column at once, then ``stack`` turns
    the one wide row into one row per field.
    """
    cols = df.columns
    counts = df.agg(F.count("*").alias("__total"), *[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', '{ddl_type(df.schema[c].dataType)}', {i + 1}, __n{i}" for i, c in enumerate(cols)
    )
    out = counts.selectExpr(f"stack({len(cols)}, {entries}) as (field, type, position, populated)", "__total as total")
    return out.select(
        "field", "type", F.col("position").cast("int"), F.col("populated").cast("bigint"), F.col("total").cast("bigint")
    )


def publish(df: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write a collection as Parquet clustered by ``_id`` and return it read back from storage.

    Reading back cuts the lineage: later jobs start from the written files,
    so a lost executor re-reads them instead of recomputing the change.
    """
    spark = df.sparkSession
    (
        df.repartition(_buckets(spark, buckets), "_id")
        .sortWithinPartitions("_id")
        .write.mode("errorifexists")
        .parquet(path)
    )
    return spark.read.parquet(path)


def write_rows(df: DataFrame, path: str) -> DataFrame:
    """Write any result (a report, a quarantine) as Parquet and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_json(df: DataFrame, path: str, fields: list[str] | None = None) -> DataFrame:
    """Write JSON lines (one object per document, ``_id`` included) and return ``_id, json``.

    Null fields are left out of the object, an empty array is kept, and a
    document with no field set becomes ``{}``. The returned ``json`` is
    rebuilt from the written files, so it shows exactly what was exported.
    """
    spark = df.sparkSession
    fields = fields or [c for c in df.columns if c != "_id"]
    df.select("_id", *fields).write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    back = spark.read.schema(df.select("_id", *fields).schema).json(path)
    return back.select("_id", F.to_json(F.struct(*fields)).alias("json"))
