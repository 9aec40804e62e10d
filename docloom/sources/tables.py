"""Reading the store's tables and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fields of a user document, in collection order (the key `_id` comes first).
DOC_FIELDS = ("name", "age", "sex", "bio", "tags")
# The searchable text fields.
TEXT_FIELDS = ("name", "sex", "bio")

DOC_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)
COLLECTION_SCHEMA = T.StructType([T.StructField("_id", T.StringType())] + list(DOC_SCHEMA.fields))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_docs")


def doc_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_actions")


def ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_lines")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, published tables and progress files below it, so
    every executor and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for any location that Spark can write to."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    path = f"{shared_root(spark)}/docloom/{job}-{uuid.uuid4().hex[:12]}"
    system, location = file_system(spark, path)
    system.mkdirs(location)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared root if nothing did."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/docloom/rdd-checkpoints")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared root and return it read back.

    For an intermediate result that several branches of a plan read: it is
    computed once, and a lost executor re-reads the files instead of
    recomputing the lineage.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
