"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import scratch_path, table_path

#: Spark's setting that removes the shuffle files of a statement when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Narrow rows that a broadcast may have (some 40 MB).
FEW_ROWS = 1_000_000


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (``documents``, ``embeddings``, ...) in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and rows that several later steps read are computed once.  The shuffle files
    behind it go at once, so a long job holds those of one step at a time.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it, that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def sent_whole(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows: for a broadcast join if it has few of them, else for any join."""
    return F.broadcast(df) if df.count() <= FEW_ROWS else df
