"""Keys that a stream has met, remembered in the query's checkpointed state.

A crawl keeps meeting keys it already has.  The state store holds an entry per
key, so a micro-batch costs as much as its own rows, however many keys are
known, and a stopped query remembers them when it starts again.

Keys that were known before the stream began are fed into its first
micro-batch from a snapshot of the stored table's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import path_exists, publish, scratch_path


def known_keys(spark: SparkSession, stored: str, checkpoint: str) -> DataFrame:
    """Stream of the keys that the table at ``stored`` held when the query first started.

    Their snapshot lies beside the checkpoint.  A table that does not exist has none.
    """
    snapshot = f"{checkpoint.rstrip('/')}-known-keys"
    if not path_exists(spark, snapshot):
        keys = spark.read.parquet(stored).select("key") if path_exists(spark, stored) else spark.createDataFrame([], "key string")
        written = scratch_path(spark, "known-keys")
        keys.where("key is not null").distinct().write.parquet(written)
        publish(spark, written, snapshot)
    return spark.readStream.schema("key string").parquet(snapshot)


def new_keys(placed: DataFrame, known: DataFrame) -> DataFrame:
    """``(key, file, row)``: every key of a stream once, at its first place in the micro-batch that brings it.

    ``placed`` has these columns too; rows without a key drop.  Keys of
    ``known``, a stream with a ``key`` column that is read whole in the first
    micro-batch, never come out.  The result is for a query in update mode.

    The state holds when a key was first and last met.  A key is new if both
    are the time of this micro-batch, which a repeated batch keeps; that holds
    even if the clock is set back in between.  Rows are combined before the
    shuffle, so a key that fills a batch does no harm.
    """
    rows = placed.select("key", "file", "row").union(known.select("key", F.lit(""), F.lit(-1).cast("long")))
    met = rows.where("key is not null").withColumn("met", F.current_timestamp()).groupBy("key") \
        .agg(F.min("met").alias("first"), F.max("met").alias("last"), F.min(F.struct("file", "row")).alias("place"))
    now = F.current_timestamp()
    return met.where((F.col("first") == now) & (F.col("last") == now) & (F.col("place.file") != "")).select("key", "place.*")
