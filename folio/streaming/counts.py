"""Running counts over a stream of catalogue records, and what follows from them.

Counts live in the streaming state store (checkpointed with the query), so
a restart resumes them.  After every micro-batch the current result is
published to a table: the top-N list of authors, the rows per taxonomy
category, rank correlations of two fields.  Publishing overwrites the table
with a full, consistent result, so a replayed batch publishes the same thing
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.counts import top_counts
from folio.operators.stats import grouped_spearman
from folio.operators.taxonomy import label_map
from folio.schema import STORED_SCHEMA
from folio.session import path_exists, publish, scratch_path


def catalogue_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Catalogue records arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(STORED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _start(counts: DataFrame, publish, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: publish(batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def running_top(records: DataFrame, col: str, n: int, publish_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep counts per value of ``col`` and publish the top ``n`` after every batch.

    Only values that a batch brought are counted anew.  As counts never fall,
    the new top ``n`` lies among these and the last top ``n``, which every
    batch leaves in a small table beside the checkpoint.
    """
    spark = records.sparkSession
    counts = records.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count(F.lit(1)).alias("count"))
    tops = f"{checkpoint.rstrip('/')}-tops"

    def publish_top(batch: DataFrame, number: int) -> None:
        if not path_exists(spark, f"{tops}/{number}"):
            changed = batch.select(col, "count")
            if number:
                changed = changed.union(spark.read.schema(changed.schema).parquet(f"{tops}/{number - 1}"))
            written = scratch_path(spark, "top")
            top_counts(changed.groupBy(col).agg(F.max("count").alias("count")), col, n).write.parquet(written)
            publish(spark, written, f"{tops}/{number}")
        spark.read.parquet(f"{tops}/{number}").write.mode("overwrite").parquet(publish_path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish_top)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def running_correlations(records: DataFrame, fields: dict[str, tuple[str, str, bool]], publish_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep Spearman's coefficients of pairs of fields current: ``(analysis, n, spearman)``.

    ``fields`` gives each analysis two fields, and whether rows with a zero in
    one of them drop; rows without a value in either always do.  The state
    holds how often each pair of values occurs, which is all that the ranks
    depend on, so no record is read twice.  An analysis without rows has
    ``n`` 0.
    """
    def pair(name: str, x: str, y: str, drop_zero: bool):
        kept = F.col(x).isNotNull() & F.col(y).isNotNull()
        if drop_zero:
            kept = kept & (F.col(x) != 0) & (F.col(y) != 0)
        return F.when(kept, F.struct(F.lit(name).alias("analysis"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")))
    pairs = records.select(F.explode(F.array(*[pair(name, *f) for name, f in fields.items()])).alias("p")).where("p is not null") \
        .groupBy("p.analysis", "p.x", "p.y").agg(F.count(F.lit(1)).alias("count"))
    names = records.sparkSession.createDataFrame([(name,) for name in fields], "analysis string")

    def publish_all(batch: DataFrame) -> None:
        found = grouped_spearman(batch.persist(), "analysis", "x", "y", count="count")
        names.join(found, "analysis", "left").select("analysis", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "spearman") \
            .write.mode("overwrite").parquet(publish_path)
        batch.unpersist()

    return _start(pairs, publish_all, checkpoint, available_now)


def running_category_counts(records: DataFrame, col: str, taxonomy: DataFrame,
                            publish_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep per-category counts of streamed rows (stream-static join with the label map)."""
    labels = label_map(taxonomy)
    mapped = records.join(labels, records[col] == labels["label"], "inner")
    counts = mapped.groupBy("category").agg(F.count(F.lit(1)).alias("count"))

    def publish(batch: DataFrame) -> None:
        batch.select("category", F.col("count").cast("bigint")) \
            .write.mode("overwrite").parquet(publish_path)

    return _start(counts, publish, checkpoint, available_now)
