"""Restoring dump files as they arrive, and queueing link keys as they arrive.

Dumps: every arriving text file is numbered, validated whole and, when
accepted, its records are inserted into the target catalogue unless their
key is stored (earlier files win, since they are stored first).  Rejected
files are appended to a table with the reason.  The stream's checkpoint
records which files are done, so a file seen again is not reloaded, and a
replayed batch finds its keys stored.

Links: arriving link-list lines become a de-duplicated queue of keys to
crawl.  The keys already queued or stored are remembered in the query's
checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.text import SITE_BASE, book_key
from folio.schema import CATALOGUE_COLUMNS, LINK_LINES_SCHEMA
from folio.sources import dumps
from folio.sources.catalogue import append_once, write_catalogue
from folio.streaming import seen
from folio.streaming.ingest import batch_name, stored_keys


#: Text that one micro-batch restores.  Each reads the stored keys once, so a backlog of many small dumps needs few.
BATCH_BYTES = 1 << 30


def dump_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Dump text files arriving in ``folder``, one row per line with its file and split.

    ``file`` holds the time of arrival before the path, so files sort as they
    came.  A micro-batch takes ``files_per_batch`` files, or ``BATCH_BYTES`` of them.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.option(*limit).option("recursiveFileLookup", "true").text(folder)
    return stream.select(F.struct(F.col("_metadata.file_modification_time").alias("arrived"),
                                  F.col("_metadata.file_path").alias("path")).alias("file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.col("value"))


def _number(batch: DataFrame) -> DataFrame:
    lines = batch.select("file", "_block", F.monotonically_increasing_id().alias("_seq"),
                         F.col("value").alias("line"))
    blocks = lines.groupBy("file", "_block").agg(F.min("_seq").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return lines.join(offsets, ["file", "_block"]).select(
        "file", (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("line_no"), "line")


def restore_batch(batch: DataFrame, target: str, rejected: str) -> None:
    """Validate the files of one batch and insert their new keys into ``target``."""
    spark = batch.sparkSession
    lines = _number(batch)
    dump_status = dumps.validate_dump_files(lines).cache()
    dumps.rejection_reason(dump_status).withColumn("file", F.col("file.path")).write.mode("append").parquet(rejected)
    fresh = dumps.first_records(lines, dump_status, stored_keys(spark, target))
    write_catalogue(fresh.select(*CATALOGUE_COLUMNS), target)
    dump_status.unpersist()


def restore_stream(files: DataFrame, target: str, rejected: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start restoring arriving dump files into the catalogue at ``target``."""
    writer = (files.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: restore_batch(batch, target, rejected)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()


def link_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Link-list lines ``(file, pos, line)`` arriving as Parquet files."""
    return (spark.readStream.schema(LINK_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def queue_stream(lines: DataFrame, stored: str, queue: str, checkpoint: str,
                 available_now: bool = True, base: str = SITE_BASE) -> StreamingQuery:
    """Start turning arriving link lines into the crawl queue at ``queue``.

    ``queue`` is a table ``(key, first_file, first_pos)``, created by the first
    batch with new keys if it does not exist.  Each key comes up once, at its
    first position in the batch that brings it, unless the catalogue at
    ``stored`` held it when the query first started.
    """
    placed = lines.select(book_key(F.col("line"), base).alias("key"), "file", F.col("pos").alias("row"))
    fresh = seen.new_keys(placed, seen.known_keys(lines.sparkSession, stored, checkpoint)) \
        .select("key", F.col("file").alias("first_file"), F.col("row").alias("first_pos"))
    writer = (fresh.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: append_once(batch, queue, batch_name(checkpoint, number))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()
