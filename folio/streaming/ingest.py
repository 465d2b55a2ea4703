"""Incremental ingest with Structured Streaming.

Saved detail pages arrive as files in a folder.  Each micro-batch looks up its
pages' keys in the query's state (``folio.streaming.seen``), fetches the
first-arriving page of every new key from its file, parses it and appends the
record.  Only keys and file positions are shuffled, and a batch's cost depends
on its own pages, not on the size of the catalogue.

The checkpoint records which files are done and which keys are known.  A batch
that is repeated after a failure is written under the same name and adds
nothing, so the output is the same for any batch sizes, stops and restarts.
"""

from __future__ import annotations

from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.functions.text import SITE_BASE, book_key
from folio.operators import extract as X
from folio.schema import BOOK_PAGES_SCHEMA, CATALOGUE_COLUMNS
from folio.session import path_exists
from folio.sources.catalogue import append_once, catalogue_rows
from folio.streaming import seen


def page_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Saved pages arriving as Parquet files, with their arrival position ``_arrival``."""
    stream = (spark.readStream.schema(BOOK_PAGES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    return stream.select("url", "fetched_at", "html", F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias("_arrival"))


def stored_keys(spark: SparkSession, target: str) -> DataFrame:
    """Keys of the catalogue at ``target``; none when the table does not exist yet."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], "key string")
    return spark.read.parquet(target).select("key")


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other query's batches have."""
    return f"{sha1(checkpoint.rstrip('/').encode()).hexdigest()[:8]}-{batch_id}"


def ingest_batch(fresh: DataFrame, target: str, batch: str, profile: X.PageProfile = X.SHOP_PROFILE) -> None:
    """Parse the pages at the places ``fresh(key, file, row)`` and append their records to ``target``."""
    spark = fresh.sparkSession
    fresh = fresh.persist()
    files = [r["file"] for r in fresh.select("file").distinct().collect()]      # those of one micro-batch
    if files:
        pages = X.pages_at(spark.read.schema(BOOK_PAGES_SCHEMA).parquet(*files), fresh)
        append_once(catalogue_rows(X.parse_pages(pages, profile).select(*CATALOGUE_COLUMNS)), target, batch)
    fresh.unpersist()


def ingest_stream(pages: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True, base: str = SITE_BASE) -> StreamingQuery:
    """Start the incremental ingest of a page stream into the catalogue at ``target``.

    ``pages`` comes from ``page_stream``.  The returned query is stopped on
    request with ``query.stop()`` and resumes from ``checkpoint`` when started
    again.  Keys that others add to the target after the first start are not
    noticed, so a target should have one writer.
    """
    placed = pages.select(book_key(F.col("url"), base).alias("key"), "_arrival.file", "_arrival.row")
    fresh = seen.new_keys(placed, seen.known_keys(pages.sparkSession, target, checkpoint))
    writer = (fresh.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: ingest_batch(batch, target, batch_name(checkpoint, number))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 second")
    return writer.start()
