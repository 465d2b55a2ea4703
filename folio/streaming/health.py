"""Daily health of a crawl, kept current while saved pages stream in.

Each micro-batch stores one small fact per page (its address, fetch time and
whether it failed), partitioned by day, and recounts only the days it touched.
A replayed batch writes the same facts and counts again, so nothing is lost or
counted twice, and copies of a page count once however far apart they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators.extract import parse_pages

DAY_MICROS = 86_400_000_000
HEALTH = "pages bigint, failed bigint, with_errors bigint, day date"


def page_facts(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, failed, with_errors, day)`` of every page; the day is in UTC."""
    micros = F.unix_micros("fetched_at")
    days = F.expr(f"int((unix_micros(fetched_at) - pmod(unix_micros(fetched_at), {DAY_MICROS})) div {DAY_MICROS})")
    return parse_pages(pages, keep=["url", "fetched_at"]).select(
        "url", micros.alias("fetched_at"), (F.col("book_name").isNull() & F.col("author").isNull()).alias("failed"),
        (F.size("errors") > 0).alias("with_errors"), F.date_from_unix_date(days).alias("day"))


def daily_counts(facts: DataFrame) -> DataFrame:
    """Pages per day, and those that failed or have unreadable fields; copies count once."""
    once = facts.groupBy("day", "url", "fetched_at").agg(F.max("failed").alias("failed"), F.max("with_errors").alias("with_errors"))
    return once.groupBy("day").agg(F.count(F.lit(1)).alias("pages"), F.count_if("failed").alias("failed"),
                                   F.count_if("with_errors").alias("with_errors"))


def read_health(spark, folder: str) -> DataFrame:
    """The counts published below ``folder``: ``(day, pages, failed, with_errors)``."""
    return spark.read.schema(HEALTH).parquet(f"{folder}/days").select("day", "pages", "failed", "with_errors")


def health_batch(pages: DataFrame, batch_id: int, folder: str) -> None:
    """Store the facts of one batch and publish the days it changed."""
    spark = pages.sparkSession
    own = f"{folder}/facts/batch={batch_id}"
    # A day's facts of a batch go to one file, and the days are dealt over the cores.
    page_facts(pages).repartition(spark.sparkContext.defaultParallelism, "day").write.mode("overwrite").partitionBy("day").parquet(own)
    facts = spark.read.schema("url string, fetched_at bigint, failed boolean, with_errors boolean, batch bigint, day date") \
        .parquet(f"{folder}/facts")
    changed = [r["day"] for r in facts.where(F.col("batch") == batch_id).select("day").distinct().collect()]
    if changed:
        daily_counts(facts.where(F.col("day").isin(changed))).select("pages", "failed", "with_errors", "day") \
            .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/days")


def crawl_health(pages: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start counting a page stream by day; results and facts are kept below ``folder``."""
    writer = pages.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda batch, batch_id: health_batch(batch, batch_id, folder))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()
