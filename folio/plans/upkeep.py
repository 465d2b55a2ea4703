"""Keeping the stored catalogue current: refreshes, change history and restore previews.

No job writes over a table it reads: a refreshed catalogue is a new table
below the session's checkpoint folder, or at ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators import dedup, extract as X
from folio.plans import catalogue, tables
from folio.schema import CATALOGUE_COLUMNS, DESCRIPTIVE_COLUMNS
from folio.session import scratch_path
from folio.sources.reports import write_result

#: Fields whose changes the history follows.
WATCHED = ["buy_price", "average_rating_litres", "votes_count_litres", "reviews_count"]


def usable_records(pages: DataFrame) -> DataFrame:
    """Typed records of pages that show a title or an author, with their arrival position."""
    records = X.parse_pages(X.arrival_order(pages), keep=["url", "fetched_at", "_arrival"])
    return records.where(F.col("key").isNotNull() & (F.col("book_name").isNotNull() | F.col("author").isNotNull()))


def refresh_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One record per book: its newest usable page, or the stored record where there is none.

    A page replaces every field, also where it shows nothing.  ``fetched_at``
    is null for books without a usable page.
    """
    fields = ["fetched_at", *DESCRIPTIVE_COLUMNS]
    newest = usable_records(tables.book_pages(spark, base)).groupBy(F.col("key").alias("page_key")) \
        .agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "_arrival")).alias("page"))
    stored = dedup.first_stored(tables.books(spark, base), "key", "_id")
    seen = F.col("page_key").isNotNull()
    both = stored.join(newest, stored["key"] == newest["page_key"], "full_outer")
    path = out.rstrip("/") if out else scratch_path(spark, "refresh_catalogue")
    write_result(both.select(F.coalesce("page_key", "key").alias("key"),
                             *[F.when(seen, F.col("page")[c]).otherwise(F.col(c)).alias(c) for c in DESCRIPTIVE_COLUMNS],
                             F.col("page.fetched_at").alias("fetched_at")), path)
    return spark.read.parquet(path)


def book_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Dated versions of every book's price, rating, votes and reviews, from its saved pages.

    A version lasts while successive pages show the same values; the current
    one has no ``valid_to``.
    """
    watched = F.struct(*WATCHED)
    shown = usable_records(tables.book_pages(spark, base)).groupBy("key", "fetched_at") \
        .agg(F.max_by(watched, "_arrival").alias("now"))
    in_time = Window.partitionBy("key").orderBy("fetched_at")
    starts = shown.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("key", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_time).alias("valid_to"), "now.*")


def preview_dump_restore(spark: SparkSession, base: str) -> DataFrame:
    """Books that would be lost, added or changed if the dumps replaced the catalogue."""
    stored = dedup.first_stored(tables.books(spark, base), "key", "_id") \
        .select(F.col("key").alias("old_key"), F.struct(*DESCRIPTIVE_COLUMNS).alias("old"))
    restored = catalogue.restore_dump_clear(spark, base) \
        .select(F.col("key").alias("new_key"), F.struct(*DESCRIPTIVE_COLUMNS).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in DESCRIPTIVE_COLUMNS]))
    change = F.when(F.col("new_key").isNull(), "lost").when(F.col("old_key").isNull(), "added").otherwise("changed")
    return stored.join(restored, F.col("old_key") == F.col("new_key"), "full_outer") \
        .select(F.coalesce("old_key", "new_key").alias("key"), change.alias("change"),
                F.when(F.col("old_key").isNotNull() & F.col("new_key").isNotNull(), differing).alias("changed_fields")) \
        .where(F.col("changed_fields").isNull() | (F.size("changed_fields") > 0))


# ------------------------------------------------------------ reference SQL

_CHANGED = ", ".join(f"case when o.{c} is distinct from n.{c} then '{c}' end" for c in CATALOGUE_COLUMNS[1:])
PREVIEW_DUMP_RESTORE_SQL = f"""
with o as ({catalogue.FIRST_PER_KEY_SQL}), n as ({catalogue.RESTORE_DUMP_CLEAR_SQL}),
c as (select coalesce(o.key, n.key) as key,
             case when n.key is null then 'lost' when o.key is null then 'added' else 'changed' end as change,
             case when n.key is not null and o.key is not null
                  then list_filter([{_CHANGED}], lambda x: x is not null) end as changed_fields
      from o full join n on o.key = n.key)
select * from c where changed_fields is null or len(changed_fields) > 0"""
