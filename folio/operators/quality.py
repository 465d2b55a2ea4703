"""Crawl-quality reports over the catalogue and the saved pages.

Each report is one pass of aggregates (or an anti join) over whole tables:
fill rates of the catalogue fields, failed conversions, unusable pages,
repeated and late fetches, keys still to crawl and stored records that a
newer page contradicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.text import SITE_BASE, book_key
from folio.operators.extract import arrival_order
from folio.operators.ranks import ordered_ranges, range_count
from folio.schema import CATALOGUE_SCHEMA, DESCRIPTIVE_COLUMNS


def field_fill_rates(books: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per field: rows where it is present, rows where a numeric field is 0, and the rate."""
    fields = fields or DESCRIPTIVE_COLUMNS
    types = {f.name: f.dataType for f in CATALOGUE_SCHEMA.fields}
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in fields:
        aggs.append(F.count(F.col(c)).alias(f"f_{c}"))
        if isinstance(types.get(c, books.schema[c].dataType), numeric):
            aggs.append(F.count(F.when(F.col(c) == 0, 1)).alias(f"z_{c}"))
    wide = books.agg(*aggs)
    entries = []
    for c in fields:
        zeros = F.col(f"z_{c}") if f"z_{c}" in wide.columns else F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(c).alias("field"), F.col(f"f_{c}").alias("filled"),
                                zeros.cast("bigint").alias("zeros")))
    long = wide.select("_rows", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        "e.field", "e.filled", "e.zeros",
        F.when(F.col("_rows") > 0, F.col("e.filled") / F.col("_rows")).alias("fill_rate"))


def extraction_errors(records: DataFrame, total: int) -> DataFrame:
    """Per field that ever fails to convert: pages whose errors list it, and their share of all ``total`` pages."""
    counts = (records.select(F.explode(F.array_distinct("errors")).alias("field"))
              .groupBy("field").agg(F.count(F.lit(1)).alias("pages")))
    share = F.col("pages") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("field", "pages", share.alias("share"))


def failed_pages(records: DataFrame) -> DataFrame:
    """Parsed pages with neither a title nor an author: empty, bot-check or not-found pages."""
    return records.where(F.col("book_name").isNull() & F.col("author").isNull()).select(
        "url", "fetched_at", "key", "html_chars")


def refetched_pages(pages: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """Keys fetched at two or more distinct times, with the first and last fetch."""
    keyed = pages.select(book_key(F.col("url"), base).alias("key"), "fetched_at") \
        .where(F.col("key").isNotNull())
    agg = keyed.groupBy("key").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    return agg.where(F.col("fetches") >= 2)


def late_pages(pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Pages that arrived after a page fetched later than them, with their lag.

    Arrival order is the scan order.  The running maximum of ``fetched_at``
    over all earlier rows is computed in ordered ranges of the arrival
    order: a window inside each range, plus the maximum of all earlier
    ranges from a table with one row per range.
    """
    ordered = arrival_order(pages).select(
        F.col("_arrival.file").alias("_file"), F.col("_arrival.row").alias("_row"),
        "url", "fetched_at")
    n = ordered.count()
    ranges = range_count(n) if ranges is None else ranges
    lag = (F.unix_micros(F.col("_max_before")) - F.unix_micros(F.col("fetched_at"))) / 1e6
    if ranges == 1:
        w = Window.orderBy("_file", "_row")
        flagged = ordered.select(
            "url", "fetched_at", (F.row_number().over(w) - 1).alias("position"),
            F.max("fetched_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_max_before"))
    else:
        stored = ordered_ranges(ordered, ["_file", "_row"], ranges)
        per_range = stored.groupBy("_range").agg(
            F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"),
            F.max("fetched_at").alias("_max"))
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        # One row per range: a table of bounded size, ordered in one small window.
        offsets = per_range.select(
            "_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
            F.max("_max").over(before).alias("_earlier"))
        inside = Window.partitionBy("_range").orderBy("_seq") \
            .rowsBetween(Window.unboundedPreceding, -1)
        flagged = stored.join(F.broadcast(offsets), "_range", "inner").select(
            "url", "fetched_at",
            (F.col("_offset") + F.col("_seq") - F.col("_first")).alias("position"),
            F.greatest(F.max("fetched_at").over(inside), F.col("_earlier")).alias("_max_before"))
    late = flagged.where(F.col("fetched_at") < F.col("_max_before"))
    return late.select(F.col("position").cast("bigint"), "url", "fetched_at",
                       lag.alias("lag_seconds"))


def unseen_keys(pages: DataFrame, books: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """Keys of saved pages that the catalogue does not hold, with page counts."""
    keyed = pages.select(book_key(F.col("url"), base).alias("key"), "fetched_at") \
        .where(F.col("key").isNotNull())
    agg = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("pages"),
                                   F.min("fetched_at").alias("first_fetched"))
    stored = books.select(F.col("key").alias("_k"))
    return agg.join(stored, agg["key"] == stored["_k"], "left_anti")


def unfetched_links(lines: DataFrame, pages: DataFrame, books: DataFrame,
                    base: str = SITE_BASE) -> DataFrame:
    """Listed keys that are neither stored nor saved as pages: the crawl's remaining work."""
    listed = (lines.select(book_key(F.col("line"), base).alias("key"))
              .where(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("lines")))
    page_keys = pages.select(book_key(F.col("url"), base).alias("_k")).where(F.col("_k").isNotNull())
    stored = books.select(F.col("key").alias("_k"))
    out = listed.join(stored, listed["key"] == stored["_k"], "left_anti")
    return out.join(page_keys, out["key"] == page_keys["_k"], "left_anti")


def stale_records(stored_first: DataFrame, page_records: DataFrame) -> DataFrame:
    """Keys whose latest page shows a different vote count or rating than the stored record."""
    s = stored_first.select("key", F.col("votes_count_litres").alias("stored_votes"),
                            F.col("average_rating_litres").alias("stored_rating"))
    p = page_records.select("key", F.col("votes_count_litres").alias("page_votes"),
                            F.col("average_rating_litres").alias("page_rating"), "fetched_at")
    j = s.join(p, "key", "inner")
    changed = ~(F.col("stored_votes").eqNullSafe(F.col("page_votes"))
                & F.col("stored_rating").eqNullSafe(F.col("page_rating")))
    return j.where(changed).select("key", "stored_votes", "page_votes", "stored_rating",
                                   "page_rating", "fetched_at")
