"""Crawl jobs: saved pages and link lists -> keys, typed records and quality reports.

The crawl stores what it fetched (``book_pages``, ``listing_pages``) and
what it planned to fetch (``link_lines``).  These jobs turn that into
catalogue rows and into reports on the crawl itself.  Wherever only some
pages are needed (the latest page of a key, keys not stored yet), the
choice is made on the raw table with joins and aggregates first, so only
those pages go through the HTML parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import text as tx
from folio.operators import dedup, extract as X, quality
from folio.plans import tables
from folio.schema import CATALOGUE_COLUMNS
from folio.session import scratch_path
from folio.sources import links
from folio.sources.catalogue import write_catalogue
from folio.sources.reports import write_result


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else scratch_path(spark, name)


# ------------------------------------------------------------------ link lists


def read_link_list(spark: SparkSession, base: str, start: int = 100) -> DataFrame:
    """Link-list lines from line ``start`` on, as a resumed crawl reads them."""
    return links.read_links(tables.link_lines(spark, base), start)


def link_keys(spark: SparkSession, base: str) -> DataFrame:
    """``(file, pos, key)`` for every link-list line."""
    return links.link_keys(tables.link_lines(spark, base))


def distinct_link_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each listed key once, with its first position and how often it is listed."""
    return links.distinct_link_keys(tables.link_lines(spark, base))


def extract_listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Absolute book links of every listed item that has an anchor."""
    return X.extract_links(tables.listing_pages(spark, base))


# ---------------------------------------------------------------- detail pages


def extract_page_fields(spark: SparkSession, base: str) -> DataFrame:
    """Raw text of every catalogue field on every saved detail page."""
    return X.extract_fields(tables.book_pages(spark, base))


def widen_detail_items(spark: SparkSession, base: str) -> DataFrame:
    """One raw text column per known detail label, for every saved page."""
    raw = X.widen_attributes(X.extract_fields(tables.book_pages(spark, base)))
    return raw.select("url", "fetched_at", *X.DETAIL_LABELS.keys())


def normalize_records(spark: SparkSession, base: str) -> DataFrame:
    """Every saved page as a typed catalogue record with its failed conversions."""
    return X.parse_pages(tables.book_pages(spark, base))


def book_prices(spark: SparkSession, base: str) -> DataFrame:
    """The four printed prices of every saved page, as numbers."""
    recs = X.parse_pages(tables.book_pages(spark, base))
    return recs.select("url", "fetched_at", "subscr_price", "buy_price", "audio_price",
                       "paper_price")


def book_years(spark: SparkSession, base: str) -> DataFrame:
    """Listing, writing and translation years of every saved page."""
    recs = X.parse_pages(tables.book_pages(spark, base))
    return recs.select("url", "fetched_at", "date_litres", "date_writing", "translate")


def genre_lists(spark: SparkSession, base: str) -> DataFrame:
    """Genre and tag lists of every saved page."""
    recs = X.parse_pages(tables.book_pages(spark, base))
    return recs.select("url", "fetched_at", "genres_all", "tags_all")


def _parse_latest(pages: DataFrame, only: DataFrame | None = None) -> DataFrame:
    latest = X.latest_pages(pages, only=only)
    recs = X.parse_pages(latest, keep=["url", "fetched_at"])
    return recs.select("key", *CATALOGUE_COLUMNS[1:], "fetched_at", "errors")


def parse_detail_pages(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every key with saved pages, from its latest page."""
    return _parse_latest(tables.book_pages(spark, base))


# ------------------------------------------------------------------ collection


def collect_records(spark: SparkSession, listed: DataFrame, pages: DataFrame,
                    stored: DataFrame, out: str, target: str | None = None) -> DataFrame:
    """Typed rows for listed keys that are not stored yet and have a saved page.

    ``listed`` holds a ``key`` column.  Each new key counts once however often
    it is listed; its latest page is parsed.  The job writes, under ``out``:
    ``new_rows`` (the result), ``errors`` (per-row failed conversions),
    ``missing`` (listed new keys with no saved page), and appends the new
    rows to the catalogue table at ``target`` (``out/catalogue`` by default).
    Re-running against the stored catalogue plus the output adds nothing.
    """
    keys = listed.select("key").where(F.col("key").isNotNull()).distinct()
    fresh = dedup.new_records(keys, stored, "key")
    found = X.latest_pages(pages, only=fresh)
    page_keys = pages.select(tx.book_key(F.col("url")).alias("key")).where(F.col("key").isNotNull())
    missing = fresh.join(page_keys, "key", "left_anti")
    write_result(missing, f"{out}/missing")
    parsed = X.parse_pages(found, keep=["url", "fetched_at"])
    write_result(parsed, f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    write_result(parsed.where(F.size("errors") > 0).select("key", "url", "errors"),
                 f"{out}/errors")
    rows = parsed.select(*CATALOGUE_COLUMNS)
    write_result(rows, f"{out}/new_rows")
    write_catalogue(spark.read.parquet(f"{out}/new_rows"), target or f"{out}/catalogue")
    return spark.read.parquet(f"{out}/new_rows")


def collect_from_link_list(spark: SparkSession, base: str, start: int = 0,
                           out: str | None = None, target: str | None = None) -> DataFrame:
    """Batch crawl from link lists (from line ``start``) into new catalogue rows."""
    listed = links.link_keys(links.read_links(tables.link_lines(spark, base), start))
    return collect_records(spark, listed, tables.book_pages(spark, base),
                           tables.books(spark, base), _out(spark, out, "collect_links"), target)


def collect_from_listing_pages(spark: SparkSession, base: str, out: str | None = None,
                               target: str | None = None) -> DataFrame:
    """Batch crawl from saved listing pages into new catalogue rows."""
    folder = _out(spark, out, "collect_listing")
    found = X.extract_links(tables.listing_pages(spark, base))
    write_result(found, f"{folder}/links")
    listed = spark.read.parquet(f"{folder}/links").select(
        tx.book_key(F.col("url")).alias("key"))
    return collect_records(spark, listed, tables.book_pages(spark, base),
                           tables.books(spark, base), folder, target)


# --------------------------------------------------------------- crawl quality


def unseen_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys of saved pages that the catalogue does not hold yet."""
    return quality.unseen_keys(tables.book_pages(spark, base), tables.books(spark, base))


def unfetched_links(spark: SparkSession, base: str) -> DataFrame:
    """Listed keys that are neither stored nor saved as pages."""
    return quality.unfetched_links(tables.link_lines(spark, base), tables.book_pages(spark, base),
                                   tables.books(spark, base))


def refetched_pages(spark: SparkSession, base: str) -> DataFrame:
    """Keys fetched more than once, with the span between first and last fetch."""
    return quality.refetched_pages(tables.book_pages(spark, base))


def late_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages that arrived after pages fetched later than them."""
    return quality.late_pages(tables.book_pages(spark, base))


def failed_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pages yielding no title and no author, also written to a quarantine table."""
    pages = tables.book_pages(spark, base).withColumn("html_chars", F.length("html").cast("int"))
    recs = X.parse_pages(pages, keep=["url", "fetched_at", "html_chars"])
    folder = _out(spark, out, "failed_pages")
    write_result(quality.failed_pages(recs), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def extraction_errors(spark: SparkSession, base: str) -> DataFrame:
    """Failed conversions per field across all saved pages."""
    pages = tables.book_pages(spark, base)
    return quality.extraction_errors(X.parse_pages(pages), pages.count())


def stale_records(spark: SparkSession, base: str) -> DataFrame:
    """Stored books whose latest page shows other votes or another rating."""
    books = tables.books(spark, base)
    stored = dedup.first_per_key(books.select("_id", "key", "votes_count_litres",
                                              "average_rating_litres"), "key", "_id")
    page_records = _parse_latest(tables.book_pages(spark, base), only=stored)
    return quality.stale_records(stored, page_records)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the tables as views, stating what the jobs above return.

READ_LINK_LIST_SQL = "select file, pos, line from link_lines where pos >= 100"

LINK_KEYS_SQL = f"select file, pos, {tx.key_sql('line')} as key from link_lines"

DISTINCT_LINK_KEYS_SQL = f"""
with k as (select file, pos, {tx.key_sql('line')} as key from link_lines)
select key, arg_min(file, (file, pos)) as first_file, arg_min(pos, (file, pos)) as first_pos,
       count(*)::bigint as lines
from k where key is not null group by key"""

UNSEEN_KEYS_SQL = f"""
with p as (select {tx.key_sql('url')} as key, fetched_at from book_pages)
select key, count(*)::bigint as pages, min(fetched_at) as first_fetched from p
where key is not null and key not in (select key from books where key is not null)
group by key"""

UNFETCHED_LINKS_SQL = f"""
with l as (select {tx.key_sql('line')} as key from link_lines),
p as (select {tx.key_sql('url')} as key from book_pages)
select key, count(*)::bigint as lines from l
where key is not null
  and key not in (select key from books where key is not null)
  and key not in (select key from p where key is not null)
group by key"""

REFETCHED_PAGES_SQL = f"""
with p as (select {tx.key_sql('url')} as key, fetched_at from book_pages)
select key, count(distinct fetched_at)::bigint as fetches, min(fetched_at) as first_fetched,
       max(fetched_at) as last_fetched
from p where key is not null group by key having count(distinct fetched_at) >= 2"""
