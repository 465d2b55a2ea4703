"""Loading the project's tables from a folder, with declared schemas.

Every job takes the folder that holds the tables (``books``, ``book_pages``,
``listing_pages``, ``link_lines``, ``dump_lines``, ``genre_taxonomy``, one
Parquet table each) and reads what it needs; column pruning and filter
pushdown reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.schema import (BOOK_PAGES_SCHEMA, DUMP_LINES_SCHEMA, LINK_LINES_SCHEMA,
                          LISTING_PAGES_SCHEMA, STORED_SCHEMA, TAXONOMY_SCHEMA)
from folio.session import table_path

SCHEMAS = {
    "books": STORED_SCHEMA,
    "book_pages": BOOK_PAGES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "link_lines": LINK_LINES_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
    "genre_taxonomy": TAXONOMY_SCHEMA,
}


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` in folder ``base``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def books(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "books")


def book_pages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "book_pages")


def listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "listing_pages")


def link_lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "link_lines")


def dump_lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "dump_lines")


def taxonomy(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "genre_taxonomy")
