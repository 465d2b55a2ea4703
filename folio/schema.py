"""Declared schemas of the catalogue and of the crawl's saved inputs.

The catalogue is one flat record per book.  Only ``key`` is always present;
a field the shop page did not show is NULL.  Keeping the schema declared
(rather than inferred per read) means every job sees the same types, and
schema inference never has to scan a large table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 catalogue fields, in storage order, with their Spark types.
CATALOGUE_FIELDS: list[tuple[str, T.DataType]] = [
    ("key", T.StringType()),
    ("author", T.StringType()),
    ("book_name", T.StringType()),
    ("average_rating_litres", T.DoubleType()),
    ("votes_count_litres", T.IntegerType()),
    ("average_rating_livelib", T.DoubleType()),
    ("votes_count_livelib", T.IntegerType()),
    ("reviews_count", T.IntegerType()),
    ("subscr_price", T.DoubleType()),
    ("buy_price", T.DoubleType()),
    ("audio_price", T.DoubleType()),
    ("paper_price", T.DoubleType()),
    ("volume", T.IntegerType()),
    ("genre", T.StringType()),
    ("award_bestseller", T.StringType()),
    ("award_hit", T.StringType()),
    ("mark_free", T.StringType()),
    ("mark_not_available", T.StringType()),
    ("citations", T.IntegerType()),
    ("annotation", T.StringType()),
    ("description", T.StringType()),
    ("age", T.IntegerType()),
    ("date_litres", T.IntegerType()),
    ("date_writing", T.IntegerType()),
    ("translate", T.IntegerType()),
    ("translator", T.StringType()),
    ("isbn", T.StringType()),
    ("rights", T.StringType()),
    ("weight", T.IntegerType()),
    ("page_size", T.StringType()),
    ("genres_all", T.ArrayType(T.StringType())),
    ("tags_all", T.ArrayType(T.StringType())),
]

CATALOGUE_COLUMNS: list[str] = [name for name, _ in CATALOGUE_FIELDS]

# The 31 descriptive fields after ``key``.
DESCRIPTIVE_COLUMNS: list[str] = CATALOGUE_COLUMNS[1:]

NUMERIC_COLUMNS: list[str] = [
    name for name, dtype in CATALOGUE_FIELDS
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType))
]

CATALOGUE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name != "key") for name, dtype in CATALOGUE_FIELDS]
)

# The stored form adds the storage id in front.
STORED_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType(), False)] + list(CATALOGUE_SCHEMA.fields)
)

BOOK_PAGES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("html", T.StringType(), False),
])

LISTING_PAGES_SCHEMA = BOOK_PAGES_SCHEMA

LINK_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("pos", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TAXONOMY_SCHEMA = T.StructType([
    T.StructField("label", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("priority", T.IntegerType(), False),
])


def catalogue_ddl() -> str:
    """The catalogue schema as a DDL string, for ``from_json``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CATALOGUE_SCHEMA.fields)
