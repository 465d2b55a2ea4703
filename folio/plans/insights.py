"""Reports that describe the catalogue to its readers and editors.

Price bands and key words per taxonomy category, one spelling per author, and
similar books by their tags.
"""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators import dedup, similar, taxonomy as tax
from folio.plans import tables
from folio.plans.analyses import LABEL_MAP_SQL
from folio.session import ship_package

#: Starts of the e-book price bands; a band ends just below the next start.
PRICE_BANDS = (0, 100, 200, 300, 500, 1000)
#: Unicode white space, as the inside of a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def category_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows per taxonomy category and band of the e-book price."""
    price = F.col("buy_price")
    band = F.greatest(*[F.when(price >= start, start) for start in PRICE_BANDS])
    priced = tables.books(spark, base).where(F.col("genre").isNotNull() & (price >= 0) & ~F.isnan(price))
    per_genre = priced.groupBy("genre", band.alias("band_from")).agg(F.count(F.lit(1)).alias("_n"))
    return tax.categorize(per_genre, "genre", tables.taxonomy(spark, base)) \
        .groupBy("category", "band_from").agg(F.sum("_n").cast("bigint").alias("count"))


def category_keywords(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` words that most set each category's annotations apart from all others.

    A word counts once per row.  Its score is the category's rows with the
    word, times the log of how much more frequent it is there than overall.
    """
    books = tables.books(spark, base).where(F.col("genre").isNotNull() & F.col("annotation").isNotNull())
    rows = tax.categorize(books.select("genre", "annotation"), "genre", tables.taxonomy(spark, base))
    words = F.array_distinct(F.transform(F.regexp_extract_all("annotation", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    counted = rows.select("category", F.explode(words).alias("word")).groupBy("category", "word").agg(F.count(F.lit(1)).alias("a"))
    # One row per category: small enough for a window without keys.
    totals = rows.groupBy("category").agg(F.count(F.lit(1)).alias("b")) \
        .withColumn("d", F.sum("b").over(Window.partitionBy(F.lit(0))))
    usual = (F.col("a") / F.col("b")) / (F.col("c") / F.col("d"))
    scored = counted.withColumn("c", F.sum("a").over(Window.partitionBy("word"))).join(totals, "category") \
        .withColumn("score", F.round(F.col("a") * F.log(usual), 6)).where(F.col("score") > 0)
    order = Window.partitionBy("category").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n) \
        .select("category", "rank", "word", F.col("a").alias("count"), "score")


def plain_spelling(text: str) -> str:
    """``text`` without case, accents and extra white space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
    return re.sub(f"[{WHITE_SPACE}]+", " ", bare).strip(" ")


def plain_spellings(names: pa.Array) -> pa.Array:
    """``plain_spelling`` of an Arrow array; null stays null."""
    return pa.array([None if x is None else plain_spelling(x) for x in names.to_pylist()], pa.string())


def author_spellings(spark: SparkSession, base: str) -> DataFrame:
    """``(author, plain, merged_author, count)`` of every author spelling in the catalogue."""
    counted = tables.books(spark, base).where(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("count"))
    ship_package(spark)
    # A group holds the distinct spellings of one name, however many rows they have.
    spellings = Window.partitionBy("plain").orderBy(F.desc("count"), "author")
    return counted.withColumn("plain", F.arrow_udf(plain_spellings, T.StringType())("author")) \
        .select("author", "plain", F.first("author").over(spellings).alias("merged_author"), "count")


def merge_author_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Every author spelling with the most frequent one of those that differ in case, accents or spacing only."""
    return author_spellings(spark, base).select("author", "merged_author", "count")


def similar_books(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """For every book, the ``n`` others whose tags resemble its own most."""
    books = dedup.first_per_key(tables.books(spark, base).select("_id", "key", "tags_all"), "key", "_id")
    return similar.most_similar(books, "key", "tags_all", n)


# ------------------------------------------------------------ reference SQL

CATEGORY_PRICE_BANDS_SQL = f"""
with m as ({LABEL_MAP_SQL}),
s as (select unnest({list(PRICE_BANDS)}) as band_from),
p as (select m.category, (select max(band_from) from s where band_from <= b.buy_price)::int as band_from
      from books b join m on b.genre = m.label where b.buy_price >= 0 and not isnan(b.buy_price))
select category, band_from, count(*)::bigint as count from p group by category, band_from"""

CATEGORY_KEYWORDS_SQL = rf"""
with m as ({LABEL_MAP_SQL}),
k as (select m.category, b.annotation from books b join m on b.genre = m.label where b.annotation is not null),
w as (select category, unnest(list_distinct(list_transform(regexp_extract_all(annotation, '\p{{L}}+'), lambda x: lower(x)))) as word from k),
n as (select category, word, count(*) as a from w group by category, word),
t as (select category, count(*) as b from k group by category),
s as (select category, word, a::bigint as count,
             round(a * ln((a / b) / (sum(a) over (partition by word) / (select count(*) from k))), 6) as score
      from n join t using (category))
select category, (row_number() over (partition by category order by score desc, word))::int as rank, word, count, score
from s where score > 0 qualify rank <= 10"""

SIMILAR_BOOKS_SQL = """
with f as (select key, arg_min({'t': tags_all}, _id).t as tags from books group by key),
b as (select key, list_distinct(list_filter(tags, lambda x: x is not null and x <> '')) as tags from f),
t as (select key, len(tags) as size, unnest(tags) as tag from b),
p as (select x.key, y.key as similar_key, count(*) / (any_value(x.size) + any_value(y.size) - count(*)) as similarity
      from t x join t y on x.tag = y.tag and x.key <> y.key group by x.key, y.key)
select key, (row_number() over (partition by key order by similarity desc, similar_key))::int as rank, similar_key, similarity
from p qualify rank <= 5"""
