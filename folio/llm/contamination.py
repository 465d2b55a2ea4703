"""Benchmark texts in training documents, found with a distributed positional inverted index.

The benchmark's words are counted in the corpus first.  The index then stores
postings (document, position) of the rarest words of every benchmark phrase
only, so it is a small part of the corpus however common the other words are.
A posting minus its word's place in the item gives the place where the item
would start; where the lists of a phrase's two rarest words agree on it, the
document's words are compared with the item's.  Items whose rarest words stand
close together, in any order, are proximity matches.

Everything runs as DataFrame operations.  Counts are combined before they are
shuffled, and documents' texts are never shuffled unless a million of them or
more hold a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.llm.tables import sent_whole, stored

#: Letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lowered(word: Column) -> Column:
    """A-Z in lower case; other capitals stay."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, doc, text)``; ``doc`` tells different texts under one id apart."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .select("id", F.struct("id", F.xxhash64("text").alias("own")).alias("doc"), "text")


def _numbered(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, item_id, words)`` of every different item with a word."""
    rows = items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    return stored(rows.select(F.monotonically_increasing_id().alias("item"), "item_id",
                              F.transform(_words(F.col("text")), _lowered).alias("words")).where(F.size("words") > 0), "items")


def _rarest_of_phrases(places: DataFrame, size: int) -> DataFrame:
    """``(item, offset, term, needed)``: the two rarest words of every phrase that the corpus can hold.

    ``places`` has the items' words and their counts in the corpus; a phrase
    with a word that the corpus lacks needs no search.
    """
    first = F.greatest(F.col("offset") - size + 1, F.lit(0))
    last = F.least(F.col("offset"), F.greatest(F.col("length") - size, F.lit(0)))
    phrases = places.withColumn("start", F.explode(F.sequence(first, last)))
    phrase = Window.partitionBy("item", "start")
    return phrases.withColumn("absent", F.count_if(F.col("count").isNull()).over(phrase)) \
        .withColumn("place", F.row_number().over(phrase.orderBy("count", "term", "offset"))) \
        .where("absent = 0 and place <= 2") \
        .select("item", "offset", "term", F.least("length", F.lit(2), F.lit(size)).alias("needed")).distinct()


def _rarest_of_items(places: DataFrame, terms: int) -> DataFrame:
    """``(item, term, place, terms)``: every item's rarest different words among those that the corpus holds."""
    words = places.where("count is not null").select("item", "term", "count").distinct()
    order = Window.partitionBy("item").orderBy("count", "term")
    return words.withColumn("place", F.row_number().over(order)).where(F.col("place") <= terms) \
        .withColumn("terms", F.count("*").over(Window.partitionBy("item"))).drop("count")


def _phrases(docs: DataFrame, items: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """Runs of words where item and document agree for a whole phrase, at the places in ``found(doc, item, shift)``."""
    wanted = stored(found.select("doc").distinct(), "aligned-documents")
    texts = stored(docs.join(sent_whole(wanted), "doc", "left_semi").select("doc", F.transform(_words(F.col("text")), _lowered).alias("held")),
                   "aligned-texts")
    skipped = F.greatest(F.lit(0), -F.col("shift"))
    pairs = found.join(texts, "doc").join(items, "item").withColumn("skipped", skipped) \
        .withColumn("width", F.least(F.size("words"), F.lit(size))) \
        .withColumn("held", F.slice("held", F.col("shift") + F.col("skipped") + 1, F.size("words") - F.col("skipped"))) \
        .withColumn("words", F.slice("words", F.col("skipped") + 1, F.size("held")))
    last = F.size("held") - F.col("width")
    same = F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)), lambda at: F.slice("held", at + 1, F.col("width")) == F.slice("words", at + 1, F.col("width")))
    runs = pairs.select("doc", "item_id", "width", (F.col("shift") + F.col("skipped")).alias("top"), same.alias("same")) \
        .where(F.array_contains("same", True))
    places = F.sequence(F.lit(0), F.size("same") - 1)
    edge = lambda step: F.filter(places, lambda at: F.get("same", at) & ~F.coalesce(F.get("same", at + step), F.lit(False)))
    return runs.select("doc", "item_id", "width", "top", F.explode(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))).alias("run")) \
        .select("doc", "item_id", F.lit("phrase").alias("kind"), (F.col("top") + F.col("run.first")).alias("first"),
                (F.col("top") + F.col("run.last") + F.col("width") - 1).alias("last"))


def _near(postings: DataFrame, items: DataFrame, rare: DataFrame, terms: int, reach: int) -> DataFrame:
    """Spans of at most ``reach`` words that hold all of an item's rarest words."""
    so_far = Window.partitionBy("doc", "item").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = [F.when(F.col("terms") < k, F.col("pos")).otherwise(F.max(F.when(F.col("place") == k, F.col("pos"))).over(so_far))
            for k in range(1, terms + 1)]
    # least() passes over nulls, but a word not met yet rules the span out.
    spans = postings.join(sent_whole(rare), "term").withColumn("seen", F.array(*seen)) \
        .where(~F.exists("seen", F.isnull)).withColumn("first", F.array_min("seen")).where(F.col("pos") - F.col("first") < reach)
    return spans.join(items, "item").select("doc", "item_id", F.lit("near").alias("kind"), "first", F.col("pos").alias("last"))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", *, size: int = 10, terms: int = 3, reach: int = 20) -> DataFrame:
    """``(doc, item_id, kind, first, last)``: where the texts of ``docs`` hold words of ``items``.

    ``doc`` is a struct of the document's ``id`` and a hash of its text;
    ``first`` and ``last`` are word positions from 0.  Words are runs of
    letters, digits and characters beyond ASCII, A-Z in lower case.

    * ``kind`` phrase: every word of the span lies in ``size`` consecutive
      words of the item that the document repeats (in the whole item, if it is
      shorter).  Longer matches are one span.
    * ``kind`` near: the item's ``terms`` rarest different words (of those in
      the corpus) all stand within ``reach`` words.

    Null and empty texts hold nothing and null or empty items match nothing.
    Rows given twice are found once; items that share an id are one item.
    Empty tables give an empty result.
    """
    keyed, numbered = _keyed(docs, id_col, text_col), _numbered(items, item_col, item_text_col)
    tokens = keyed.select("doc", F.posexplode(_words(F.col("text"))).alias("pos", "term")).withColumn("term", _lowered(F.col("term")))
    places = numbered.select("item", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term"))
    tested = stored(places.select("term").distinct(), "tested-terms")
    counts = stored(tokens.join(sent_whole(tested), "term", "left_semi").groupBy("term").agg(F.count("*").alias("count")), "term-counts")
    counted = places.join(counts, "term", "left")
    anchors = stored(_rarest_of_phrases(counted, size), "phrase-anchors")
    rare = stored(_rarest_of_items(counted, terms), "rare-terms")
    listed = stored(anchors.select("term").union(rare.select("term")).distinct(), "listed-terms")
    postings = stored(tokens.join(sent_whole(listed), "term", "left_semi"), "postings")

    aligned = postings.join(sent_whole(anchors), "term") \
        .groupBy("doc", "item", (F.col("pos") - F.col("offset")).alias("shift")) \
        .agg(F.count("*").alias("lists"), F.max("needed").alias("needed")).where("lists >= needed").select("doc", "item", "shift")
    return _phrases(keyed, numbered, stored(aligned, "aligned"), size).union(_near(postings, numbered, rare, terms, reach)).distinct()


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", *, size: int = 10, terms: int = 3, reach: int = 20) -> DataFrame:
    """One row per document: ``(id, n_words, n_hit, items, near_items)``.

    ``n_hit`` counts the words that lie in a phrase match (see ``find_items``)
    and ``items`` lists the ids of the items matched, as text in order;
    ``near_items`` lists those with a proximity match.  Items without an id
    count in ``n_hit`` only.  Repeated rows each get their result.
    """
    found = stored(find_items(docs, items, id_col, text_col, item_col, item_text_col, size=size, terms=terms, reach=reach), "found-items")
    earlier = Window.partitionBy("doc").orderBy("kind", "first", "last").rowsBetween(Window.unboundedPreceding, -1)
    phrase = F.col("kind") == "phrase"
    # Proximity matches come first in the order and must not count as words already hit.
    new = F.col("last") - F.greatest(F.max(F.when(phrase, F.col("last"))).over(earlier), F.col("first") - 1)
    named = lambda rows: F.array_sort(F.collect_set(F.when(rows, F.col("item_id").cast("string"))))
    totals = found.withColumn("new", F.when(phrase, F.greatest(new, F.lit(0)))) \
        .groupBy("doc").agg(F.sum("new").alias("n_hit"), named(phrase).alias("items"), named(~phrase).alias("near_items"))
    none = F.array().cast("array<string>")
    return _keyed(docs, id_col, text_col).select("id", "doc", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")) \
        .join(totals, "doc", "left") \
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
