"""The corpus jobs: functions of ``(spark, folder)`` over whole tables.

Each job runs one operator of this package on the table it is made for and
returns a row per document (or per query) with its result, texts given by
their SHA-256.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import bytepairs, codebooks, contamination, infilling, languages, lines, mixing, nearest, quality, simhash, substrings
from folio.llm.tables import load


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(vec_id, label, vector)`` of the embeddings, components scaled by 1024 and rounded down.

    Vectors with missing or non-finite components are left out.
    """
    return load(spark, folder, "embeddings").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))) \
        .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors of highest inner product for every hundredth embedding.

    Components are scaled and rounded down, so that scores are exact whole numbers.
    """
    whole = _whole_vectors(spark, folder).select("vec_id", "vector")
    return nearest.top_k(whole, whole.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: SimHash of 3-word shingles, at most 3 bits apart."""
    found = simhash.near_duplicates(load(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that start earlier in the corpus."""
    cut = substrings.drop_repeated(load(spark, folder, "documents"), size=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _fold(parts: int) -> Column:
    """A document's part of ``parts``, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out quarter."""
    docs = load(spark, folder, "documents")
    network = quality.train(docs, load(spark, folder, "labels").where(_fold(4) != 2), label_col="quality")
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.score(spark, network, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = load(spark, folder, "documents")
    known = languages.prototypes(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), languages.identify(spark, known, F.col("text")).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under the multilingual vocabulary, and the text they decode to.

    ``tokenizers`` is the folder of the rank file (default: environment
    variable ``TOKENIZER_DIR``).
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = load(spark, folder, "documents").select("doc_id", bytepairs.encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(bytepairs.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document, sources weighing 3, 1 and 2 in turn."""
    return mixing.mix(load(spark, folder, "documents"), share=1.5, most=2.0)


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or in at least 80% of their letters."""
    docs = load(spark, folder, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    kept = lines.drop_repeated_lines(docs, similarity=0.8, removed_col="n_removed")
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 10 consecutive words of a benchmark item, and the items."""
    found = contamination.contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four code bytes, with its error and that of all embeddings of its label."""
    coded, books = codebooks.compress(_whole_vectors(spark, folder), parts=4, entries=256, rounds=4, keep=("label",))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = coded.groupBy(F.struct("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.struct("label") == F.col("_label")) \
        .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and the text restored from that."""
    made = infilling.fill_in_middle(load(spark, folder, "documents"), seed=1)
    return made.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(infilling.restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
