"""Mapping breadcrumb genres to taxonomy categories.

The taxonomy is site data, so it is an input table ``(label, category,
priority)``; a label may be listed under several categories and the lowest
priority wins.  The label map is reduced to one row per label first, so a
row can never match twice, and the join is an equi-join that Catalyst
turns into a broadcast hash join when the map's measured size is under the
broadcast threshold (a sort-merge join otherwise).  Counting jobs combine
rows per genre before the join, so the join sees distinct genres only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_map(taxonomy: DataFrame) -> DataFrame:
    """One row per label with its first category: ``(label, category)``."""
    return (taxonomy.where(F.col("label").isNotNull() & F.col("category").isNotNull())
            .groupBy("label")
            .agg(F.min_by("category", F.struct("priority", "category")).alias("category")))


def categorize(df: DataFrame, col: str, taxonomy: DataFrame, out: str = "category") -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a taxonomy label exactly, with its category.

    Rows with a NULL or unlisted value are dropped.
    """
    labels = label_map(taxonomy).withColumnRenamed("category", out)
    return df.join(labels, df[col] == labels["label"], "inner").drop("label")


def category_counts(df: DataFrame, col: str, taxonomy: DataFrame) -> DataFrame:
    """Rows per category: counted per genre first, then mapped and summed."""
    per_genre = (df.where(F.col(col).isNotNull())
                 .groupBy(col).agg(F.count(F.lit(1)).alias("_n")))
    mapped = categorize(per_genre, col, taxonomy)
    return mapped.groupBy("category").agg(F.sum("_n").cast("bigint").alias("count"))
