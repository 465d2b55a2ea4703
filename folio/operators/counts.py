"""Counting operators: record counts, value counts, top-N and their breakdown.

All counts are hash aggregates with a partial (map-side) step, so a value
that holds a third of the rows is combined inside each task before the
shuffle and never concentrates raw rows in one task.  Top-N cuts are
planned as ``TakeOrderedAndProject``: each task keeps its own N best
groups and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.ranks import global_position


def record_count(df: DataFrame, name: str = "records") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, col: str, keep_null: bool = True) -> DataFrame:
    """Rows per distinct value of ``col``; NULL is its own group unless dropped."""
    src = df.select(col)
    if not keep_null:
        src = src.where(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def pooled_value_counts(df: DataFrame, cols: list[str], name: str = "value") -> DataFrame:
    """Count non-null cells pooled across several columns (arrays are not exploded)."""
    long = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
    return (long.where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("count")))


def element_counts(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows carrying each distinct non-empty element of an array column."""
    elems = df.select(F.explode(F.array_distinct(F.col(col))).alias(name))
    return (elems.where(F.col(name).isNotNull() & (F.col(name) != ""))
            .groupBy(name).agg(F.count(F.lit(1)).alias("count")))


def _order(value: str) -> list[Column]:
    return [F.col("count").desc(), F.col(value).asc()]


def top_counts(counts: DataFrame, value: str, n: int) -> DataFrame:
    """The first ``n`` groups by count descending then value ascending, ranked 1..n.

    With fewer than ``n`` groups all are returned; ties at the cut are not kept.
    """
    head = counts.orderBy(*_order(value)).limit(n)
    # The window runs over at most n rows, after the limit.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*_order(value))))
    return ranked.select(F.col("rank").cast("int"), F.col(value), F.col("count"))


def top_values(df: DataFrame, col: str, n: int) -> DataFrame:
    """Top-``n`` values of ``col`` by row count, NULL values dropped."""
    return top_counts(value_counts(df, col, keep_null=False), col, n)


def sorted_value_counts(df: DataFrame, col: str) -> DataFrame:
    """Every non-null value with its count and its position by count, with no cut."""
    counts = value_counts(df, col, keep_null=False)
    ordered = counts.select(F.col(col), F.col("count"), (-F.col("count")).alias("_neg"))
    positioned = global_position(ordered, ["_neg", col], "position")
    return positioned.select("position", col, "count")


def top_breakdown(top: DataFrame, value: str, label: str = "total") -> DataFrame:
    """Root-and-children rows of a top-N result, as the sunburst chart needs.

    One root row (``label``, NULL, sum of the kept counts) and one child per
    kept value (value, ``label``, count).  An empty input gives no rows.
    """
    rolled = (top.select(F.col(value).cast("string").alias("_v"), "count")
              .rollup("_v").agg(F.sum("count").alias("count"), F.grouping("_v").alias("_g")))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col("_v")).alias("node"),
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.lit(label)).alias("parent"),
        F.col("count").cast("bigint").alias("count"),
    ).where(F.col("count").isNotNull())


def top_per_group(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """Within each ``group``, the ``n`` values with the most rows, ranked 1..n.

    The count is a partial aggregate on (group, value); the per-group cut is
    a row_number filter that Spark plans with a group limit before sorting.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(group).orderBy(*_order(value))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(group, F.col("rank").cast("int"), value, "count")


def shares(counts: DataFrame, value: str) -> DataFrame:
    """Add each group's share of the total count.

    The total is one scalar, computed first and applied as a literal.
    """
    total = counts.agg(F.sum("count")).first()[0]
    share = F.lit(None).cast("double") if not total else F.col("count") / F.lit(float(total))
    return counts.select(value, "count", share.alias("share"))
