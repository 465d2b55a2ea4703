"""Global ranks without a single-task window.

An ``orderBy`` window with no partition runs in one task, which does not
survive a large table.  Ranks here are computed in ranges of the ordering:

1. Spark's range partitioner (``repartitionByRange``, bounds from a sample)
   splits the rows into ordered ranges of about ``ROWS_PER_RANGE`` rows and
   each range is sorted; the result is written once to the checkpoint
   folder, which fixes the ranges and the positions inside them even if an
   executor is lost and work is redone;
2. each row's position inside its range comes from the scan order (or a
   window partitioned by range, for weighted sums);
3. each range's offset, the total of all earlier ranges, comes from a table
   with one row per range, joined by broadcast (its size is the range count).

The ordering key includes a tie-break, so a value that holds a third of the
rows is still spread over many ranges.  Average ranks run the same scheme
over the per-value counts, which are already combined map-side.  Inputs
small enough for one range skip the written table and use one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 5_000_000
SINGLE_RANGE_ROWS = 200_000
MAX_RANGES = 200_000


def global_running_sum(df: DataFrame, order_cols: list[str], out: str,
                       weight: str | None = None, n: int | None = None,
                       buckets: int | None = None,
                       total: int | None = None) -> tuple[DataFrame, int]:
    """Add ``out`` = inclusive running sum of ``weight`` (1 per row when None)
    in the global order of ``order_cols``, and return the grand total.

    ``order_cols`` must order rows totally (add a tie-break column); rows
    must have no NULL in them.  ``n`` (an upper bound of the row count, used
    to size the buckets) and ``total`` (the sum of the weights) save a pass
    when the caller knows them.
    """
    w_col = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    weighted = df.withColumn("_w", w_col)
    if n is not None and (weight is None or total is not None):
        grand = n if weight is None else total
    else:
        row = weighted.agg(F.count(F.lit(1)), F.sum("_w")).first()
        n, grand = int(row[0]), int(row[1] or 0)
    if buckets is None:
        ranges = range_count(n)
    else:
        ranges = max(1, buckets)
    if ranges == 1:
        win = Window.orderBy(*[F.col(c) for c in order_cols]) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return weighted.withColumn(out, F.sum("_w").over(win)).drop("_w"), grand
    return _range_running_sum(weighted, order_cols, out, ranges, weight is None), grand


def range_count(n: int) -> int:
    """How many ordered ranges ``n`` rows are split into (1: small enough for one window)."""
    return 1 if n <= SINGLE_RANGE_ROWS else min(MAX_RANGES, n // ROWS_PER_RANGE + 2)


def ordered_ranges(df: DataFrame, order_cols: list[str], ranges: int) -> DataFrame:
    """``df`` split into ``ranges`` ordered, sorted ranges and written once.

    Adds ``_range`` (the range's index in the global order) and ``_seq``
    (increasing with the order inside a range).  The written table lies in
    the checkpoint folder, so the ranges survive recomputation.
    """
    from folio.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, "ranges")
    cols = [F.col(c) for c in order_cols]
    (df.repartitionByRange(ranges, *cols).sortWithinPartitions(*cols)
     .withColumn("_range", F.spark_partition_id())
     .withColumn("_seq", F.monotonically_increasing_id())
     .write.parquet(path))
    return spark.read.parquet(path)


def _range_running_sum(weighted: DataFrame, order_cols: list[str], out: str, ranges: int,
                       unit_weights: bool) -> DataFrame:
    cols = [F.col(c) for c in order_cols]
    stored = ordered_ranges(weighted, order_cols, ranges)
    sizes = stored.groupBy("_range").agg(F.sum("_w").alias("_size"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a table of bounded size, ordered in one small window.
    offsets = sizes.select("_range", "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = stored.join(F.broadcast(offsets), "_range", "inner")
    if unit_weights:
        inside = F.col("_seq") - F.col("_first") + 1
    else:
        inside = F.sum("_w").over(Window.partitionBy("_range").orderBy(*cols)
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.withColumn(out, F.col("_offset") + inside) \
        .drop("_range", "_seq", "_first", "_offset", "_w")


def grouped_running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str,
                        weight: str | None = None, n: int | None = None,
                        ranges: int | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``weight`` within each group, in ``order_cols`` order.

    Small inputs use a window partitioned by the group.  Larger ones are
    split into ordered ranges of (group, order), so a group holding a third
    of the rows spans many ranges; each (range, group) pair then gets its
    offset, the group's total in earlier ranges, from a table with one row
    per pair.
    """
    w_col = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    weighted = df.withColumn("_w", w_col)
    if ranges is None:
        ranges = range_count(weighted.count() if n is None else n)
    groups = [F.col(c) for c in group_cols]
    if ranges == 1:
        win = Window.partitionBy(*groups).orderBy(*[F.col(c) for c in order_cols]) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return weighted.withColumn(out, F.sum("_w").over(win)).drop("_w")
    stored = ordered_ranges(weighted, group_cols + order_cols, ranges)
    per = stored.groupBy("_range", *group_cols).agg(F.sum("_w").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_range", *group_cols,
                         F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.sum("_w").over(Window.partitionBy("_range", *groups).orderBy("_seq")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stored.join(offsets, ["_range", *group_cols], "inner") \
        .withColumn(out, F.col("_offset") + inside).drop("_range", "_seq", "_offset", "_w")


def global_position(df: DataFrame, order_cols: list[str], out: str) -> DataFrame:
    """Number rows 1..n in the order of ``order_cols`` (which must be total)."""
    ranked, _ = global_running_sum(df, order_cols, out)
    return ranked


def ordinal_rank(df: DataFrame, col: str, tiebreak: str, out: str = "rank",
                 n: int | None = None) -> DataFrame:
    """Ordinal ranks 1..n of the non-null values of ``col``, ties by ``tiebreak``."""
    kept = df.where(F.col(col).isNotNull())
    ranked, _ = global_running_sum(kept, [col, tiebreak], out, n=n)
    return ranked


def value_ranks(df: DataFrame, col: str, out: str = "rank") -> tuple[DataFrame, int]:
    """Average rank of every distinct non-null value of ``col``.

    Returns ``(values, n)``: a table ``(col, count, out)`` with one row per
    distinct value, and the number of ranked rows.  A value occupying
    positions a..b gets (a + b) / 2.
    """
    counts = (df.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("count")))
    cum, n = global_running_sum(counts, [col], "_end", weight="count")
    ranked = cum.select(col, "count",
                        (F.col("_end") - (F.col("count") - 1) / 2.0).alias(out))
    return ranked, n


def average_rank(df: DataFrame, col: str, out: str = "rank") -> DataFrame:
    """Rows of ``df`` with a non-null ``col``, each with its average rank."""
    ranked, _ = value_ranks(df, col, out)
    return df.where(F.col(col).isNotNull()).join(ranked.drop("count"), on=col, how="inner")
