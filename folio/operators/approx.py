"""Approximate operators for catalogues too large for exact global work.

* ``approx_top_values``: a frequent-items sketch (``approx_top_k``, mergeable
  and bounded in memory) proposes candidates; the candidates, a list of
  bounded size, are then counted exactly with a broadcast semi join.  Any
  value more frequent than the sketch's error bound is a candidate, so the
  top list holds every clearly frequent value, with exact counts.
* ``approx_spearman``: ranks of value buckets instead of values.  Bucket
  bounds are approximate percentiles; each bucket's rows share the average
  rank of the bucket, which matches exact ranks whenever a bucket holds a
  single distinct value.
* ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``).
* ``approx_deciles``: ``percentile_approx`` with a chosen accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.counts import top_counts


def _at_least(cols: list[str], bound: tuple) -> Column:
    """Row key >= bound, lexicographically over ``cols``."""
    cond = None
    for i in range(len(cols) - 1, -1, -1):
        c, b = F.col(cols[i]), F.lit(bound[i])
        step = (c >= b) if cond is None else ((c > b) | ((c == b) & cond))
        cond = step
    return cond


def bucket_index(cols: list[str], bounds: list[tuple], lo: int = 0, hi: int | None = None) -> Column:
    """Index of the bucket holding the row: a binary search over the bounds."""
    if hi is None:
        hi = len(bounds)
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_at_least(cols, bounds[mid]), bucket_index(cols, bounds, mid + 1, hi)) \
        .otherwise(bucket_index(cols, bounds, lo, mid))


def approx_top_values(df: DataFrame, col: str, n: int, epsilon: float = 0.001) -> DataFrame:
    """Top-``n`` values of ``col`` found with a bounded-memory sketch, counted exactly."""
    tracked = max(64, int(4 / epsilon))
    kept = df.select(col).where(F.col(col).isNotNull())
    sketch = kept.agg(F.expr(f"approx_top_k(`{col}`, {4 * n}, {tracked})").alias("top"))
    candidates = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias(col))
    # The candidate list holds at most 4n rows, so broadcasting it is safe.
    exact = (kept.join(F.broadcast(candidates), col, "left_semi")
             .groupBy(col).agg(F.count(F.lit(1)).alias("count")))
    return top_counts(exact, col, n)


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "authors") -> DataFrame:
    """Estimated number of distinct non-null values (relative error about ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_deciles(df: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """``(p, value)`` for p = 0.1 .. 0.9: approximate percentiles of the non-null values."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("q"))
    return q.select(F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"), "q") \
        .select(F.col("p").cast("double"),
                F.element_at(F.col("q"), F.col("i") + 1).cast(df.schema[col].dataType).alias("value"))


def _dedupe(values: list | None) -> list[tuple]:
    bounds: list[tuple] = []
    for v in values or []:
        if v is not None and (not bounds or v > bounds[-1][0]):
            bounds.append((v,))
    return bounds


def approx_spearman(df: DataFrame, x: str, y: str, buckets: int = 1000) -> DataFrame:
    """``(n, spearman)`` from bucket ranks; n is exact.

    Every row gets the average rank of its x bucket and of its y bucket;
    the coefficient is the Pearson correlation of those ranks, from the
    (x bucket, y bucket) counts.
    """
    spark = df.sparkSession
    kept = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    # One pass gives both columns' bucket bounds and whether either is constant.
    q = kept.agg(F.percentile_approx(x, probs, 10 * buckets), F.percentile_approx(y, probs, 10 * buckets),
                 F.min(x), F.max(x), F.min(y), F.max(y)).first()
    bx, by = _dedupe(q[0]), _dedupe(q[1])
    exact_constant = q[2] == q[3] or q[4] == q[5]
    cells = kept.select(bucket_index([x], bx).alias("_bx"), bucket_index([y], by).alias("_by")) \
        .groupBy("_bx", "_by").agg(F.count(F.lit(1)).alias("_c"))

    def bucket_ranks(b: str, out: str) -> DataFrame:
        # One row per bucket: a few thousand rows at most, ranked in one window.
        counts = cells.groupBy(b).agg(F.sum("_c").alias("_k"))
        w = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
        return counts.select(b, (F.sum("_k").over(w) - (F.col("_k") - 1) / 2.0).alias(out))

    j = cells.join(F.broadcast(bucket_ranks("_bx", "_rx")), "_bx") \
        .join(F.broadcast(bucket_ranks("_by", "_ry")), "_by")
    c, rx, ry = F.col("_c"), F.col("_rx"), F.col("_ry")
    m = j.agg(F.sum(c).alias("n"), F.sum(c * rx).alias("sx"), F.sum(c * ry).alias("sy"),
              F.sum(c * rx * ry).alias("sxy"), F.sum(c * rx * rx).alias("sxx"),
              F.sum(c * ry * ry).alias("syy")).first()
    n = int(m["n"] or 0)
    if n < 2:
        return spark.createDataFrame([(n, None)], "n bigint, spearman double")
    mean_x, mean_y = m["sx"] / n, m["sy"] / n
    cxy = m["sxy"] - n * mean_x * mean_y
    cxx = m["sxx"] - n * mean_x * mean_x
    cyy = m["syy"] - n * mean_y * mean_y
    rho = None
    if not exact_constant and cxx > 0 and cyy > 0:
        rho = max(-1.0, min(1.0, cxy / (cxx * cyy) ** 0.5))
    return spark.createDataFrame([(n, rho)], "n bigint, spearman double")
