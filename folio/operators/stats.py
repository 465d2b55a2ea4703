"""Correlation, regression and covariance-ellipse operators.

Spearman's coefficient is the Pearson correlation of average ranks.  The
rows are first combined into distinct (x, y) pairs with counts, each
column's distinct values are ranked (see ``ranks``), and the pairs are
joined to both rank tables; the weighted, centred sums then give the
coefficient in one aggregate.  Nothing is collected but scalars.

The fitted line, its points and the covariance ellipse use *ordinal* ranks
(ties broken by a row id), which is what the shop's charts plot.  The two
kinds of rank disagree under ties, so neither is derived from the other.

Every statistic is NULL where it is undefined (too few rows, a constant
column): divisions are ``try_divide``, so no job fails on ANSI errors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators.ranks import global_running_sum, grouped_running_sum


def complete_rows(df: DataFrame, cols: list[str], drop_zero: bool = False,
                  keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep + cols`` of the rows where no column in ``cols`` is NULL.

    With ``drop_zero`` a zero (including -0.0) in any column also drops the
    row; negative values and NaN stay.
    """
    cond = None
    for c in cols:
        part = F.col(c).isNotNull()
        if drop_zero:
            part = part & (F.col(c) != 0)
        cond = part if cond is None else cond & part
    return df.select(*(keep or []), *cols).where(cond)


def _clamp(c: Column) -> Column:
    return F.when(c.isNull(), c).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def spearman(df: DataFrame, x: str, y: str, n: int | None = None) -> DataFrame:
    """One row ``(n, spearman)`` over the rows of ``df`` where x and y are non-null.

    ``n``, when given, is the number of such rows (saves one pass).
    """
    kept = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    if n is None:
        n = kept.count()
    pairs = kept.groupBy(x, y).agg(F.count(F.lit(1)).alias("_c"))
    return _spearman_from_pairs(pairs, x, y, n)


def _weighted_ranks(pairs: DataFrame, col: str, out: str, n: int) -> DataFrame:
    """Average ranks of the distinct values of ``col`` in a (value..., _c) pair table."""
    counts = pairs.groupBy(col).agg(F.sum("_c").alias("count"))
    cum, _ = global_running_sum(counts, [col], "_end", weight="count", n=n, total=n)
    return cum.select(col, (F.col("_end") - (F.col("count") - 1) / 2.0).alias(out))


def _spearman_from_pairs(pairs: DataFrame, x: str, y: str, n: int) -> DataFrame:
    spark = pairs.sparkSession
    rx = _weighted_ranks(pairs, x, "_rx", n)
    ry = _weighted_ranks(pairs, y, "_ry", n)
    if n == 0:
        return spark.createDataFrame([(0, None)], "n bigint, spearman double")
    mid = (n + 1) / 2.0
    joined = pairs.join(rx, on=x, how="inner").join(ry, on=y, how="inner")
    dx, dy, c = F.col("_rx") - mid, F.col("_ry") - mid, F.col("_c")
    agg = joined.agg(
        F.sum(c).alias("n"),
        F.sum(c * dx * dy).alias("sxy"),
        F.sum(c * dx * dx).alias("sxx"),
        F.sum(c * dy * dy).alias("syy"),
    )
    rho = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    rho = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), rho)
    return agg.select(F.col("n").cast("bigint"), _clamp(rho).alias("spearman"))


def grouped_spearman(df: DataFrame, group: str, x: str, y: str, count: str | None = None) -> DataFrame:
    """Spearman's coefficient of x and y within every group: ``(group, n, spearman)``.

    ``count`` names a column that tells how many rows each row stands for.

    Ranks are per group, computed on the distinct (group, value) counts;
    large inputs are ranked in ordered ranges (see ``ranks``), so one
    group's many distinct values never fall to a single task.
    """
    kept = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select(group, x, y, (F.lit(1).cast("bigint") if count is None else F.col(count)).alias("_n"))
    pairs = kept.groupBy(group, x, y).agg(F.sum("_n").alias("_c"))
    distinct_pairs = pairs.count()

    def ranks(col: str, out: str) -> DataFrame:
        counts = pairs.groupBy(group, col).agg(F.sum("_c").alias("_k"))
        ranked = grouped_running_sum(counts, [group], [col], "_end", weight="_k",
                                     n=distinct_pairs)
        return ranked.select(group, col, (F.col("_end") - (F.col("_k") - 1) / 2.0).alias(out))

    joined = pairs.join(ranks(x, "_rx"), on=[group, x]).join(ranks(y, "_ry"), on=[group, y])
    stats = joined.groupBy(group).agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_c") * F.col("_rx")).alias("sx"),
        F.sum(F.col("_c") * F.col("_ry")).alias("sy"),
        F.sum(F.col("_c") * F.col("_rx") * F.col("_ry")).alias("sxy"),
        F.sum(F.col("_c") * F.col("_rx") * F.col("_rx")).alias("sxx"),
        F.sum(F.col("_c") * F.col("_ry") * F.col("_ry")).alias("syy"),
    )
    n = F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    # Ranks within a group are exact halves, so a constant column gives cxx == 0.
    rho = F.when((n >= 2) & (cxx > 1e-12 * F.col("sxx")) & (cyy > 1e-12 * F.col("syy")),
                 F.try_divide(cxy, F.sqrt(cxx * cyy)))
    return stats.select(group, n.cast("bigint").alias("n"), _clamp(rho).alias("spearman"))


def line_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x: one row ``(n, slope, intercept, r, stderr)``.

    stderr is the standard error of the slope,
    sqrt((1 - r^2) * Syy / (Sxx * (n - 2))).
    """
    kept = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"),
        F.covar_samp(x, y).alias("cxy"),
    )
    n, vx, vy, cxy = F.col("n"), F.col("vx"), F.col("vy"), F.col("cxy")
    defined = (n >= 2) & (vx > 0)
    slope = F.when(defined, F.try_divide(cxy, vx))
    intercept = F.when(defined, F.col("my") - slope * F.col("mx"))
    r = _clamp(F.when(defined & (vy > 0), F.try_divide(cxy, F.sqrt(vx * vy))))
    stderr = F.when(defined & (n >= 3) & (vy >= 0), F.sqrt(
        F.greatest(F.lit(0.0), (1 - r * r)) * F.try_divide(vy, vx) / (n - 2)))
    stderr = F.when(r.isNotNull(), stderr)
    return m.select(n.cast("bigint").alias("n"), slope.alias("slope"),
                    intercept.alias("intercept"), r.alias("r"), stderr.alias("stderr"))


def pair_moments(df: DataFrame, x: str, y: str) -> DataFrame:
    """Means, sample variances, sample covariance and Pearson r of x and y."""
    kept = df.select(x, y).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(x).cast("double")).alias("mean_x"),
        F.avg(F.col(y).cast("double")).alias("mean_y"),
        F.var_samp(x).alias("var_x"), F.var_samp(y).alias("var_y"),
        F.covar_samp(x, y).alias("cov_xy"),
    )
    n = F.col("n")
    r = F.when((n >= 2) & (F.col("var_x") > 0) & (F.col("var_y") > 0),
               F.try_divide(F.col("cov_xy"), F.sqrt(F.col("var_x") * F.col("var_y"))))
    return m.select(
        n.cast("bigint").alias("n"), "mean_x", "mean_y",
        F.when(n >= 2, F.col("var_x")).alias("var_x"),
        F.when(n >= 2, F.col("var_y")).alias("var_y"),
        F.when(n >= 2, F.col("cov_xy")).alias("cov_xy"),
        _clamp(r).alias("r"),
    )


def rank_summary(ranked: DataFrame) -> dict:
    """Spearman's coefficient and the ordinal-rank moments of a ``ranked_pairs`` table.

    Tied values hold consecutive ordinal positions a..b, so a value's
    average rank is the mean of its rows' ordinal ranks; it is computed per
    distinct value (a partial aggregate) and joined back.  One aggregate then
    gives the coefficient and the moments of the ordinal ranks, as
    ``pair_moments`` names them.
    """
    ax = ranked.groupBy("x").agg(F.avg("rank_x").alias("_ax"))
    ay = ranked.groupBy("y").agg(F.avg("rank_y").alias("_ay"))
    j = ranked.join(ax, "x", "inner").join(ay, "y", "inner")
    row = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rank_x").alias("mean_x"), F.avg("rank_y").alias("mean_y"),
        F.var_samp("rank_x").alias("var_x"), F.var_samp("rank_y").alias("var_y"),
        F.covar_samp("rank_x", "rank_y").alias("cov_xy"),
        F.var_samp("_ax").alias("_vax"), F.var_samp("_ay").alias("_vay"),
        F.covar_samp("_ax", "_ay").alias("_cxy"),
    ).first().asDict()
    n = row["n"] or 0

    def corr(c, a, b):
        if n < 2 or not a or not b or a <= 0 or b <= 0:
            return None
        return max(-1.0, min(1.0, c / math.sqrt(a * b)))

    out = {k: row[k] for k in ("n", "mean_x", "mean_y", "var_x", "var_y", "cov_xy")}
    if n < 2:
        out.update(var_x=None, var_y=None, cov_xy=None)
    out["r"] = corr(row["cov_xy"], row["var_x"], row["var_y"])
    out["spearman"] = corr(row["_cxy"], row["_vax"], row["_vay"])
    return out


def fit_from_moments(m: dict) -> dict:
    """The least-squares line of y on x, from ``pair_moments`` of the two columns."""
    n = m.get("n") or 0
    vx, vy, cxy, r = m.get("var_x"), m.get("var_y"), m.get("cov_xy"), m.get("r")
    if n < 2 or not vx:
        return {"n": n, "slope": None, "intercept": None, "r": None, "stderr": None}
    slope = cxy / vx
    intercept = m["mean_y"] - slope * m["mean_x"]
    stderr = None
    if n >= 3 and r is not None:
        stderr = math.sqrt(max(0.0, 1 - r * r) * vy / vx / (n - 2))
    return {"n": n, "slope": slope, "intercept": intercept, "r": r, "stderr": stderr}


def ranked_pairs(df: DataFrame, id_col: str, x: str, y: str, n: int | None = None) -> DataFrame:
    """``(id, x, y, rank_x, rank_y)``: ordinal ranks of both columns, ties by id.

    ``n``, when given, is the number of rows with both values.
    """
    base = df.select(id_col, F.col(x).alias("x"), F.col(y).alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # Both ranks are windows over the same rows, one after the other: no join back.
    with_x, _ = global_running_sum(base, ["x", id_col], "rank_x", n=n)
    with_y, _ = global_running_sum(with_x, ["y", id_col], "rank_y", n=n)
    return with_y.select(id_col, "x", "y", "rank_x", "rank_y")


def fitted_points(ranked: DataFrame, fit: dict | None = None) -> DataFrame:
    """Add ``fitted = slope * rank_x + intercept`` from the line through the ranks."""
    if fit is None:
        fit = line_fit(ranked, "rank_x", "rank_y").first().asDict()
    slope, intercept = fit.get("slope"), fit.get("intercept")
    if slope is None or intercept is None:
        fitted = F.lit(None).cast("double")
    else:
        fitted = F.lit(float(slope)) * F.col("rank_x") + F.lit(float(intercept))
    return ranked.withColumn("fitted", fitted)


ELLIPSE_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType(), False),
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
])


def ellipse_moments(df: DataFrame, x: str, y: str) -> dict:
    """Means, sample standard deviations and clamped Pearson r of two columns."""
    row = pair_moments(df, x, y).first().asDict()
    return row


def ellipse_points(moments: dict, n_std: float = 1.96, size: int = 100) -> list[tuple]:
    """The ``size`` ellipse points ``(i, x, y)`` from the moments, computed in Python.

    The same formula as ``covariance_ellipse``; the points depend only on
    five scalars, so no data is involved.
    """
    n = moments.get("n") or 0
    var_x, var_y, r = moments.get("var_x"), moments.get("var_y"), moments.get("r")
    if n < 2 or not var_x or not var_y or r is None or size < 2:
        return []
    mx, my = float(moments["mean_x"]), float(moments["mean_y"])
    sx, sy = math.sqrt(var_x), math.sqrt(var_y)
    r = max(-1.0, min(1.0, float(r)))
    out = []
    for i in range(size):
        t = 2 * math.pi * i / (size - 1)
        u, v = math.sqrt(1 + r) * math.cos(t), math.sqrt(1 - r) * math.sin(t)
        out.append((i, mx + n_std * sx * (u - v) / math.sqrt(2),
                    my + n_std * sy * (u + v) / math.sqrt(2)))
    return out


def covariance_ellipse(spark: SparkSession, moments: dict, n_std: float = 1.96,
                       size: int = 100) -> DataFrame:
    """``size`` points of the covariance ellipse at ``n_std`` standard deviations.

    For t = 2*pi*i/(size-1): u = sqrt(1+r) cos t, v = sqrt(1-r) sin t,
    x = mx + n_std*sx*(u-v)/sqrt(2), y = my + n_std*sy*(u+v)/sqrt(2).
    The last point repeats the first.  At 1.96 standard deviations the
    ellipse holds about 85% of a bivariate normal, not 95%.
    """
    n = moments.get("n") or 0
    var_x, var_y, r = moments.get("var_x"), moments.get("var_y"), moments.get("r")
    if n < 2 or not var_x or not var_y or r is None or size < 2:
        return spark.createDataFrame([], ELLIPSE_SCHEMA)
    mx, my = float(moments["mean_x"]), float(moments["mean_y"])
    sx, sy = math.sqrt(var_x), math.sqrt(var_y)
    r = max(-1.0, min(1.0, float(r)))
    t = F.lit(2 * math.pi) * F.col("id") / F.lit(size - 1)
    u = F.lit(math.sqrt(1 + r)) * F.cos(t)
    v = F.lit(math.sqrt(1 - r)) * F.sin(t)
    pts = spark.range(size).select(
        F.col("id").cast("int").alias("i"),
        (F.lit(mx) + F.lit(n_std * sx) * (u - v) / F.lit(math.sqrt(2))).alias("x"),
        (F.lit(my) + F.lit(n_std * sy) * (u + v) / F.lit(math.sqrt(2))).alias("y"),
    )
    return pts
