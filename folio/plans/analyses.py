"""The shop's named analyses and the other catalogue reports.

Six analyses make up the catalogue's fixed query surface:

* ``get_authors_with_most_books``: top 20 authors by stored rows;
* ``count_books_by_year_on_litres``: top 5 listing years, ordered by count;
* ``get_more_popular_genres``: top 10 taxonomy categories of the breadcrumb genre;
* ``calculate_ratings_rank_correlation``: shop rating against external rating;
* ``correlation_count_of_marks_and_count_of_comments``: votes against reviews;
* ``correlation_date_litres_and_date_writing``: listing year against writing year.

Count analyses deliver a ranked ``top`` table, a ``breakdown`` (root and
children for the sunburst chart) and the text ``report``.  Correlation
analyses deliver a one-row ``summary`` (Spearman's coefficient on average
ranks, and the line through the ordinal ranks), the ``points`` of every
kept row with its ranks and fitted value, and the ``ellipse`` of the ranks.
Every job of this module takes ``(spark, base)``, where ``base`` is the
folder holding the tables, and outputs go below the session's checkpoint
folder (or ``out``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators import approx, counts, stats, taxonomy as tax
from folio.operators.ranks import ordinal_rank, value_ranks
from folio.plans import tables
from folio.session import scratch_path
from folio.sources.reports import count_report_lines, report_text_lines, write_lines, write_result

# ------------------------------------------------------------------ helpers


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else scratch_path(spark, name)


def deliver_counts(spark: SparkSession, top: DataFrame, value: str, out: str,
                   label: str = "total") -> DataFrame:
    """Save a ranked top-N table with its breakdown and text report; return the table.

    The top table holds at most N rows, so it is brought to the driver once
    and every output is built from that small copy, not by rescanning.  The
    three bounded outputs are written as files: ``out/top.jsonl`` and
    ``out/breakdown.jsonl`` (the rows of ``counts.top_breakdown``) as JSON
    lines, ``out/report.txt`` as the text report.
    """
    rows = top.collect()
    total = sum(r["count"] for r in rows)
    def node(v):
        return v if isinstance(v, str) else str(v)

    breakdown = ([json.dumps({"node": label, "parent": None, "count": total}, ensure_ascii=False)]
                 if rows else [])
    breakdown += [json.dumps({"node": node(r[value]), "parent": label, "count": r["count"]},
                             ensure_ascii=False) for r in rows]
    write_lines(spark, f"{out}/top.jsonl", [json.dumps(r.asDict(), ensure_ascii=False)
                                             for r in rows])
    write_lines(spark, f"{out}/breakdown.jsonl", breakdown)
    write_lines(spark, f"{out}/report.txt", report_text_lines(rows, value))
    return spark.createDataFrame(rows, top.schema)


SUMMARY_COLUMNS = ["n", "spearman", "slope", "intercept", "r", "stderr"]
SUMMARY_SCHEMA = "n bigint, spearman double, slope double, intercept double, r double, stderr double"


def correlation_tables(spark: SparkSession, books: DataFrame, x: str, y: str,
                       drop_zero: bool, out: str, id_col: str = "_id",
                       n_std: float = 1.96, size: int = 100) -> dict[str, DataFrame]:
    """Summary, points and ellipse of one correlation analysis, saved under ``out``.

    The ordinal ranks are computed once and kept for the points table; one
    aggregate over them gives Spearman's coefficient, the line and the
    ellipse's moments.  ``out/points`` is a Parquet table; the one-row
    summary and the ``size`` ellipse points are bounded and are written as
    JSON lines (``summary.jsonl``, ``ellipse.jsonl``).
    """
    kept = stats.complete_rows(books, [x, y], drop_zero=drop_zero, keep=[id_col])
    n = kept.count()
    ranked = stats.ranked_pairs(kept, id_col, x, y, n=n).cache()
    try:
        m = stats.rank_summary(ranked)
        fit = stats.fit_from_moments(m)
        summary = {"n": n, "spearman": m["spearman"], "slope": fit["slope"],
                   "intercept": fit["intercept"], "r": fit["r"], "stderr": fit["stderr"]}
        write_result(stats.fitted_points(ranked, fit), f"{out}/points")
        ellipse = stats.ellipse_points(m, n_std, size)
        write_lines(spark, f"{out}/ellipse.jsonl",
                    [json.dumps({"i": i, "x": px, "y": py}) for i, px, py in ellipse])
        write_lines(spark, f"{out}/summary.jsonl", [json.dumps(summary)])
    finally:
        ranked.unpersist()
    return {"summary": spark.createDataFrame(
                [tuple(summary[c] for c in SUMMARY_COLUMNS)], SUMMARY_SCHEMA),
            "points": spark.read.parquet(f"{out}/points"),
            "ellipse": spark.createDataFrame(ellipse, stats.ELLIPSE_SCHEMA)}


# ------------------------------------------------------------ named analyses


def top_authors(spark: SparkSession, base: str, n: int = 20, out: str | None = None) -> DataFrame:
    """The ``n`` authors with the most stored rows (rank, author, count)."""
    top = counts.top_values(tables.books(spark, base), "author", n)
    return deliver_counts(spark, top, "author", _out(spark, out, "top_authors"))


def top_listing_years(spark: SparkSession, base: str, n: int = 5,
                      out: str | None = None) -> DataFrame:
    """The ``n`` listing years with the most stored rows, ordered by count."""
    top = counts.top_values(tables.books(spark, base), "date_litres", n)
    return deliver_counts(spark, top, "date_litres", _out(spark, out, "top_listing_years"))


def top_genre_categories(spark: SparkSession, base: str, n: int = 10,
                         out: str | None = None) -> DataFrame:
    """The ``n`` taxonomy categories with the most rows, by each row's breadcrumb genre."""
    per_cat = tax.category_counts(tables.books(spark, base), "genre", tables.taxonomy(spark, base))
    top = counts.top_counts(per_cat, "category", n)
    return deliver_counts(spark, top, "category", _out(spark, out, "top_genre_categories"))


#: The two fields of each correlation analysis, and whether rows with a zero drop.
CORRELATED_FIELDS = {
    "ratings_correlation": ("average_rating_litres", "average_rating_livelib", True),
    "votes_reviews_correlation": ("votes_count_litres", "reviews_count", True),
    "listing_writing_years_correlation": ("date_litres", "date_writing", False),
}


def _correlation(spark: SparkSession, base: str, x: str, y: str, drop_zero: bool,
                 name: str, out: str | None) -> DataFrame:
    tabs = correlation_tables(spark, tables.books(spark, base), x, y, drop_zero,
                              _out(spark, out, name))
    return tabs["summary"]


def ratings_correlation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Shop rating against external rating, zeros dropped."""
    return _correlation(spark, base, *CORRELATED_FIELDS["ratings_correlation"], "ratings_correlation", out)


def votes_reviews_correlation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Shop vote count against review count, zeros dropped."""
    return _correlation(spark, base, *CORRELATED_FIELDS["votes_reviews_correlation"], "votes_reviews_correlation", out)


def listing_writing_years_correlation(spark: SparkSession, base: str,
                                      out: str | None = None) -> DataFrame:
    """Listing year against writing year, zeros kept."""
    return _correlation(spark, base, *CORRELATED_FIELDS["listing_writing_years_correlation"],
                        "listing_writing_years_correlation", out)


NAMED_ANALYSES = {
    "get_authors_with_most_books": top_authors,
    "count_books_by_year_on_litres": top_listing_years,
    "get_more_popular_genres": top_genre_categories,
    "calculate_ratings_rank_correlation": ratings_correlation,
    "correlation_count_of_marks_and_count_of_comments": votes_reviews_correlation,
    "correlation_date_litres_and_date_writing": listing_writing_years_correlation,
}


# The count analyses: the counted column (a taxonomy category for genres) and N.
COUNT_PRESETS = {
    "get_authors_with_most_books": ("author", 20),
    "count_books_by_year_on_litres": ("date_litres", 5),
    "get_more_popular_genres": ("category", 10),
}

# The correlation analyses: x, y, and whether zeros count as missing.
CORRELATION_PRESETS = {
    "calculate_ratings_rank_correlation": ("average_rating_litres", "average_rating_livelib", True),
    "correlation_count_of_marks_and_count_of_comments": ("votes_count_litres", "reviews_count", True),
    "correlation_date_litres_and_date_writing": ("date_litres", "date_writing", False),
}


def analyze(books: DataFrame, name: str, taxonomy: DataFrame | None = None,
            out: str | None = None) -> dict[str, DataFrame]:
    """Run a named analysis on DataFrames and return its tables by name.

    ``books`` is a catalogue (with ``_id`` for the correlation analyses),
    ``taxonomy`` the label table that the genre analysis needs.  Count
    analyses return ``top``, ``breakdown`` and ``report``; correlation
    analyses ``summary``, ``points`` and ``ellipse``.  Outputs are also saved
    under ``out``.
    """
    spark = books.sparkSession
    folder = _out(spark, out, name)
    if name in COUNT_PRESETS:
        col, n = COUNT_PRESETS[name]
        if col == "category":
            if taxonomy is None:
                raise ValueError(f"{name} needs a taxonomy table")
            top = counts.top_counts(tax.category_counts(books, "genre", taxonomy), "category", n)
        else:
            top = counts.top_values(books, col, n)
        small = deliver_counts(spark, top, col, folder)
        return {"top": small, "breakdown": counts.top_breakdown(small, col),
                "report": count_report_lines(small, col)}
    if name in CORRELATION_PRESETS:
        x, y, drop_zero = CORRELATION_PRESETS[name]
        return correlation_tables(spark, books, x, y, drop_zero, folder)
    raise ValueError(f"unknown task {name!r}; known: {sorted(NAMED_ANALYSES)}")


def run_named_analysis(spark: SparkSession, base: str,
                       task_name: str = "get_authors_with_most_books",
                       out: str | None = None) -> DataFrame:
    """Run one named analysis by task name and list the tables it delivered.

    Returns ``(task, output, path, rows)``, one row per delivered table.
    """
    if task_name not in NAMED_ANALYSES:
        raise ValueError(f"unknown task {task_name!r}; known: {sorted(NAMED_ANALYSES)}")
    folder = _out(spark, out, task_name)
    NAMED_ANALYSES[task_name](spark, base, out=folder)
    is_count = task_name in ("get_authors_with_most_books", "count_books_by_year_on_litres",
                             "get_more_popular_genres")
    files = (["top.jsonl", "breakdown.jsonl", "report.txt"] if is_count
             else ["summary.jsonl", "ellipse.jsonl"])
    rows = [(task_name, f.split(".")[0], f"{folder}/{f}", spark.read.text(f"{folder}/{f}").count())
            for f in files]
    if not is_count:
        rows.append((task_name, "points", f"{folder}/points",
                     spark.read.parquet(f"{folder}/points").count()))
    return spark.createDataFrame(rows, "task string, output string, path string, rows bigint")


# ------------------------------------------------------------ count reports


def catalogue_size(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored documents, repeated keys included."""
    return counts.record_count(tables.books(spark, base))


def save_count_report(spark: SparkSession, base: str, n: int = 10,
                      out: str | None = None) -> DataFrame:
    """The top genre categories as report lines ``(line_no, line)``, also written as text."""
    folder = _out(spark, out, "count_report")
    top = top_genre_categories(spark, base, n, out=folder)
    return count_report_lines(top, "category")


def top_breakdown(spark: SparkSession, base: str, n: int = 20, label: str = "total") -> DataFrame:
    """Root-and-children rows of the top ``n`` authors."""
    top = counts.top_values(tables.books(spark, base), "author", n)
    small = spark.createDataFrame(top.collect(), top.schema)
    return counts.top_breakdown(small, "author", label)


def sorted_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every author with its row count and position, with no cut."""
    return counts.sorted_value_counts(tables.books(spark, base), "author")


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per breadcrumb genre value, NULL included."""
    return counts.value_counts(tables.books(spark, base), "genre")


def pooled_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Badge texts pooled across the three badge fields."""
    return counts.pooled_value_counts(tables.books(spark, base),
                                      ["award_bestseller", "award_hit", "mark_free"])


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per taxonomy category, with no cut."""
    return tax.category_counts(tables.books(spark, base), "genre", tables.taxonomy(spark, base))


def categorize_genres(spark: SparkSession, base: str) -> DataFrame:
    """Each row whose genre is a taxonomy label, with its first category."""
    mapped = tax.categorize(tables.books(spark, base).select("_id", "genre"), "genre",
                            tables.taxonomy(spark, base))
    return mapped.select("_id", "genre", "category")


def top_rights_holders(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    """The ``n`` rights holders (publishers) with the most rows."""
    return counts.top_values(tables.books(spark, base), "rights", n)


def top_translators(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` translators credited on the most rows."""
    return counts.top_values(tables.books(spark, base), "translator", n)


def top_raw_genres(spark: SparkSession, base: str, n: int = 25) -> DataFrame:
    """The ``n`` breadcrumb genre labels with the most rows, before mapping."""
    return counts.top_values(tables.books(spark, base), "genre", n)


def top_tags(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """The ``n`` tags carried by the most rows (each row counts a tag once)."""
    per_tag = counts.element_counts(tables.books(spark, base), "tags_all", "tag")
    return counts.top_counts(per_tag, "tag", n)


def category_year_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (taxonomy category, listing year)."""
    b = tables.books(spark, base).where(F.col("date_litres").isNotNull() & F.col("genre").isNotNull())
    per_genre_year = b.groupBy("genre", "date_litres").agg(F.count(F.lit(1)).alias("_n"))
    mapped = tax.categorize(per_genre_year, "genre", tables.taxonomy(spark, base))
    return mapped.groupBy("category", "date_litres").agg(F.sum("_n").cast("bigint").alias("count"))


def top_authors_per_category(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Within each taxonomy category, the ``n`` authors with the most rows."""
    b = tables.books(spark, base).where(F.col("author").isNotNull() & F.col("genre").isNotNull())
    per_genre_author = b.groupBy("genre", "author").agg(F.count(F.lit(1)).alias("_n"))
    mapped = tax.categorize(per_genre_author, "genre", tables.taxonomy(spark, base))
    per_cat = mapped.groupBy("category", "author").agg(F.sum("_n").alias("count"))
    w = Window.partitionBy("category").orderBy(F.col("count").desc(), F.col("author").asc())
    ranked = per_cat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int"), "author",
                         F.col("count").cast("bigint"))


def listing_year_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Rows per listing year with each year's share of the non-null years."""
    per_year = counts.value_counts(tables.books(spark, base), "date_litres", keep_null=False)
    return counts.shares(per_year, "date_litres")


# ------------------------------------------------------- rank and fit reports


def complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Listing and writing years of the rows where both are present."""
    return stats.complete_rows(tables.books(spark, base), ["date_litres", "date_writing"],
                               keep=["_id"])


def nonzero_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The two ratings of the rows where both are present and neither is zero."""
    return stats.complete_rows(tables.books(spark, base),
                               ["average_rating_litres", "average_rating_livelib"],
                               drop_zero=True, keep=["_id"])


def spearman(spark: SparkSession, base: str) -> DataFrame:
    """Spearman's coefficient of page volume and quote count."""
    return stats.spearman(tables.books(spark, base), "volume", "citations")


def ordinal_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Writing years numbered 1..n ascending, ties in storage (_id) order."""
    b = tables.books(spark, base).select("_id", "date_writing")
    return ordinal_rank(b, "date_writing", "_id").select("_id", "date_writing", "rank")


def average_ranks(spark: SparkSession, base: str) -> DataFrame:
    """The shop's ratings with tied values given the mean of their positions."""
    b = tables.books(spark, base).select("_id", "average_rating_litres") \
        .where(F.col("average_rating_litres").isNotNull())
    ranked, _ = value_ranks(b, "average_rating_litres")
    return b.join(ranked.drop("count"), "average_rating_litres", "inner") \
        .select("_id", "average_rating_litres", "rank")


def linear_fit_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Line through the ordinal ranks of external votes and review counts."""
    kept = stats.complete_rows(tables.books(spark, base), ["votes_count_livelib", "reviews_count"],
                               drop_zero=True, keep=["_id"])
    ranked = stats.ranked_pairs(kept, "_id", "votes_count_livelib", "reviews_count")
    return stats.line_fit(ranked, "rank_x", "rank_y")


def linear_fit_raw(spark: SparkSession, base: str) -> DataFrame:
    """Line of paper price on e-book price, on the raw values."""
    kept = stats.complete_rows(tables.books(spark, base), ["buy_price", "paper_price"],
                               drop_zero=True)
    return stats.line_fit(kept, "buy_price", "paper_price")


def fitted_points(spark: SparkSession, base: str) -> DataFrame:
    """Each kept row of the ratings correlation with its ranks and fitted value."""
    kept = stats.complete_rows(tables.books(spark, base),
                               ["average_rating_litres", "average_rating_livelib"],
                               drop_zero=True, keep=["_id"])
    ranked = stats.ranked_pairs(kept, "_id", "average_rating_litres", "average_rating_livelib")
    return stats.fitted_points(ranked)


def pair_moments(spark: SparkSession, base: str) -> DataFrame:
    """Means, sample variances and covariance, and r of listing and writing years."""
    return stats.pair_moments(tables.books(spark, base), "date_litres", "date_writing")


def covariance_ellipse(spark: SparkSession, base: str, n_std: float = 1.96,
                       size: int = 100) -> DataFrame:
    """The 1.96-sigma covariance ellipse around the ordinal ranks of the two ratings."""
    kept = stats.complete_rows(tables.books(spark, base),
                               ["average_rating_litres", "average_rating_livelib"],
                               drop_zero=True, keep=["_id"])
    ranked = stats.ranked_pairs(kept, "_id", "average_rating_litres", "average_rating_livelib")
    moments = stats.pair_moments(ranked, "rank_x", "rank_y").first().asDict()
    return stats.covariance_ellipse(spark, moments, n_std, size)


def _rank_correlation(spark: SparkSession, base: str, x: str, y: str, name: str,
                      out: str | None) -> DataFrame:
    tabs = correlation_tables(spark, tables.books(spark, base), x, y, True,
                              _out(spark, out, name))
    return tabs["summary"].select("n", "spearman", "slope", "intercept", "r")


def price_rating_correlation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """E-book price against the shop's rating: Spearman and the line on ordinal ranks."""
    return _rank_correlation(spark, base, "buy_price", "average_rating_litres",
                             "price_rating_correlation", out)


def volume_votes_correlation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Page volume against shop votes: Spearman and the line on ordinal ranks."""
    return _rank_correlation(spark, base, "volume", "votes_count_litres",
                             "volume_votes_correlation", out)


# Ten numeric catalogue fields whose pairwise rank correlations are reported.
MATRIX_FIELDS = [
    "average_rating_litres", "votes_count_litres", "average_rating_livelib",
    "votes_count_livelib", "reviews_count", "buy_price", "volume", "citations",
    "date_litres", "date_writing",
]


def spearman_matrix(spark: SparkSession, base: str, fields: list[str] | None = None) -> DataFrame:
    """Spearman's coefficient of every pair of the fields, each over the rows having both.

    All pairs are computed in one job: the table is unpivoted into
    (pair, x, y) rows, and ranks are taken per pair on distinct-value counts.
    """
    fields = fields or MATRIX_FIELDS
    b = tables.books(spark, base).select(*[F.col(c).cast("double").alias(c) for c in fields])
    pairs = [(a, c) for i, a in enumerate(fields) for c in fields[i + 1:]]
    long = b.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(c).alias("b"), F.col(a).alias("x"), F.col(c).alias("y"))
        for a, c in pairs])).alias("p")).select("p.*")
    long = long.withColumn("pair", F.concat_ws("\u0001", "a", "b"))
    rho = stats.grouped_spearman(long, "pair", "x", "y")
    names = spark.createDataFrame([(f"{a}\u0001{c}", a, c, i) for i, (a, c) in enumerate(pairs)],
                                  "pair string, a string, b string, i int")
    joined = names.join(F.broadcast(rho), "pair", "left")
    return joined.select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                         "spearman")


def category_rating_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Spearman's coefficient of the two ratings within each taxonomy category."""
    b = stats.complete_rows(tables.books(spark, base),
                            ["average_rating_litres", "average_rating_livelib"], drop_zero=True,
                            keep=["genre"])
    mapped = tax.categorize(b, "genre", tables.taxonomy(spark, base))
    return stats.grouped_spearman(mapped, "category", "average_rating_litres",
                                  "average_rating_livelib")


def category_price_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Spearman's coefficient of e-book price and the shop's rating within each category.

    Rows map to categories as in ``categorize_genres``; rows need both a
    non-zero price and a non-zero rating.
    """
    b = stats.complete_rows(tables.books(spark, base), ["buy_price", "average_rating_litres"],
                            drop_zero=True, keep=["genre"])
    mapped = tax.categorize(b, "genre", tables.taxonomy(spark, base))
    return stats.grouped_spearman(mapped, "category", "buy_price", "average_rating_litres")


def listing_year_category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each category's rows per listing year, with its share of that year's mapped rows."""
    per_pair = category_year_counts(spark, base)
    per_year = per_pair.groupBy("date_litres").agg(F.sum("count").alias("_year_total"))
    return per_pair.join(per_year, "date_litres", "inner").select(
        "date_litres", "category", "count",
        (F.col("count") / F.col("_year_total")).alias("share"))


def rights_price_summary(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """E-book prices per rights holder: rows, priced rows, approximate median, range, mean rating.

    The median is ``percentile_approx`` (a mergeable sketch, bounded memory
    per group), so a publisher holding a third of the catalogue is combined
    map-side like any other group; its rank error is about 1/``accuracy``.
    Zero prices count as unpriced.
    """
    b = tables.books(spark, base).where(F.col("rights").isNotNull())
    priced = F.when(F.col("buy_price") != 0, F.col("buy_price"))
    return b.groupBy("rights").agg(
        F.count(F.lit(1)).alias("books"),
        F.count(priced).alias("priced"),
        F.percentile_approx(priced, 0.5, accuracy).alias("median_price"),
        F.min(priced).alias("min_price"), F.max(priced).alias("max_price"),
        F.avg(F.when(F.col("average_rating_litres") != 0, F.col("average_rating_litres")))
        .alias("mean_rating"))


def rating_regression_predictions(spark: SparkSession, base: str,
                                  out: str | None = None) -> DataFrame:
    """Predict the external rating from the shop's rating for books that lack it.

    The least-squares line is fitted on rows having both ratings (non-zero),
    its coefficients are saved with the training row count, and a
    prediction is made for every row with a non-zero shop rating and a
    missing or zero external rating.
    """
    b = tables.books(spark, base)
    x, y = "average_rating_litres", "average_rating_livelib"
    train = stats.complete_rows(b, [x, y], drop_zero=True)
    fit = stats.line_fit(train, x, y).first().asDict()
    folder = _out(spark, out, "rating_regression")
    write_result(spark.createDataFrame(
        [(fit["n"], fit["intercept"], fit["slope"])], "n bigint, intercept double, slope double"),
        f"{folder}/coefficients")
    target = b.where(F.col(x).isNotNull() & (F.col(x) != 0)
                     & (F.col(y).isNull() | (F.col(y) == 0))).select("_id", x)
    if fit["slope"] is None:
        return target.select("_id", x, F.lit(None).cast("double").alias("predicted")).limit(0)
    return target.select("_id", x, (F.lit(fit["intercept"]) + F.lit(fit["slope"]) * F.col(x))
                         .alias("predicted"))


# ------------------------------------------------------------- approximations


def approx_top_authors(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Top ``n`` authors from a bounded-memory frequent-items sketch."""
    return approx.approx_top_values(tables.books(spark, base), "author", n)


def approx_spearman(spark: SparkSession, base: str) -> DataFrame:
    """Spearman's coefficient of the two ratings from value-bucket ranks."""
    kept = stats.complete_rows(tables.books(spark, base),
                               ["average_rating_litres", "average_rating_livelib"], drop_zero=True)
    return approx.approx_spearman(kept, "average_rating_litres", "average_rating_livelib")


def approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct author names."""
    return approx.approx_distinct(tables.books(spark, base), "author")


def rank_bucket_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of the shop's vote counts."""
    return approx.approx_deciles(tables.books(spark, base), "votes_count_litres")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the tables as views, stating what the jobs above return.


def _top_sql(col: str, n: int) -> str:
    return f"""
select row_number() over (order by count(*) desc, {col})::int as rank, {col},
       count(*)::bigint as count
from books where {col} is not null group by {col}
order by rank limit {n}"""


LABEL_MAP_SQL = """
select label, arg_min(category, (priority, category)) as category
from genre_taxonomy group by label"""

TOP_AUTHORS_SQL = _top_sql("author", 20)
TOP_LISTING_YEARS_SQL = _top_sql("date_litres", 5)
TOP_RIGHTS_HOLDERS_SQL = _top_sql("rights", 15)
TOP_TRANSLATORS_SQL = _top_sql("translator", 20)
TOP_RAW_GENRES_SQL = _top_sql("genre", 25)

CATEGORY_COUNTS_SQL = f"""
with m as ({LABEL_MAP_SQL})
select m.category, count(*)::bigint as count
from books b join m on b.genre = m.label group by m.category"""

TOP_GENRE_CATEGORIES_SQL = f"""
with c as ({CATEGORY_COUNTS_SQL})
select row_number() over (order by count desc, category)::int as rank, category, count
from c order by rank limit 10"""

CATALOGUE_SIZE_SQL = "select count(*)::bigint as records from books"

SAVE_COUNT_REPORT_SQL = f"""
with t as ({TOP_GENRE_CATEGORIES_SQL})
select 0 as line_no, 'Top-' || (select count(*) from t) || ':' as line
union all
select rank as line_no, rank || '. (''' || category || ''', ' || count || ')' from t"""

TOP_BREAKDOWN_SQL = f"""
with t as ({TOP_AUTHORS_SQL})
select 'total' as node, null::varchar as parent, sum(count)::bigint as count from t
having count(*) > 0
union all
select author, 'total', count from t"""

SORTED_VALUE_COUNTS_SQL = """
select row_number() over (order by count(*) desc, author)::bigint as position, author,
       count(*)::bigint as count
from books where author is not null group by author"""

VALUE_COUNTS_SQL = "select genre, count(*)::bigint as count from books group by genre"

POOLED_VALUE_COUNTS_SQL = """
select value, count(*)::bigint as count from (
  select award_bestseller as value from books union all
  select award_hit from books union all
  select mark_free from books) where value is not null group by value"""

CATEGORIZE_GENRES_SQL = f"""
with m as ({LABEL_MAP_SQL})
select b._id, b.genre, m.category from books b join m on b.genre = m.label"""

TOP_TAGS_SQL = """
with t as (
  select distinct _id, unnest(tags_all) as tag from books)
select row_number() over (order by count(*) desc, tag)::int as rank, tag, count(*)::bigint as count
from t where tag is not null and tag <> '' group by tag order by rank limit 30"""

CATEGORY_YEAR_COUNTS_SQL = f"""
with m as ({LABEL_MAP_SQL})
select m.category, b.date_litres, count(*)::bigint as count
from books b join m on b.genre = m.label where b.date_litres is not null
group by m.category, b.date_litres"""

TOP_AUTHORS_PER_CATEGORY_SQL = f"""
with m as ({LABEL_MAP_SQL}),
c as (select m.category, b.author, count(*)::bigint as count
      from books b join m on b.genre = m.label where b.author is not null
      group by m.category, b.author),
r as (select category, row_number() over (partition by category order by count desc, author)::int
             as rank, author, count from c)
select category, rank, author, count from r where rank <= 3"""

LISTING_YEAR_BREAKDOWN_SQL = """
select date_litres, count(*)::bigint as count,
       count(*) / sum(count(*)) over () as share
from books where date_litres is not null group by date_litres"""

COMPLETE_ROWS_SQL = """
select _id, date_litres, date_writing from books
where date_litres is not null and date_writing is not null"""

NONZERO_PAIRS_SQL = """
select _id, average_rating_litres, average_rating_livelib from books
where average_rating_litres is not null and average_rating_livelib is not null
  and average_rating_litres <> 0 and average_rating_livelib <> 0"""


def _nan_null(expr: str) -> str:
    return f"case when isnan({expr}) then null else {expr} end"


def _spearman_sql(x: str, y: str, where: str) -> str:
    return f"""
with k as (select {x} as x, {y} as y from books where {where}),
r as (select rank() over (order by x) + (count(*) over (partition by x) - 1) / 2.0 as ax,
             rank() over (order by y) + (count(*) over (partition by y) - 1) / 2.0 as ay from k)
select count(*)::bigint as n, {_nan_null('corr(ax, ay)')} as spearman from r"""


def _both(x: str, y: str, nonzero: bool) -> str:
    cond = f"{x} is not null and {y} is not null"
    return cond + (f" and {x} <> 0 and {y} <> 0" if nonzero else "")


SPEARMAN_SQL = _spearman_sql("volume", "citations", _both("volume", "citations", False))


def _rank_fit_sql(x: str, y: str, nonzero: bool, with_spearman: bool, with_stderr: bool) -> str:
    cols = ["count(*)::bigint as n"]
    if with_spearman:
        cols.append(f"{_nan_null('corr(ax, ay)')} as spearman")
    cols += [f"{_nan_null('regr_slope(oy, ox)')} as slope",
             f"{_nan_null('regr_intercept(oy, ox)')} as intercept",
             f"{_nan_null('corr(ox, oy)')} as r"]
    if with_stderr:
        cols.append("case when count(*) >= 3 then sqrt(greatest(0, 1 - corr(ox, oy) ^ 2) * "
                    "var_samp(oy) / (var_samp(ox) * (count(*) - 2))) end as stderr")
    return f"""
with k as (select _id, {x} as x, {y} as y from books where {_both(x, y, nonzero)}),
r as (select rank() over (order by x) + (count(*) over (partition by x) - 1) / 2.0 as ax,
             rank() over (order by y) + (count(*) over (partition by y) - 1) / 2.0 as ay,
             row_number() over (order by x, _id) as ox,
             row_number() over (order by y, _id) as oy from k)
select {', '.join(cols)} from r"""


RATINGS_CORRELATION_SQL = _rank_fit_sql("average_rating_litres", "average_rating_livelib",
                                        True, True, True)
VOTES_REVIEWS_CORRELATION_SQL = _rank_fit_sql("votes_count_litres", "reviews_count",
                                              True, True, True)
LISTING_WRITING_YEARS_CORRELATION_SQL = _rank_fit_sql("date_litres", "date_writing",
                                                      False, True, True)
PRICE_RATING_CORRELATION_SQL = _rank_fit_sql("buy_price", "average_rating_litres",
                                             True, True, False)
VOLUME_VOTES_CORRELATION_SQL = _rank_fit_sql("volume", "votes_count_litres", True, True, False)
LINEAR_FIT_RANKS_SQL = _rank_fit_sql("votes_count_livelib", "reviews_count", True, False, True)

LINEAR_FIT_RAW_SQL = f"""
select count(*)::bigint as n,
       {_nan_null('regr_slope(paper_price, buy_price)')} as slope,
       {_nan_null('regr_intercept(paper_price, buy_price)')} as intercept,
       {_nan_null('corr(buy_price, paper_price)')} as r,
       case when count(*) >= 3 then sqrt(greatest(0, 1 - corr(buy_price, paper_price) ^ 2) *
            var_samp(paper_price) / (var_samp(buy_price) * (count(*) - 2))) end as stderr
from books where {_both('buy_price', 'paper_price', True)}"""

ORDINAL_RANKS_SQL = """
select _id, date_writing, row_number() over (order by date_writing, _id)::bigint as rank
from books where date_writing is not null"""

AVERAGE_RANKS_SQL = """
select _id, average_rating_litres,
       rank() over (order by average_rating_litres)
         + (count(*) over (partition by average_rating_litres) - 1) / 2.0 as rank
from books where average_rating_litres is not null"""

FITTED_POINTS_SQL = f"""
with k as (select _id, average_rating_litres as x, average_rating_livelib as y from books
           where {_both('average_rating_litres', 'average_rating_livelib', True)}),
r as (select _id, x, y, row_number() over (order by x, _id)::bigint as rank_x,
             row_number() over (order by y, _id)::bigint as rank_y from k),
f as (select regr_slope(rank_y, rank_x) as s, regr_intercept(rank_y, rank_x) as i from r)
select _id, x, y, rank_x, rank_y, s * rank_x + i as fitted from r, f"""

PAIR_MOMENTS_SQL = f"""
select count(*)::bigint as n, avg(date_litres) as mean_x, avg(date_writing) as mean_y,
       var_samp(date_litres) as var_x, var_samp(date_writing) as var_y,
       covar_samp(date_litres, date_writing) as cov_xy,
       case when var_samp(date_litres) > 0 and var_samp(date_writing) > 0
            then covar_samp(date_litres, date_writing)
                 / sqrt(var_samp(date_litres) * var_samp(date_writing)) end as r
from books where {_both('date_litres', 'date_writing', False)}"""

COVARIANCE_ELLIPSE_SQL = f"""
with k as (select _id, average_rating_litres as x, average_rating_livelib as y from books
           where {_both('average_rating_litres', 'average_rating_livelib', True)}),
r as (select row_number() over (order by x, _id) as rx,
             row_number() over (order by y, _id) as ry from k),
m as (select avg(rx) as mx, avg(ry) as my, stddev_samp(rx) as sx, stddev_samp(ry) as sy,
             greatest(-1, least(1, corr(rx, ry))) as c from r having count(*) >= 2),
p as (select i::int as i, 2 * pi() * i / 99 as t from range(100) g(i))
select i, mx + 1.96 * sx * (sqrt(1 + c) * cos(t) - sqrt(1 - c) * sin(t)) / sqrt(2) as x,
       my + 1.96 * sy * (sqrt(1 + c) * cos(t) + sqrt(1 - c) * sin(t)) / sqrt(2) as y
from m, p where sx > 0 and sy > 0"""


def _spearman_matrix_sql(fields: list[str]) -> str:
    parts = []
    for i, a in enumerate(fields):
        for b in fields[i + 1:]:
            parts.append(f"""
select '{a}' as a, '{b}' as b, n, spearman from ({_spearman_sql(a, b, _both(a, b, False))})""")
    return " union all ".join(parts)


SPEARMAN_MATRIX_SQL = _spearman_matrix_sql(MATRIX_FIELDS)

CATEGORY_RATING_CORRELATION_SQL = f"""
with m as ({LABEL_MAP_SQL}),
k as (select m.category, b.average_rating_litres as x, b.average_rating_livelib as y
      from books b join m on b.genre = m.label
      where {_both('b.average_rating_litres', 'b.average_rating_livelib', True)}),
r as (select category,
             rank() over (partition by category order by x)
               + (count(*) over (partition by category, x) - 1) / 2.0 as ax,
             rank() over (partition by category order by y)
               + (count(*) over (partition by category, y) - 1) / 2.0 as ay from k)
select category, count(*)::bigint as n, {_nan_null('corr(ax, ay)')} as spearman
from r group by category"""

CATEGORY_PRICE_CORRELATION_SQL = f"""
with m as ({LABEL_MAP_SQL}),
k as (select m.category, b.buy_price as x, b.average_rating_litres as y
      from books b join m on b.genre = m.label
      where {_both('b.buy_price', 'b.average_rating_litres', True)}),
r as (select category,
             rank() over (partition by category order by x)
               + (count(*) over (partition by category, x) - 1) / 2.0 as ax,
             rank() over (partition by category order by y)
               + (count(*) over (partition by category, y) - 1) / 2.0 as ay from k)
select category, count(*)::bigint as n, {_nan_null('corr(ax, ay)')} as spearman
from r group by category"""

LISTING_YEAR_CATEGORY_SHARES_SQL = f"""
with c as ({CATEGORY_YEAR_COUNTS_SQL})
select date_litres, category, count,
       count / sum(count) over (partition by date_litres) as share
from c"""

RATING_REGRESSION_PREDICTIONS_SQL = f"""
with f as (select regr_intercept(average_rating_livelib, average_rating_litres) as a,
                  regr_slope(average_rating_livelib, average_rating_litres) as b
           from books where {_both('average_rating_litres', 'average_rating_livelib', True)})
select _id, average_rating_litres, a + b * average_rating_litres as predicted
from books, f
where average_rating_litres is not null and average_rating_litres <> 0
  and (average_rating_livelib is null or average_rating_livelib = 0) and b is not null
  and not isnan(b)"""
