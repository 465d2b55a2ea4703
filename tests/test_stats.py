"""Ranks, Spearman, line fit, moments and ellipse on small hand-made pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from folio.operators import ranks, stats

# Five pairs with ties in both columns; k is the tie-break.
PAIRS = [(1, 4.5, 4.0), (2, 4.5, 4.2), (3, 3.0, 3.5), (4, 5.0, 4.2), (5, 4.0, 3.0)]


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame(PAIRS, "k int, x double, y double")


def test_spearman_with_ties(pairs):
    r = stats.spearman(pairs, "x", "y").first()
    assert r["n"] == 5
    assert r["spearman"] == pytest.approx(0.815789, abs=1e-6)


def test_ordinal_line_fit_and_ellipse(spark, pairs):
    ranked = stats.ranked_pairs(pairs, "k", "x", "y")
    got = {r["k"]: (r["rank_x"], r["rank_y"]) for r in ranked.collect()}
    assert got == {1: (3, 3), 2: (4, 4), 3: (1, 2), 4: (5, 5), 5: (2, 1)}
    fit = stats.line_fit(ranked, "rank_x", "rank_y").first()
    assert fit["slope"] == pytest.approx(0.9)
    assert fit["intercept"] == pytest.approx(0.3)
    assert fit["r"] == pytest.approx(0.9)
    assert fit["stderr"] == pytest.approx(0.251661, abs=1e-6)
    m = stats.pair_moments(ranked, "rank_x", "rank_y").first().asDict()
    assert m["var_x"] == pytest.approx(2.5) and m["cov_xy"] == pytest.approx(2.25)
    pts = {r["i"]: (r["x"], r["y"]) for r in stats.covariance_ellipse(spark, m).collect()}
    assert len(pts) == 100
    assert pts[0][0] == pytest.approx(6.020563, abs=1e-6)
    assert pts[0][1] == pytest.approx(6.020563, abs=1e-6)
    assert pts[99][0] == pytest.approx(pts[0][0]) and pts[99][1] == pytest.approx(pts[0][1])


def test_zero_rows_are_dropped_only_when_asked(spark):
    extra = PAIRS + [(6, 0.0, 4.0), (7, None, 4.0)]
    df = spark.createDataFrame(extra, "k int, x double, y double")
    kept = stats.complete_rows(df, ["x", "y"], drop_zero=True, keep=["k"])
    assert kept.count() == 5
    assert stats.spearman(kept, "x", "y").first()["spearman"] == pytest.approx(0.815789, abs=1e-6)
    assert stats.complete_rows(df, ["x", "y"], keep=["k"]).count() == 6


@pytest.mark.parametrize("rows", [[], [(1, 2.0, 3.0)], [(1, 2.0, 3.0), (2, 2.0, 5.0), (3, 2.0, 1.0)]])
def test_undefined_statistics_are_null(spark, rows):
    df = spark.createDataFrame(rows, "k int, x double, y double")
    r = stats.spearman(df, "x", "y").first()
    assert r["n"] == len(rows) and r["spearman"] is None
    m = stats.pair_moments(df, "x", "y").first()
    assert m["r"] is None
    fit = stats.line_fit(df, "x", "y").first()
    assert fit["slope"] is None and fit["stderr"] is None


def test_ranks_across_buckets_match_a_global_sort(spark):
    rnd = random.Random(7)
    # A third of the rows share one value, the rest spread; ties broken by id.
    rows = [(i, 5 if i % 3 == 0 else rnd.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v int")
    ranked, total = ranks.global_running_sum(df, ["v", "id"], "rank", buckets=9)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {i: pos + 1 for pos, (i, _) in enumerate(sorted(rows, key=lambda t: (t[1], t[0])))}
    assert total == 3000 and got == want


def test_average_ranks_across_buckets(spark):
    rnd = random.Random(3)
    values = [rnd.choice([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, float(i)]) for i in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("count"))
    cum, n = ranks.global_running_sum(counts, ["v"], "_end", weight="count", buckets=6)
    got = {r["v"]: r["_end"] - (r["count"] - 1) / 2 for r in cum.collect()}
    ordered = sorted(values)
    for v in set(values):
        positions = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert got[v] == pytest.approx(sum(positions) / len(positions))
    assert n == 500


def test_spearman_is_invariant_under_increasing_maps_and_partitioning(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(0, 9) * 1.0, rnd.random()) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, x double, y double")
    a = stats.spearman(df, "x", "y").first()["spearman"]
    b = stats.spearman(df.repartition(7).select("k", F.exp("x").alias("x"), (F.col("y") * 3 + 1).alias("y")),
                       "x", "y").first()["spearman"]
    assert a == pytest.approx(b, abs=1e-12)
    # Brute force: Pearson of average ranks.
    def avg_ranks(vals):
        order = sorted(vals)
        first = {}
        for i, v in enumerate(order):
            first.setdefault(v, [i + 1, 0])[1] += 1
        return [first[v][0] + (first[v][1] - 1) / 2 for v in vals]
    rx, ry = avg_ranks([r[1] for r in rows]), avg_ranks([r[2] for r in rows])
    mx, my = sum(rx) / len(rx), sum(ry) / len(ry)
    sxy = sum((p - mx) * (q - my) for p, q in zip(rx, ry))
    sxx = sum((p - mx) ** 2 for p in rx)
    syy = sum((q - my) ** 2 for q in ry)
    assert a == pytest.approx(sxy / math.sqrt(sxx * syy), abs=1e-9)


def test_breakdown_of_empty_and_short_tops(spark):
    from folio.operators import counts

    empty = spark.createDataFrame([], "rank int, author string, count bigint")
    assert counts.top_breakdown(empty, "author").count() == 0
    top = spark.createDataFrame([(1, "a", 3), (2, "b", 1)], "rank int, author string, count bigint")
    rows = {(r["node"], r["parent"], r["count"]) for r in counts.top_breakdown(top, "author").collect()}
    assert rows == {("total", None, 4), ("a", "total", 3), ("b", "total", 1)}
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "author string")
    got = [tuple(r) for r in counts.top_values(df, "author", 10).collect()]
    assert got == [(1, "x", 2), (2, "y", 1)]


def test_grouped_ranks_across_ranges_match_one_window(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 60), rnd.randint(1, 4)) for g in ["a"] * 900 + ["b"] * 80 + ["c"] * 20
            for _ in range(1)]
    df = spark.createDataFrame(rows, "g string, v int, w int").groupBy("g", "v").agg(
        F.sum("w").alias("w"))
    one = {(r["g"], r["v"]): r["s"] for r in
           ranks.grouped_running_sum(df, ["g"], ["v"], "s", weight="w", ranges=1).collect()}
    many = {(r["g"], r["v"]): r["s"] for r in
            ranks.grouped_running_sum(df, ["g"], ["v"], "s", weight="w", ranges=5).collect()}
    assert one == many and len(one) > 0


def test_grouped_spearman_matches_per_group(spark):
    rnd = random.Random(9)
    rows = [(g, float(rnd.randint(0, 5)), rnd.random()) for g in "xy" for _ in range(150)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    grouped = {r["g"]: r["spearman"] for r in stats.grouped_spearman(df, "g", "a", "b").collect()}
    for g in "xy":
        single = stats.spearman(df.where(F.col("g") == g), "a", "b").first()["spearman"]
        assert grouped[g] == pytest.approx(single, abs=1e-9)


def test_analyze_on_dataframes(spark, data_dir):
    from folio.plans import analyses

    books = spark.read.parquet(f"{data_dir}/sf0.001/books.parquet")
    tax = spark.read.parquet(f"{data_dir}/sf0.001/genre_taxonomy.parquet")
    counts_out = analyses.analyze(books, "get_more_popular_genres", tax)
    top = counts_out["top"].collect()
    assert 0 < len(top) <= 10
    report = [r["line"] for r in counts_out["report"].orderBy("line_no").collect()]
    assert report[0] == f"Top-{len(top)}:"
    corr = analyses.analyze(books, "calculate_ratings_rank_correlation")
    assert set(corr) == {"summary", "points", "ellipse"}
    assert corr["summary"].first()["n"] == corr["points"].count()
    with pytest.raises(ValueError):
        analyses.analyze(books, "no_such_task")


@pytest.mark.parametrize("task", ["get_authors_with_most_books", "count_books_by_year_on_litres",
                                  "get_more_popular_genres", "calculate_ratings_rank_correlation",
                                  "correlation_count_of_marks_and_count_of_comments",
                                  "correlation_date_litres_and_date_writing"])
def test_named_analyses_deliver_their_outputs(spark, data_dir, task):
    from folio.plans import analyses

    manifest = {r["output"]: r["rows"] for r in
                analyses.run_named_analysis(spark, f"{data_dir}/sf0.01", task).collect()}
    if task in analyses.COUNT_PRESETS:
        n = analyses.COUNT_PRESETS[task][1]
        assert manifest["top"] == n and manifest["breakdown"] == n + 1
        assert manifest["report"] == n + 1
    else:
        assert manifest["summary"] == 1 and manifest["ellipse"] == 100 and manifest["points"] > 2
