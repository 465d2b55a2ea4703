"""Plan shape: analysis jobs stay in the JVM, and ranks hold their laws on real tables."""

import pytest
from pyspark.sql import functions as F

from folio.operators import counts, ranks, stats, taxonomy
from folio.plans import analyses, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_plans_have_no_python_steps(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    books = tables.books(spark, base)
    kept = stats.complete_rows(books, ["average_rating_litres", "average_rating_livelib"],
                               drop_zero=True, keep=["_id"])
    plans = [
        counts.top_values(books, "author", 20),
        taxonomy.category_counts(books, "genre", tables.taxonomy(spark, base)),
        stats.spearman(kept, "average_rating_litres", "average_rating_livelib", n=10),
        stats.ranked_pairs(kept, "_id", "average_rating_litres", "average_rating_livelib", n=10),
        counts.pooled_value_counts(books, ["award_bestseller", "award_hit", "mark_free"]),
    ]
    for df in plans:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_scans_read_only_needed_columns(spark, data_dir):
    books = tables.books(spark, f"{data_dir}/sf0.01")
    text = plan_text(counts.top_values(books, "author", 20))
    assert "ReadSchema: struct<author:string>" in text
    assert "PushedFilters: [IsNotNull(author)]" in text


@pytest.mark.parametrize("job", [analyses.ordinal_ranks, analyses.average_ranks])
def test_ranks_sum_to_triangle_numbers(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.01")
    n, total = df.agg(F.count(F.lit(1)), F.sum("rank")).first()
    assert total == pytest.approx(n * (n + 1) / 2)


def test_ranks_survive_repartitioning(spark, data_dir):
    books = tables.books(spark, f"{data_dir}/sf0.01").select("_id", "date_writing")
    a = {r["_id"]: r["rank"] for r in ranks.ordinal_rank(books, "date_writing", "_id").collect()}
    b = {r["_id"]: r["rank"] for r in
         ranks.ordinal_rank(books.repartition(13), "date_writing", "_id").collect()}
    assert a == b
