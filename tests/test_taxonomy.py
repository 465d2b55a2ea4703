"""Genre categories on a small hand-made taxonomy."""

from folio.operators import counts, taxonomy


def test_first_category_wins_and_unknown_genres_drop(spark):
    tax = spark.createDataFrame(
        [("noir", "crime", 1), ("spy", "crime", 1), ("spy", "action", 2), ("ode", "verse", 3),
         ("saga", "epic", 4)], "label string, category string, priority int")
    books = spark.createDataFrame(
        [(g,) for g in ["noir", "spy", "spy", "ode", "saga", "Noir", None]], "genre string")
    per = taxonomy.category_counts(books, "genre", tax)
    top10 = [tuple(r) for r in counts.top_counts(per, "category", 10).collect()]
    assert top10 == [(1, "crime", 3), (2, "epic", 1), (3, "verse", 1)]
    top2 = counts.top_counts(per, "category", 2)
    assert [tuple(r) for r in top2.collect()] == [(1, "crime", 3), (2, "epic", 1)]
    root = [r for r in counts.top_breakdown(top2, "category").collect() if r["parent"] is None]
    assert root[0]["count"] == 4
    mapped = taxonomy.categorize(books, "genre", tax)
    assert mapped.count() == 5


def test_label_order_does_not_matter(spark):
    rows = [("a", "x", 2), ("a", "y", 1), ("b", "z", 5)]
    one = spark.createDataFrame(rows, "label string, category string, priority int")
    two = spark.createDataFrame(list(reversed(rows)), "label string, category string, priority int")
    m1 = {r["label"]: r["category"] for r in taxonomy.label_map(one).collect()}
    m2 = {r["label"]: r["category"] for r in taxonomy.label_map(two.repartition(3)).collect()}
    assert m1 == m2 == {"a": "y", "b": "z"}
