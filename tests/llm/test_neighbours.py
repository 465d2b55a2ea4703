"""The next row in order of ids, and revisits' addresses."""

import random

from pyspark.sql import functions as F

from folio.llm import neighbours, revisits


def test_every_row_sees_the_next_one(spark):
    ids = random.Random(6).sample(range(10**6), 500)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids] + [(None, "no id")], "doc_id long, text string")
    order = sorted(ids)
    want = {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1])} | {None: None}
    for rows in (10, 2_000):
        got = neighbours.with_next(docs, "doc_id", ["text"], rows=rows).select("doc_id", "next.text").collect()
        assert len(got) == 501 and {r[0]: r[1] for r in got} == want
    assert neighbours.with_next(docs.limit(0), "doc_id", ["text"]).count() == 0
    assert neighbours.with_next(docs.where("doc_id is null"), "doc_id", ["text"]).collect()[0]["next"] is None


def test_slashes_in_queries_stay(spark):
    pages = ["http://a.example/p/", "http://a.example/p", "http://a.example/p/?next=/", "http://a.example/p?next=", "http://a.example//", "a.example"]
    got = spark.createDataFrame([(p,) for p in pages], "url string").select(revisits.canonical_url(F.col("url"))).collect()
    assert [r[0] for r in got] == ["a.example/p", "a.example/p", "a.example/p?next=/", "a.example/p?next=", "a.example", "a.example"]
