"""Streaming operators on small inputs that the tests write as arriving files.

The pages and catalogue rows are made up for the tests.
"""

import os
import tempfile
import time

import pyarrow as pa
from pyspark.sql import functions as F

from folio.operators import extract
from folio.schema import CATALOGUE_SCHEMA, STORED_SCHEMA
from folio.streaming import counts, health, ingest, restore

BASE = "https://www.bookshop.example"


def page(title, author):
    return (f'<h1 itemprop="name">{title}</h1>'
            f'<a class="biblio_book_author__link">{author}</a>')


def write_files(spark, folder, batches, schema):
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 100
    for i, rows in enumerate(batches):
        tmp = tempfile.mkdtemp(prefix="folio-test-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
        part = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
        dest = os.path.join(folder, f"part-{i:05d}.parquet")
        os.rename(os.path.join(tmp, "d", part), dest)
        os.utime(dest, (start + i, start + i))


def test_running_top_and_category_counts(spark):
    work = tempfile.mkdtemp(prefix="folio-test-")
    names = STORED_SCHEMA.fieldNames()

    def row(i, author, genre):
        vals = {"_id": f"{i:024x}", "key": f"/k{i}/", "author": author, "genre": genre}
        return tuple(vals.get(n) for n in names)

    batches = [[row(1, "a", "g1"), row(2, "b", "g2")],
               [row(3, "a", "g1"), row(4, None, "zz"), row(5, "c", None)]]
    write_files(spark, f"{work}/in", batches, STORED_SCHEMA)
    q = counts.running_top(counts.catalogue_stream(spark, f"{work}/in"), "author", 2,
                           f"{work}/top", f"{work}/ck1")
    q.awaitTermination()
    top = [tuple(r) for r in spark.read.parquet(f"{work}/top").orderBy("rank").collect()]
    assert top == [(1, "a", 2), (2, "b", 1)]
    tax = spark.createDataFrame([("g1", "one", 2), ("g1", "uno", 1), ("g2", "two", 1)],
                                "label string, category string, priority int")
    q = counts.running_category_counts(counts.catalogue_stream(spark, f"{work}/in"), "genre", tax,
                                       f"{work}/cats", f"{work}/ck2")
    q.awaitTermination()
    cats = {r["category"]: r["count"] for r in spark.read.parquet(f"{work}/cats").collect()}
    assert cats == {"uno": 2, "two": 1}


def test_link_queue(spark):
    work = tempfile.mkdtemp(prefix="folio-test-")
    batches = [[("f1", 0, f"{BASE}/a/"), ("f1", 1, f"{BASE}/b/ \r"), ("f1", 2, "")],
               [("f1", 3, f"{BASE}/a/"), ("f2", 0, f"{BASE}/c/"), ("f2", 1, f"{BASE}/b/")]]
    write_files(spark, f"{work}/in", batches, "file string, pos bigint, line string")
    spark.createDataFrame([("/c/",)], "key string").write.parquet(f"{work}/stored")
    spark.createDataFrame([], "key string, first_file string, first_pos bigint") \
        .write.parquet(f"{work}/queue")
    q = restore.queue_stream(restore.link_line_stream(spark, f"{work}/in"), f"{work}/stored",
                             f"{work}/queue", f"{work}/ck")
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/queue").collect())
    assert got == [("/a/", "f1", 0), ("/b/", "f1", 1)]


def test_ingest_into_a_new_target(spark):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="folio-test-")
    t = dt.datetime(2021, 6, 1)
    write_files(spark, f"{work}/in", [[(f"{BASE}/n/", t, page("N", "W"))]],
                "url string, fetched_at timestamp, html string")
    q = ingest.ingest_stream(ingest.page_stream(spark, f"{work}/in"), f"{work}/new_target",
                             f"{work}/ck")
    q.awaitTermination()
    rows = spark.read.parquet(f"{work}/new_target").collect()
    assert [(r["key"], r["book_name"]) for r in rows] == [("/n/", "N")]


def test_a_running_top_and_correlations_follow_each_batch(spark):
    import random

    work, rng, names = tempfile.mkdtemp(prefix="folio-test-"), random.Random(3), STORED_SCHEMA.fieldNames()

    def row(i):
        vals = {"_id": f"{i:024x}", "key": f"/k{i}/", "author": rng.choice("abcdefgh") if i < 60 else rng.choice("gh"),
                "votes_count_litres": rng.choice([None, 0, 1, 2, 3, 9]), "reviews_count": rng.choice([0, 1, 5, 7])}
        return tuple(vals.get(n) for n in names)
    rows = [row(i) for i in range(90)]
    for part in range(3):       # the queries stop and start again after every file
        write_files(spark, f"{work}/new{part}", [rows[30 * part:30 * part + 30]], STORED_SCHEMA)
        os.makedirs(f"{work}/in", exist_ok=True)
        os.rename(f"{work}/new{part}/part-00000.parquet", f"{work}/in/part-{part}.parquet")
        stream = lambda: counts.catalogue_stream(spark, f"{work}/in")
        counts.running_top(stream(), "author", 3, f"{work}/top", f"{work}/ck1").awaitTermination()
        so_far = spark.createDataFrame(rows[:30 * part + 30], STORED_SCHEMA)
        from folio.operators import stats
        from folio.operators.counts import top_values
        assert spark.read.parquet(f"{work}/top").orderBy("rank").collect() == top_values(so_far, "author", 3).orderBy("rank").collect()
    fields = {"one": ("votes_count_litres", "reviews_count", True), "none": ("volume", "weight", False)}
    counts.running_correlations(stream(), fields, f"{work}/rho", f"{work}/ck2").awaitTermination()
    kept = stats.complete_rows(so_far, ["votes_count_litres", "reviews_count"], drop_zero=True)
    want = stats.spearman(kept, "votes_count_litres", "reviews_count").first()
    got = {r["analysis"]: (r["n"], r["spearman"]) for r in spark.read.parquet(f"{work}/rho").collect()}
    assert got["none"] == (0, None) and got["one"][0] == want["n"] and abs(got["one"][1] - want["spearman"]) < 1e-12


def test_a_backlog_of_dumps_is_restored_in_one_batch_in_order_of_arrival(spark):
    work = tempfile.mkdtemp(prefix="folio-test-")
    os.makedirs(f"{work}/in")
    start = time.time() - 100
    # Made-up dumps; names fall while times rise, and each holds a key of its own and a common one.
    for i in range(5):
        path = f"{work}/in/dump-{9 - i}.json"
        with open(path, "w") as f:
            f.write('[\n{"count": 2},\n{"key": "/own-%d/", "author": "A"},\n{"key": "/common/", "author": "A%d"}\n]' % (i, i))
        os.utime(path, (start + i, start + i))
    with open(f"{work}/in/broken.json", "w") as f:
        f.write("no dump")
    q = restore.restore_stream(restore.dump_file_stream(spark, f"{work}/in"), f"{work}/target", f"{work}/rejected", f"{work}/ck")
    q.awaitTermination()
    assert [p["batchId"] for p in q.recentProgress if p["numInputRows"]] == [0]
    got = {r["key"]: r["author"] for r in spark.read.parquet(f"{work}/target").collect()}
    assert got == {"/common/": "A0"} | {f"/own-{i}/": "A" for i in range(5)}
    assert [r["file"].rsplit("/", 1)[1] for r in spark.read.parquet(f"{work}/rejected").collect()] == ["broken.json"]


def test_pages_are_read_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(450)], "html": [page(f"T{i}", "A") for i in range(450)]})
    out = list(extract._raw_fields_mapper(extract.SHOP_PROFILE, ["url"], "html")(iter([batch])))
    assert max(b.num_rows for b in out) == extract.PAGES_AT_ONCE
    assert [t for b in out for t in b.column("book_name").to_pylist()] == [f"T{i}" for i in range(450)]


def test_health_facts_have_one_file_a_day(spark):
    work = tempfile.mkdtemp(prefix="folio-test-")
    pages = spark.range(60, numPartitions=6).select(
        F.concat(F.lit(BASE + "/"), "id").alias("url"), F.timestamp_seconds(1_620_000_000 + F.col("id") % 3 * 86_400).alias("fetched_at"),
        F.lit(page("T", "A")).alias("html"))
    health.health_batch(pages, 0, work)
    for day in os.listdir(f"{work}/facts/batch=0"):
        if day.startswith("day="):
            assert len([f for f in os.listdir(f"{work}/facts/batch=0/{day}") if f.endswith(".parquet")]) == 1
    assert [r["pages"] for r in health.read_health(spark, work).collect()] == [20] * 3
