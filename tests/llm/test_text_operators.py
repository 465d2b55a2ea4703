"""Tokens, languages, quality, fingerprints, mixing, search and revisits."""

import os
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from folio.llm import bytepairs, languages, merkle, mixing, nearest, quality, revisits


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_the_published_encoder(ranks, spark, docs, texts):
    table = bytepairs.read_ranks(ranks)
    encoder = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=table, special_tokens={})
    rng, vocabulary = random.Random(3), bytepairs.Vocabulary(table)
    odd = ["".join(rng.choice("aab  et\n't sé!?日 9\x1f\x85") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    odd.append("ab" * 3000 + "a" * 999)
    assert vocabulary.encode(odd).to_pylist() == [encoder.encode_ordinary(t) for t in odd]
    got = docs.select("doc_id", bytepairs.encode(spark, F.col("text"), ranks).alias("ids")) \
        .withColumn("back", bytepairs.decode(spark, F.col("ids"), ranks)).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {i: encoder.encode_ordinary(t or "") for i, t in texts}
    assert {r["doc_id"]: bytes(r["back"]).decode() for r in got} == {i: t or "" for i, t in texts}


def test_languages_of_held_out_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    out = F.pmod("doc_id", F.lit(3)) == 1
    known = languages.prototypes(table.where(~out))
    found = table.where(out).select("lang", languages.identify(spark, known, F.col("text")).alias("f"))
    assert found.where("lang = f.lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r[0]) for r in odd.select(languages.identify(spark, known, F.col("text"))).collect()} == {("und", 0.0)}
    assert languages.prototypes(table.limit(0)) == {}


def test_quality_of_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    out = F.pmod("doc_id", F.lit(4)) == 2
    network = quality.train(docs, labels.where(~out), label_col="quality", rows_per_label=400)
    found = docs.join(labels, "doc_id").where(out).select("quality", (quality.score(spark, network, F.col("text")) >= 0.5).cast("int").alias("p"))
    assert found.where("quality = p").count() >= 0.93 * found.count()
    scores = network.score(pa.array(["", None, "x", "a fine text", "x", "a fine text " * 50_000]))
    assert ((scores >= 0) & (scores <= 1)).all() and scores[0] == scores[1] and scores[2] == scores[4]


def test_quality_learns_from_few_rows_and_none(spark):
    # Made-up texts: tidy sentences against runs of marks.
    rows = [(i, "a tidy sentence of plain words " * (i % 5 + 1) if i % 2 else "@@## $$ %% 77 !! " * (i % 7 + 2)) for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "x"), (90, None), (1, rows[1][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(None, 1), (90, 0), (999, 1), (3, None)], "doc_id long, label int")
    network = quality.train(docs, labels)
    scores = network.score(pa.array([t for _, t in rows[20:]]))
    assert (scores[1::2] > 0.7).all() and (scores[::2] < 0.3).all()
    drawn = quality.train(docs, labels.limit(0))
    assert (drawn.weights[0] == quality.Network().weights[0]).all()
    assert (quality.train(docs.limit(0), labels).weights[0] == drawn.weights[0]).all()


def test_fingerprints_find_edits():
    lines = [f"paragraph {i} has words of its own such as {i * i} and {i ** 3}\n" for i in range(40)]
    text = "".join(lines)
    edited = "".join([*lines[:20], "something else entirely\n", *lines[21:]])
    a, b, c, d, e = merkle.fingerprints(pa.array([text, edited, text, "", None]))
    assert a == c != b and d == e
    assert merkle.likeness(a, c) == 1 and merkle.likeness(d, e) == 1 and merkle.likeness(a, d) == 0
    assert 0.9 < merkle.likeness(a, b) < 1
    assert merkle.edited_paragraphs(a, b) == ([20], [20])


def test_apportionment_follows_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(100):
        weights = [rng.choice([0, rng.random() * 10]) for _ in range(rng.randint(1, 9))]
        seats, dealt = rng.randint(0, 60), [0] * len(weights)
        for _ in range(seats if any(weights) else 0):
            dealt[max(range(len(weights)), key=lambda i: (weights[i] / (2 * dealt[i] + 1), -i))] += 1
        assert mixing.apportion(weights, seats) == dealt


def test_mix_keeps_to_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert rows == mixing.mix(docs.repartition(7)).sort("doc_id").collect() or \
        {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(7)).collect()}
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in target) and None in target
    assert mixing.mixed(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_a_tiny_source_keeps_its_share_beside_a_large_one(spark):
    large = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 5000).alias("text"), F.lit("large").alias("source"))
    tiny = spark.range(5000, 5010).select(F.col("id").alias("doc_id"), F.lit("six words are in this text").alias("text"), F.lit("tiny").alias("source"))
    rows = mixing.mix(large.union(tiny)).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(rows) == 2 and all(abs(r["taken"] - r["target"]) <= max(1, r["target"] / 100) for r in rows)


def test_mixed_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, "one two", "a"), (None, "three four", "a"), (7, "five six", "a"), (7, "seven eight", "a")]
    got = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=2.0).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows * 2, key=str)


def test_search_is_exact(spark):
    rng = np.random.default_rng(2)
    table = rng.integers(-9, 9, (300, 5))
    rows = [(int(i), [int(x) for x in v]) for i, v in enumerate(table)]
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1]), (903, [5, 5]), (904, [0] * 5)]
    held = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = nearest.top_k(held, held.where("vec_id % 50 = 0 or vec_id > 902"), k=4).collect()
    whole = [*rows, odd[-1]]
    for q, v in [*rows[::50], odd[-1]]:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in whole if i != q)[:4]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q) == \
            [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert not [r for r in got if r["query_id"] == 903]


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    table = np.random.default_rng(3).integers(-3, 3, (300, 4))
    held = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(table)], "vec_id long, vector array<long>")
    asked = held.where("vec_id < 20")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_k(held, asked.union(asked), k=7).collect()}
    scores = table @ table.T
    want = {(q, rank + 1): (i, int(scores[q, i])) for q in range(20)
            for rank, i in enumerate(sorted(set(range(300)) - {q}, key=lambda i: (-scores[q, i], i))[:7])}
    assert got == want
    assert nearest.top_k(held.limit(0), asked).count() == nearest.top_k(held, asked.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: datetime(2021, 1, day)
    page = "http://www.Site.example/a/?utm_source=x#top"
    rows = [(1, page, at(1), 200, {"ETag": '"a"', "Content-Length": "9", "Age": "1"}),
            (2, "https://site.example/a", at(2), 304, {"etag": 'W/"a"', "content-length": "0", "Age": "2"}),
            (3, page, at(3), 200, {"ETag": '"b"'}), (4, page, at(4), 304, {"ETag": '"a"'}), (5, page, at(5), 304, None),
            (6, "http://other.example", at(5), 304, {}), (7, None, at(5), 304, {}), (8, page, at(1), 404, {})]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    for rows_per_range in (1, 1000):
        got = {r["record_id"]: (r["response_id"], r["outcome"], r["headers"])
               for r in revisits.resolve_revisits(table, rows_per_range=rows_per_range).collect()}
        assert got == {2: (1, "resolved", {"etag": 'W/"a"', "content-length": "9", "age": "2"}), 4: (3, "changed", None),
                       5: (3, "unchecked", {"etag": '"b"'}), 6: (None, "missing", None), 7: (None, "missing", None)}
