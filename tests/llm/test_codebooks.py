"""Vector codes against plain k-means."""

import random

import numpy as np

from folio.llm import codebooks, jobs


def slow(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        away = [((cut[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
        codes = [a.argmin(1) for a in away]
        for p in range(parts) if turn < rounds else ():
            for e in range(len(books[p])):
                own = cut[codes[p] == e, p]
                if len(own):
                    books[p][e] = own.sum(0) // len(own)
    return np.stack(codes, 1).tolist(), sum(a.min(1) for a in away).tolist(), books


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 8))
    for spread, size in ((400, 300), (6, 300), (1, 5)):     # no clusters, tight ones, fewer vectors than entries
        table = centres[rng.integers(0, 12, size)] + rng.integers(-spread, spread + 1, (size, 8))
        table[size // 2:size // 2 + 20] = table[:20][:max(0, min(20, size - size // 2))]       # ties between equal entries
        rows = [(i, [int(x) for x in v], i % 3) for i, v in enumerate(table)]
        odd = [(900, None, 1), (901, [], 1), (902, [1, None, 1, 1, 1, 1, 1, 1], 1), (903, [5, 5], 1), (904, [5, 5, 5], None)]
        held = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, codes int").repartition(3)
        got, books = codebooks.compress(held.drop("codes"), parts=2, entries=40, rounds=3)
        codes, errors, expected = slow([v for _, v, _ in rows], 2, 40, 3)
        assert {r["vec_id"]: (r["codes"], r["error"]) for r in got.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
        assert all((a == b).all() for a, b in zip(books, expected))
    empty, books = codebooks.compress(held.drop("codes").limit(0))
    assert empty.count() == 0 and books == []


def test_rings_skip_no_entry():
    rng = np.random.default_rng(4)
    for spread in (3, 50, 10**7):
        entries = rng.integers(-spread, spread + 1, (90, 3))
        parts = rng.integers(-spread, spread + 1, (500, 3))
        away = ((parts[:, None] - entries[None]) ** 2).sum(2)
        best, least = codebooks.assign(parts, rng.integers(0, 90, 500), codebooks.Codebook.of(entries))
        assert (best == away.argmin(1)).all() and (least == away.min(1)).all()


def test_embedding_codes_of_a_table(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)], rng.choice([1, 2, None])) for i in range(50)]
    rows += [(60, None, 1), (61, [float("nan")] * 8, 1), (62, [None] * 8, 1), (63, [float("inf")] * 8, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r["vec_id"]: r for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    vectors = np.floor(np.array([v for _, v, _ in rows[:50]], np.float32).astype(float) * 1024)
    codes, errors, _ = slow(vectors, 4, 256, 4)
    by_label = {k: sum(e for e, (_, _, label) in zip(errors, rows) if label == k) for k in (1, 2, None)}
    assert {i: (r["code"], r["error"], r["label_error"]) for i, r in got.items()} == {
        i: ("".join(f"{c:02x}" for c in code), error, by_label[rows[i][2]]) for i, (code, error) in enumerate(zip(codes, errors))}
