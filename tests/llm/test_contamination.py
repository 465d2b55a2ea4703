"""Benchmark phrases in documents against brute force."""

import random
import re

from folio.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(documents, items, size=10):
    out = []
    for _, text in documents:
        words = found_words(text)
        hit, named = set(), set()
        for item_id, item in items:
            own = found_words(item)
            width = min(size, len(own))
            for start in range(len(own) - width + 1) if own else ():
                for at in range(len(words) - width + 1):
                    if words[at:at + width] == own[start:start + width]:
                        hit.update(range(at, at + width))
                        named.add(item_id)
        out.append((len(words), len(hit), sorted(str(i) for i in named if i is not None)))
    return out


def slow_near(text, item, counts, terms=3, reach=20):
    words = found_words(text)
    rare = sorted({w for w in found_words(item) if counts.get(w)}, key=lambda w: (counts[w], w))[:terms]
    return bool(rare) and any(set(rare) <= set(words[at:at + reach]) for at in range(len(words)))


def made_up(words):
    """Invented documents and benchmark items: whole items, parts, edits, overlaps, and odd rows."""
    rng = random.Random(12)
    common = words[:30]
    prose = lambda n: [rng.choice(common if rng.random() < 0.6 else words) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(12, 40)))) for i in range(25)]
    items += [(25, items[0][1]), (26, "Two words"), (27, words[77]), (28, None), (29, " -- "), (None, items[3][1]), (30, "É même " * 8)]
    docs = []
    for i in range(120):
        text = prose(rng.randint(0, 120))
        if i % 3 == 0:
            part = items[rng.randrange(25)][1].split()
            a = rng.randint(0, 8)
            at = rng.randint(0, len(text))
            text[at:at] = [w.upper() if rng.random() < 0.3 else w for w in part[a:a + rng.randint(5, 40)]]
        if i % 7 == 0:
            near = items[rng.randrange(25)][1].split()
            rng.shuffle(near)
            text += near
        docs.append((i, ", ".join(text)))
    docs += [(200, None), (201, ""), (202, "two  WORDS two words"), (202, items[5][1] + " " + items[5][1]), (202, items[5][1] + " " + items[5][1]),
             (None, items[6][1]), (203, "é même " * 8), (204, "É MêME\n" * 12)]
    return docs, items


def test_phrases_equal_brute_force(spark, words):
    docs, items = made_up(words)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contamination(table, tests).collect()
    expected = sorted((str(i), *row) for (i, _), row in zip(docs, slow(docs, items)))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in got) == expected
    assert sum(row[2] > 0 for row in expected) > 30

    counts = {}
    for _, text in docs:
        for word in found_words(text):
            counts[word] = counts.get(word, 0) + 1
    near = {(str(i), str(k)) for i, text in docs for k, item in items if k is not None and slow_near(text, item, counts)}
    assert {(str(r["doc_id"]), k) for r in got for k in r["near_items"]} == near


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    assert contamination.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.contamination(docs, items.limit(0)).collect()] == [(1, 3, 0, [], [])]


def test_a_passage_in_many_documents(spark, words):
    passage = " ".join(words[:40])
    docs = spark.range(3000).selectExpr("id as doc_id", f"concat('opening ', id, if(id % 3 = 0, ' {passage}', ' nothing else')) as text")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = contamination.contamination(docs, items)
    assert [tuple(r) for r in got.groupBy("n_hit").count().orderBy("n_hit").collect()] == [(0, 2000), (40, 1000)]
