"""Near duplicates, repeated passages and repeated lines against brute force."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import xxhash

from folio.llm import components, lines, simhash, substrings, tables, wordblocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = WORD.findall(lower)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_near_duplicates(docs, texts):
    prints = {i: slow_fingerprint(t) for i, t in texts}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, near)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_near_duplicates_without_ids_and_rows(spark):
    odd = spark.createDataFrame([(None, "one two three four"), (3, "one two three four"), (3, "one two three four"), (None, "other")],
                                "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one(odd).collect()), key=str) == [(3, "one two three four"), (None, "other")]
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 1)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected(chain, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        found, gone = WORD.findall(text or ""), set()
        for at in range(len(found) - 19):
            window = tuple(found[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    got = substrings.drop_repeated(docs)
    assert {r["doc_id"]: (r["kept_text"], r["n_words"], r["n_removed"]) for r in got.collect()} == expected
    assert sum(n for _, _, n in expected.values()) > 500
    assert substrings.drop_repeated(docs.limit(0)).count() == 0


def test_workers_keep_small_tables_for_short_texts(monkeypatch):
    monkeypatch.setattr(wordblocks, "_POWERS", {})
    assert [int(x) for x in wordblocks.powers(3, 4)] == [1, 3, 9, 27] and len(wordblocks.powers(3, 0)) == 0
    wordblocks.powers(3, 1000)
    assert len(wordblocks._POWERS[3]) < 2000


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog beside the old river bank every single morning before the sun comes up"
    rows = [(1, f"{line}\nonly here"), (2, f"{line.title()}!\nsecond text\n"), (3, f"{line}\n\n- -"), (4, None), (5, ""),
            (None, line), (6, "only  HERE\nsecond text"), (6, "only  HERE\nsecond text")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed_col="n").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, f"{line}\nonly here", 0), (2, "second text\n", 1), (3, "\n- -", 1), (4, None, 0), (5, "", 0), (None, line, 0),
        (6, "", 2), (6, "", 2)], key=str)


def test_lines_of_different_texts_under_one_id(spark):
    rows = [(5, "only in the first text\nshared line of both\n———\n———"), (5, "shared line of both\nonly in the second one\n———"), (7, "———")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), removed_col="n").collect()
    assert sorted(r["n"] for r in got) == [0, 0, 1]
    kept = "\n".join(r["text"] for r in got)
    assert kept.count("shared line") == kept.count("the first text") == kept.count("the second one") == 1 and kept.count("———") == 4
    assert lines.drop_repeated_lines(spark.createDataFrame(rows[:0], "doc_id long, text string")).count() == 0


def test_variants_of_a_line_keep_one(spark, words):
    base = words[:80]
    rows = [(i, " ".join(base[:i] + [words[200 + i]] + base[i + 1:])) for i in range(40)] + [(99, " ".join(words[300:380]))]
    gone = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 30 <= len(gone) <= 39 and not {0, 99} & {r["id"] for r in gone}


def changed(line, rng, count):
    """``line`` with ``count`` letters in a row replaced by others."""
    at = rng.randrange(len(line) - count + 1)
    return line[:at] + "".join(rng.choice([c for c in "etaoinshr" if c != old]) for old in line[at:at + count]) + line[at + count:]


def test_edit_distance_limit():
    rng = random.Random(4)
    for _ in range(2000):
        a, b = ("".join(rng.choice("abé") for _ in range(rng.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        assert [lines.within(a, b, most) for most in range(13)] == [row[-1] <= most for most in range(13)]


def test_lines_with_one_changed_letter_or_word_are_linked(spark, words):
    rng, rows = random.Random(8), []
    for n in (40, 60, 80, 135, 150, 220, 300):
        for count in (1, 5, n // 5):
            for _ in range(15):
                line = "".join(rng.choice(words) for _ in range(n))[:n]
                rows += [line, changed(line, rng, count)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert sorted(r["id"] for r in lines.repeated_lines(table).collect()) == list(range(1, len(rows), 2))


def line_keys(rows):
    """The search keys of every line."""
    batch = pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string())})
    found = [np.concatenate(x) for x in zip(*[(b.column("key").to_numpy(), b.column("hash").to_numpy())
                                              for row in range(len(rows)) for b in lines._key_batches(iter([batch.slice(row, 1)]), 0.8)])]
    owners = {}
    for key, line in zip(*found):
        owners.setdefault(int(line), set()).add(int(key))
    return list(owners.values())


def test_share_of_similar_lines_that_meet(words):
    """Lines with one word in ten changed, or a fifth of the line replaced or cut in one place."""
    rng, pairs = random.Random(9), 150
    for size in (12, 30, 60):
        for change in ("words", "stretch", "cut"):
            met = 0
            for _ in range(pairs):
                a = [rng.choice(words)[:5].ljust(5, "x") for _ in range(size)]
                b, n = list(a), size // 5
                at = rng.randrange(size - n)
                for k in rng.sample(range(size), size // 10) if change == "words" else range(at, at + n):
                    b[k] = "".join(rng.choices("abcdefghij", k=5)) if change != "cut" else ""
                first, second = line_keys(["".join(a), "".join(b)])
                met += bool(first & second)
            assert met >= 0.95 * pairs, (size, change, met)


def test_lines_that_share_a_frequent_passage_are_not_compared(words):
    rng = random.Random(10)
    text = lambda n: "".join(rng.choice(words) for _ in range(n))
    passage = text(25)
    keys = line_keys([f"{passage} {text(35)}" for _ in range(60)])
    assert sum(bool(keys[i] & keys[j]) for i in range(60) for j in range(i)) < 60


def test_variants_are_found_among_many_lines_that_share_their_keys(spark, words):
    rng = random.Random(9)
    opening, ending = "".join(words[:12])[:60], "".join(words[12:24])[:60]
    other = lambda: "".join(rng.choice(words) for _ in range(20))[:90]
    rows = [opening + other() for _ in range(300)] + [other() + ending for _ in range(300)]
    pairs = [(opening + x, opening + changed(x, rng, 5)) for x in (other() for _ in range(20))]
    table = spark.createDataFrame(list(enumerate(rows + [x for pair in pairs for x in pair])), "doc_id long, text string")
    assert sorted(r["id"] for r in lines.repeated_lines(table).collect()) == list(range(601, 640, 2))


def test_short_lines_with_one_changed_letter_are_linked(spark):
    rng = random.Random(10)
    rows = list({str(rng.randrange(10**6)).zfill(6) for _ in range(700)} | {str(rng.randrange(10**7)).zfill(7) for _ in range(100)})
    rows += [rows[0][:3] + rows[0][4:] + "x", "12", "13", "abcd", "abce"]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if lines.within(rows[i], rows[j], int(0.2 * max(len(rows[i]), len(rows[j])) + 1e-6))]
    label = groups(range(len(rows)), near)
    got = lines.repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted(r["id"] for r in got) == [i for i in range(len(rows)) if label[i] != i] and near


def test_many_numbers_make_no_quadratic_work(spark):
    numbers = spark.range(20_000).selectExpr("id as doc_id", "lpad(pmod(id * 7919, 1000000), 6, '0') as text").toPandas()
    batch = pa.RecordBatch.from_pandas(numbers.rename(columns={"doc_id": "id"}))
    keys = np.concatenate([b.column("key").to_numpy() for b in lines._key_batches(iter([batch]), 0.8)])
    _, sizes = np.unique(keys, return_counts=True)
    assert len(keys) <= 8 * 20_000 and (sizes.astype(int) ** 2).sum() < 60 * 20_000


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before, setting = files(), spark.conf.get(tables.SHUFFLE_CLEANUP)
    kept = tables.stored(spark.range(1000).repartition(3, "id"), "test-ids")
    deadline = time.time() + 10
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(tables.SHUFFLE_CLEANUP) == setting and kept.distinct().count() == 1000


def test_search_keys_come_in_turns_and_only_wanted_texts_are_read(spark, words):
    rng = random.Random(8)
    rows = ["\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(5)) for _ in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array([t.lower() for t in rows]), pa.array(range(40)), pa.array(range(40))], ["text", "id", "own"])
    keys = lambda *turn: sorted(zip(*(np.concatenate([b.column(c).to_numpy() for b in lines._key_batches(iter([batch]), 0.8, *turn)]).tolist()
                                      for c in ("key", "hash", "size"))))
    turns = [keys(turn) for turn in range(lines.TURNS)]
    assert sorted(sum(turns, [])) == keys() and max(map(len, turns)) < 0.7 * len(keys())

    hashes = [h for b in lines._line_batches(iter([batch])) for h in b.column("hash").to_pylist()]
    plain = [re.sub("[^a-z]", "", line) for t in rows for line in t.split("\n")]
    wanted = spark.createDataFrame([(h,) for h in hashes[::7] * 2], "hash long")
    marks = lines._marks(wanted)
    assert sum(b.num_rows for b in lines._text_batches(iter([batch]), marks)) < 40
    lower = spark.createDataFrame(list(zip(rows, range(40), range(40))), "text string, id long, own long")
    assert sorted(map(tuple, lines._line_texts(wanted, lower).collect())) == sorted(set(zip(hashes[::7], plain[::7])))
