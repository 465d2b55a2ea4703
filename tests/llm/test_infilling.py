"""Fill-in-the-middle texts against plain string slicing."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from folio.llm import infilling


def units_of(text, unit):
    return {"character": list(text), "line": re.findall(r"[^\n]*\n|[^\n]+", text),
            "word": re.findall(r"[ \t\n]*[^ \t\n]+|[ \t\n]+$", text)}[unit]


def test_boundaries_of_long_and_mixed_texts():
    rng = random.Random(2)
    long = "".join(rng.choice("aé日𝄞 \n") for _ in range(70_000))
    texts = ["", "a", "é", " ", "\n\n", " a  b ", "x" * 65_535, "x" * 65_536, "é" * 40_000, long, "plain " * 30_000 + long[:500], "日" * 60_000 + "a" * 9]
    forms = set()
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        for unit in ("character", "word", "line"):
            units, held = units_of(text, unit), infilling.Boundaries(data, unit)
            assert held.units == len(units) and "".join(units) == text
            for k in {0, len(units), *(rng.randint(0, len(units)) for _ in range(30))}:
                assert held.end(k) == len("".join(units[:k]).encode())
            forms |= {c.form for c in held.containers}
    assert forms == {"run", "list", "bitmap"}


def test_texts_equal_plain_slicing(spark, docs, texts):
    texts = [*texts, (900, "holds <S> itself"), (900, "same id"), (None, "no id"), (901, "ends with <"), (902, "<S")]
    table = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, form string")
    made = infilling.fill_in_middle(table)
    got = made.withColumn("back", infilling.restore(F.col("output"), F.col("form"))).collect()
    expected, forms = [], set()
    for i, text in texts:
        text = text or ""
        code = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(code[k:k + 8], 16) for k in range(0, 32, 8))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            row = ("plain", None, None, text)
        elif h4 % 100 < 20:
            row = ("spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            row = ("psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
        forms.add(row[0])
        expected.append((i, len(text), *row, text))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr) and len(forms) == 3
    assert infilling.fill_in_middle(table.limit(0)).count() == 0


def test_lines_can_be_moved_whole(spark):
    text = "".join(f"line {i}\n" for i in range(50))
    table = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    for row in infilling.fill_in_middle(table, unit="line", plain=0, suffix_first=0).collect():
        assert row["form"] == "psm" and row["output"].count("\n") == 50
        assert row["output"].startswith("<P>" + "".join(text.splitlines(True)[:row["prefix_units"]]) + "<S>")
