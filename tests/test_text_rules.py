"""The shop's text rules, on hand-made raw strings."""

from pyspark.sql import functions as F

from folio.functions import text as tx


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("v")).first()["v"]


def test_decimal_comma(spark):
    assert one(spark, tx.decimal_comma, "4,5") == 4.5
    assert one(spark, tx.decimal_comma, " 3,9\n") == 3.9
    assert one(spark, tx.decimal_comma, "n/a") is None
    assert one(spark, tx.decimal_comma, None) is None


def test_prices(spark):
    buy = lambda c: tx.price(c, "Купить и скачать за")
    sub = lambda c: tx.price(c, "Взять по абонементу за", subscription=True)
    assert one(spark, buy, "Купить и скачать за 1 299,50 ₽") == 1299.5
    assert one(spark, buy, "Купить и скачать за 368,00 ₽") == 368.0
    assert one(spark, sub, "Читать") == 0.0
    assert one(spark, sub, "Взять по абонементу за 99,00 ₽") == 99.0
    assert one(spark, buy, "Купить и скачать за бесплатно") is None


def test_counts_and_units(spark):
    assert one(spark, tx.grouped_int, "12 345") == 12345
    assert one(spark, tx.plain_int, " 17 ") == 17
    assert one(spark, tx.page_count, "Объем: 320 стр. 5 иллюстраций") == 320
    assert one(spark, tx.page_count, "Объем: стр") is None
    assert one(spark, tx.age_limit, " 16+") == 16
    assert one(spark, tx.file_size, " 12 MB") == 12
    assert one(spark, tx.listing_year, " 05 марта 2020") == 2020


def test_free_text_years_keep_quirks(spark):
    cases = {"2005 г.": 2005, "1985-87": 1987, "1865-1869": 1869, "1998-02": 1902,
             "2005 год": None, "1941-1945 гг.": None, " 1999": 1999}
    for text, want in cases.items():
        assert one(spark, tx.free_text_year, text) == want, text


def test_label_lists(spark):
    genres = lambda c: tx.label_list(c, "Жанр:")
    tags = lambda c: tx.label_list(c, "Теги:")
    assert one(spark, genres, "Жанр: проза, стихиРедактировать") == ["проза", "стихи"]
    assert one(spark, tags, "Теги: Редактировать") == [""]
    assert one(spark, tags, "Теги: a, , bРедактировать") == ["a", "", "b"]
    assert one(spark, genres, None) is None


def test_keys(spark):
    key = lambda c: tx.book_key(c)
    assert one(spark, key, "https://www.bookshop.example/a/\n") == "/a/"
    assert one(spark, key, "  https://www.bookshop.example/b/ \r") == "/b/"
    assert one(spark, key, " https://www.bookshop.example/c/ ") == "/c/"
    assert one(spark, key, "https://m.bookshop.example/d/") == "https://m.bookshop.example/d/"
    assert one(spark, key, "https://www.bookshop.example") is None
    assert one(spark, key, "   ") is None
    # The rule is idempotent.
    assert one(spark, key, "/A/") == "/A/"


def test_strip_agrees_with_python_on_all_white_space(spark):
    import random
    import sys

    spaces = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    alphabet = spaces + list("ab,.-  ") + ["​", "﻿", "Ж"]
    rnd = random.Random(1)
    samples = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(400)]
    samples += spaces
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", tx.strip(F.col("s")).alias("v")).collect()}
    for i, s in enumerate(samples):
        assert got[i] == s.strip(), repr(s)


def _py_int(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def _py_float(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def _py_year(text):
    import re
    s = re.sub("г.", "", text.strip(), flags=re.S).strip()
    return _py_int(s[:2] + s[-2:] if 5 < len(s) < 8 else s[-4:])


def _py_price(text, prefix):
    return _py_float(text.replace(prefix, "").strip().replace(",", ".")[:-2].replace(" ", ""))


def test_rules_match_plain_python_versions(spark):
    import random

    # Made-up fragments in the shape of the shop's printed values.
    rnd = random.Random(3)
    pieces = ["19", "20", "05", "87", "-", " ", "г", ".", "гг.", "год", "1", "2", "3", ",", " ",
              "₽", "Купить и скачать за ", "x", "+", "MB", "\n"]
    samples = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 7))) for _ in range(600)]
    samples += ["2005 г.", "1985-87", "1865-1869", "1998-02", "2005 год", "1941-1945 гг.",
                "Купить и скачать за 1 299,50 ₽", "12 345", "4,5", " 16+", "12 MB"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    buy = "Купить и скачать за"
    got = {r["i"]: r for r in df.select(
        "i", tx.free_text_year("s").alias("year"), tx.price("s", buy).alias("price"),
        tx.grouped_int("s").alias("votes"), tx.decimal_comma("s").alias("rating")).collect()}
    for i, s in enumerate(samples):
        r = got[i]
        assert r["year"] == _py_year(s), repr(s)
        assert r["price"] == _py_price(s, buy), repr(s)
        assert r["votes"] == _py_int(s.replace(" ", "")), repr(s)
        assert r["rating"] == _py_float(s.strip().replace(",", ".")), repr(s)


def test_list_and_unit_rules_match_plain_python_versions(spark):
    import random
    import re

    # Made-up fragments in the shape of the shop's detail texts.
    rnd = random.Random(8)
    pieces = ["Жанр:", " ", ",", "проза", "стихи", "Редактировать", "Объем:", " 320 ", "стр",
              ".", "16", "+", "12", " MB", "2020", "марта", "\n", " "]
    samples = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8))) for _ in range(600)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    got = {r["i"]: r for r in df.select(
        "i", tx.label_list("s", "Жанр:").alias("genres"), tx.page_count("s").alias("volume"),
        tx.age_limit("s").alias("age"), tx.file_size("s").alias("weight"),
        tx.listing_year("s").alias("year")).collect()}

    def py_list(text):
        parts = [p.strip() for p in text.replace("Жанр:", "").split(",")]
        parts[-1] = parts[-1].replace("Редактировать", "")
        return parts

    def py_volume(text):
        m = re.search("Объем:(.+?)стр", text, re.S)
        return _py_int(m.group(1).strip()) if m else None

    for i, s in enumerate(samples):
        r = got[i]
        assert r["genres"] == py_list(s), repr(s)
        assert r["volume"] == py_volume(s), repr(s)
        assert r["age"] == _py_int(s.replace("+", "").strip()), repr(s)
        assert r["weight"] == _py_int(s.strip()[:-3].strip()), repr(s)
        assert r["year"] == _py_int(s.strip()[-4:]), repr(s)
