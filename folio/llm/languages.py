"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each rotated by its place, into one by multiplication; a
text's vector bundles its n-grams by addition.  Vectors of different n-grams
are nearly orthogonal, so the cosine of a text with a language's bundled
training texts measures how many n-grams they share.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.session import ship_package

SIZE = 512
NONE = "und"
#: Characters of one long text looked at together.
STRETCH = 1_000_000
#: Trigram vectors held at a time.
MOST = 20_000
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

_letters: dict[int, np.ndarray] = {}


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vectors of code points; the same in every process."""
    for code in codes.tolist():
        if code not in _letters:
            _letters[code] = np.random.default_rng(code).integers(0, 2, SIZE, dtype=np.int8) * np.int8(2) - np.int8(1)
    return np.stack([_letters[code] for code in codes.tolist()])


def bind(keys: np.ndarray) -> np.ndarray:
    """The vectors of trigrams; a trigram is three code points in one long."""
    codes, place = np.unique(np.stack([keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF]), return_inverse=True)
    vectors = letter_vectors(codes)
    one, two, three = place.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[one] * np.roll(vectors, 1, axis=1)[two] * vectors[three]


def _bundle(texts: list[str], rows: list[int], total: np.ndarray) -> None:
    """Add the trigrams of each text to its row of ``total``; a blank stands for all between words."""
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    stop = np.cumsum([len(t) + 2 for t in texts])
    present = np.flatnonzero(np.bincount(codes))
    letters = np.zeros(present[-1] + 1, bool)
    letters[present] = [unicodedata.category(chr(c))[0] == "L" for c in present.tolist()]
    letter = letters[codes]
    keep = letter | np.r_[True, letter[:-1]]
    keep[stop[:-1]] = True                                   # each text starts with a blank of its own
    stop = np.cumsum(keep)[stop - 1]
    codes = np.where(letter, codes, 32)[keep]
    keys = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    counted = [np.unique(keys[a:max(a, b - 2)], return_counts=True) for a, b in zip(np.r_[0, stop[:-1]], stop)]
    every = np.unique(np.concatenate([k for k, _ in counted]))
    for at in range(0, len(every), MOST):
        part = every[at:at + MOST]
        table = bind(part).astype(np.float32)
        for row, (own, many) in zip(rows, counted):
            a, b = np.searchsorted(own, part[0]), np.searchsorted(own, part[-1], "right")
            if a < b:
                total[row] += many[a:b].astype(np.float32) @ table[np.searchsorted(part, own[a:b])]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """A vector of length 1 for every text, and of length 0 where it has no letter.

    A text of over a million characters is taken in stretches of that length.
    """
    total = np.zeros((len(texts), SIZE), np.float32)
    held, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), STRETCH):
            part = text[at:at + STRETCH].lower()
            if held and size + len(part) > STRETCH:
                _bundle(held, rows, total)
                held, rows, size = [], [], 0
            # A stretch without a letter would count as two blanks.
            if any(map(str.isalpha, part)):
                held.append(part)
                rows.append(row)
                size += len(part)
    if held:
        _bundle(held, rows, total)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def prototypes(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", *,
               rows_per_language: int = 1000) -> dict[str, np.ndarray]:
    """The bundled vector of every language's training texts.

    About ``rows_per_language`` texts of each language take part, picked by a
    hash of their ids, so reruns agree.  Rows without a language are left out.
    """
    spark = texts.sparkSession
    ship_package(spark)
    known = texts.where(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not sizes:
        return {}
    # Of 2**20 equal ranges of the hash, as many as hold the wanted number of texts.
    ranges = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, -(-rows_per_language * 2**20 // n))])
    turn = F.pmod(F.xxhash64(F.col(id_col)), F.lit(2**20))
    sample = known.where(turn < ranges[F.col(lang_col)]) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for vector, lang in zip(text_vectors(batch["text"].to_pylist()).astype(float), batch["lang"].to_pylist()):
                sums[lang] = sums.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])
    found: dict[str, np.ndarray] = {}
    for r in sample.mapInArrow(run, "lang string, vector array<double>").sort("lang", "vector").toLocalIterator():
        found[r["lang"]] = found.get(r["lang"], 0) + np.array(r["vector"])
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if np.linalg.norm(v)}


def identify(spark: SparkSession, languages: dict[str, np.ndarray], text: Column) -> Column:
    """The most similar language of a text and their cosine, from 0 to 1, as a struct ``(lang, score)``.

    Null texts and texts without a letter give ``und`` and 0, as does every
    text when no language is known.  Of equally similar languages the first by
    name is taken.
    """
    ship_package(spark)
    names, table = list(languages), np.array(list(languages.values())).reshape(-1, SIZE)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            vectors = text_vectors(texts.to_pylist()).astype(float)
            alike = np.c_[np.where(vectors.any(axis=1), -2, 2), vectors @ table.T]
            best = alike.argmax(axis=1)
            score = np.where(best > 0, np.clip(alike.max(axis=1), 0, 1), 0)
            yield pa.StructArray.from_arrays([pa.array([NONE, *names]).take(pa.array(best)), pa.array(score)], RESULT.names)
    return F.arrow_udf(run, RESULT)(text)
