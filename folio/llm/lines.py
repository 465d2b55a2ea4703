"""Fuzzy line deduplication: one occurrence stays of every group of similar lines.

Lines are compared by their letters and digits in lower case.  Equal lines
meet by hash; different ones when they share a search key and their edit
similarity is high enough.  Each key joins a MinHash value of a line's first
half with one of its second half.  Similar lines agree in both halves, while
lines that only share a passage, however frequent, rarely do, so they are not
compared.  Lines too short for such sketches also get hashes of their beginning
and end: if only one stretch changed, what is left before or after it is long
enough for one of them to agree.  In lines so short that only one letter may
differ, each key leaves out one letter.  No key depends on how many other lines
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from folio.llm.components import connected
from folio.llm.tables import free_name, sent_whole, stored
from folio.llm.wordblocks import BASE, BYTE_VALUES, INVERSE, byte_blocks, give_back, mix, powers, span_hashes
from folio.session import ship_package, spread

#: Bytes of a feature of the sketches, and values in the sketch of each half of a line.
FEATURE, SKETCH = 10, 16
#: Lines of more bytes are found by their sketches alone.
MOST_BY_ENDS = 120
#: Bytes of text that are hashed at a time, so that the work stays in the processor's cache.
BLOCK = 250_000
LINES = "id long, own long, line int, hash long"
#: Pairs that are dealt anew before they are judged, so that a small table keeps all cores busy.
FEW_PAIRS = 200_000
#: Search keys are shuffled in this many turns, each with its share of the sketches.
TURNS = 2
#: 64-bit words of the table that tells whether a line's text may be wanted (16 MB).
MARK_WORDS = 1 << 21
#: Marks beyond ASCII, which are no part of what is compared.
OTHER_MARKS = r"[^\p{L}\p{N}\x00-\x7F]+"

_compared = np.zeros(256, bool)
_compared[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_orders = np.random.default_rng(11).integers(0, 2**31, SKETCH).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def end_keys(text: np.ndarray, start: np.ndarray, end: np.ndarray, similarity: float) -> list[np.ndarray]:
    """Hashes of two beginnings and two ends of every line text[start:end].

    If one changed stretch leaves ``similarity`` of the longer line, half of
    that is left on one side of it.  Lengths come from a series that grows by
    1 / ``similarity``; a line takes the last two up to that half, so two lines
    whose lengths are similar enough have one in common.
    """
    values, size, step = BYTE_VALUES[text], end - start, 1 / min(similarity, 0.99)
    last = np.floor(np.log(np.maximum(size * similarity / 2, 1)) / np.log(step) + 1e-9)
    out = []
    for k in (last, last - 1):
        length = np.minimum(np.maximum(step ** k + 1e-6, 1).astype(np.int64), size)
        out += [span_hashes(values, start, start + length), mix(span_hashes(values, end - length, end))]
    return out


def sketch_keys(text: np.ndarray, start: np.ndarray, end: np.ndarray, own: np.ndarray, orders: np.ndarray = _orders) -> list[np.ndarray]:
    """MinHash values of every line's two halves, one of each to a key; ``own`` for lines with less than two features."""
    padded = np.r_[text, np.zeros(FEATURE, np.uint8)]
    first, second = (np.ndarray(len(text) + 1, "<u8", padded, offset=k, strides=(1,)) for k in (0, FEATURE - 8))
    features = first * np.uint64(BASE)
    features = ((features ^ (features >> np.uint64(32))) + second) * np.uint64(0xBF58476D1CE4E5B9)
    features = (features >> np.uint64(32)).astype(np.uint32)
    # Features that would reach into the next line are cut off.
    last = np.maximum(end - FEATURE + 1, start + 1)
    cuts = np.stack([start, (start + last) // 2, last], axis=1).ravel()
    out = []
    for order in orders:
        least = np.minimum.reduceat(features * order, cuts).astype(np.uint64)
        out.append(np.where(end - start <= FEATURE, own, mix(least[::3] << np.uint64(32) | least[1::3])))
    return out


def letter_keys(text: np.ndarray, start: np.ndarray, end: np.ndarray, most: int) -> list[np.ndarray]:
    """Hashes of every line without its first, second, ... letter, up to ``most`` of them; 0 past its end."""
    values = BYTE_VALUES[text]
    total = np.r_[np.uint64(0), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)]
    back, out = powers(INVERSE, len(values) + 1)[start], []
    for k in range(most):
        at = np.minimum(start + k, end - 1)
        left = (total[at] - total[start] + (total[end] - total[at + 1]) * np.uint64(INVERSE)) * back
        out.append(np.where(start + k < end, mix(left + (end - start - 1).astype(np.uint64)), 0))
    return out


def _lines_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(text, start, end, hash, place of the document in the batch, number) of the lines that have a letter or digit."""
    for top, data, offsets in byte_blocks(batch.column("text"), BLOCK):
        feeds = np.flatnonzero(data == 10)
        cut = np.unique(np.concatenate([offsets, feeds + 1]))
        kept = _compared[data]
        place = np.r_[0, np.cumsum(kept)][cut]
        begin = cut[:-1][np.diff(place) > 0]
        start, end = place[:-1][np.diff(place) > 0], place[1:][np.diff(place) > 0]
        if len(start):
            text = data[kept]
            doc = np.searchsorted(offsets, begin, "right") - 1
            yield (text, start, end, span_hashes(BYTE_VALUES[text], start, end), doc + top,
                   (np.searchsorted(feeds, begin) - np.searchsorted(feeds, offsets[doc])).astype(np.int32))


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every line."""
    for batch in batches:
        give_back()
        for _, _, _, hashes, docs, numbers in _lines_of(batch):
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(docs)), batch.column("own").take(pa.array(docs)),
                                              pa.array(numbers), pa.array(hashes.view(np.int64))], ["id", "own", "line", "hash"])


def _key_batches(batches: Iterator[pa.RecordBatch], similarity: float, turn: int | None = None) -> Iterator[pa.RecordBatch]:
    """Every search key of every different line of a batch, with the line's hash and number of letters.

    With ``turn``, only that turn's keys.  Keys of different sketches never
    meet, so these are dealt over the turns; all others come in the first one.
    """
    orders = _orders if turn is None else _orders[turn::TURNS]
    for batch in batches:
        give_back()
        seen = np.zeros(0, np.uint64)
        for text, start, end, own, _, _ in _lines_of(batch):
            _, first = np.unique(own, return_index=True)
            first = first[~np.isin(own[first], seen, assume_unique=True)]
            seen = np.r_[seen, own[first]]
            start, end, own = start[first], end[first], own[first]
            letters = np.r_[0, np.cumsum((text & 0xC0) != 0x80)]
            letters = letters[end] - letters[start]
            changes = ((1 - similarity) * (end - start) + 1e-6).astype(np.int64)
            found = []
            if (long := changes > 1).any():
                a, b, c, n = start[long], end[long], own[long], letters[long]
                found += [(key, c, n) for key in sketch_keys(text, a, b, c, orders)]
            if not turn and (middle := long & (end - start <= MOST_BY_ENDS)).any():
                a, b, c, n = start[middle], end[middle], own[middle], letters[middle]
                found += [(key, c, n) for key in end_keys(text, a, b, similarity)]
            if not turn and (short := changes == 1).any():
                a, b, c, n = start[short], end[short], own[short], letters[short]
                found += [(key[key > 0], c[key > 0], n[key > 0]) for key in [c, *letter_keys(text, a, b, int((b - a).max()))]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["key", "hash", "size"])


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two texts is at most ``most``.

    Hyyrö's bit-parallel method: an integer holds how a whole column of the
    distance table rises and falls.  It stops once the columns left cannot
    bring the distance down far enough.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    same = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if max(len(a), len(b)) <= most or not a or not b:
        return max(len(a), len(b)) <= most
    places: dict[str, int] = {}
    for k, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << k
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = every, 0, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(letter, 0)
        level = (((equal & up) + up) ^ up) | equal
        right_up, right_down = down | (every & ~(level | up)), up & level
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        if distance - left > most:
            return False
        right_up, across = right_up << 1 | 1, equal | down
        up, down = (right_down << 1 | ~(across | right_up)) & every, right_up & across & every
    return distance <= most


def _similar_pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose edit distance is at most ``1 - similarity`` of the longer text's length."""
    for batch in batches:
        near = [within(a, b, int((1 - similarity) * max(len(a), len(b)) + 1e-6))
                for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())]
        yield batch.select(["hash", "hash_b"]).filter(pa.array(near, pa.bool_()))


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit for every line hash in ``wanted``, at a place that few other hashes share."""
    found = wanted.groupBy((F.shiftrightunsigned("hash", 6) % MARK_WORDS).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits")).toArrow()
    marks = np.zeros(MARK_WORDS, np.uint64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _text_batches(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Hash and text of every different line of a batch that ``marks`` has a bit for."""
    for batch in batches:
        give_back()
        for text, start, end, hashes, _, _ in _lines_of(batch):
            own, first = np.unique(hashes, return_index=True)
            held = marks[(own >> np.uint64(6)) % np.uint64(MARK_WORDS)] >> (own & np.uint64(63)) & np.uint64(1) > 0
            own, first = own[held], first[held]
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(
                [text[a:b].tobytes().decode() for a, b in zip(start[first].tolist(), end[first].tolist())], pa.string())], ["hash", "text"])


def _line_texts(wanted: DataFrame, lower: DataFrame) -> DataFrame:
    """``(hash, text)`` of the lines in ``wanted``, each once.

    Lines that are not wanted are nearly all left out where they are read, so
    the corpus is not shuffled however many lines are wanted.
    """
    wanted = stored(wanted.select("hash").distinct(), "wanted-lines")
    marks = lower.sparkSession.sparkContext.broadcast(_marks(wanted))
    return stored(lower.mapInArrow(lambda batches: _text_batches(batches, marks.value), "hash long, text string")
                  .join(wanted, "hash", "left_semi").dropDuplicates(["hash"]), "line-texts")


def _links(pairs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(hash, hash_b)`` whose texts in ``found`` are similar enough."""
    pairs = stored(pairs.select("hash", "hash_b").distinct(), "line-pairs")
    texts = pairs.join(found.withColumnRenamed("text", "text_a"), "hash") \
        .join(found.select(F.col("hash").alias("hash_b"), F.col("text").alias("text_b")), "hash_b")
    if pairs.count() <= FEW_PAIRS:
        texts = texts.repartition(4 * pairs.sparkSession.sparkContext.defaultParallelism)
    return stored(texts.mapInArrow(lambda batches: _similar_pairs(batches, similarity), "hash long, hash_b long"), "line-links")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, similarity: float = 0.8) -> DataFrame:
    """``(id, own, line)`` of every line that goes: all but the first occurrence of a group of similar lines.

    Lines count from 0; the first occurrence has the smallest id, then the
    smallest number.  ``own`` is the XXH64 hash of the text, which tells
    different texts under one id apart.  Two lines are linked if their edit similarity is at least
    ``similarity`` and they share a search key; a group is what links reach.
    A pair of long lines can be missed, the more likely the more places differ.
    Up to ``MOST_BY_ENDS`` bytes, lines that differ in one stretch always share a key.
    Lines so short that one letter may differ at most (5 to 9 letters at 0.8)
    are linked among themselves, and never missed.

    Thousands of variants of one line would make a link for every pair.  So the
    lines of a key are first held against one of them, and then every pair is
    judged that this leaves in different groups.  Lines without a letter or
    digit and texts without an id take no part.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("own"), F.col(text_col).alias("text"))
    plain = F.when(F.length("text") == F.octet_length("text"), F.col("text")).otherwise(F.regexp_replace("text", OTHER_MARKS, ""))
    lower = spread(texts.withColumn("text", F.lower(plain)))
    lines = stored(lower.mapInArrow(_line_batches, LINES), "lines")
    distinct = stored(lines.groupBy("hash").agg(F.min(F.struct("id", "own", "line")).alias("first"), (F.count("*") > 1).alias("repeated")),
                      "distinct-lines")

    # Keys that only one line has go after a single shuffle of keys and hashes.
    key = Window.partitionBy("key")
    turns = []
    for turn in range(TURNS):
        keyed = lower.mapInArrow(lambda batches, turn=turn: _key_batches(batches, similarity, turn), "key long, hash long, size long")
        turns.append(stored(keyed.select("key", "hash", "size", F.lag("hash").over(key.orderBy("hash")).alias("before"),
                                         F.min(F.struct("hash", "size")).over(key).alias("head"), F.max("hash").over(key).alias("last"))
                            .where("head.hash != last and (before is null or before != hash)")
                            .select("key", "hash", "size", F.col("head.hash").alias("head"), F.col("head.size").alias("head_size")), "key-members"))
    members = reduce(DataFrame.union, turns)
    # Lines whose lengths alone rule out the similarity are never compared.
    alike = lambda a, b: F.abs(F.col(a) - F.col(b)) <= (1 - similarity) * F.greatest(a, b) + 1e-6
    found = _line_texts(members, lower)
    links = _links(members.where((F.col("hash") != F.col("head")) & alike("size", "head_size")).withColumnRenamed("head", "hash_b"), found, similarity)
    groups = stored(connected(links, "hash", "hash_b"), "head-groups")

    # Of two lines in different groups, one at least is outside the group of their key's head.
    tops = groups.select(F.col("node").alias("head"), F.col("component").alias("top"))
    placed = stored(members.join(groups, F.col("hash") == F.col("node"), "left").join(tops, "head", "left")
                    .select("key", "hash", "size", F.coalesce("component", "hash").alias("group"), F.coalesce("top", "head").alias("top")), "placed-lines")
    others = placed.select("key", F.col("hash").alias("hash_b"), F.col("group").alias("group_b"), F.col("size").alias("size_b"))
    left = placed.where("group != top").join(others, "key") \
        .where(((F.col("group_b") == F.col("top")) | (F.col("group") < F.col("group_b"))) & alike("size", "size_b")) \
        .select(F.least("hash", "hash_b").alias("hash"), F.greatest("hash", "hash_b").alias("hash_b"))
    labels = connected(links.union(_links(left, found, similarity)), "hash", "hash_b")

    grouped = distinct.join(labels, F.col("hash") == F.col("node"), "left").where(F.col("repeated") | F.col("node").isNotNull()) \
        .select("hash", F.coalesce("component", "hash").alias("component"), "first")
    first = sent_whole(stored(grouped.groupBy("component").agg(F.min("first").alias("first")), "first-lines"))
    stays = stored(grouped.drop("first").join(first, "component").select("hash", "first"), "kept-lines")
    return lines.join(stays, "hash").where(F.struct("id", "own", "line") != F.col("first")).select("id", "own", "line")


def _without(text: Column, lines: Column) -> Column:
    def run(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts.to_pylist(), gone.to_pylist()):
            drop = set(numbers or ())
            out.append(None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in drop))
        return pa.array(out, pa.string())
    return F.arrow_udf(run, T.StringType())(text, lines)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, similarity: float = 0.8,
                        removed_col: str | None = None) -> DataFrame:
    """``docs`` without repeated lines in its texts (see ``repeated_lines``).

    All rows and columns stay; a text whose lines all repeat becomes empty, and
    a null text stays null.  ``removed_col`` names a column to add with the
    number of lines that went.  A row given twice is one text and is cut alike
    both times.
    """
    at, gone = free_name(docs, "_at"), free_name(docs, "_gone")
    removed = repeated_lines(docs, id_col, text_col, similarity=similarity).distinct() \
        .groupBy(F.struct("id", "own").alias(at)).agg(F.collect_list("line").alias(gone))
    cut = F.when(F.col(gone).isNull(), F.col(text_col)) \
        .otherwise(_without(F.when(F.col(gone).isNotNull(), F.col(text_col)), F.col(gone)))
    columns = [cut.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.size(gone), F.lit(0)).alias(removed_col))
    return docs.join(removed, F.struct(F.col(id_col).cast("long"), F.xxhash64(text_col)) == F.col(at), "left").select(*columns)
