"""Repeated passages across documents, found from difference-cover anchors.

A passage repeats when ``size`` consecutive words of one text also start
earlier: in a text with a smaller id, or further up in the same text.  Hashing
every window of every text would shuffle the corpus several times over, so:

1. Short anchor windows are hashed only at positions whose remainder modulo
   the period lies in a difference cover.  Whatever the two positions of a
   repeated passage are, some offset below the period puts both on the cover,
   so the two occurrences share an aligned anchor.
2. The anchors that occur more than once are marked in a bitmap of fixed size.
3. Only windows that hold a marked anchor are extended to the full ``size``
   words, hashed and compared exactly; a false mark costs time, not accuracy.

Both comparisons first settle repeats inside a batch, so a passage that a third
of all documents share reaches a shuffle once a batch, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.wordblocks import mix, span_hashes, window_hashes, word_blocks, word_hashes
from folio.session import ship_package, spread

#: Every difference modulo 13 is the difference of two of these remainders.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Size of the bitmap of repeated anchors: 2**28 bits are 32 MB, whatever the input.
FILTER_BITS = 28
#: Fewest groups, as a power of two, that anchors and windows are dealt into.
GROUP_BITS = 10


def _anchors(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hash at every word, and where anchors stand: on the cover, inside their text."""
    width = size - PERIOD + 1
    hashes = np.zeros(len(words), np.uint64)
    found = window_hashes(words, width)
    hashes[:len(found)] = found
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words))
    return hashes, np.isin((place - first[row]) % PERIOD, COVER) & (place + width <= first[row + 1])


def _anchor_batches(size: int, slice_bits: int):
    """Distinct anchors of each batch by slice of the bitmap: those found once, and more often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for block in word_blocks(batch.column("text")):
                hashes, on_cover = _anchors(word_hashes(block), block.first, size)
                found.append(hashes[on_cover])
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            if not len(hashes):
                continue
            slices = (hashes >> np.uint64(64 - slice_bits)).astype(np.int32)
            cut = np.flatnonzero(slices[1:] != slices[:-1]) + 1
            once, more = [], []
            for part, many in zip(np.split(hashes, cut), np.split(counts > 1, cut)):
                once.append(part[~many].tobytes())
                more.append(part[many].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices[np.r_[0, cut]]), pa.array(once, pa.binary()), pa.array(more, pa.binary())],
                ["slice", "once", "more"])
    return run


def _slice_bitmap(slice_bits: int):
    """The bitmap slice of the anchors that occur more than once."""
    def run(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(np.frombuffer(b"".join(table["once"].to_pylist()), np.uint64), return_counts=True)
        again = np.concatenate([hashes[counts > 1], np.frombuffer(b"".join(table["more"].to_pylist()), np.uint64)])
        bits = np.zeros(1 << FILTER_BITS - slice_bits, bool)
        bits[((again << np.uint64(slice_bits)) >> np.uint64(64 - FILTER_BITS + slice_bits)).astype(np.int64)] = True
        return pa.table({"slice": table["slice"][:1],
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})
    return run


def repeated_anchors(docs: DataFrame, size: int, groups: int) -> bytes:
    """Bitmap of the anchors of ``docs(text)`` that occur more than once.

    An anchor that two batches hold once each is found where its slice is
    gathered; the driver receives ``2**FILTER_BITS`` bits at any input size.
    """
    slice_bits = min(groups.bit_length() - 1, FILTER_BITS - 3)
    found = docs.select("text").mapInArrow(_anchor_batches(size, slice_bits), "slice int, once binary, more binary")
    bitmap = np.zeros((1 << slice_bits, 1 << FILTER_BITS - slice_bits - 3), np.uint8)
    for row in found.groupBy("slice").applyInArrow(_slice_bitmap(slice_bits), "slice int, bits binary").toLocalIterator():
        bitmap[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.tobytes()


def _runs(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, first, last) of runs of consecutive places; the input is sorted."""
    if not len(doc):
        return doc, place, place
    new = np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)]
    start = np.flatnonzero(new)
    return doc[start], place[start], place[np.r_[start[1:], len(doc)] - 1]


WINDOWS = "bucket long, hashes binary, docs binary, places binary"


def _window_batches(size: int, marked, buckets: int):
    """Windows that may repeat, dealt into buckets by content, and repeats settled in the batch.

    A window's bucket comes from the smallest anchor-sized hash in it, which
    neighbouring windows share, so most of a passage goes to one bucket.
    Settled repeats get a negative bucket and no hashes.
    """
    width = size - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(marked.value, np.uint8)
        for number, batch in enumerate(batches):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            parts = []
            for block in word_blocks(batch.column("text")):
                words, first = word_hashes(block), block.first
                hashes, on_cover = _anchors(words, first, size)
                bit = hashes >> np.uint64(64 - FILTER_BITS)
                hit = on_cover & ((bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                place = np.arange(len(words))
                hits = np.r_[0, np.cumsum(hit)]
                fits = place + size <= first[row + 1]
                at = np.flatnonzero(fits)
                at = at[hits[at + PERIOD] > hits[at]]
                if not len(at):
                    continue
                low = hashes.copy()
                for step in (1, 2, 4, 5):  # then low covers 1 + 1 + 2 + 4 + 5 = 13 hashes
                    low[:-step] = np.minimum(low[:-step], low[step:])
                parts.append((span_hashes(words, at, at + size), ids[row[at] + block.top], at - first[row[at]], mix(low[at])))
            if not parts:
                continue
            window, doc, place, low = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((place, doc, window))
            window, doc, place, low = window[order], doc[order], place[order], low[order]
            new = np.r_[True, window[1:] != window[:-1]]
            top = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            # Equal ids stand for one text given twice: its words have no earlier start in the copy.
            settled = (doc != doc[top]) | (place != place[top])
            rows = []
            if settled.any():
                order = np.lexsort((place[settled], doc[settled]))
                doc_, from_, to_ = _runs(doc[settled][order], place[settled][order])
                rows.append((-1 - (int(low[0]) + number) % (1 << 40), None, doc_.tobytes(), np.c_[from_, to_].tobytes()))
            window, doc, place, bucket = (x[new] for x in (window, doc, place, (low % np.uint64(buckets)).astype(np.int64)))
            order = np.lexsort((place, doc, bucket))
            window, doc, place, bucket = (x[order] for x in (window, doc, place, bucket))
            cut = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
            rows += [(int(bucket[a]), window[a:b].tobytes(), doc[a:b].tobytes(), place[a:b].astype(np.int32).tobytes())
                     for a, b in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["bucket", "hashes", "docs", "places"])
    return run


COVERED = "id long, first long, last long"


def _later(table: pa.Table) -> pa.Table:
    """Runs of window starts whose words also start earlier."""
    join = lambda name, kind: np.frombuffer(b"".join(x or b"" for x in table[name].to_pylist()), kind)
    doc = join("docs", np.int64)
    if table["bucket"][0].as_py() < 0:
        runs = join("places", np.int64).reshape(-1, 2)
        return pa.table({"id": doc, "first": runs[:, 0], "last": runs[:, 1]})
    window, place = join("hashes", np.uint64), join("places", np.int32).astype(np.int64)
    order = np.lexsort((place, doc, window))
    window, doc, place = window[order], doc[order], place[order]
    new = np.r_[True, window[1:] != window[:-1]]
    top = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc != doc[top]) | (place != place[top])
    order = np.lexsort((place[later], doc[later]))
    doc, first, last = _runs(doc[later][order], place[later][order])
    return pa.table({"id": doc, "first": first, "last": last})


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, size: int = 20) -> DataFrame:
    """``(id, first, last)``: runs of word positions where a repeated window of ``size`` words starts.

    Positions count words from 0.  A window repeats when its words also start
    in a text with a smaller id or earlier in the same text.  Texts without
    an id have no place in that order and take no part.
    """
    if size < PERIOD:
        raise ValueError(f"size must be at least {PERIOD}")
    spark = docs.sparkSession
    ship_package(spark)
    texts = spread(docs.where(F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    # So many groups that each gathers a fraction of what an input split holds.
    groups = max(1 << GROUP_BITS, 4 * texts.rdd.getNumPartitions())
    marked = spark.sparkContext.broadcast(repeated_anchors(texts, size, groups))
    windows = texts.mapInArrow(_window_batches(size, marked, groups), WINDOWS)
    return windows.groupBy("bucket").applyInArrow(_later, COVERED)


CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                    T.StructField("n_removed", T.LongType())])


def _cut(text: Column, runs: Column, size: int) -> Column:
    """The text without the words that repeated windows cover, and how many there were and went."""

    def run(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for block in word_blocks(texts):
            counts = block.counts
            for k, n in enumerate(counts.tolist()):
                gone = runs[block.top + k].as_py() or ()
                a, b = int(block.first[k]), int(block.first[k + 1])
                drop = np.zeros(n + 1, np.int64)
                for r in gone:
                    drop[r["first"]] += 1
                    drop[min(n, r["last"] + size)] -= 1
                drop = np.cumsum(drop[:n]) > 0
                if drop.any():
                    data = block.data
                    words = [data[s:e].tobytes() for s, e in zip(block.start[a:b][~drop], block.end[a:b][~drop])]
                    kept.append(b" ".join(words))
                else:
                    kept.append(block.data[block.start[a]:block.end[b - 1]].tobytes() if n else b"")
                n_words.append(n)
                n_removed.append(int(drop.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            CUT.names)
    return F.arrow_udf(run, CUT)(text, runs)


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, size: int = 20) -> DataFrame:
    """``(id, kept_text, n_words, n_removed)``: every text without its repeated passages.

    Each word covered by a repeated window (see ``repeated_windows``) goes;
    the remaining words are joined by one blank.  Windows are judged on the
    input, not on what is left.  Null and blank texts give an empty text and
    zeros.  A row given twice is one text and is cut alike both times; a row
    without an id stays whole.  An empty table gives an empty result.
    """
    covered = repeated_windows(docs, id_col, text_col, size=size) \
        .groupBy(F.col("id").alias("_at")).agg(F.collect_list(F.struct("first", "last")).alias("_runs"))
    return (docs.select(id_col, text_col).join(covered, F.col(id_col) == F.col("_at"), "left")
            .select(F.col(id_col), _cut(F.col(text_col), F.col("_runs"), size).alias("_cut"))
            .select(id_col, F.col("_cut.text").alias("kept_text"), "_cut.n_words", "_cut.n_removed"))
