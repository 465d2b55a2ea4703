"""Fill-in-the-middle texts: a stretch moves to the end, so that a model learns to fill gaps.

A text can be cut after every unit (code point, word or line).  The byte
offsets where units end are kept in the manner of Roaring bitmaps: containers
of 65,536 offsets, each a list, a bitmap or a table of runs, whichever is
smallest, with the number of offsets before it.  To find the end of unit k, a
search over these numbers picks the container, and a search inside it the
offset.  Plain ASCII text is a run, so even very long texts need little memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.wordblocks import SPACE, text_bytes
from folio.session import ship_package

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Offsets:
    """Offsets below 65,536 in the smallest of three forms."""

    def __init__(self, held: np.ndarray) -> None:
        """``held`` tells of every offset whether it belongs to the set."""
        self.count = int(np.count_nonzero(held))
        edges = np.flatnonzero(held[1:] != held[:-1]) + 1
        edges = np.concatenate([[0] if held[0] else [], edges, [len(held)] if held[-1] else []]).astype(np.int64)
        sizes = {"run": 2 * len(edges), "list": 2 * self.count, "bitmap": SPAN // 8}
        self.form = min(sizes, key=sizes.get)
        if self.form == "run":
            self.start = edges[::2]
            self.before = np.cumsum(edges[1::2] - self.start) - (edges[1::2] - self.start)
        elif self.form == "list":
            self.places = np.flatnonzero(held).astype(np.uint16)
        else:
            bits = np.packbits(held, bitorder="little")
            self.words = np.r_[bits, np.zeros(-len(bits) % 8, np.uint8)].view(np.uint64)
            counts = np.bitwise_count(self.words).astype(np.int64)
            self.before = np.cumsum(counts) - counts

    def select(self, k: int) -> int:
        """The offset that has ``k`` others before it."""
        if self.form == "list":
            return int(self.places[k])
        at = int(np.searchsorted(self.before, k, "right")) - 1
        k -= int(self.before[at])
        if self.form == "run":
            return int(self.start[at]) + k
        word = int(self.words[at])
        for _ in range(k):
            word &= word - 1
        return 64 * at + (word & -word).bit_length() - 1


class Boundaries:
    """Byte offsets where a text can be cut: its start, and the end of every unit."""

    def __init__(self, data: np.ndarray, unit: str = "character") -> None:
        self.containers = [Offsets(self._held(data, at, unit)) for at in range(0, len(data) + 1, SPAN)]
        counts = np.array([c.count for c in self.containers])
        self.before = np.cumsum(counts) - counts
        self.units = int(counts.sum()) - 1

    @staticmethod
    def _held(data: np.ndarray, at: int, unit: str) -> np.ndarray:
        inside = data[at:at + SPAN]
        if unit == "character":
            held = (inside & 0xC0) != 0x80
        else:
            before = np.r_[data[at - 1:at] if at else np.zeros(1, np.uint8), inside[:-1]][:len(inside)]
            held = before == 10 if unit == "line" else SPACE[inside] & ~SPACE[before]
            if not at:
                held[:1] = True
        return np.r_[held, True] if at + SPAN > len(data) else held

    def end(self, unit: int) -> int:
        """The byte offset after so many units."""
        at = int(np.searchsorted(self.before, unit, "right")) - 1
        return at * SPAN + self.containers[at].select(unit - int(self.before[at]))


CUTS = T.StructType([T.StructField(c, T.LongType()) for c in ("units", "first", "second", "first_byte", "second_byte")])


def cuts(spark: SparkSession, text: Column, one: Column, other: Column, unit: str = "character") -> Column:
    """Two places to cut a text, from two whole numbers, as a struct.

    ``units`` is the number of units; each number's remainder modulo (units +
    1) is a place.  ``first`` is the smaller and ``second`` the larger, in
    units, and ``first_byte`` and ``second_byte`` are the same in bytes.  Null
    counts as an empty text.
    """
    if unit not in ("character", "word", "line"):
        raise ValueError(f"unknown unit {unit!r}")
    ship_package(spark)

    def run(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), 5), np.int64)
        for k, (a, b, one, other) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), ones.to_pylist(), others.to_pylist())):
            held = Boundaries(data[a:b], unit)
            first, second = sorted((one % (held.units + 1), other % (held.units + 1)))
            out[k] = held.units, first, second, held.end(first), held.end(second)
        return pa.StructArray.from_arrays([pa.array(c) for c in out.T.copy()], CUTS.names)
    return F.arrow_udf(run, CUTS)(text, one, other)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, seed: int = 1, plain: int = 10,
                   suffix_first: int = 20, unit: str = "character") -> DataFrame:
    """``(id, units, form, prefix_units, middle_units, output)`` of every text.

    ``form`` is ``plain`` for ``plain`` of a hundred texts, which stay as they
    are, ``spm`` for ``suffix_first`` of a hundred others, where the suffix
    comes first, and ``psm`` for the rest.  Empty texts and texts that contain
    a marker are plain.  Everything is drawn from the seed and the id, so
    reruns agree and rows with one id are cut alike; a null id counts as empty.
    Null texts count as empty.
    """
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(code, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.select(F.col(id_col), text.alias("_text"), cuts(docs.sparkSession, text, draw[0], draw[1], unit).alias("_cut"),
                      *[d.alias(f"_draw{k}") for k, d in enumerate(draw[2:])])
    whole = (F.col("_cut.units") == 0) | (F.col("_draw0") % 100 >= 100 - plain)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        whole = whole | F.col("_text").contains(marker)
    cut = cut.withColumn("form", F.when(whole, "plain").when(F.col("_draw1") % 100 < suffix_first, "spm").otherwise("psm"))
    raw, first, second = F.col("_text").cast("binary"), F.col("_cut.first_byte").cast("int"), F.col("_cut.second_byte").cast("int")
    prefix, middle = F.substring(raw, F.lit(1), first), F.substring(raw, first + 1, second - first)
    suffix = F.substring(raw, second + 1, F.octet_length("_text") - second)
    marked = lambda *parts: F.concat(*[p if isinstance(p, Column) else F.lit(p).cast("binary") for p in parts]).cast("string")
    output = F.when(F.col("form") == "plain", F.col("_text")) \
        .when(F.col("form") == "psm", marked(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)) \
        .otherwise(marked(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    moved = lambda c: F.when(F.col("form") != "plain", c)
    return cut.select(id_col, F.col("_cut.units").alias("units"), "form", moved(F.col("_cut.first")).alias("prefix_units"),
                      moved(F.col("_cut.second") - F.col("_cut.first")).alias("middle_units"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    second, third = (F.when(form == "psm", F.locate(a, output)).otherwise(F.locate(b, output)) for a, b in ((SUFFIX, PREFIX), (MIDDLE, MIDDLE)))
    one = F.substring(output, F.lit(4), second - 4)
    two = F.substring(output, second + 3, third - second - 3)
    middle = F.substring(output, third + 3, F.length(output))
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
