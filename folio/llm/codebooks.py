"""Vectors compressed to a few code bytes, with codebooks learned by ball k-means.

A vector is cut into parts, and each part is replaced by the nearest entry of
its position's codebook.  Codebooks are learned in rounds.  The members of an
entry lie in a ball around it; an entry can only take one of them over if it is
within twice the ball's radius, so only such neighbours count.  Members so near
their entry that no neighbour can win are the ball's stable core and are
skipped.  The others lie in rings, by how many neighbours are within twice
their own distance, and are compared with those only.

All values are whole numbers, so results are exact and don't depend on how the
rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.session import ship_package

#: Rings of a ball end after so many entries.
RINGS = (1, 4, 16, 64, 256)


class Codebook(NamedTuple):
    """The entries of one part position, and for each its neighbours by distance."""

    entries: np.ndarray         # entry x component
    order: np.ndarray           # for each entry all entries, nearest first
    between: np.ndarray         # their squared distances, in that order

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        between = ((entries[:, None].astype(float) - entries[None]) ** 2).sum(2)
        order = np.argsort(between, axis=1, kind="stable")
        return cls(entries, order, np.take_along_axis(between, order, 1))


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry, exact."""
    if 4 * max(np.abs(parts).max(), np.abs(entries).max(), 1).astype(float) ** 2 * parts.shape[1] < 2.0 ** 53:
        parts, entries = parts.astype(float), entries.astype(float)     # exact, and faster
    return (parts ** 2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(1)


def assign(parts: np.ndarray, own: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part (of equally near ones the first), and its squared distance.

    ``own`` has the entry that each part belongs to so far; any will do.
    """
    away = ((parts - book.entries[own]) ** 2).sum(1)
    best, least = own.copy(), away.copy()
    members = np.argsort(own, kind="stable")
    for group in np.split(members, np.flatnonzero(np.diff(own[members])) + 1) if len(own) else ():
        entry = own[group[0]]
        # |x - b| <= |x - a| needs |a - b| <= 2 |x - a|; a float's rounding may add an entry, never lose one.
        reach = np.nextafter(4.0 * away[group], np.inf)
        if np.searchsorted(book.between[entry], reach.max(), "right") <= 1:
            continue                                                    # the ball has no neighbour
        ring = np.searchsorted(book.between[entry], reach, "right")
        low = 1
        for high in (*(r for r in RINGS[1:] if r < len(book.entries)), len(book.entries)):
            inside = group[(ring > low) & (ring <= high)]
            low = high
            if len(inside):
                near = np.sort(book.order[entry, :high])
                found = _squared(parts[inside], book.entries[near])
                place = found.argmin(1)
                best[inside], least[inside] = near[place], found[np.arange(len(inside)), place]
    return best, least


def _assigner(books: list[np.ndarray]):
    """Replace the codes of a stored table by the nearest entries of ``books``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [Codebook.of(entries) for entries in books]
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, len(held), -1)
            own = batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            found = [assign(vectors[:, k], own[:, k], book) for k, book in enumerate(held)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.int32)
            error = sum(least.astype(np.int64) for _, least in found)
            yield pa.RecordBatch.from_arrays([
                *batch.select([c for c in batch.schema.names if c not in ("codes", "error")]).columns,
                pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * len(held), codes.ravel()), pa.array(error)],
                [c for c in batch.schema.names if c not in ("codes", "error")] + ["codes", "error"])
    return run


def _adder(parts: int, entries: int):
    """Number of members and sum of every component for each entry that a task has seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, parts, -1)
            codes = batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(n, parts)
            if total is None:
                total = np.zeros((parts * entries, vectors.shape[2] + 1), np.int64)
            place = (codes + np.arange(parts) * entries).ravel()
            order = np.argsort(place, kind="stable")
            seen, first = np.unique(place[order], return_index=True)
            total[seen, 1:] += np.add.reduceat(vectors.reshape(n * parts, -1)[order], first, axis=0)
            total[seen, 0] += np.diff(np.r_[first, len(order)])
        if total is not None:
            seen = np.flatnonzero(total[:, 0])
            sums = total[seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.astype(np.int32)),
                 pa.ListArray.from_arrays(np.arange(len(seen) + 1, dtype=np.int32) * sums.shape[1], sums.ravel())], ["place", "sums"])
    return run


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", *, parts: int = 4, entries: int = 256,
             rounds: int = 4, keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of every part position.

    The table has the id, the ``keep`` columns, ``codes`` (one entry number per
    part) and ``error``, the squared distance to the entries in total.

    A codebook starts as the parts of the ``entries`` vectors with the smallest
    ids.  Each round assigns every part to its nearest entry, the first of
    equally near ones, and then moves every entry to the mean of its parts,
    rounded down; an entry without parts stays.

    ``vectors`` holds whole numbers (array<long>).  Null and empty vectors,
    vectors with a null, and those whose length is not the first vector's or
    can't be cut into equal parts take no part.  Rows without an id are coded
    but start no entry, unless no row has an id.  Repeated rows count again.
    An empty table gives an empty result and no codebooks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col)
    usable = vectors.where((F.size(vector) > 0) & (F.size(vector) % parts == 0) & ~F.exists(vector, F.isnull)) \
        .select(F.col(id_col), *keep, vector.alias("vector"))
    first = usable.select(F.col(id_col).alias("id"), "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return usable.select(id_col, *keep, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    width = len(first[0]["vector"])
    start = [r["vector"] for r in first if len(r["vector"]) == width and (r["id"] is not None or first[0]["id"] is None)]
    books = list(np.array(start, np.int64).reshape(len(start), parts, -1).swapaxes(0, 1))
    table = stored(usable.where(F.size("vector") == width)
                   .withColumn("codes", F.array_repeat(F.lit(0), parts)).withColumn("error", F.lit(0).cast("long")), "vectors")
    for _ in range(rounds):
        table = stored(table.mapInArrow(_assigner(books), table.schema), "assigned-vectors")
        # At most a row per entry comes back, whatever the number of vectors.
        sums = table.mapInArrow(_adder(parts, len(start)), "place int, sums array<long>").groupBy("place") \
            .agg(F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width // parts + 1)]).alias("sums"))
        books = [entries_.copy() for entries_ in books]
        for place, (count, *total) in sums.collect():
            books[place // len(start)][place % len(start)] = np.array(total) // count
    return stored(table.mapInArrow(_assigner(books), table.schema).drop("vector"), "codes"), books
