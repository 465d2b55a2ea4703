"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole index.

A text's fingerprint has a bit for every position that over half of its
shingle hashes set.  Fingerprints link when few bits differ.  The search
splits the 64 positions into parts, putting correlated bits together, and
gives every part its own radius.  If the radii add up to (distance - parts +
1), two fingerprints within the distance are within the radius in at least
one part.  Dynamic programming picks the radii (-1 leaves a part out) with the
fewest expected probes and candidates for the number of fingerprints at hand,
so the index grows more selective as the corpus grows.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.components import connected
from folio.llm.tables import free_name, stored
from folio.llm.wordblocks import LOWER, give_back, majority_bits, word_blocks
from folio.session import ship_package

HASH_SEED = 42
#: Bytes of text whose shingles a worker holds at a time.
BLOCK = 250_000
#: Fingerprints looked at to estimate how bits go together and how many pairs match in a part.
PLAN_SAMPLE = 2_000
#: Work of comparing one candidate, against that of sending one probe.
CANDIDATE_COST = 0.02


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a long.

    Words are compared in lower case (A-Z only); a shingle is ``shingle``
    words joined by blanks, hashed with XXH64; repeated shingles count again.
    A text with fewer words is one shingle.  Null and blank texts give 0.
    """

    def prints(texts: pa.Array) -> np.ndarray:
        out = [np.empty(0, np.uint64)]
        for block in word_blocks(texts, LOWER, BLOCK):
            counts = block.counts
            used = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
            first = np.r_[0, np.cumsum(used)]
            row = np.repeat(np.arange(len(used)), used)
            word = block.first[row] + np.arange(first[-1]) - first[row]
            last = np.minimum(word + shingle, block.first[row + 1]) - 1
            data, digest = block.data.tobytes(), xxhash.xxh64_digest
            hashes = np.frombuffer(b"".join(
                [digest(data[s:e], HASH_SEED)
                 for s, e in zip(block.start[word].tolist(), block.end[last].tolist())]), ">u8")
            out.append(majority_bits(hashes.astype(np.uint64), first))
        return np.concatenate(out).view(np.int64)

    def run(texts: pa.Array) -> pa.Array:
        give_back()
        found = pa.array(prints(texts))
        give_back()
        return found
    return F.arrow_udf(run, T.LongType())(text)


def search_plan(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int]]:
    """(bit mask, radius) of each part to index, for ``n`` fingerprints like ``sample``."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits - bits.mean(0) if len(bits) else np.zeros((1, 64))
    scale = np.sqrt((spread ** 2).sum(0)) + 1e-9
    together = np.abs(spread.T @ spread) / np.outer(scale, scale)
    half = len(sample) // 2
    differ = (sample[:half, None] ^ sample[None, half:]).ravel()
    pairs = n * n / 2
    best: tuple[float, list[tuple[int, int]]] | None = None
    for parts in range(1, distance + 2):
        left, plan = set(range(64)), []
        for k in range(parts):
            size = -(-len(left) // (parts - k))
            group = [max(left, key=lambda i: together[i, sorted(left)].sum())]
            left.remove(group[0])
            while len(group) < size:
                group.append(max(left, key=lambda i: together[i, group].sum()))
                left.remove(group[-1])
            mask = sum(1 << i for i in group)
            apart = np.bitwise_count(differ & np.uint64(mask))
            costs = {-1: 0.0}
            for radius in range(distance + 1):
                near = sum(comb(size, r) for r in range(radius + 1))
                seen = (apart <= radius).mean() if len(apart) else 0.0
                costs[radius] = n * (1 + near) + CANDIDATE_COST * pairs * max(seen, near / 2.0 ** size)
            plan.append((mask, costs))
        # total radius so far -> (cost, radii)
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for _, costs in plan:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, radii) in reached.items():
                for radius, more in costs.items():
                    key, value = total + radius, (cost + more, [*radii, radius])
                    if key not in step or value < step[key]:
                        step[key] = value
            reached = step
        cost, radii = reached[distance - parts + 1]
        if best is None or cost < best[0]:
            best = cost, [(mask, r) for (mask, _), r in zip(plan, radii) if r >= 0]
    return best[1]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def near_fingerprints(prints: DataFrame, col: str, distance: int) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of different fingerprints at most ``distance`` bits apart.

    ``prints`` holds each fingerprint once, in the long column ``col``.  A
    pair that meets in several parts comes up several times.
    """
    n = max(1, prints.count())
    sample = np.array([r[0] for r in prints.select(col).orderBy(F.xxhash64(col)).limit(PLAN_SAMPLE).collect()],
                      np.int64).view(np.uint64)
    index, probes = [], []
    for part, (mask, radius) in enumerate(search_plan(sample, n, distance)):
        places = [i for i in range(64) if mask >> i & 1]
        index.append(F.struct(F.lit(part).alias("part"), F.col(col).bitwiseAND(_signed(mask)).alias("value")))
        for r in range(radius + 1):
            for flipped in combinations(places, r):
                flip = _signed(sum(1 << i for i in flipped))
                probes.append(F.struct(F.lit(part).alias("part"), F.col(col).bitwiseAND(_signed(mask))
                                       .bitwiseXOR(flip).alias("value")))
    held = prints.select(F.col(col).alias("b"), F.explode(F.array(*index)).alias("_k")).select("b", "_k.*")
    asked = prints.select(F.col(col).alias("a"), F.explode(F.array(*probes)).alias("_k")).select("a", "_k.*")
    return (asked.join(held, ["part", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b"))


def _groups(marked: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, component_id, kept)`` of every fingerprint in ``marked(id, fingerprint)``.

    ``component_id`` is the smallest id that links reach from the fingerprint;
    ``kept`` is the fingerprint of that document.
    """
    # Ids come before nulls, so a row without an id never stands for one with an id.
    least = F.min(F.struct(F.isnull("id").alias("none"), "id", "fingerprint"))
    prints = stored(marked.groupBy("fingerprint").agg(least.alias("least")), "distinct-fingerprints")
    labels = connected(near_fingerprints(prints, "fingerprint", distance), "a", "b")
    grouped = prints.join(labels, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("first"))
    return stored(grouped.join(named, "component")
                  .select("fingerprint", F.col("first.id").alias("component_id"),
                          F.col("first.fingerprint").alias("kept")), "components")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``(id, fingerprint long, component_id)``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id that links reach.  Null
    and blank texts share fingerprint 0.  ``component_id`` is null only where
    no row of the group has an id.  Repeated rows stay, and an empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    return marked.join(_groups(marked, distance), "fingerprint") \
        .select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
             shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Columns are unchanged.  A row that repeats another's id and fingerprint
    is a copy and goes; a group without any id keeps one row.
    """
    ship_package(docs.sparkSession)
    own, found = free_name(docs, "_fingerprint"), free_name(docs, "_found")
    marked = stored(docs.withColumn(own, fingerprint(F.col(text_col), shingle)), "fingerprinted")
    ids = marked.select(F.col(id_col).alias("id"), F.col(own).alias("fingerprint"))
    groups = _groups(ids, distance).select(F.col("fingerprint").alias(found), F.struct("component_id", "kept").alias("_" + found))
    kept = marked.join(groups, F.col(own) == F.col(found)) \
        .where((F.col(own) == F.col(f"_{found}.kept")) & F.col(id_col).eqNullSafe(F.col(f"_{found}.component_id")))
    if not ids.groupBy("id", "fingerprint").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([id_col, own])
    return kept.select(*docs.columns)
