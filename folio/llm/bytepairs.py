"""Byte-level byte-pair encoding and decoding with a published rank file.

A text is split by a pattern and every piece is merged on its own: again and
again the pair of neighbouring tokens whose joined bytes have the lowest rank,
the leftmost first.

All pieces that a batch brings for the first time are laid end to end and
merged together, as one very long piece with borders.  A queue holds a bucket
of positions in a linked list for every waiting rank.  A bitmap of two levels
tells which buckets hold any, so the next rank is found by the lowest set bit
of two words; entries that a merge has outdated are skipped.  The work for a
piece of n bytes is about n queue entries, however long it is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.wordblocks import give_back
from folio.session import ship_package

#: Contractions, then letters, digits or other marks with a blank before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words that a worker remembers with their tokens before it drops most, and what a word takes besides its letters.
REMEMBERED, PER_WORD = 32_000_000, 100
#: Of the first so many words, which hold the most frequent ones, those up to this length are never dropped.
KEPT, KEPT_LENGTH = 50_000, 30
#: Bytes of text, or ids, that are worked on at a time.
BATCH_BYTES = 4_000_000
#: Where a text can't be cut before a blank: inside white space.
INSIDE_SPACE = re.compile(r"\s (?:\s|\Z)|\x1f")


class RankQueue:
    """Positions by rank, lowest rank first."""

    def __init__(self) -> None:
        self.places: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, places: np.ndarray, ranks: np.ndarray) -> None:
        if len(ranks) > 1:
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            start = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        else:
            start = [0, len(ranks)]
        for a, b in zip(start, start[1:]):
            if a == b:
                continue
            rank = int(ranks[a])
            if rank in self.places:
                self.places[rank].append(places[a:b])
            else:
                self.places[rank] = [places[a:b]]
                self.words[rank >> 8] = self.words.get(rank >> 8, 0) | 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest waiting rank and all its positions in order."""
        w = (self.top & -self.top).bit_length() - 1
        word = self.words[w]
        rank = w << 8 | (word & -word).bit_length() - 1
        self.words[w] = word & word - 1
        if not self.words[w]:
            self.top &= self.top - 1
        held = self.places.pop(rank)
        return rank, held[0] if len(held) == 1 else np.sort(np.concatenate(held))


class Vocabulary:
    """A rank file's tokens, and the words that a worker has encoded so far."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        # Joining these can bring up a pair of lower rank, which then has to come first.
        self.hasty = {x for key, rank in pairs for x in (key >> 32, key & 0xFFFFFFFF) if x > rank}
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def forget(self) -> None:
        """Drop the words that were met late."""
        kept = [w for w in islice(self.known, KEPT) if len(w) <= KEPT_LENGTH]
        own = self.remembered().take(pa.array([self.known[w] for w in kept], pa.int64()))
        self.ids, self.counts = [own.flatten().to_numpy()], [own.value_lengths().to_numpy().astype(np.int64)]
        self.known = {w: k for k, w in enumerate(kept)}
        self.held = sum(map(len, kept)) + PER_WORD * len(kept)

    def remembered(self) -> pa.ListArray:
        """The token ids of every known word."""
        self.ids, self.counts = [np.concatenate(self.ids)], [np.concatenate(self.counts)]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(self.counts[0])].astype(np.int32)), pa.array(self.ids[0]))

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens, -1 where they don't join."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], -1) if len(self.pairs) else np.full(len(key), -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and how many belong to each.  No piece is empty."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        n = len(data)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        start = np.cumsum(sizes) - sizes
        token = self.single[data]           # 32 bits each, as are all arrays here
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[start + sizes - 1] = -1
        before[start] = -1
        due = np.full(n, -1, np.int32)                # rank of the pair that starts here
        alive = np.ones(n, bool)
        queue = RankQueue()
        look = np.flatnonzero(after >= 0).astype(np.int32)
        while True:
            found = self.ranks_of(token[look], token[after[look]])
            due[look] = found
            queue.push(look[found >= 0], found[found >= 0])
            look = look[:0]
            while queue.top and not len(look):
                rank, look = queue.pop()
                look = look[due[look] == rank]
            if not len(look):
                break
            if len(look) > 1:
                waiting = look
                # Of overlapping pairs, as in a run of one letter, every other one joins.
                chained = np.r_[False, look[1:] == after[look[:-1]]]
                place = np.arange(len(look))
                look = look[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]
                if rank in self.hasty:
                    look = look[self._in_turn(rank, look, token, before, after, start)]
                    if len(look) < len(waiting):
                        waiting = np.setdiff1d(waiting, look, assume_unique=True)
                        queue.push(waiting, np.full(len(waiting), rank))
            gone = after[look]
            stop = after[gone]
            token[look], after[look], due[gone], alive[gone] = rank, stop, -1, False
            due[look] = -1
            before[stop[stop >= 0]] = look[stop >= 0]
            left = before[look]
            look = np.concatenate([left[left >= 0], look])
            if len(look) > 2:
                look = np.unique(look)
            look = look[after[look] >= 0]
        return token[alive].astype(np.int32), np.add.reduceat(alive, start, dtype=np.int64)

    def _in_turn(self, rank, look, token, before, after, start) -> np.ndarray:
        """Which pairs join before their piece has a pair of lower rank; the first to bring one up is the last."""
        left, stop = before[look], after[after[look]]
        neighbour = np.where(np.r_[False, left[1:] == after[look[:-1]]], rank, token[left])
        upper = self.ranks_of(neighbour, np.full(len(look), rank))
        lower = self.ranks_of(np.full(len(look), rank), token[stop])
        early = (left >= 0) & (upper >= 0) & (upper < rank) | (stop >= 0) & (lower >= 0) & (lower < rank)
        earlier = np.cumsum(early) - early
        piece = np.searchsorted(start, look, "right")
        first = np.searchsorted(piece, piece)
        return earlier == earlier[first]

    def learn(self, words: list[str]) -> None:
        """Encode words met for the first time; their numbers follow the earlier ones."""
        pieces = [self.split.findall(word) for word in words]
        flat = [p.encode() for found in pieces for p in found]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, counts = self.merge(flat) if flat else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        ends = np.r_[0, np.cumsum(counts)][np.cumsum(sizes)]
        self.ids.append(ids)
        self.counts.append(np.diff(ends, prepend=0))
        self.held += sum(map(len, flat)) + PER_WORD * len(words)

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The token ids of every text (null: none)."""
        if self.held > REMEMBERED:
            self.forget()
        known, numbers = self.known, []
        old = len(known)
        for text in texts:
            if not text:
                words = []
            elif INSIDE_SPACE.search(text):
                words = self.split.findall(text)
            else:
                words = text.replace(" ", "\x1f ").split("\x1f")
            numbers.append(np.fromiter([known.setdefault(w, len(known)) for w in words], np.int64, len(words)))
        self.learn(list(islice(known, old, None)))
        words = self.remembered()
        flat = np.concatenate([np.zeros(0, np.int64), *numbers])
        ids = words.take(pa.array(flat)).flatten()
        ends = np.r_[0, np.cumsum(self.counts[0][flat])][np.cumsum([0, *map(len, numbers)])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: on each line a token in Base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pieces(array: pa.Array, sizes: np.ndarray, limit: int) -> Iterator[pa.Array]:
    """``array`` in slices whose ``sizes`` add up to about ``limit``."""
    if len(array):
        group = np.cumsum(sizes) // limit
        cut = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(array)]
        for a, b in zip(cut, cut[1:]):
            yield array.slice(a, b - a)


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as an array of ints, by the rank file at ``ranks_path``.

    Each match of ``SPLIT`` is merged separately and no token is special, as
    the published encoders for such files do.  Null and empty texts give an
    empty array.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        for texts in batches:
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            done = [vocabulary.encode(part.to_pylist()) for part in _pieces(texts, sizes, BATCH_BYTES)]
            done = pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
            give_back()
            yield done
            del texts, done
            give_back()
    return F.arrow_udf(run, T.ArrayType(T.IntegerType()))(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for, as a binary column.

    Null gives null.  An id outside the vocabulary fails the job.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = sorted(shared.value, key=shared.value.get)
        numbers = np.array([shared.value[t] for t in tokens])
        place = np.full(numbers.max() + 1, -1)
        place[numbers] = np.arange(len(numbers))
        table = pa.array(tokens, pa.large_binary())
        for lists in batches:
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            done = [pa.array([], pa.binary())]
            for part in _pieces(lists, sizes, BATCH_BYTES):
                at = place[part.flatten().to_numpy(zero_copy_only=False)]
                if (at < 0).any():
                    raise ValueError("a token id is not in the vocabulary")
                found = table.take(pa.array(at))
                ends = np.r_[0, np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False))]
                own = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))]
                data = found.buffers()[2] or pa.py_buffer(b"")
                texts = pa.Array.from_buffers(pa.binary(), len(part),
                                              [None, pa.py_buffer(ends[own].astype(np.int32)), data])
                done.append(pc.if_else(part.is_valid(), texts, None))
            done = pa.concat_arrays(done)
            yield done
            del lists, done
            give_back()
    return F.arrow_udf(run, T.BinaryType())(ids)
