"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

A paragraph ends with its line feed.  Phrases, of eight words on average, end
where a word's own hash says so, and sections end where a paragraph's does;
text before or after an edit therefore keeps its nodes.  A node's hash covers
its children's hashes, so equal roots mean equal texts, and a comparison only
goes into branches whose hashes differ.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.wordblocks import BYTE_VALUES, SPACE, byte_blocks, span_hashes
from folio.session import ship_package

#: A phrase ends after one word in so many, a section after one paragraph in so many.
PHRASE_WORDS, SECTION_PARAGRAPHS = 8, 8
#: Hex digits of the root, of an inner node and of a phrase.
ROOT, NODE, PHRASE = 32, 8, 6


def fingerprints(texts: pa.Array) -> list[str]:
    """The tree of every text as a string.

    The root's hash comes first, then every section as ``|`` and its hash,
    every paragraph as ``.`` and its hash, and the hashes of its phrases.
    """
    out = []
    for _, data, offsets in byte_blocks(texts):
        feed = data == 10
        space = SPACE[data]
        word = np.flatnonzero(~space & np.r_[space[1:], True]) + 1      # where words end
        start = np.r_[0, word[:-1]]
        if len(word):
            # A word's hash leaves the white space before it out, but the phrase's covers it.
            first = np.flatnonzero(~space & np.r_[True, space[:-1]])
            ends = word[span_hashes(BYTE_VALUES[data], first, word) % np.uint64(PHRASE_WORDS) == 0]
        else:
            ends = start[:0]
        cut = np.unique(np.concatenate([ends, np.flatnonzero(feed) + 1, offsets]))
        phrase = span_hashes(BYTE_VALUES[data], cut[:-1], cut[1:])
        digests = [f"{x:06x}" for x in (phrase & np.uint64(0xFFFFFF)).tolist()]
        full = phrase.tobytes()
        closes = np.isin(cut[1:], np.flatnonzero(feed) + 1).tolist()
        at = np.searchsorted(cut, offsets).tolist()
        for a, b in zip(at, at[1:]):
            root, section, parts, text = blake2b(digest_size=ROOT // 2), [], [], []
            top = a
            for k in range(a, b):
                if closes[k] or k == b - 1:
                    node = blake2b(full[8 * top:8 * k + 8], digest_size=NODE // 2 + 4).digest()
                    section.append(node)
                    parts.append("." + node.hex()[:NODE] + "".join(digests[top:k + 1]))
                    top = k + 1
                    if node[-1] % SECTION_PARAGRAPHS == 0 or k == b - 1:
                        whole = blake2b(b"".join(section), digest_size=8).digest()
                        root.update(whole)
                        text.append("|" + whole.hex()[:NODE] + "".join(parts))
                        section, parts = [], []
            out.append(root.hexdigest() + "".join(text))
    return out


def _phrases(paragraph: str) -> list[str]:
    return [paragraph[i:i + PHRASE] for i in range(NODE, len(paragraph), PHRASE)]


def _branches(left: list[str], right: list[str]) -> tuple[int, list[str], list[str]]:
    """Phrases in branches that both sides have, and the branches that only one has."""
    both = Counter(left) & Counter(right)
    rest = [list((Counter(side) - both).elements()) for side in (left, right)]
    return list(both.elements()), *rest


def likeness(left: str, right: str) -> float:
    """Share of two fingerprints' phrases that both hold, from 0 to 1 (equal texts: 1)."""
    if left[:ROOT] == right[:ROOT]:
        return 1.0
    size = lambda paragraph: (len(paragraph) - NODE) // PHRASE
    split = lambda sections: [p for s in sections for p in s.split(".")[1:]]
    sections = [x.split("|")[1:] for x in (left, right)]
    total = sum(size(p) for side in sections for p in split(side))
    same, *sections = _branches(*sections)
    shared = sum(map(size, split(same)))
    same, *paragraphs = _branches(*map(split, sections))
    shared += sum(map(size, same))
    shared += len(_branches(*[[x for p in side for x in _phrases(p)] for side in paragraphs])[0])
    return 2 * shared / total if total else 0.0


def edited_paragraphs(left: str, right: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs, from 0, that only the left and only the right text has."""
    sides = [[p for s in x.split("|")[1:] for p in s.split(".")[1:]] for x in (left, right)]
    if left[:ROOT] == right[:ROOT]:
        return [], []
    held = [Counter(side) for side in sides]
    out = []
    for side, other in zip(sides, reversed(held)):
        left_over, places = Counter(other), []
        for place, paragraph in enumerate(side):
            if left_over[paragraph]:
                left_over[paragraph] -= 1
            else:
                places.append(place)
        out.append(places)
    return out[0], out[1]


def fingerprint(spark: SparkSession, text: Column) -> Column:
    """The fingerprint of a text column; null texts count as empty."""
    ship_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.string())
    return F.arrow_udf(run, T.StringType())(text)


def alike(spark: SparkSession, left: Column, right: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null if either is null."""
    ship_package(spark)

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                        pa.float64())
    return F.arrow_udf(run, T.DoubleType())(left, right)
