"""A text quality classifier: a small convolutional network over bytes, in numpy.

Learned filters slide over every byte of a text.  Their activations are
averaged over chunks that overlap by half, a hidden layer looks at every chunk,
and the largest response of each hidden unit over all chunks decides, so a bad
stretch counts wherever it stands and however long the text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.llm.wordblocks import byte_blocks, give_back
from folio.session import ship_package

WIDTH, STRIDE, HALF = 8, 4, 128         # bytes a filter sees, bytes it moves on, bytes of half a chunk
FILTERS, HIDDEN = 24, 16
BLOCK = 500_000

#: What the filters see of a byte: its kind, and its low bits to tell letters apart.
_code = np.arange(256)
FEATURES = np.stack([
    (_code >= 97) & (_code <= 122), (_code >= 65) & (_code <= 90), (_code >= 48) & (_code <= 57), _code == 32,
    (_code > 32) & (_code < 48) | (_code > 57) & (_code < 65) | (_code > 90) & (_code < 97) | (_code > 122) & (_code < 127),
    _code >= 128, *(np.where(_code > 32, (_code >> k & 1) - 0.5, 0) for k in range(3))], axis=1).astype(np.float32)


class Network:
    """The weights, and the steps of scoring and learning."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        seen = WIDTH * FEATURES.shape[1]
        self.weights = [w.astype(np.float32) for w in (
            rng.normal(0, seen ** -0.5, (seen, FILTERS)), np.zeros(FILTERS),
            rng.normal(0, (2 * FILTERS) ** -0.5, (2 * FILTERS, HIDDEN)) * 2, np.zeros(HIDDEN),
            rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1))]

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of the texts, and what ``gradients`` needs."""
        sizes = np.diff(offsets)
        halves = (sizes + WIDTH + HALF - 1) // HALF         # zero bytes before every text keep filters off the next one
        top = np.cumsum(halves) - halves
        padded = np.zeros(halves.sum() * HALF + WIDTH, np.uint8)
        padded[np.arange(len(data)) + np.repeat(top * HALF + WIDTH - offsets[:-1], sizes)] = data
        seen = FEATURES[padded]
        windows = np.lib.stride_tricks.as_strided(
            seen, (halves.sum() * HALF // STRIDE, WIDTH * seen.shape[1]), (STRIDE * seen.strides[0], seen.strides[1]))
        w1, b1, w2, b2, w3, b3 = self.weights
        active = np.maximum(windows @ w1 + b1, 0).reshape(-1, HALF // STRIDE, FILTERS)
        follows = np.ones(len(active), bool)                # whether the next half belongs to the same text
        follows[top + halves - 1] = False
        share = np.where(follows, 0.5, 1).astype(np.float32)[:, None]

        def chunks(half: np.ndarray) -> np.ndarray:
            joined = half.copy()
            joined[:-1] += np.where(follows[:-1, None], half[1:], 0)
            return joined * share
        pooled = np.concatenate([chunks(active.mean(1)), chunks((active ** 2).mean(1))], axis=1)
        hidden = np.maximum(pooled @ w2 + b2, 0)
        most = np.maximum.reduceat(hidden, top)
        return most @ w3 + b3, (windows, active, follows, share, pooled, hidden, most, top, halves)

    def gradients(self, kept: tuple, error: np.ndarray) -> list[np.ndarray]:
        windows, active, follows, share, pooled, hidden, most, top, halves = kept
        _, _, w2, _, w3, _ = self.weights
        row = np.repeat(np.arange(len(top)), halves)
        back = np.where((hidden == most[row]) & (hidden > 0), (error[:, None] * w3)[row], 0)
        to_pooled = (back @ w2.T) * share
        half = to_pooled.copy()
        half[1:] += np.where(follows[:-1, None], to_pooled[:-1], 0)
        n = active.shape[1]
        to_active = (half[:, None, :FILTERS] + 2 * active * half[:, None, FILTERS:]) / n * (active > 0)
        flat = to_active.reshape(-1, FILTERS)
        return [windows.T @ flat, flat.sum(0), pooled.T @ back, back.sum(0), most.T @ error, error.sum(keepdims=True)]

    def learn(self, texts: list[str], labels: np.ndarray, total: int = 750, batch: int = 32, rate: float = 0.004,
              seed: int = 0) -> Network:
        """Fit the weights by ``total`` steps of Adam, however few the texts.

        In total, label 1 counts twice as much as label 0, so that good texts stay.
        """
        rng = np.random.default_rng(seed)
        share = np.clip(np.bincount(labels, minlength=2) / len(labels), 1e-6, None)
        balance = (np.array([1, 2]) / 3 / share)[labels].astype(np.float32)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        raw, step = [t.encode() for t in texts], 0
        while step < total:
            order = rng.permutation(len(texts))
            for at in range(0, len(texts), batch)[:total - step]:
                rows = order[at:at + batch]
                data = np.frombuffer(b"".join([raw[i] for i in rows]), np.uint8)
                offsets = np.r_[0, np.cumsum([len(raw[i]) for i in rows])]
                logits, kept = self.forward(data, offsets)
                error = (_chance(logits) - labels[rows]) * balance[rows] / len(rows)
                step += 1
                speed = rate * (1 - step / (total + 1))
                for w, g, m, v in zip(self.weights, self.gradients(kept, error.astype(np.float32)), first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text of an Arrow array."""
        found = [np.zeros(0)]
        for _, data, offsets in byte_blocks(texts, BLOCK):
            found.append(_chance(self.forward(data, offsets)[0]))
        return np.concatenate(found).astype(np.float64)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", *,
          rows_per_label: int = 1000, most_bytes: int = 32_000_000) -> Network:
    """A network fitted to a bounded sample of labelled texts.

    The sample is chosen from ``labels`` (an id and 0 or 1), ``rows_per_label``
    ids of either label in the order of a hash, so reruns agree; only their
    texts are fetched from ``docs``.  If these take more than ``most_bytes``,
    those that come late in that order are left out.  Rows without an id, a
    text or a label are never used, and texts of any length are.  With no
    usable row the network stays as it was drawn.
    """
    spark, turn = docs.sparkSession, F.xxhash64("id")
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    chosen = [marked.where(F.col("label") == label).distinct().orderBy(turn, "id").limit(rows_per_label) for label in (0, 1)]
    ids = spark.createDataFrame([r for rows in chosen for r in rows.collect()], marked.schema)
    # At most rows_per_label ids of either label, so this join never moves the documents.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") > 0) \
        .join(F.broadcast(ids), "id").withColumn("turn", turn)
    sizes = texts.groupBy("turn").agg(F.sum(F.octet_length("text")).alias("size")).orderBy("turn").collect()
    fits = np.cumsum([r["size"] for r in sizes]) <= most_bytes
    network = Network()
    if fits.any():
        rows = texts.where(F.col("turn") <= sizes[int(fits.sum()) - 1]["turn"]).collect()
        rows.sort(key=lambda r: (r["turn"], r["text"], r["label"]))
        network.learn([r["text"] for r in rows], np.array([r["label"] for r in rows]))
    return network


def score(spark: SparkSession, network: Network, text: Column) -> Column:
    """Probability from 0 to 1 that a text has label 1.

    Null texts count as empty, texts of any length are read whole, and equal
    texts score alike.
    """
    ship_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        scores = pa.array(network.score(texts), pa.float64())
        give_back()
        return scores
    return F.arrow_udf(run, T.DoubleType())(text)
