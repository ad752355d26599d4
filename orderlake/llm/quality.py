"""A text quality classifier over learned word and character n-gram vectors.

Each lower-cased word and each run of three bytes is hashed to a learned
vector; a word said twice in a row has the one vector of repeated words. A document is the average of its vectors, and a softmax layer turns
that average into the probability of label 1. Numpy fits vectors and layer by
stochastic gradient descent on a bounded sample of labelled rows; Spark then
scores every whole text. For two classes the layer needs one number per vector,
so a scoring task holds a single array, whatever the number of documents.

An empty or null text has no vectors and is scored by the layer's bias alone.
Without labelled rows every score is 0.5. Rows that repeat an id are scored one
by one, and columns other than the id and the text are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import add_columns
from orderlake.llm.words import mix, words_of

BUCKETS = 1 << 18
REPEATED = 0  # the vector of a word that equals the one before it


@dataclass
class Model:
    weights: np.ndarray  # per hashed feature, its vector times the softmax layer
    bias: float


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of consecutive texts, the hashed features and where each text's
    begin; the last entry is their number."""
    for w in words_of(texts):
        data = w.data.astype(np.uint64)
        grams = mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) if len(data) > 2 else data[:0]
        starts = np.minimum(w.offsets, len(grams))
        ends = np.maximum(np.minimum(w.offsets[1:] - 2, len(grams)), starts[:-1])
        sizes = np.diff(w.bounds) + ends - starts[:-1]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(cuts[-1], np.uint32)
        for d in range(len(sizes)):
            middle = cuts[d] + w.bounds[d + 1] - w.bounds[d]
            words = w.hashes[w.bounds[d] : w.bounds[d + 1]]
            out[cuts[d] : middle] = words % np.uint64(BUCKETS)
            out[cuts[d] + 1 : middle][words[1:] == words[:-1]] = REPEATED
            out[middle : cuts[d + 1]] = grams[starts[d] : ends[d]] % np.uint64(BUCKETS)
        yield out, cuts


def fit(texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn vectors and softmax layer; both classes weigh the same in total."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for found, cuts in features(texts):
        for low, high in zip(cuts[:-1], cuts[1:]):
            ids, counts = np.unique(found[low:high], return_counts=True)
            rows.append((ids, (counts / max(1, high - low)).astype(np.float32)))
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for r in rng.permutation(len(rows)):
            ids, parts = rows[r]
            step = np.float32(rate * (1 - done / steps) * 0.5 / share[labels[r]])
            hidden = parts @ vectors[ids]
            logits = hidden @ layer + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[r]] -= 1
            # The average spreads a step thinly over a text's vectors, so they take it whole.
            vectors[ids] -= step * np.outer(parts / max(parts.max(initial=0), 1e-9), layer @ error)
            layer -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            done += 1
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = 1500) -> Model:
    """Fit on at most per_class rows of each label.

    labels has doc_id and quality (0 or 1); allowed is a condition on doc_id
    that says which labels may be seen. An id with both labels counts as 0. Rows
    are picked by a hash of their id, so runs agree.
    """
    known = labels.where(allowed & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("label = 0").orderBy(by_hash).limit(per_class).union(known.where("label = 1").orderBy(by_hash).limit(per_class))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return fit(sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string()), sample["label"].to_numpy().astype(int))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The rows with ``score``, the probability of label 1 (double)."""

    def scored(texts: pa.Array) -> list[pa.Array]:
        means = [np.zeros(0)]
        for found, cuts in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(model.weights[found], dtype=np.float64)])[cuts]
            means.append(np.diff(sums) / np.maximum(1, np.diff(cuts)))
        return [pa.array(1 / (1 + np.exp(-np.concatenate(means) - model.bias)), pa.float64())]

    return add_columns(docs, "score double", scored)
