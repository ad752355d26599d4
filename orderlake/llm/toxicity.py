"""Toxic texts, found by many weak voters in place of clean labels.

Labels are few and partly wrong, so they are only one voice among others.

1. Voters are mined from a bounded sample of labelled rows: beginnings of words
   that toxic texts use more often (a lexicon for each language in the corpus), and
   patterns such as shouting. A voter speaks up when a text uses its term at a rate
   that separates the sample best.
2. A generative model explains the votes on every document of the corpus by a hidden
   class. It estimates how often each voter speaks up in either class, how reliable
   the labels are, and which voters agree more than the class explains; those share
   their weight. Spark sums up the votes, and only the sums reach the driver.
3. A linear classifier learns the posterior labels of the sample from how much a
   text uses of each term, and scores every whole text.

An empty or null text uses no terms and gets the classifier's lowest evidence. Without
toxic and harmless labels every score is 0.5. An id with both labels counts as toxic.
Rows that repeat an id are scored one by one; other columns stay, but for ``score``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import add_columns, keep
from orderlake.llm.words import mix, words_of

TERMS = 48  # voters with a term at most; votes fit a 64-bit number
SPARE = 30.0  # evidence (G) that a term needs, so that chance alone seldom makes one
LEAST_TEXTS = 5  # toxic texts that use a term
OFTEN = 0.008  # of a text's words, for terms that other texts use by chance
PATTERNS = 3

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
MASKS = {m: np.uint64((1 << 8 * m) - 1) for m in range(3, 9)}


@dataclass
class Voters:
    terms: np.ndarray  # first bytes of a word, as a number
    sizes: np.ndarray  # how many bytes
    limits: np.ndarray  # uses for each word from which a voter speaks up; patterns last


@dataclass
class Model:
    voters: Voters
    weights: np.ndarray


def beginnings(texts: pa.Array) -> Iterator[tuple]:
    """For runs of texts: the words, and the first 8 bytes of each as a number."""
    for w in words_of(texts, space=_BETWEEN):
        data = np.concatenate([_LOWER[w.data], np.zeros(8, np.uint8)])
        first = np.zeros(len(w.starts), np.uint64)
        for i in range(8):
            first |= np.where(w.starts + i < w.ends, data[w.starts + i], 0).astype(np.uint64) << np.uint64(8 * i)
        yield w, first


def patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Of each text: capitals, exclamation marks after another, and censored letters."""
    capital = (data >= 65) & (data < 91)
    follows = lambda a, b: np.concatenate([[False], a[:-1] & b[1:]]) if len(a) else a
    found = [capital & follows(capital, capital), follows(data == 33, data == 33), follows(~_BETWEEN[data], data == 42)]
    return np.stack([np.diff(np.concatenate([[0], np.cumsum(f)])[offsets]) for f in found], 1)


def uses(texts: pa.Array, terms: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each text uses each term and pattern, and its number of words."""
    counts, lengths = [np.zeros((0, len(terms) + PATTERNS))], [np.zeros(0)]
    for w, first in beginnings(texts):
        words = np.diff(w.bounds)
        of = np.repeat(np.arange(len(words)), words)
        out = np.zeros((len(words), len(terms) + PATTERNS))
        for m in np.unique(sizes):
            column = np.flatnonzero(sizes == m)
            column = column[np.argsort(terms[column])]
            begin = first & MASKS[m]
            place = np.minimum(np.searchsorted(terms[column], begin), len(column) - 1)
            hit = terms[column][place] == begin
            np.add.at(out, (of[hit], column[place[hit]]), 1)
        out[:, len(terms) :] = patterns(w.data, w.offsets)
        counts.append(out)
        lengths.append(words)
    return np.concatenate(counts), np.concatenate(lengths)


def evidence(a: np.ndarray, c: np.ndarray, n: float, m: float) -> np.ndarray:
    """G statistic of a of n toxic against c of m other texts; 0 if fewer are toxic."""
    part = lambda x, of, share: x * np.log(np.maximum(x, 1e-9) / np.maximum(of * share, 1e-9))
    share = (a + c) / (n + m)
    g = 2 * (part(a, n, share) + part(c, m, share) + part(n - a, n, 1 - share) + part(m - c, m, 1 - share))
    return np.where(a * m > c * n, g, 0)


def mine(texts: pa.Array, toxic: np.ndarray) -> Voters:
    """The terms that set toxic texts apart. Once a term is found, texts that use it
    weigh half, so copies of one text don't bring in all of its words."""
    words, found = np.zeros(len(toxic), int), []
    for w, first in beginnings(texts):
        words[w.first : w.first + len(w.bounds) - 1] = np.diff(w.bounds)
        of = np.repeat(np.arange(w.first, w.first + len(w.bounds) - 1), np.diff(w.bounds))
        for m, mask in MASKS.items():
            long = w.ends - w.starts >= m
            begin, text = first[long] & mask, of[long]
            _, at, times = np.unique(mix(begin) + text.astype(np.uint64), return_index=True, return_counts=True)
            found.append((np.full(len(at), m), begin[at], text[at], times))
    size, begin, of, times = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((4, 0), np.uint64)
    keys, term = np.unique(mix(begin) + size.astype(np.uint64), return_inverse=True)
    spread = np.bincount(term, toxic[of.astype(int)], len(keys)) >= LEAST_TEXTS
    size, begin, of, times = (x[spread[term]] for x in (size, begin, of, times))
    _, at, term = np.unique(mix(begin) + size.astype(np.uint64), return_index=True, return_inverse=True)
    size, begin, of = size[at].astype(int), begin[at], of.astype(int)
    masks = np.array([MASKS.get(m, 0) for m in range(9)], np.uint64)
    often = times > OFTEN * words[of]
    total = lambda rows, value: np.bincount(term[rows], value[of[rows]], len(size))
    every = np.ones(len(of), bool)
    weight, taken, fresh = np.ones(len(toxic)), [], np.ones(len(size), bool)
    sides = [(rows, total(rows, ~toxic)) for rows in (every, often)]
    while len(taken) < TERMS and fresh.any():
        n, m = max(1.0, weight[toxic].sum()), max(1, (~toxic).sum())
        g = np.maximum(*[evidence(total(rows, weight * toxic), other, n, m) for rows, other in sides]) * fresh
        best = int(g.argmax())
        if g[best] < SPARE:
            break
        longer = np.flatnonzero((g > 0.98 * g[best]) & (begin & masks[size[best]] == begin[best]))
        best = int(max(longer, key=lambda t: size[t]))  # the longest that does as well
        taken.append(best)
        shared = masks[np.minimum(size, size[best])]
        fresh &= begin & shared != begin[best] & shared  # a term within another says nothing new
        weight[np.unique(of[term == best])] /= 2
    counts, _ = uses(texts, begin[taken], size[taken])
    return Voters(begin[taken], size[taken], np.array([limit(r, toxic) for r in (counts / np.maximum(1, words)[:, None]).T]))


def limit(rate: np.ndarray, toxic: np.ndarray) -> float:
    """The rate from which on texts are toxic with the most evidence."""
    order = np.argsort(-rate, kind="stable")
    a, c = np.cumsum(toxic[order]), np.cumsum(~toxic[order])
    last = np.append(rate[order][1:] < rate[order][:-1], False) & (rate[order] > 0)
    g = np.where(last, evidence(a, c, toxic.sum(), (~toxic).sum()), 0)
    return float(rate[order][g.argmax()]) if g.max(initial=0) > 0 else np.inf


def votes(counts: np.ndarray, words: np.ndarray, voters: Voters) -> np.ndarray:
    """Which voters speak up on each text."""
    return counts >= np.maximum(voters.limits * np.maximum(1, words)[:, None] * (1 - 1e-9), 1e-9)


def with_silence(spoke: np.ndarray) -> np.ndarray:
    """A last voter speaks up where no other does."""
    return np.concatenate([spoke, ~spoke.any(1, keepdims=True)], 1)


class LabelModel:
    """Hidden classes behind votes and labels, fitted by expected sums.

    A voter that speaks up tells of the class as much as its votes are more
    frequent in one; its silence tells nothing, for its term may be of another
    language. How often it speaks up in a class is read off documents where a label or
    another voter tells of the class too, so that it can't confirm itself.
    """

    def __init__(self, first: np.ndarray, toxic: np.ndarray) -> None:
        """Start from the votes on the labelled sample."""
        self.shares = np.stack([(first[toxic == y].sum(0) + 0.5) / ((toxic == y).sum() + 1) for y in (False, True)])
        self.label = np.array([0.05, 0.95])  # share of labels "toxic" in either class
        self.prior = float(np.clip(toxic.mean(), 0.001, 0.5))
        self.weights = np.ones(first.shape[1])
        self.shapes = (2, len(self.weights), len(self.weights)), (2, 2, len(self.weights)), (2, 3)

    def posterior(self, spoke: np.ndarray, label: np.ndarray, weights: np.ndarray | float = 1.0) -> np.ndarray:
        """Probability of the toxic class; label is -1 where there is none."""
        told = [np.log((1 - self.label[1]) / (1 - self.label[0])), np.log(self.label[1] / self.label[0]), 0]
        return chance(spoke @ (weights * np.log(self.shares[1] / self.shares[0])) + np.log(self.prior / (1 - self.prior)) + np.take(told, label))

    def sums(self, spoke: np.ndarray, label: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        """Expected numbers of documents in each class: on which two voters spoke up
        together; on which each voter could be checked, and spoke up; and those with
        label "toxic", with any label, and all."""
        p = self.posterior(spoke, label)
        others = spoke[:, :-1].sum(1)[:, None] - spoke.astype(int)
        others[:, -1] = 0  # silence is checked by labels alone
        checked = (others > 0) | (label >= 0)[:, None]
        kinds = np.stack([label == 1, label >= 0, np.ones(len(n))], 1)
        each = [n * (1 - p), n * p]
        return [
            np.stack([(spoke * q[:, None]).T @ spoke for q in each]),
            np.stack([[q @ checked, q @ (checked & spoke)] for q in each]),
            np.stack([q @ kinds for q in each]),
        ]

    def update(self, together: np.ndarray, votes: np.ndarray, kinds: np.ndarray) -> None:
        self.shares = (votes[:, 1] + 0.5) / (votes[:, 0] + 1)
        self.label = (kinds[:, 0] + [0.5, 9.5]) / (kinds[:, 1] + 10)
        n = kinds[:, 2] + 1
        self.prior = float(np.clip(n[1] / n.sum(), 0.001, 0.5))
        each = together / n[:, None, None]
        alone = np.diagonal(each, axis1=1, axis2=2)
        spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-9))
        links = (each - alone[:, :, None] * alone[:, None, :]) / (spread[:, :, None] * spread[:, None, :])
        agree = np.clip(links, 0, 1)[1] ** 2
        np.fill_diagonal(agree, 0)
        self.weights = 1 / (1 + agree.sum(1))


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_line(x: np.ndarray, p: np.ndarray, n: np.ndarray, slack: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression on soft labels p, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        q = chance(x @ w)
        slope = x.T @ (n * (q - p)) + slack * w
        w -= np.linalg.solve((x * (n * np.maximum(q * (1 - q), 1e-6))[:, None]).T @ x + slack * np.eye(len(w)), slope)
    return w


def measures(texts: pa.Array, voters: Voters) -> tuple[np.ndarray, np.ndarray]:
    """What the classifier sees of each text, and the votes. Uses by chance grow
    with a text's length, and their spread with its root."""
    counts, words = uses(texts, voters.terms, voters.sizes)
    root, spoke = np.sqrt(np.maximum(1, words))[:, None], votes(counts, words, voters)
    return np.concatenate([counts / root, spoke, root, np.ones_like(root)], 1), spoke


def all_votes(docs: DataFrame, known: DataFrame, voters: Voters) -> DataFrame:
    """How many documents (n) have the same votes, as bits, and the same label (-1: none)."""

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, words = uses(batch.column(1), voters.terms, voters.sizes)
            bits = votes(counts, words, voters) @ (1 << np.arange(counts.shape[1], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "votes"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(cast, f"doc_id {key}, votes long")
    return rows.join(known, "doc_id", "left").groupBy("votes", F.coalesce("label", F.lit(-1)).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def expected(groups: DataFrame, model: LabelModel) -> list[np.ndarray]:
    """The model's sums over all documents; each task sends one set of sums."""
    sizes = [int(np.prod(shape)) for shape in model.shapes]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            bits, label, n = (batch.column(i).to_numpy() for i in range(3))
            spoke = bits[:, None] >> np.arange(len(model.weights) - 1) & 1 > 0
            total += np.concatenate([x.ravel() for x in model.sums(with_silence(spoke), label, n)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["cell", "value"])

    rows = groups.select("votes", "label", "n").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(sum(sizes))
    for row in rows.collect():
        total[row["cell"]] = row["value"]
    return [x.reshape(shape) for x, shape in zip(np.split(total, np.cumsum(sizes)[:-1]), model.shapes)]


def train(docs: DataFrame, labels: DataFrame, allowed: Column, per_class: int = 2000, rounds: int = 8) -> Model:
    """Mine voters on at most per_class rows of each label, explain their votes on
    all documents, and fit the classifier to what that says of the sample.

    labels has doc_id and toxic (0 or 1); allowed is a condition on doc_id that
    says which labels may be seen. Rows are picked by a hash of their id, so runs agree.
    """
    known = keep(labels.where(allowed & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("label = 0").orderBy(by_hash).limit(per_class).union(known.where("label = 1").orderBy(by_hash).limit(per_class))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    toxic = sample["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return Model(Voters(np.zeros(0, np.uint64), np.zeros(0, int), np.full(PATTERNS, np.inf)), np.zeros(2 * PATTERNS + 2))
    texts = sample["text"].combine_chunks()
    voters = mine(texts, toxic)
    seen, spoke = measures(texts, voters)
    spoke = with_silence(spoke)
    model = LabelModel(spoke, toxic)
    groups = keep(all_votes(docs, known, voters))
    for _ in range(rounds):
        model.update(*expected(groups, model))
    share = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    weight = np.where(toxic, share[1] / toxic.sum(), share[0] / (~toxic).sum())
    return Model(voters, fit_line(seen, model.posterior(spoke, toxic.astype(int), model.weights), weight / weight.mean()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The rows with ``score``, the probability that a text is toxic (double)."""

    def scored(texts: pa.Array) -> list[pa.Array]:
        seen, _ = measures(texts, model.voters)
        return [pa.array(chance(seen @ model.weights), pa.float64())]

    return add_columns(docs, "score double", scored)
