"""Find benchmark items inside documents, however long the documents are.

Items are put into classes by their number of five-word shingles, and each
class has its own window length, a quarter longer than its largest item. So an
item that a document quotes fills a known share of some window, and MinHash
works as well for a short item in a long document as for two texts of one size:
with HASHES minima, an item of which three quarters are quoted is missed in 1 of
30,000 cases. Each item found is verified by exact containment: the share of its
distinct shingles that the whole document holds.

Items of fewer than five words, and empty or null ones, prove nothing and are
not searched for. Empty and null texts hold nothing. Repeated items are reported
each, repeated documents get the same result. Items are searched for in blocks,
so a task holds BLOCK of them at most.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import add_columns
from orderlake.llm.words import SHINGLE, words_of

HASHES = 24
GROWTH = 1.5  # of item sizes from one class to the next
BLOCK = 20_000

_seeds = np.random.default_rng(2718).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Items:
    """Shingle sets and MinHash values of benchmark items, by size class."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, self.sets = [], []
        i = 0
        for w in words_of(texts):
            for d in range(len(w.offsets) - 1):
                if w.bounds[d + 1] - w.bounds[d] >= SHINGLE:
                    self.ids.append(ids[i])
                    self.sets.append(np.unique(w.shingles(d)))
                i += 1
        size = np.array([len(s) for s in self.sets])
        self.classes = []  # largest size, and for each hash the sorted minima with their items
        last, top = 0, 4
        while len(size) and last < size.max():
            members = np.flatnonzero((size > last) & (size <= top))
            if len(members):
                minima = np.array([[(self.sets[m] * seed).min() for seed in _seeds] for m in members])
                order = minima.argsort(0)
                self.classes.append((top, np.take_along_axis(minima, order, 0), members[order]))
            last, top = top, int(np.ceil(top * GROWTH))

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window and the item share a minimum.
        The shingles of text t lie from bounds[t] to bounds[t + 1]."""
        found = set()
        plans = []
        for top, minima, members in self.classes:
            step = max(1, top // 4)
            blocks = [np.arange(low, high, step) for low, high in zip(bounds[:-1], bounds[1:])]
            owner = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
            plans.append((-(-top // step) + 1, np.concatenate(blocks), owner, minima, members))
        for h, seed in enumerate(_seeds):
            hashed = shingles * seed
            for width, starts, owner, minima, members in plans:
                lowest = np.minimum.reduceat(hashed, starts)
                window = lowest.copy()
                for k in range(1, width):
                    same = owner[k:] == owner[:-k]
                    np.minimum(window[:-k], lowest[k:], out=window[:-k], where=same)
                known = minima[:, h]
                slot = np.minimum(np.searchsorted(known, window), len(known) - 1)
                for at in np.flatnonzero(known[slot] == window):
                    i = slot[at]
                    while i < len(known) and known[i] == window[at]:  # items that share a shingle
                        found.add((int(owner[at]), int(members[i, h])))
                        i += 1
        return found


def search(items: Items, item_type: pa.DataType, texts: pa.Array, least: float) -> list[pa.Array]:
    out: list[list[dict]] = []
    for w in words_of(texts):
        n = len(w.offsets) - 1
        parts = [w.shingles(d) if w.bounds[d + 1] - w.bounds[d] >= SHINGLE else w.hashes[:0] for d in range(n)]
        rows: list[list[dict]] = [[] for _ in range(n)]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        if bounds[-1] and items.classes:
            for d, i in sorted(items.candidates(np.concatenate(parts), bounds)):
                share = float(np.isin(items.sets[i], parts[d]).mean())
                if share >= least:
                    rows[d].append({"item_id": items.ids[i], "containment": share})
        out += rows
    return [pa.array(out, pa.list_(pa.struct([("item_id", item_type), ("containment", pa.float64())])))]


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.75) -> DataFrame:
    """The documents with ``leaks``: item_id and containment of each item that a
    document holds at least that share of; an empty list for a clean document.

    items has item_id and text."""
    items = items.select("item_id", "text")
    blocks = max(1, -(-items.count() // BLOCK))
    kind = items.schema["item_id"].dataType.simpleString()
    parts = []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        known = Items(block["item_id"].to_pylist(), block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string()))
        parts.append(f"_leaks_{b}")
        docs = add_columns(docs, f"{parts[-1]} array<struct<item_id: {kind}, containment: double>>", partial(search, known, block.schema.field("item_id").type, least=containment))
    return docs.withColumn("leaks", F.concat(*parts)).drop(*parts)
