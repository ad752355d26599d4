"""Near-duplicate documents by SetSketch registers over word shingles.

Two documents are linked when their sets of distinct five-word shingles
(lower-cased A-Z) have a Jaccard similarity of at least ``similarity``.

1. Each text gets a SetSketch: REGISTERS minima of hashed shingles, rounded to
   exponentially spaced steps and truncated to 16 bits. Registers of the union
   of two sets are the element-wise maximum. Texts with equal shingle sets
   become one class at once, so exact copies cost one row each.
2. Bands of ROWS register values bring similar classes together: at a
   similarity of 0.75 two classes share no band in 1 of 6,000 cases, at 0.8 in
   1 of 300,000.
3. In each band one pivot, and then a few more, are compared with the other
   members. Pivots are the members that meet most others over all bands, as the
   original of a group of copies does. Members that the links found so far already
   join need no comparison, and most bands are settled then. In the others all
   members that lie in different components are compared by longer sketches, a
   block of members with a block at a time; only likely pairs leave the task.
4. A pair is first estimated by the likelihood of its two sketches and then
   verified on the full shingle sets.

Documents without words are linked with nothing. Rows that share a doc_id count
as one document. Rows without a doc_id never name a component; they get the
smallest id of their group, or null if it has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.store import keep
from orderlake.llm.words import words_of

ROWS = 5
BANDS = 32
REGISTERS = ROWS * BANDS
STEP = np.log(1.001)  # registers are this far apart on the log scale
RATE = 20.0
TOP = 2**16 - 1
SLACK = 3 * np.sqrt(0.75 * 0.25 / REGISTERS)  # three standard errors: an estimate this much lower is still verified
PIVOTS = (1, 4)  # for each band, round by round
BLOCK = 500
FINE = 1024  # registers of the longer sketches, of which the low bytes are compared
FINE_SLACK = 3 * np.sqrt(0.75 * 0.25 / FINE)

_seeds = np.random.default_rng(1618).integers(1, 2**63, FINE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray, starts: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """One row of registers for each set; sets lie end to end in shingles."""
    lowest = np.empty((len(starts), count), np.uint64)
    for i, seed in enumerate(_seeds[:count]):
        lowest[:, i] = np.minimum.reduceat(shingles * seed, starts)
    waited = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(waited) / STEP), 0, TOP).astype(">u2")


def similarity_estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the order of two sketches' registers most
    likely, given the sizes of both sets, for each row."""
    grid = np.linspace(0, 1, 101)
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    only = lambda part, rest: -np.log1p(-np.clip(part - rest * grid, 1e-9, 1) * -np.expm1(-STEP)) / STEP
    more, less = only(share, 1 - share), only(1 - share, share)
    fit = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))
    fit[grid[None, :] > np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 0.01] = -np.inf
    return grid[fit.argmax(1)]


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal shingle sets,
    null without words) and ``registers`` of each row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1)):
                n = len(w.offsets) - 1
                sets = [np.unique(w.shingles(d)) for d in range(n)]
                full = [d for d in range(n) if len(sets[d])]
                sizes = np.array([len(s) for s in sets])
                rows: list = [None] * n
                if full:
                    found = registers(np.concatenate([sets[d] for d in full]), np.concatenate([[0], np.cumsum(sizes[full])[:-1]]))
                    for d, row in zip(full, found):
                        rows[d] = row.tobytes()
                ids = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, n), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(rows, pa.binary())], ["doc_id", "n_shingles", "set_id", "registers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_id binary, registers binary")


def fine_sketches(texts: DataFrame) -> DataFrame:
    """``id`` and ``fine``, the low bytes of FINE registers, of each text
    with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                for w in words_of(part.column(1)):
                    full = [d for d in range(len(w.offsets) - 1) if w.bounds[d] < w.bounds[d + 1]]
                    if full:
                        sets = [np.unique(w.shingles(d)) for d in full]
                        found = registers(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]), FINE)
                        fine = [row.tobytes() for row in (found & 255).astype(np.uint8)]
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array([w.first + d for d in full])), pa.array(fine, pa.binary())], ["id", "fine"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(sketch, f"id {kind}, fine binary")


def likely_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a band's members that lie in different components and may
    be similar enough by their sketches.

    A large band is dealt into blocks of about BLOCK members, and each pair of
    blocks is a task's group of its own, so no task holds a whole band."""
    blocks = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "component", "fine")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        sketch = np.frombuffer(b"".join(group["fine"].to_pylist()), np.uint8).reshape(-1, FINE)
        start = np.ascontiguousarray(sketch[:, :REGISTERS])
        ids, parts, block = (group[c].to_numpy() for c in ("id", "component", "own"))
        across = group["low"][0].as_py() != group["high"][0].as_py()
        out = []
        for i in range(len(ids)):
            others = np.flatnonzero((parts != parts[i]) & (ids > ids[i]) & ((block != block[i]) if across else True))
            others = others[(start[others] == start[i]).mean(1) + SLACK >= similarity]
            others = others[(sketch[others] == sketch[i]).mean(1) + FINE_SLACK >= similarity]
            out += [(ids[i], ids[j]) for j in others]
        return pa.table([pa.array([int(x[k]) for x in out], pa.int64()) for k in (0, 1)], schema=schema)

    return dealt.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough; rows also hold
    both texts and both sketches."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = {name: batch.column(name) for name in batch.schema.names}
            a, b = (np.frombuffer(b"".join(column[c].to_pylist()), ">u2").reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            guess = similarity_estimate(a, b, column["n_a"].to_numpy(), column["n_b"].to_numpy())
            likely = guess + SLACK >= similarity
            batch = batch.filter(pa.array(likely))
            sets = [[np.unique(w.shingles(d)) for w in words_of(batch.column(c)) for d in range(len(w.offsets) - 1)] for c in ("text_a", "text_b")]
            shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
            linked = [s >= similarity * (len(x) + len(y) - s) for s, x, y in zip(shared, *sets)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(verify, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links lead to, itself included) and ``kept`` (this row is that document, or
    its group has no doc_id at all) of each row."""
    sketched = keep(sketches(docs))
    known = sketched.where("set_id is not null and doc_id is not null")
    classes = keep(known.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first")).select("set_id", "first.*"))
    width = 2 * ROWS
    bands = classes.select(
        F.col("doc_id").alias("id"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))).alias("band"),
    )
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("members")).where("low <> high").select("band", "members")
    met = keep(bands.join(shared, "band"))
    central = keep(met.groupBy("id").agg(F.sum("members").alias("met")))
    live = keep(met.drop("members").join(central, "id").withColumn("component", F.col("id")))
    members = central.select(F.col("id").alias("doc_id"))
    texts = keep(classes.drop("set_id").join(members, "doc_id").join(docs.select("doc_id", "text"), "doc_id"))
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"), F.col("registers").alias(f"registers_{c}"), F.col("n_shingles").alias(f"n_{c}"))
    links = groups = tested = None
    for salts in (*PIVOTS, None):
        if live.isEmpty():
            break
        if salts:
            salt = F.pmod(F.xxhash64("id"), F.lit(salts))
            top = live.groupBy("band", salt.alias("salt")).agg(F.max(F.struct("met", "id", "component")).alias("pivot"))
            pivots = keep(top.select("band", F.col("pivot.id").alias("pivot"), F.col("pivot.component").alias("own")))
            pairs = live.join(pivots, "band").where("component <> own").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        else:
            open_texts = texts.join(live.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
            pairs = likely_pairs(live.join(keep(fine_sketches(open_texts)), "id"), similarity)
        pairs = pairs.distinct()
        pairs = keep(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        tested = pairs if tested is None else tested.union(pairs)
        found = keep(verified(pairs.join(side("a"), "a").join(side("b"), "b"), similarity))
        links = found if links is None else links.union(found)
        groups = components(links)
        if salts:
            rest = live.join(pivots.select("band", F.col("pivot").alias("id")), ["band", "id"], "left_anti").drop("component")
            rest = keep(rest.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
            open_bands = rest.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
            live = keep(rest.join(open_bands, "band"))
    named = classes.select("set_id", F.col("doc_id").alias("id"))
    if groups is not None:
        named = named.join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("id"))
    out = sketched.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
