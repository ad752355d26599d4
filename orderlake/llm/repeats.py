"""Remove passages that repeat anywhere in a corpus, byte by byte.

A byte goes when a string of LENGTH bytes that covers it also starts somewhere
else, in the same or another text. Strings are judged on the input, not on what
is left, and never reach over the end of a text.

1. Every string of LENGTH bytes has an anchor: the smallest hash among its short
   grams. Equal strings have equal anchors, so a text becomes runs of string
   starts that share one. Equal strings also agree on SIDE bytes left or right of
   their anchor. Only runs that share such a side with another can repeat; tasks know
   these sides by a bitmap of bounded size, which may let others pass.
2. Those runs meet by anchor. Tasks fingerprint each string of a run and mark the
   fingerprints that occur twice. The runs of a frequent anchor are dealt into
   blocks, and each pair of blocks is compared in some task.
3. Marked strings are joined into spans and cut from their texts.

Texts without repeats are never shuffled. Copies of a text are handled once; they lose
all of it if it is long enough. A null text counts as empty. Rows that repeat an id are
separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.phrases import bitmap, known, run_hash
from orderlake.llm.store import keep
from orderlake.llm.words import mix, text_bytes

LENGTH = 400
GRAM = 16
WIDTH = LENGTH - GRAM + 1  # grams in a string
SIDE = (LENGTH + GRAM) // 2  # bytes from an anchor on, or up to its end, one of which is in any string around it
BLOCK = 2000  # runs of one anchor that are compared together
GROUP = 2000  # runs, of any anchors, that a task compares at a time

_factor = np.uint64(0xD6E8FEB86659FD93)
_inverse = np.uint64(pow(int(_factor), -1, 2**64))
_code = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64)


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each string of that length."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    up, down = np.full(len(data), _factor, np.uint64), np.full(len(data) - length + 1, _inverse, np.uint64)
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_code[data] * np.multiply.accumulate(up), dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * np.multiply.accumulate(down))


def anchors(grams: np.ndarray) -> np.ndarray:
    """The smallest gram hash in the string that starts at each byte."""
    width = WIDTH
    n = len(grams) - width + 1
    if n <= 0:
        return grams[:0]
    padded = np.full(-(-len(grams) // width) * width, np.uint64(2**64 - 1))
    padded[: len(grams)] = grams
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, 1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last start of each run of strings in a text, whether it holds its
    anchor more than once, and four keys by which runs meet: right side, left side,
    anchor, and anchor again for runs that hold it twice. A missing key is 0."""
    grams = fingerprints(data, GRAM)
    lowest = anchors(grams)
    cuts = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
    first = np.concatenate([[0], cuts]) if len(lowest) else cuts
    last = np.append(cuts, len(lowest))[: len(first)] - 1
    anchor = lowest[first]
    hits = np.flatnonzero(np.isin(grams, anchor))
    hits = hits[np.argsort(grams[hits], kind="stable")]
    order = np.searchsorted(grams[hits], anchor)  # hits of an anchor are in order of place
    at, many = np.zeros(len(first), int), np.zeros(len(first), bool)
    for i, (a, low, high, j) in enumerate(zip(anchor.tolist(), first.tolist(), (last + WIDTH).tolist(), order.tolist())):
        while hits[j] < low:
            j += 1
        at[i] = hits[j]
        many[i] = j + 1 < len(hits) and hits[j + 1] < high and grams[hits[j + 1]] == a
    sides = np.append(fingerprints(data, SIDE), np.uint64(0))
    side = lambda start: np.where((start >= 0) & (start < len(sides) - 1), sides[np.clip(start, 0, len(sides) - 1)], np.uint64(0))
    right, left = side(at), side(at + GRAM - SIDE)
    key = lambda x, salt: np.where(x != 0, mix(x + np.uint64(salt)), np.uint64(0))
    return first, last, many, np.stack([key(right, 1), key(left, 2), key(anchor, 3), key(anchor, 4)])


def single(copied: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Index and bytes of each text of a batch that is handled here: those with
    copies have a row of their own elsewhere."""
    data, at = text_bytes(batch.column("text"))
    once = ~known(copied, run_hash([batch.column("text_key").to_numpy().view(np.uint64)])) | batch.column("merged").to_numpy(zero_copy_only=False)
    for d in np.flatnonzero(once & (np.diff(at) >= LENGTH)).tolist():
        yield d, data[at[d] : at[d + 1]]


def keys(texts: DataFrame, copied: np.ndarray) -> DataFrame:
    """How often each key of a run occurs, and its kind."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.uint64)]
            for _, data in single(copied, batch):
                _, _, many, met = runs(data)
                met[3][~many] = 0
                found.append(met)
            found = np.concatenate(found, 1)
            kinds = np.repeat(np.arange(4, dtype=np.int8), found.shape[1])[found.ravel() != 0]
            yield pa.RecordBatch.from_arrays([pa.array(found[found != 0].view(np.int64)), pa.array(kinds)], ["key", "kind"])

    return texts.mapInArrow(cut, "key long, kind byte").groupBy("key", "kind").agg(F.count(F.lit(1)).alias("many"))


def slices(texts: DataFrame, copied: np.ndarray, shared: np.ndarray) -> DataFrame:
    """The bytes of each run that shares a key with another."""

    def send(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["text_id", "anchor", "first", "data"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], batch.column("text_id")
            for d, data in single(copied, batch):
                first, last, _, found = runs(data)
                meets = np.logical_or.reduce([known(shared, run_hash([found[k]])) & (found[k] != 0) for k in (0, 1, 3)])
                text_id = ids[d].as_py()
                for i in np.flatnonzero(meets).tolist():
                    rows.append((text_id, int(found[2][i].view(np.int64)), int(first[i]), data[first[i] : last[i] + LENGTH].tobytes()))
                if len(rows) > 5000:
                    yield send(rows)
                    rows = []
            if rows:
                yield send(rows)

    return texts.mapInArrow(cut, "text_id binary, anchor long, first int, data binary")


def repeated(group: pa.Table) -> pa.Table:
    """Spans of bytes covered by strings that occur twice in a group of runs."""
    prints = [fingerprints(np.frombuffer(x, np.uint8), LENGTH) for x in group["data"].to_pylist()]
    _, at, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    again = times[at] > 1
    rows, starts, ends = [], [], []
    low = 0
    for i, (first, p) in enumerate(zip(group["first"].to_pylist(), prints)):
        marked = np.flatnonzero(np.diff(np.concatenate([[0], again[low : low + len(p)].view(np.int8), [0]])))
        low += len(p)
        rows += [i] * (len(marked) // 2)
        starts += (marked[::2] + first).tolist()
        ends += (marked[1::2] + first + LENGTH - 1).tolist()
    return pa.table({"text_id": group["text_id"].take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})


def spans_of(texts: DataFrame, copied: np.ndarray) -> DataFrame:
    """text_id, start and end of what repeats; spans may overlap."""
    counts = keep(keys(texts, copied))
    shared = counts.where("kind in (0, 1) and many > 1 or kind = 3")
    total = shared.agg(F.sum("many")).first()[0] or 0
    found = slices(texts, copied, bitmap(shared.select(F.array("key").alias("words"))))
    frequent = counts.where((F.col("kind") == 2) & (F.col("many") > BLOCK)).select(F.col("key").alias("anchor"), F.ceil(F.col("many") / BLOCK).cast("int").alias("blocks"))
    dealt = found.join(frequent, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("text_id", "first"), F.col("blocks")).cast("int"))
    pair = lambda other: F.pmod(F.xxhash64("anchor", F.least("own", other), F.greatest("own", other)), F.lit(1 + total // GROUP))
    groups = F.array_distinct(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair))  # a group may hold many pairs, but each run once
    return dealt.withColumn("group", F.explode(groups)).groupBy("group").applyInArrow(repeated, "text_id binary, start int, end int")


def cut_out(text: str, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go, and in how many spans."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans or ()], 1)
    np.add.at(change, [s["end"] for s in spans or ()], -1)
    gone = np.cumsum(change[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum())


def remove(texts: DataFrame) -> DataFrame:
    """text_id, n_removed, n_spans, kept (the bytes that stay) of texts with spans."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200).to_pylist()
                rows = [cut_out(r["text"], r["spans"]) for r in part]
                columns = [pa.array([r["text_id"] for r in part], pa.binary()), *[pa.array([r[i] for r in rows], k) for i, k in ((1, pa.int64()), (2, pa.int64()), (0, pa.binary()))]]
                yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_removed", "n_spans", "kept"])

    return texts.select("text_id", "text", "spans").mapInArrow(cut, "text_id binary, n_removed long, n_spans long, kept binary")


def held(rows: DataFrame, bits: np.ndarray, inside: bool) -> DataFrame:
    """The rows whose text_key is in a bitmap, or those whose isn't."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = known(bits, run_hash([batch.column("text_key").to_numpy().view(np.uint64)]))
            yield batch.filter(pa.array(found == inside))

    return rows.mapInArrow(pick, rows.schema)


def as_bits(ids: DataFrame) -> np.ndarray:
    return bitmap(ids.select(F.array(text_key()).alias("words")))


def text_key() -> Column:
    return F.xxhash64("text_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 (the digest of the bytes
    that stay) and text (these bytes, without characters cut in half) of each row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.md5(text)).alias("text_id"), text.alias("text")).withColumn("text_key", text_key())
    copies = keep(rows.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    copied = as_bits(copies)
    merged = held(rows.drop("doc_id"), copied, True).groupBy("text_id", "text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    merged = keep(merged)
    texts = rows.select("text_id", "text_key", "text", F.lit(False).alias("merged")).union(merged.select("text_id", "text_key", "text", F.lit(True)))
    whole = merged.where((F.col("copies") > 1) & (F.octet_length("text") >= LENGTH)).select("text_id", F.lit(0).alias("start"), F.octet_length("text").alias("end"))
    spans = keep(spans_of(texts, copied).union(whole).groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    changed = as_bits(spans)
    once = held(held(rows.select("text_id", "text_key", "text"), changed, True), copied, False).union(held(merged.select("text_id", "text_key", "text"), changed, True))
    results = keep(remove(once.join(spans, "text_id", "left")))
    same = held(rows, changed, False).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), "text")
    short = rows.select("doc_id", "text_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"))
    other = held(short, changed, True).join(results, "text_id").select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), readable(F.col("kept")).alias("text"))
    return same.union(other)


def readable(kept: Column) -> Column:
    """Bytes as text, without what is left of characters that were cut in half."""
    return F.regexp_replace(F.call_function("make_valid_utf8", kept.cast("string")), "\ufffd", "")
