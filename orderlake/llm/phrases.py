"""Phrases whose words go together more often than chance, for each language.

A phrase is a run of 2 to 5 words within a piece of text between punctuation
marks or line breaks. Its score compares its count with those of the two parts it
falls into where it is cut at its weakest point.

Runs of words are counted without loss in counting quotient filters. The ids of a
run's words are permuted so that the first becomes an evenly spread number, from
which the run can be restored; its high bits are the quotient, which places a
counter, and all other bits the remainder, which is stored whole. Each task fills
filters and sends them off by ranges of quotients, and the sorted filters of a
range are merged, so a frequent phrase costs one counter for each filter.

A run is frequent only if its parts are. Tasks know the frequent words, and later
the frequent pairs, by a bitmap of bounded size. It may let a rare run pass, which
is then counted in vain, but never hides one.

Null and empty texts have no words, and a null language counts as UNKNOWN. Rows that
repeat an id count as texts of their own. Texts without a frequent run give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import keep
from orderlake.llm.words import mix, words_of
from orderlake.operators.ranking import top_n_per_group

UNKNOWN = "und"
LONGEST = 5
FILTER_WORDS = 1 << 23  # numbers that a task gathers before it sends off its filters
RANGE = 1 << 22  # words of the corpus for each range of quotients
BITMAP = 1 << 28  # bits at most

_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(10, 14)]] = True
_SPACE = _STOP.copy()
_SPACE[[32, 9]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For runs of texts (columns text and lang): the words, the language of each
    text, and the id and piece of each word. An id stands for a word and its language."""
    codes: dict[str, int] = {}
    for batch in batches:
        langs = [UNKNOWN if x is None else x for x in batch.column(1).to_pylist()]
        codes |= {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(langs) - codes.keys()}
        code = np.array([codes[x] for x in langs], np.uint64)
        for w in words_of(batch.column(0), space=_SPACE):
            if len(w.hashes):
                sizes = np.diff(w.bounds)
                stops = np.concatenate([[0], np.cumsum(_STOP[w.data])])
                new = np.concatenate([[True], stops[w.starts[1:]] > stops[w.ends[:-1]]])
                new[w.bounds[:-1][sizes > 0]] = True
                ids = mix(w.hashes + np.repeat(code[w.first : w.first + len(sizes)], sizes))
                yield w, langs, ids, np.cumsum(new)


def count_words(docs: DataFrame) -> DataFrame:
    """id, lang, word and f, the number of times it occurs."""

    def send(found: list[tuple]) -> pa.RecordBatch:
        ids, times, words, langs = (np.concatenate(x) for x in zip(*found))
        ids, first, at = np.unique(ids, return_index=True, return_inverse=True)
        f = np.bincount(at, times).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(langs[first], pa.string()), pa.array(words[first], pa.binary()).cast(pa.string()), pa.array(f)], ["id", "lang", "word", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for w, langs, ids, _ in word_ids(batches):
            ids, first, times = np.unique(ids, return_index=True, return_counts=True)
            text = _LOWER[w.data].tobytes()
            words = np.array([text[a:b] for a, b in zip(w.starts[first].tolist(), w.ends[first].tolist())] + [None], object)[:-1]
            of = np.searchsorted(w.bounds, first, "right") - 1 + w.first
            found.append((ids, times, words, np.array(langs, object)[of]))
            size += len(ids)
            if size > FILTER_WORDS // 8:
                yield send(found)
                found, size = [], 0
        if found:
            yield send(found)

    rows = docs.select("text", "lang").mapInArrow(count, "id long, lang string, word string, f long")
    return rows.groupBy("id").agg(*[f(c).alias(f"{n}_{c}") for c in ("lang", "word") for f, n in ((F.min, "a"), (F.max, "b"))], F.sum("f").alias("f"))


def run_hash(words: list[np.ndarray]) -> np.ndarray:
    """An even number for each run of word ids; the columns are its words."""
    total = np.zeros(len(words[0]), np.uint64)
    for w in words:
        total = mix(total * _STEP + w)
    return total


def bitmap(runs: DataFrame, least: int = 1 << 19) -> np.ndarray:
    """Bits that are set for each run in the column words. It is put together by
    blocks, and its size is bounded."""
    size = least
    while size < min(BITMAP, 16 * runs.count()):
        size *= 2

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.array(batch.column(0).to_pylist(), np.int64).view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(slots(run_hash(list(words.T)), size).ravel().astype(np.int64))], ["slot"])

    def block(group: pa.Table) -> pa.Table:
        at = group["slot"].to_numpy()
        bits = np.zeros(least, bool)
        bits[at % least] = True
        return pa.table({"block": pa.array([int(at[0]) // least]), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    rows = runs.select("words").mapInArrow(places, "slot long").groupBy(F.floor(F.col("slot") / least)).applyInArrow(block, "block long, bits binary").collect()
    bits = np.zeros((size // least, least // 8), np.uint8)
    for row in rows:
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return np.stack([hashes, hashes >> np.uint64(32)]) & np.uint64(size - 1)


def known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    a, b = (bits[s >> np.uint64(3)] >> (s & np.uint64(7)).astype(np.uint8) & 1 for s in slots(hashes, 8 * len(bits)))
    return (a & b).astype(bool)


def permute(words: list[np.ndarray]) -> list[np.ndarray]:
    """Make the first word an even number; the others tell how to undo it."""
    return [words[0] + run_hash(words[1:]), *words[1:]]


def restore(words: list[np.ndarray]) -> list[np.ndarray]:
    return [words[0] - run_hash(words[1:]), *words[1:]]


def merge(words: list[np.ndarray], f: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Counters in order, equal runs as one."""
    order = np.argsort(words[0], kind="stable")
    same = lambda rows: [rows[0][1:] == rows[0][:-1], np.logical_and.reduce([r[1:] == r[:-1] for r in rows])]
    rows = [w[order] for w in words]
    first, whole = same(rows)
    if (first != whole).any():  # two runs share the even number, which is next to impossible
        order = np.lexsort(words[::-1])
        rows = [w[order] for w in words]
        _, whole = same(rows)
    starts = np.flatnonzero(np.concatenate([[True], ~whole]))[: len(f)]
    return [r[starts] for r in rows], np.add.reduceat(f[order], starts) if len(f) else f


def pack(words: list[np.ndarray], f: np.ndarray, bits: int) -> bytes:
    """A filter as bytes. Counters are sorted and share the high bits above;
    of the next bits, the quotient, only the number of counters for each value is kept."""
    q = max(1, int(len(f)).bit_length())
    rest = np.uint64(64 - bits - q)
    low = words[0] & np.uint64((1 << 64 - bits) - 1)
    load = np.bincount((low >> rest).astype(np.int64), minlength=1 << q).astype("<u4")
    wide = load.max(initial=0) > 255
    remainder = (low & np.uint64((1 << int(rest)) - 1)).astype("<u8")
    size = (int(rest) + 7) // 8
    small = np.minimum(f, 255).astype(np.uint8)
    parts = [
        np.array([q, wide, len(f)], "<i8"), load if wide else load.astype(np.uint8), remainder.view(np.uint8).reshape(-1, 8)[:, :size],
        *[w.astype("<u8") for w in words[1:]], small, f[small == 255].astype("<i8"),
    ]
    return b"".join(p.tobytes() for p in parts)


def unpack(data: bytes, n: int, bits: int, part: int) -> tuple[list[np.ndarray], np.ndarray]:
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    q, wide, count = take("<i8", 3).tolist()
    quotient = np.repeat(np.arange(1 << q, dtype=np.uint64), take("<u4" if wide else "u1", 1 << q))
    rest = 64 - bits - q
    size = (rest + 7) // 8
    remainder = np.zeros((count, 8), np.uint8)
    remainder[:, :size] = take("u1", count * size).reshape(count, size)
    first = quotient << np.uint64(rest) | remainder.view("<u8").ravel()
    if bits:
        first |= np.uint64(part << 64 - bits)
    words = [first, *[take("<u8", count) for _ in range(n - 1)]]
    f = take("u1", count).astype(np.int64)
    f[f == 255] = take("<i8", int((f == 255).sum()))
    return words, f


def count_runs(docs: DataFrame, lengths: range, seen: np.ndarray, span: int, least: int, bits: int) -> DataFrame:
    """words (ids) and f of each run that occurs at least so often. Only runs
    whose parts of span words are all in the bitmap seen are counted."""

    def send(found: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for n, runs in found.items():
            if runs:
                words = permute([np.concatenate(c) for c in zip(*runs)])
                words, f = merge(words, np.ones(len(words[0]), np.int64))
                part = (words[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(f), np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    data = pack([w[a:b] for w in words], f[a:b], bits)
                    yield pa.RecordBatch.from_pylist([{"n": n, "part": int(part[a]), "counters": data}], pa.schema([("n", pa.int32()), ("part", pa.int64()), ("counters", pa.binary())]))
                runs.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {n: [] for n in lengths}, 0
        for _, _, ids, piece in word_ids(batches):
            if len(ids) < span:
                continue
            cut = lambda a, n, i=0: a[i : len(a) - n + 1 + i]
            part = known(seen, run_hash([cut(ids, span, i) for i in range(span)])) & (cut(piece, span) == piece[span - 1 :])
            for n in lengths:
                if len(ids) >= n:
                    at = np.flatnonzero(np.logical_and.reduce([cut(part, n - span + 1, i) for i in range(n - span + 1)]) & (cut(piece, n) == piece[n - 1 :]))
                    found[n].append([ids[at + i] for i in range(n)])
                    size += n * len(at)
            if size > FILTER_WORDS:
                yield from send(found)
                size = 0
        yield from send(found)

    def total(group: pa.Table) -> pa.Table:
        n, part = group["n"][0].as_py(), group["part"][0].as_py()
        filters = [unpack(x, n, bits, part) for x in group["counters"].to_pylist()]
        words, f = merge([np.concatenate(c) for c in zip(*[x[0] for x in filters])], np.concatenate([x[1] for x in filters]))
        often = f >= least
        ids = np.stack(restore([w[often] for w in words]), 1).view(np.int64).ravel()
        return pa.table({"words": pa.ListArray.from_arrays(pa.array(np.arange(often.sum() + 1) * n, pa.int32()), pa.array(ids)), "f": pa.array(f[often])})

    rows = docs.select("text", "lang").mapInArrow(count, "n int, part long, counters binary")
    return rows.groupBy("n", "part").applyInArrow(total, "words array<long>, f long")


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent runs of one and more words (words, f), the words of the ids (id,
    lang, word), and the number of words of each language (lang, n)."""
    words = keep(count_words(docs))
    if not words.where("a_lang <> b_lang or a_word <> b_word").isEmpty():
        raise ValueError("two words share an id")
    words = words.select("id", F.col("a_lang").alias("lang"), F.col("a_word").alias("word"), "f")
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    bits = max(0, (total // RANGE).bit_length())
    single = words.where(F.col("f") >= least).select(F.array("id").alias("words"), "f")
    pairs = keep(count_runs(docs, range(2, 3), bitmap(single), 1, least, bits))
    longer = keep(count_runs(docs, range(3, LONGEST + 1), bitmap(pairs), 2, least, bits))
    return single.union(pairs).union(longer), words.drop("f"), sizes


def parts(words: Column, least: int) -> Column:
    """All runs within a run, of at least so many words and shorter than it."""
    n = F.size(words)
    runs = F.transform(F.sequence(F.lit(least), n - 1), lambda m: F.transform(F.sequence(F.lit(1), n - m + 1), lambda i: F.slice(words, i, m)))
    return F.when(n > least, F.flatten(runs)).otherwise(F.array().cast("array<array<bigint>>"))


def find_phrases(docs: DataFrame, least: int = 100, first: int = 2000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, its count a, the
    counts l and r of its parts, the number n of words, and score.

    A phrase occurs at least ``least`` times. The score is 1000 a n / (l r), rounded down, at
    the cut where it is lowest. Phrases that occur only within a longer one are left out.
    """
    runs, words, sizes = count_phrases(docs, least)
    phrases = runs.where(F.size("words") > 1).withColumnRenamed("f", "a")
    within = phrases.select(F.explode(parts(F.col("words"), 2)).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    phrases = keep(phrases.join(within, "words", "left").where("longer is null or longer < a").drop("longer"))
    spelled = phrases.select("words", F.posexplode("words").alias("at", "id")).join(words, "id").groupBy("words")
    spelled = spelled.agg(F.min("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    count_of = lambda side, name: runs.select(F.col("words").alias(side), F.col("f").alias(name))
    cuts = cuts.join(count_of("left", "l"), "left").join(count_of("right", "r"), "right").select("words", "a", "k", "l", "r")
    cuts = cuts.join(spelled, "words").join(sizes, "lang")
    exact = lambda c: f"cast({c} as decimal(16, 0))"
    score = F.expr(f"cast(1000 as decimal(4, 0)) * {exact('a')} * {exact('n')} div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "a", "n")).alias("cut")
    scored = cuts.groupBy("words", "lang", "phrase").agg(weakest).select("lang", "phrase", "cut.*")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    best = top_n_per_group(scored, ["lang"], order, first, ["phrase"])
    return best.select("lang", F.col("_rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
