"""Quality rules with perplexity bands for each language.

Spark counts every word of the corpus together with the word before it, case kept. The
language model is an interpolated modified Kneser-Ney model over these pairs: a pair's
count is lessened by a discount, and what its history (the word before) saves that way goes
to all words in proportion to the number of different histories they have. A text's first
word has the start of the text as its history. The texts are dealt into two halves, and each
is judged by the counts of the other: a text says nothing about itself, and neither do its
copies, which share its half.

The model lies in arrays sorted by hash. Tasks hold at most about SHARD words and pairs at a
time. A larger model is cut by word into several, which are passed over in turn, and their
shares of each text's log probability are added up.

A document is held against the middle half of its language's documents, on the log scale. Its
perplexity may lie up to WIDTH times the height of that half above it. A low one only tells
that a similar text exists. Texts of too few, too common words are found by the perplexity
that the model gives without histories, which may lie as far above or below its own middle half.
Documents without a language are held against all documents.

A null or empty text has no words; it fails the rules and has no perplexity.
Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import add_columns, keep
from orderlake.llm.words import Words, mix, sequence_hashes, words_of

WIDTH = 2.0
LEAST_WORDS = 50
SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = re.compile(r"[\x20\x09-\x0D]")
SHARD = 1 << 22
GATHER = 1 << 21  # words that a task counts before it sends them off
PART = 1 << 24  # bytes of text whose pairs are added up at once
FOLLOWERS = [f"f{h}_{k}" for h in (0, 1) for k in (1, 2, 3, 4, "seen")]
SHORT = 1 << 18  # words with a short code
SLOTS = 1 << 12  # of words; a shard takes whole slots


@dataclass
class Shard:
    """Words whose code leaves ``part`` when divided by ``parts``, in order, and the
    pairs that end in them. Values are by half; a text of half h is judged by row 1 - h."""

    part: int
    parts: int
    words: np.ndarray
    p: np.ndarray  # without a history
    unseen: np.ndarray
    histories: np.ndarray
    log_weight: np.ndarray  # of p after a history
    pairs: np.ndarray
    gain: np.ndarray  # what a pair adds to p, before it is weighted


def keyed(docs: DataFrame) -> DataFrame:
    """text and text_key, its hash; the lowest bit is the text's half."""
    return docs.select(F.xxhash64("text").alias("text_key"), "text")


def with_history(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """48-bit codes of the distinct words in order, led by 0, the start of a text; and the
    place in them of the word before each word, and of the word."""
    codes, at = np.unique(np.concatenate([[0], (w.hashes >> np.uint64(16)).view(np.int64)]), return_inverse=True)
    before = at[:-1].copy()
    before[w.bounds[:-1][np.diff(w.bounds) > 0]] = 0
    return codes, before.astype(np.int32), at[1:].astype(np.int32)


def pair_codes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(mix(before.view(np.uint64)) + after.view(np.uint64)).view(np.int64)


def add_pairs(before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words in order, and the distinct pairs as places in them, in order, with their counts."""
    words, at = np.unique(np.concatenate([before, after]), return_inverse=True)
    pairs, at = np.unique(at[: len(before)] << 32 | at[len(before) :], return_inverse=True)
    return words, pairs >> 32, pairs & 0xFFFFFFFF, np.stack([np.bincount(at, n, len(pairs)).astype(np.int64) for n in counts])


def pack(x: np.ndarray) -> bytes:
    """Compress whole numbers, all lowest bytes first, then all second ones, and so on."""
    return pa.compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n).T).view(np.int64)[:, 0]


def long_codes(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    return np.where(codes < len(frequent), frequent[np.minimum(codes, len(frequent) - 1)], codes - len(frequent))


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Words that occur often in the first texts of each task, most frequent first,
    led by the start of a text. They are sent as their place in this list, which
    takes less room; a word that is missing here is sent as its code."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches):
            if i == 0:
                for w in words_of(batch.column(1), fold_case=False):
                    words, _, after = with_history(w)
                    n = np.bincount(after, minlength=len(words))
                    yield pa.RecordBatch.from_arrays([pa.array(words[n > 1]), pa.array(n[n > 1])], ["word", "n"])
                    break

    found = keyed(docs).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.concatenate([[0], found.orderBy(F.desc("n"), "word").limit(SHORT).toArrow()["word"].to_numpy()])


def count_pairs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """What the model needs of all pairs, n0 and n1 being counts in either half, and
    f0_1 to f0_4 and f0_seen how many words follow a history one to four times or at all:

    - ``pair``: a pair that both halves know, the slot of its last word, and its history's followers
    - ``history``: how often a history that both halves know occurs, and its followers
    - ``total``: the followers of all histories of a part
    - ``words``: how many histories of a part its words have, packed for ``count_histories``
    """
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART
    order = np.argsort(frequent)

    def short(words: np.ndarray) -> np.ndarray:
        place = order[np.minimum(np.searchsorted(frequent, words, sorter=order), len(order) - 1)]
        return np.where(frequent[place] == words, place, words + len(frequent))

    def send(found: list) -> pa.RecordBatch:
        words = np.unique(np.concatenate([x[0] for x in found]))
        pairs = np.empty(sum(len(x[1]) for x in found), np.int64)
        end = 0
        for known, before, after, half in found:
            place = np.searchsorted(words, known)
            pairs[end : end + len(before)] = (place[before] << 31 | place[after]) << 1 | half
            end += len(before)
        found.clear()
        pairs, n = np.unique(pairs, return_counts=True)
        first = np.flatnonzero(np.diff(pairs >> 1, prepend=-1))
        counts = np.stack([np.add.reduceat(np.where(pairs & 1 == h, n, 0), first) for h in (0, 1)])
        pairs, words = pairs[first] >> 1, short(words)
        before, after = words[pairs >> 31], words[pairs & 0x7FFFFFFF]
        part = before % parts
        order = np.lexsort((before, part))
        rows = []
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            columns = [np.diff(before[at], prepend=0), after[at], *counts[:, at]]
            rows.append((part[at[0]], len(at), *map(pack, columns)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "size", "before", "after", "n0", "n1"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            half = batch.column(0).to_numpy() & 1
            for w in words_of(batch.column(1), fold_case=False):
                of = np.repeat(half[w.first : w.first + len(w.bounds) - 1], np.diff(w.bounds))
                if len(of):
                    found.append((*with_history(w), of.astype(np.int8)))
                    size += len(of)
                if size > GATHER:
                    yield send(found)
                    found, size = [], 0
        if found:
            yield send(found)

    kinds = pa.schema([("kind", pa.string()), *[(c, pa.int64()) for c in ["word", "pair", "n0", "n1", *FOLLOWERS]], *[(c, pa.binary()) for c in ("words", "h0", "h1")]])

    def rows(kind: str, **columns: np.ndarray | list) -> pa.Table:
        size = len(columns["word"])
        given = {"kind": pa.repeat(kind, size)} | {c: pa.array(x) for c, x in columns.items()}
        return pa.table([given.get(f.name, pa.nulls(size, f.type)) for f in kinds], kinds)

    def add(group: pa.Table) -> pa.Table:
        found = []
        for row in group.to_pylist():
            before, after, *counts = (unpack(row[c], row["size"]) for c in ("before", "after", "n0", "n1"))
            found.append((np.cumsum(before), after, np.stack(counts)))
        codes, before, after, counts = add_pairs(*(np.concatenate(x, -1) for x in zip(*found)))
        words = long_codes(codes, frequent)
        first = np.flatnonzero(np.diff(before, prepend=-1))
        times = np.stack([x for n in counts for x in (n == 1, n == 2, n == 3, n == 4, n > 0)]).astype(np.int64)
        followers, n = np.add.reduceat(times, first, 1), np.add.reduceat(counts, first, 1)
        both, known = counts.min(0) > 0, n.min(0) > 0
        of = np.repeat(np.arange(len(first)), np.diff(first, append=len(before)))[both]
        numbers = lambda n, followers: dict(zip(["n0", "n1", *FOLLOWERS], [*n, *followers]))
        tables = [
            rows("pair", word=words[after[both]] % SLOTS, pair=pair_codes(words[before[both]], words[after[both]]), **numbers(counts[:, both], followers[:, of])),
            rows("history", word=words[before[first[known]]], **numbers(n[:, known], followers[:, known])),
            rows("total", word=[0], **numbers(counts.sum(1, keepdims=True), followers.sum(1, keepdims=True))),
        ]
        histories = np.stack([np.bincount(after, c > 0, len(codes)).astype(np.int64) for c in counts])
        groups = 1 + parts // 4
        for g in range(groups):
            at = np.flatnonzero((codes % groups == g) & (histories.max(0) > 0))
            if len(at):
                tables.append(rows("words", word=[g], n0=[len(at)], words=[pack(np.diff(codes[at], prepend=0))], h0=[pack(histories[0, at])], h1=[pack(histories[1, at])]))
        return pa.concat_tables(tables)

    dealt = keyed(docs).mapInArrow(count, "part long, size long, before binary, after binary, n0 binary, n1 binary")
    numbers = ", ".join(f"{c} long" for c in ["word", "pair", "n0", "n1", *FOLLOWERS])
    return dealt.groupBy("part").applyInArrow(add, f"kind string, {numbers}, words binary, h0 binary, h1 binary")


def count_histories(counted: DataFrame, frequent: np.ndarray) -> DataFrame:
    """word with n0 and n1, how many different histories it has in either half."""

    def add(group: pa.Table) -> pa.Table:
        found = [(np.cumsum(unpack(r["words"], r["n0"])), unpack(r["h0"], r["n0"]), unpack(r["h1"], r["n0"])) for r in group.to_pylist()]
        codes, *counts = (np.concatenate(x) for x in zip(*found))
        codes, at = np.unique(codes, return_inverse=True)
        words = long_codes(codes, frequent)
        return pa.table([words, *[np.bincount(at, n, len(codes)).astype(np.int64) for n in counts]], ["word", "n0", "n1"])

    return counted.where("kind = 'words'").select("word", "n0", "words", "h0", "h1").groupBy("word").applyInArrow(add, "word long, n0 long, n1 long")


def discounts(rare: list[int]) -> np.ndarray:
    """What is taken off a count of 0, 1, 2, and 3 or more; rare says how many
    words or pairs occur one to four times."""
    one, two, three, four = (max(1, x or 0) for x in rare)
    y = one / (one + 2 * two)
    pairs = ((1, one, two), (2, two, three), (3, three, four))
    return np.array([0, *[min(0.95 * k, max(0.05, k - (k + 1) * y * more / less)) for k, less, more in pairs]])


def language_model(docs: DataFrame) -> Iterator[Shard]:
    """The model, one shard after the other. A word or pair that only one half knows is
    unseen wherever it is judged, so it takes no place in the arrays."""
    frequent = frequent_words(docs)
    counted = keep(count_pairs(docs, frequent))
    of = lambda kind: counted.where(F.col("kind") == kind)
    words = keep(count_histories(counted, frequent))
    shared = (F.col("n0") > 0) & (F.col("n1") > 0)
    sums = [F.count(F.lit(1)).alias("words"), F.count_if(shared).alias("shared")]
    for n in ("n0", "n1"):
        sums += [F.sum(n).alias(n), F.count_if(F.col(n) > 0).alias(f"{n}_seen"), *[F.count_if(F.col(n) == k).alias(f"{n}_{k}") for k in range(1, 5)]]
    totals = words.agg(*sums).first()
    size, parts = totals["shared"] + of("pair").count(), 1
    while parts < SLOTS and parts * SHARD < size:
        parts *= 2
    cut = [discounts([totals[f"{n}_{k}"] for k in range(1, 5)]) for n in ("n0", "n1")]
    unseen = []
    for n, c in zip(("n0", "n1"), cut):
        once, twice, seen = totals[f"{n}_1"], totals[f"{n}_2"], totals[f"{n}_seen"]
        left = c[1] * once + c[2] * twice + c[3] * (seen - once - twice)
        unseen.append(max(left, 0.5) / max(1, totals[n] or 0) / max(1, totals["words"]))  # shared by all words known

    followers = of("total").agg(*[F.sum(c).alias(c) for c in FOLLOWERS]).first()
    pair_cut = [[float(x) for x in discounts([followers[f"f{h}_{k}"] for k in range(1, 5)])] for h in (0, 1)]

    def saved(h: int) -> Column:
        """What the discounts take off all pairs of a history."""
        once, twice, seen = (F.col(f"f{h}_{k}") for k in (1, 2, "seen"))
        return pair_cut[h][1] * once + pair_cut[h][2] * twice + pair_cut[h][3] * (seen - once - twice)

    def lessened(h: int) -> Column:
        n = F.col(f"n{h}")
        return n - F.when(n == 1, pair_cut[h][1]).when(n == 2, pair_cut[h][2]).otherwise(pair_cut[h][3])

    def arrays(rows: DataFrame, part: int, key: str, values: list[Column]) -> tuple[np.ndarray, np.ndarray]:
        table = rows.where(F.col("word") % parts == part).select(key, *[x.cast("float").alias(f"v{h}") for h, x in enumerate(values)]).toArrow()
        order = np.argsort(table[key].to_numpy())
        return table[key].to_numpy()[order], np.stack([table[f"v{h}"].to_numpy()[order] for h in (0, 1)])

    for part in range(parts):
        known, count = arrays(words.where(shared), part, "word", [F.col("n0"), F.col("n1")])
        p = [(n - c[np.minimum(n, 3).astype(int)]) / max(1, totals[f"n{h}"] or 0) + unseen[h] for h, (n, c) in enumerate(zip(count, cut))]
        histories = arrays(of("history"), part, "word", [F.log(saved(h) / F.col(f"n{h}")) for h in (0, 1)])
        pairs = arrays(of("pair"), part, "pair", [lessened(h) / saved(h) for h in (0, 1)])
        yield Shard(part, parts, known, np.array(p, np.float32), np.array(unseen), *histories, *pairs)


def look_up(wanted: np.ndarray, half: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """The value that a half has for each wanted key."""
    distinct, at = np.unique(wanted, return_inverse=True)
    if not len(keys):
        return missing[half]
    place = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    return np.where(keys[place] == distinct, values[:, place], missing[:, None])[half, at]


def log_probabilities(docs: DataFrame, shard: Shard) -> DataFrame:
    """text_key, words, and what a shard's words add to the text's log probability:
    log_p with and log_p_word without histories."""
    nothing = np.zeros(2)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for w in words_of(batch.column(1), fold_case=False):
                sizes = np.diff(w.bounds)
                key = keys[w.first : w.first + len(sizes)]
                text = np.repeat(np.arange(len(sizes)), sizes)
                judge = 1 - (key[text] & 1)
                codes, before, after = with_history(w)
                before, words = codes[before], codes[after]
                mine = before % shard.parts == shard.part
                weights = look_up(before[mine], judge[mine], shard.histories, shard.log_weight, nothing)
                weight = np.bincount(text[mine], weights, len(sizes))
                mine = words % shard.parts == shard.part
                p = look_up(words[mine], judge[mine], shard.words, shard.p, shard.unseen)
                gain = look_up(pair_codes(before[mine], words[mine]), judge[mine], shard.pairs, shard.gain, nothing)
                with_pairs, alone = (np.bincount(text[mine], np.log(x), len(sizes)) for x in (p + gain, p))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, sizes, weight + with_pairs, alone)], ["text_key", "words", "log_p", "log_p_word"])

    return keyed(docs).mapInArrow(add, "text_key long, words long, log_p double, log_p_word double").where("words > 0")


def perplexities(docs: DataFrame) -> DataFrame:
    """text_key of each text that has words, with log_perplexity, and
    log_word_perplexity, which leaves histories out."""
    found, parts = None, 0
    for shard in language_model(docs):
        share = keep(log_probabilities(docs, shard))
        found, parts = share if found is None else found.union(share), shard.parts
    # Copies of a text have equal rows, so the mean over a text's rows is that over its shards.
    mean = lambda c: -parts * F.avg(F.col(c) / F.col("words"))
    return found.groupBy("text_key").agg(mean("log_p").alias("log_perplexity"), mean("log_p_word").alias("log_word_perplexity"))


def measures(texts: pa.Array) -> list[pa.Array]:
    """Word rules of each text."""
    rows = []
    values = texts.to_pylist()
    for w in words_of(texts, fold_case=False):
        for d in range(len(w.offsets) - 1):
            text = values[w.first + d] or ""
            h = w.hashes[w.bounds[d] : w.bounds[d + 1]]
            repeated = 0
            if len(h) > 3:
                _, at, times = np.unique(sequence_hashes(h, 3), return_inverse=True, return_counts=True)
                often = np.concatenate([[False, False], times[at] > 1, [False, False]])
                repeated = int((often[:-2] | often[1:-1] | often[2:]).sum())
            lines = [x for x in text.split("\n") if SPACES.sub("", x)]
            rows.append((len(h), len(SPACES.sub("", text)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated))
    return [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)]


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the measures of each text, ``base_failed``,
    ``log_perplexity`` and ``log_word_perplexity`` (natural log for each word),
    the limits of its language and ``kept``. ``lowest`` and ``highest`` limit the
    latter perplexity, ``highest_with_history`` the former."""
    rows = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_key"))
    found = add_columns(rows, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long", measures).drop("text")
    found = found.join(perplexities(docs), "text_key", "left").drop("text_key")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = keep(found.withColumn("base_failed", failed))

    def limits(c: str) -> tuple[Column, Column]:
        low, high = (F.percentile_approx(c, p, 10_000) for p in (0.25, 0.75))
        return low - WIDTH * (high - low), high + WIDTH * (high - low)

    lowest, highest = limits("log_word_perplexity")
    band = [limits("log_perplexity")[1].alias("highest_with_history"), lowest.alias("lowest"), highest.alias("highest")]
    sound = found.where("not base_failed")
    general = {c: x or 0.0 for c, x in sound.agg(*band).first().asDict().items()}
    judged = found.join(sound.where("lang is not null").groupBy("lang").agg(*band), "lang", "left").fillna(general)
    usual = (F.col("log_perplexity") <= F.col("highest_with_history")) & F.col("log_word_perplexity").between(F.col("lowest"), F.col("highest"))
    return judged.withColumn("kept", ~F.col("base_failed") & usual)
