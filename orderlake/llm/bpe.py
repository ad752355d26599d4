"""Byte-level BPE encoding and decoding of whole documents.

Each task splits its texts into pretokens and merges the new ones of an Arrow
batch together: an index maps each adjacent pair of tokens to all positions
where it occurs, the pairs that have a merge rule are applied in ascending rank
over all their positions, and each merge moves the neighbouring pairs to their
new lists. A pretoken seen before in the task is looked up.

A null text counts as empty and has no tokens. Rows with equal ids are encoded
one by one. The text of the special token counts as that token, as in the
``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRETOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space next to other white space: only then do pretokens reach over a space.
SPACE_RUN = re.compile(r" \s|[^\S ] ")
CACHED = 600_000  # pretokens remembered in a task, for bounded memory


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def every_other(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs of equal tokens that overlap, those merged from left to right."""
    out, taken = [], -1
    for i, j in zip(positions.tolist(), after[positions].tolist()):
        if i != taken:
            out.append(i)
            taken = j
    return np.array(out, np.int64)


class Codec:
    """Merge rules and token bytes of one vocabulary file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        token = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        token |= {i: t.encode() for t, i in self.special.items()}
        spelled = [token.get(i, b"") for i in range(max(token) + 1)]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in spelled])])
        self.of_byte = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        rules = []  # by rank: the two tokens and what they become
        for pair in spec["model"]["merges"]:
            x, y = pair.split(" ") if isinstance(pair, str) else pair
            rules.append((vocab[x], vocab[y], vocab[x + y]))
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        keys = self.rules[:, 0] << 32 | self.rules[:, 1]
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], -1)
        self.seen: dict[str, bytes] = {}  # ids of pretokens and pieces

    def merge(self, pretokens: list[str]) -> list[bytes]:
        """Token ids (int32) of each pretoken, merged all together by a pair index."""
        joined = b"".join(p.encode() + b"\0" for p in pretokens)
        data = np.frombuffer(b"\0" + joined, np.uint8)
        ends = np.cumsum([len(p.encode()) + 1 for p in pretokens], dtype=np.int64)
        tokens = np.array(self.of_byte, np.int64)[data]
        tokens[0] = tokens[ends] = -1  # between pretokens; also what a merge has taken
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        where: dict[int, list[np.ndarray]] = {}  # positions of each pair, by the rank of its rule
        active: list[int] = []

        def index(at: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            key = np.where((left >= 0) & (right >= 0), left << 32 | right, -2)
            slot = np.searchsorted(self.keys[:-1], key)
            known = np.flatnonzero(self.keys[slot] == key)
            if not len(known):
                return
            ranks = self.ranks[slot[known]]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[known[order]]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                rank = int(ranks[low])
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(at[low:high])

        index(np.arange(len(data) - 1), tokens[:-1], tokens[1:])
        while active:
            rank = heapq.heappop(active)
            x, y, merged = self.rules[rank].tolist()
            lists = where.pop(rank)
            i = np.concatenate(lists) if len(lists) > 1 else lists[0]
            i = i[(tokens[i] == x) & (tokens[after[i]] == y)]  # earlier merges took the others
            if x == y:
                i = every_other(np.unique(i), after)
            if not len(i):
                continue
            j = after[i]
            k = after[j]
            tokens[i], tokens[j], after[i], before[k] = merged, -1, k, i
            h = before[i]
            left = tokens[h]
            fresh = left != merged  # else the pair is the right-hand one of h
            index(np.concatenate([i, h[fresh]]), np.concatenate([np.full(len(i), merged), left[fresh]]), np.concatenate([tokens[k], np.full(int(fresh.sum()), merged)]))
        kept = tokens >= 0
        ids, cuts = tokens[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept)[ends]).tolist()
        return [ids[low:high] for low, high in zip([0, *cuts], cuts)]

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own."""
        if self.cut and self.cut.search(text):
            return [x for i, part in enumerate(self.cut.split(text)) for x in ([part] if i % 2 else self.pieces(part))]
        if SPACE_RUN.search(text):
            return PRETOKENS.findall(text)
        first, *rest = text.split(" ")
        return ([first] if first else []) + [" " + x for x in rest]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """A list of token ids for each text."""
        if len(self.seen) > CACHED:
            self.seen.clear()
        ids_of = self.seen
        ids_of.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        parts = [self.pieces(t) for t in texts]
        split = {x: PRETOKENS.findall(x) for x in set(chain.from_iterable(parts)).difference(ids_of)}
        unseen = list(set(chain.from_iterable(split.values())).difference(ids_of))
        ids_of.update(zip(unseen, self.merge(unseen)))
        for x, ps in split.items():
            if len(ps) > 1:
                ids_of[x] = b"".join(map(ids_of.__getitem__, ps))
        rows = [b"".join(map(ids_of.__getitem__, p)) for p in parts]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """The text of each list of ids; a null list counts as empty."""
        ids = encoded.flatten().to_numpy(zero_copy_only=False)
        lengths = encoded.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        size = self.starts[ids + 1] - self.starts[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], size)]
        offsets = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        raw = pa.Array.from_buffers(pa.binary(), len(encoded), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no encoder made can cut a character in two
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


TOGETHER = 4 << 20  # bytes or ids of the rows handled together; a longer row is handled alone


def portions(batch: pa.RecordBatch, lengths: pa.Array) -> Iterator[pa.RecordBatch]:
    """Slices of a batch by the length of its rows, for bounded memory."""
    ends = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + TOGETHER, "right")))
        yield batch.slice(low, high - low)
        low = high


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for each row.

    tokenizer_json is the content of a byte-level BPE file of the
    ``tokenizers`` library. Other columns are not returned.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_json)
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(1))):
                ids = codec.encode([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The rows of encode_documents with ``text`` decoded from their ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer_json)
        for batch in batches:
            for part in portions(batch, pc.list_value_length(batch.column(1))):
                yield pa.RecordBatch.from_arrays([*part.columns, codec.decode(part.column(1))], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
