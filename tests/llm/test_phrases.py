"""Phrase counts and scores against a plain version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import phrases


def plain(docs, least, first):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and often[p] >= f[p[i:j]]}
        scored = []
        for p in often.keys() - inner:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:first], 1)]
    return sorted(rows)


def texts():
    rng = random.Random(3)
    words = "new york city the of a Gross naïve straße 東京 x-ray it's".split()
    out = [(" ".join(rng.choices(words, k=40)) + rng.choice(". ,;!") + "\tnew York\x0bcity of the\r\n", rng.choice(["en", "de", None, ""])) for _ in range(120)]
    return out + [(None, "en"), ("", "de"), ("  . ", None), ("ab " * 3000, "en"), out[0], out[0]]


@pytest.mark.parametrize("least, first", [(8, 10_000), (3, 25)])
def test_phrases_match_plain_counts(spark, least, first):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts()], "text string, lang string, f long, words string").repartition(5)
    got = phrases.find_phrases(docs, least, first)
    assert sorted(tuple(r) for r in got.collect()) == plain(texts(), least, first)


def test_ranges_of_quotients_and_small_filters(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE", 500)
    docs = spark.createDataFrame(texts(), "text string, lang string")
    assert sorted(tuple(r) for r in phrases.find_phrases(docs, 8).collect()) == plain(texts(), 8, 2000)


@pytest.mark.parametrize("bits", [0, 3])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(1)
    part = 5 if bits else 0
    runs = [rng.integers(0, 2**64, 5000, dtype=np.uint64) for _ in range(3)]
    assert all((a == b).all() for a, b in zip(phrases.restore(phrases.permute(runs)), runs))
    runs[0] = runs[0] >> np.uint64(bits) | np.uint64(part << 61 if bits else 0)
    runs[0][:600] = runs[0][0]  # a quotient with many counters
    words, f = phrases.merge(runs, rng.integers(1, 2**40, 5000))
    got, g = phrases.unpack(phrases.pack(words, f, bits), 3, bits, part)
    assert (f == g).all() and all((a == b).all() for a, b in zip(got, words)) and len(f) == 5000


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
