"""Each operator against a plain version of itself, on small made-up texts."""

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from orderlake.llm import bpe, decontaminate, licenses, neardup, perplexity, private, quality, repeats

WORD = r"[^\x20\x09-\x0D]+"


def sentence(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta tree river stone cloud light house apple winter".split()) + str(rng.randrange(40)) for _ in range(n))


def shingles(text):
    words = re.findall(WORD, (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def copies():
    rng = random.Random(5)
    base = sentence(rng, 120)
    changed = base.split()
    changed[60] = "other"
    return [(1, base), (2, base), (3, " ".join(changed)), (4, sentence(rng, 120)), (5, None), (6, ""), (7, "two words"), (8, "Two  Words"), (9, base.upper() + "\n"), (None, "alone"), (10, sentence(rng, 30_000))]


def test_bpe_agrees_with_tokenizers_and_round_trips(rows, vocabulary):
    from tokenizers import Tokenizer

    texts = ["", None, "a  b\n\n c\t", "it's 12 naïve 東京 🙂 <|endoftext|> x", "a" * 3000, " " * 500, "x y　z", "same", "same"]
    got = bpe.decode_documents(bpe.encode_documents(rows(list(enumerate(texts))), vocabulary), vocabulary).collect()
    known = Tokenizer.from_str(vocabulary)
    assert {r.doc_id: (r.ids, r.text) for r in got} == {i: (known.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)}


def test_near_duplicates_match_brute_force(rows):
    texts = copies()
    sets = {i: shingles(t) for i, t in texts if i is not None}
    want = {i: min([j for j in sets if sets[i] and len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j])], default=i) for i in sets}
    got = neardup.near_duplicates(rows(texts)).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(s) for i, s in sets.items()}
    assert [r.kept for r in got if r.doc_id is None] == [True]


def test_chain_of_near_copies_is_one_group(rows):
    words = sentence(random.Random(8), 200).split()
    texts = []
    for i in range(12):
        words[i * 15] = f"new{i}"
        texts.append((i, " ".join(words)))
    assert {r.component_id for r in neardup.near_duplicates(rows(texts)).collect()} == {0}


def test_likely_pairs_cross_blocks(rows, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 3)
    monkeypatch.setattr(neardup, "PIVOTS", ())
    words = sentence(random.Random(8), 200).split()
    texts = [(i, " ".join(words[:-1] + [f"end{i}"])) for i in range(10)]
    assert {r.component_id for r in neardup.near_duplicates(rows(texts)).collect()} == {0}


def test_benchmark_items_in_long_documents(spark, rows):
    rng = random.Random(2)
    items = [(1, sentence(rng, 12)), (2, sentence(rng, 60)), (3, "too short"), (4, None), (5, sentence(rng, 5))]
    long = sentence(rng, 5000)
    docs = [(1, long + " " + items[0][1].upper() + " " + long), (2, long), (3, None), (4, ""), (5, " ".join(items[1][1].split()[:52])), (6, "x " + items[4][1])]
    got = decontaminate.find_items(rows(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got.collect()} == {1: [1], 2: [], 3: [], 4: [], 5: [2], 6: [5]}


def test_benchmark_of_one_short_item(spark, rows):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    got = decontaminate.find_items(rows([(1, "zero one two three four five six"), (2, "one two three")]), items)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in got.collect()} == {1: [1], 2: []}


def without_repeats(texts):
    """Bytes, removed bytes and spans, digest and text of what stays, by brute force."""
    data = {i: (t or "").encode() for i, t in texts}
    counts = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    want = {}
    for k, t in data.items():
        gone = {j for i in range(len(t) - 399) if counts[t[i : i + 400]] > 1 for j in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        want[k] = (len(t), len(gone), sum(i - 1 not in gone for i in gone), sha256(kept).hexdigest(), kept.decode(errors="ignore"))
    return want


def test_repeated_passages_match_brute_force(rows):
    rng = random.Random(4)
    passage = sentence(rng, 70)
    texts = [(1, "é " + passage + " one"), (2, "two " + passage), (3, passage[:390]), (4, "ab" * 500), (5, None), (6, sentence(rng, 90)), (7, "copy " * 100), (8, "copy " * 100)]
    assert {r.doc_id: tuple(r[1:]) for r in repeats.remove_repeats(rows(texts)).collect()} == without_repeats(texts)


def test_runs_that_hold_their_anchor_twice(rows):
    """A passage stands alone in one text and next to a part of itself in others."""
    rng = random.Random(14)
    texts = []
    for i in range(0, 60, 2):
        passage = sentence(rng, 70)
        at = rng.randrange(100, 300)
        texts += [(i, sentence(rng, 30) + passage), (i + 1, passage[at : at + 150] + passage + passage[at - 50 : at + 90])]
    assert {r.doc_id: tuple(r[1:]) for r in repeats.remove_repeats(rows(texts)).collect()} == without_repeats(texts)


def test_text_around_a_common_line_stays(rows, monkeypatch):
    """Texts that share a line too short to go are compared in many blocks."""
    monkeypatch.setattr(repeats, "BLOCK", 3)
    monkeypatch.setattr(repeats, "GROUP", 3)
    rng = random.Random(9)
    line, passage = sentence(rng, 30), sentence(rng, 70)
    texts = [(i, f"{sentence(rng, 60)} {line} {passage if i in (4, 17) else sentence(rng, 60)}") for i in range(20)]
    want = without_repeats(texts)
    assert {i for i, (_, removed, *_) in want.items() if removed} == {4, 17}
    assert {r.doc_id: tuple(r[1:]) for r in repeats.remove_repeats(rows(texts)).collect()} == want


def test_private_context_has_whole_words(rows):
    """Long context words count to their first letter: the made-up tokens below
    stand after two words that differ only there."""
    long = "x" * 90
    docs = [(i, f"see a{long} token: {i:040x}") for i in range(20)]
    docs += [(100 + i, f"see a{long} token: unseen{i}word") for i in range(5)] + [(200 + i, f"see b{long} token: other{i}word") for i in range(5)]
    got = {r.doc_id: len(r.spans) for r in private.find_private(rows(docs)).collect()}
    assert all(got[100 + i] == 1 and got[200 + i] == 0 for i in range(5))


def test_private_data_by_format_and_context(rows):
    # Addresses, numbers and keys are made up for the test.
    known = [(i, f"word{i} says token = {i:040x} now") for i in range(8)]
    docs = known + [(100, "some token = zz81-not-hex-77 end"), (101, "é a@b.org, 10.0.0.256 10.0.0.1, 4539 1488 0343 6467 +1 (017) 555-7713"), (102, None), (103, "7" * 20_000)]
    got = {r.doc_id: [(private.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in private.find_private(rows(docs)).collect()}
    assert got[100] == [("key", 13, 28)]
    assert got[101] == [("email", 2, 9), ("ip", 22, 30), ("card", 32, 51), ("phone", 52, 69)]
    assert got[102] == got[103] == []
    clean = {r.doc_id: r.text for r in private.redact(rows(docs)).collect()}
    assert clean[101] == "é [email], 10.0.0.256 [ip], [card] [phone]" and clean[100] == "some token = [key] end" and clean[102] is None


def test_license_notices(rows):
    docs = [(1, "code\nreleased under\nthe MIT license. bye"), (2, "released under the moon"), (3, None), (4, ""), (5, "All. " * 3000 + licenses.NOTICES["MPL-2.0"])]
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(rows(docs)).collect()} == {(1, "MIT"), (5, "MPL-2.0")}
    assert licenses.find_licenses(rows(docs), notices={}).count() == 0


def test_standard_license_texts(rows):
    texts = dict(licenses.standard_texts())  # the last text of each license
    comment = lambda t: "\n".join(" * " + line for line in t.splitlines())
    docs = [
        (1, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'),
        (2, "Released under the MIT License"),
        (3, "Copyright 2020 A. Body\n\n" + texts["MIT"]),
        (4, comment(texts["BSD-2-Clause"])),
        (5, comment(texts["BSD-3-Clause"])),
        (6, "/*\n" + comment(texts["GPL-3.0-or-later"]) + "\n */ int x;"),
        (7, texts["GPL-3.0-or-later"].replace("version 3", "version 2")),
        (8, texts["MPL-2.0"]),
    ]
    want = {(1, "Apache-2.0"), (2, "MIT"), (3, "MIT"), (4, "BSD-2-Clause"), (5, "BSD-3-Clause"), (6, "GPL-3.0-or-later"), (7, "GPL-2.0-or-later"), (8, "MPL-2.0")}
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(rows(docs)).collect()) == sorted(want)


def test_quality_on_held_out_rows(spark, rows):
    rng = random.Random(3)
    texts = [(i, sentence(rng, 40) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(rng, 40).split())) for i in range(240)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(rows(texts), labels, labels.doc_id < 120)
    got = {r.doc_id: r.score for r in quality.score(rows(texts), model).collect()}
    right = sum((got[i] >= 0.5) == (i % 3 > 0) for i in range(120, 240))
    assert right >= 114 and 0 <= got[900] <= 1 and got[900] == got[901]


def test_perplexity_rules(rows):
    rng = random.Random(6)
    docs = [(i, sentence(rng, 80)) for i in range(60)] + [(100, "few words"), (101, None), (102, " ".join("qzxj%wvkq" * 3 for _ in range(3)) + " " + " ".join(f"{i}zq|{i}" for i in range(60)))]
    docs.append((103, "a b c\n\na b c\nd # e"))
    got = {r.doc_id: r for r in perplexity.judge(rows(docs)).collect()}
    assert all(got[i].kept for i in range(60))
    assert not got[100].kept and not got[101].kept and not got[102].kept and not got[102].base_failed
    assert (got[103].n_words, got[103].word_chars, got[103].n_symbols, got[103].n_dup_lines, got[103].n_repeat_words) == (9, 9, 1, 1, 6)


def test_perplexity_matches_plain_model(rows, monkeypatch):
    """Small shards, parts and lists; probabilities of all words add up to one, also after
    each history."""
    for name, size in (("SHARD", 30), ("PART", 4000), ("GATHER", 100), ("SHORT", 20)):
        monkeypatch.setattr(perplexity, name, size)
    rng = random.Random(7)
    texts = [sentence(rng, 60) + (" Rare%d" % i) * (i % 4) for i in range(40)] + ["", None, "solo"]
    texts += [texts[i] + " tree1 river2 tree1 river2" for i in range(20)]
    docs = rows(list(enumerate(texts)) + [(99, texts[0])])
    keys = {r.text: r.text_key for r in perplexity.keyed(docs).collect()}
    pairs_of = lambda t: list(zip([None, *re.findall(WORD, t or "")], re.findall(WORD, t or "")))
    counts = [Counter(), Counter()]
    for t in [*texts, texts[0]]:
        counts[keys[t] & 1].update(pairs_of(t))
    known = {w for c in counts for _, w in c}

    def probability(pairs):
        c = Counter(w for _, w in pairs)
        cut = perplexity.discounts([sum(n == k for n in c.values()) for k in range(1, 5)])
        left = sum(cut[min(n, 3)] for n in c.values())
        return {w: (c[w] - cut[min(c[w], 3)] + left / len(known)) / c.total() for w in known}

    def after_history(pairs, alone):
        cut = perplexity.discounts([sum(n == k for n in pairs.values()) for k in range(1, 5)])
        times, saved = Counter(), Counter()
        for (h, _), n in pairs.items():
            times[h] += n
            saved[h] += cut[min(n, 3)]
        return lambda h, w: (pairs[h, w] - cut[min(pairs[h, w], 3)] + saved[h] * alone[w]) / times[h] if h in times else alone[w]

    alone = [probability(c) for c in counts]
    models = [after_history(c, p) for c, p in zip(counts, alone)]
    assert all(abs(sum(p.values()) - 1) < 1e-9 for p in alone)
    assert all(abs(sum(m(h, w) for w in known) - 1) < 1e-9 for m in models for h in [None, *known])
    got = {r.text_key: r for r in perplexity.perplexities(docs).collect()}
    for t in texts:
        pairs, judge = pairs_of(t), 1 - (keys[t] & 1)
        if pairs:
            want = -sum(math.log(models[judge](h, w)) for h, w in pairs) / len(pairs)
            assert got[keys[t]].log_perplexity == pytest.approx(want, rel=1e-5)
            want = -sum(math.log(alone[judge][w]) for _, w in pairs) / len(pairs)
            assert got[keys[t]].log_word_perplexity == pytest.approx(want, rel=1e-5)
    assert keys[""] not in got and keys[None] not in got


def test_repeats_differ_by_case(rows):
    texts = [(1, "The old man saw the old man"), (2, "the old man saw the old man")]
    assert {r.doc_id: r.n_repeat_words for r in perplexity.judge(rows(texts)).collect()} == {1: 0, 2: 6}


def test_unknown_words_of_known_shape_are_unlikely(rows):
    """The last text has letters eight places on in the alphabet of the others;
    both are made up for the test."""
    rng = random.Random(21)
    known = ["".join(rng.choices("абвгдежз", k=5)) for _ in range(50)]
    texts = [" ".join(rng.choices(known, k=80)) for _ in range(61)]
    texts[60] = texts[60].translate({c: c + 8 for c in range(ord("а"), ord("з") + 1)})
    got = {r.doc_id: r for r in perplexity.judge(rows(list(enumerate(texts)))).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i in got if not got[i].kept] == [60]


def test_rare_language_has_its_own_band(spark):
    rng = random.Random(12)
    rare = lambda: " ".join(f"{rng.choice('ДЖЩЭЮЯ')}{rng.randrange(30)}" for _ in range(80))
    docs = [(i, "common", sentence(rng, 60)) for i in range(3100)] + [(5000 + i, "rare", rare()) for i in range(3)]
    got = perplexity.judge(spark.createDataFrame(docs, "doc_id long, lang string, text string")).where("lang = 'rare'").collect()
    assert [r.kept for r in got] == [True] * 3


@pytest.mark.parametrize("operator", [neardup.near_duplicates, repeats.remove_repeats, private.find_private, licenses.find_licenses, perplexity.judge])
def test_empty_table(rows, operator):
    assert operator(rows([])).count() == 0


def test_unsettled_members_are_compared_by_longer_sketches(spark):
    """Of one band's members, the similar ones in different components meet; a
    text without words has no sketch."""
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:280]), " ".join(reversed(words)), " ", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    fine = neardup.fine_sketches(rows)
    assert {r.id for r in fine.collect()} == {0, 1, 2}
    members = fine.selectExpr("id", "fine", "id as component", "7L as band")
    assert [tuple(r) for r in neardup.likely_pairs(members, 0.75).collect()] == [(0, 1)]
    joined = members.selectExpr("id", "fine", "0L as component", "band")
    assert neardup.likely_pairs(joined, 0.75).isEmpty()
