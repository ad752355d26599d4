"""Toxicity scores on held-out rows and odd input. Insults are invented words."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderlake.llm import queries, toxicity

INSULTS = {"xx": ["grobnik", "zwurp"], "yy": ["älfrok", "кхом"]}


def texts(n, seed=4):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(["xx", "yy"])
        words = [lang[0] + "".join(rng.choices("abcdefg", k=4)) for _ in range(rng.randrange(30, 90))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(INSULTS[lang]) + rng.choice(["", "s", "en"])
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_held_out_rows_are_told_apart(spark, tmp_path):
    rows = texts(900)
    labels = [(i, 1 - t if i % 50 == 7 else t) for i, _, t in rows] + [(None, 1), (5000, None), (6000, 1)]  # some are wrong
    docs = [(i, t, "x", "en") for i, t, _ in rows] + [(5001, None, "x", None), (5002, "", None, ""), (5003, "Grobnik! " * 30_000, "", "xx"), (0, rows[0][1], "x", "en")]
    spark.createDataFrame(docs, "doc_id long, text string, votes string, label string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_toxicity(spark, str(tmp_path)).collect()
    got = {r.doc_id: r for r in found}
    held = [(t, got[i].predicted) for i, _, t in rows if got[i].held_out]
    assert len(held) > 200 and np.mean([t == p for t, p in held]) > 0.98
    assert len(found) == len(docs)
    assert got[5001].score == got[5002].score < 0.5 and got[5003].predicted == 1


def test_labels_of_one_kind_or_none(spark, rows):
    docs = rows([(1, "a b c"), (2, None)])
    for labels in ([], [(1, 0)], [(1, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") > 0)
        assert [r.score for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.score(rows([]), model).count() == 0


def test_label_model_finds_reliable_and_dependent_voters():
    rng = np.random.default_rng(2)
    toxic = rng.random(40_000) < 0.2
    speak = lambda yes, no: rng.random(len(toxic)) < np.where(toxic, yes, no)
    good, fair, noise = speak(0.6, 0.01), speak(0.4, 0.05), speak(0.1, 0.1)
    copy = np.where(speak(0.9, 0.9), good, speak(0.6, 0.01))
    spoke = toxicity.with_silence(np.stack([good, copy, fair, noise], 1))
    told = np.where(rng.random(len(toxic)) < 0.1, toxic ^ (rng.random(len(toxic)) < 0.05), -1).astype(int)
    model = toxicity.LabelModel(spoke[told >= 0], told[told >= 0] == 1)
    for _ in range(10):
        model.update(*model.sums(spoke, told, np.ones(len(toxic))))
    ratio = model.shares[1] / model.shares[0]
    assert min(ratio[:2]) > ratio[2] > 5 > 2 > ratio[3] > 0.5
    assert np.mean((model.posterior(spoke, told, model.weights) > 0.5)[good | copy] == toxic[good | copy]) > 0.9
    assert max(model.weights[:2]) < 0.7 < min(model.weights[2:4])


def test_terms_are_beginnings_of_words():
    counts, words = toxicity.uses(pa.array(["Grobniks grob GROBNIK. agrobnik", None, ""]), np.array([int.from_bytes(b"grobnik", "little")], np.uint64), np.array([7]))
    assert counts[:, 0].tolist() == [2, 0, 0] and words.tolist() == [4, 0, 0]
