"""The pipeline keeps clean documents and every column, whatever its name."""

import os
import random

import corpus_pipeline


def test_stages_keep_clashing_columns(spark, tmp_path, vocabulary):
    rng = random.Random(17)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    junk = lambda: " ".join(f"{w.upper()}%%%" for w in rng.choices(words, k=80))
    item = text(30)
    clean = text(90)
    # The address below is made up for the test.
    docs = [(i, text(80) if i % 2 else junk()) for i in range(60)] + [(100, clean), (101, clean), (102, text(60) + " " + item + " " + text(60)), (103, text(70) + " a.b@example.org")]
    rows = [(i, t, "en", -1.0, "spans", i * 10, "others") for i, t in docs]
    schema = "doc_id long, text string, lang string, score double, spans string, text_id long, others string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(os.path.join(str(tmp_path), "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == {i for i in range(60) if i % 2} | {100, 103}
    assert all(tuple(r)[2:] == ("en", -1.0, "spans", r.doc_id * 10, "others") for r in got.values())
    assert got[103].text.endswith(" [email]") and got[100].text == clean
