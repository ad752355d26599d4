"""Jobs over a folder of Parquet tables, one for each operator.

Each takes the session and the folder, and returns a row for each document,
page or match. ``documents`` has doc_id, text and lang; ``labels`` has doc_id and
quality; ``benchmark`` has item_id and text; ``pages`` has page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontaminate, licenses, manifest, neardup, perplexity, phrases, private, quality, repeats, toxicity, urls
from orderlake.llm.store import table


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the
    text decoded from them."""
    vocabulary = tokenizer_json()
    rows = bpe.decode_documents(bpe.encode_documents(table(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word rules and perplexity bands of each document, and whether it stays."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang"]
    columns += ["log_perplexity", "lowest", "highest", "log_word_perplexity", "highest_with_history"]
    return perplexity.judge(table(spark, folder, "documents")).select(columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, with the share it holds."""
    found = decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, and which one stays."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def held_out() -> Column:
    """Whether a doc_id belongs to the third of ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labels
    outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, table(spark, folder, "labels"), ~held_out())
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in each document."""
    found = private.find_private(table(spark, folder, "documents"))
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(private.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(private.listed(F.col("base")), 256).alias("base_sha256"), private.listed(F.col("spans")).alias("spans"))


# A host or its path is allowed or blocked by the longest rule that fits.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
UNWANTED_HOSTS = "casino|pills|bets|ads-"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the list of unwanted
    hosts: those of the corpus that advertise gambling, pills or trackers."""
    pages = table(spark, folder, "pages")
    host, _ = urls.host_and_path(F.col("url"))
    listed = pages.select(host.alias("key")).where(F.col("key").rlike(UNWANTED_HOSTS)).distinct()
    return urls.judge(pages, URL_RULES, listed)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each license notice that a document carries."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that repeat in the corpus."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, subroot, root and proof of each document, and whether its row still
    leads to the root after line breaks were taken out of every second text."""
    docs = table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", manifest.leaf_digest([*fields, F.col("text")]).alias("leaf"), manifest.leaf_digest([*fields, tampered]).alias("found"))
    built = manifest.build(rows, F.col("leaf"), F.col("source"), F.col("doc_id"))
    root = manifest.folded(F.col("row.found"), F.col("witness"))
    checked = built.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("witness")).alias("proof_sha256"), root.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together best."""
    return phrases.find_phrases(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from labels outside the
    held-out third and the votes on all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, table(spark, folder, "labels"), ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
