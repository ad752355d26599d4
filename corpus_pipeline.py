"""From raw documents to tokens: drop poor texts, keep one of each group of near
copies, drop documents that hold benchmark items, replace personal data, and
encode what is left.

Each stage takes (spark, docs, folder) and returns the documents it keeps, whole
and with their columns; the last one returns tokens. ``run`` writes the rows
after each stage to the shared folder and reads them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontaminate, neardup, private, quality
from orderlake.llm.queries import held_out, tokenizer_json
from orderlake.llm.store import keep, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier gives a score of 0.5 or more."""
    model = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out())
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    good = quality.score(docs.select(others, "text"), model).where("score >= 0.5")
    return good.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Rows that repeat a doc_id are
    one document; one without a doc_id goes by its text."""
    keyed = docs.withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
    groups = neardup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    staying = groups.where("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(staying, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.find_items(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each identifier in its place."""
    return private.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, the token ids of each text, and the text decoded from them."""
    vocabulary = tokenizer_json()
    return bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("private_data", without_private_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs
