"""Personal data in documents: known formats, and identifiers known by context.

Emails, IP addresses, card numbers and phone numbers have a format of their own
(``formatted``). Other identifiers, such as access tokens, do not; they are found
by the words before them. Every identifier-like word is an instance, the text
before it its pattern. Instances that have a known format are the seeds with
score 1. A pattern scores the mean of its distinct instances, another instance
its best pattern, and so on for ROUNDS rounds. Patterns with a score of at least
``confidence`` over at least ``support`` distinct instances then mark all their
instances. All steps are built-in Spark functions.

A null or empty text has no spans. Spans are in code points, end exclusive, and
never removed by later steps. Rows that repeat an id are searched one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import keep

KINDS = ("email", "ip", "card", "phone", "key")
ROUNDS = 3

# Possessive repeats (++) and the look-behind give the same leftmost matches as
# plain ones, without recursion or a second look at a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word of eight or more letters and digits with a digit in it.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
# Formats of access keys that need no context: digests in hex, and common prefixes.
KEY = r"^(?:[0-9a-f]{40}|[0-9a-f]{64}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})$"


SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
# The two words before a match and what stands right before it, read backwards.
CONTEXT = r"^\S*+(?:\s++\S++){0,2}+"


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Start, end, value and the text before it (from the last match on) of each
    match, in order. hint is a short pattern that any match contains."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(values.alias("value"), F.split(text, pattern).alias("gap"))  # one gap more than values
    none = F.array().cast(SPAN)

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        row = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.reverse(F.regexp_extract(F.reverse(x["gap"]), CONTEXT, 0)).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["rows"], F.array(row)).alias("rows"))

    start = F.struct(F.lit(0).alias("at"), none.alias("rows"))
    placed = F.aggregate(F.filter(pairs, lambda x: x["value"].isNotNull()), start, place, lambda done: done["rows"])
    return F.when(text.rlike(hint), placed).otherwise(none)


def formatted(text: Column) -> Column:
    """Spans of the four kinds with a format of their own, by kind and start."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    octets = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
    found = [
        matches(text, EMAIL, "@"),
        F.filter(matches(text, IP, r"[0-9]\."), lambda x: x["value"].rlike(octets)),
        F.filter(matches(text, CARD, "[0-9]{2}|[0-9][ -][0-9]"), lambda x: F.length(digits(x)).between(13, 19) & F.call_function("luhn_check", digits(x))),
        F.filter(matches(text, PHONE, r"\+[0-9]"), lambda x: F.length(digits(x)).between(9, 15)),
    ]
    of_kind = lambda k: lambda x: F.struct(F.lit(k).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    return F.concat(*[F.transform(spans, of_kind(k)) for k, spans in enumerate(found)])


def learned(rows: DataFrame, confidence: float, support: int) -> DataFrame:
    """Patterns whose instances are identifiers. rows has pattern, value and seed."""
    edges = keep(rows.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    scores = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scores.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("*").alias("support")).where(F.col("support") >= support)
        best = edges.where("not seed").join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
        scores = edges.join(best, "value", "left").select("pattern", "value", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
    return patterns.where(F.col("confidence") >= confidence)


def find_private(docs: DataFrame, confidence: float = 0.5, support: int = 5) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of id and text), ``base`` (formatted spans)
    and ``spans`` (these and the learned ones) for each row. A span has kind (an
    index into KINDS), start and end."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), formatted(text).alias("base"), matches(text, IDENTIFIER, "[0-9]").alias("words"))
    rows = keep(rows)
    context = F.lower(F.regexp_replace("word.before", "[0-9]", "0"))
    inside = F.exists("base", lambda x: (x["start"] <= F.col("word.start")) & (F.col("word.end") <= x["end"]))
    words = rows.select("text_id", "base", F.explode("words").alias("word")).select(
        "text_id", context.alias("pattern"), "word.value", "word.start", "word.end", inside.alias("known"), (inside | F.col("word.value").rlike(KEY)).alias("seed")
    ).where("pattern <> ''")
    patterns = learned(words, confidence, support).select("pattern")
    key = F.struct(F.lit(KINDS.index("key")).alias("kind"), "start", "end")
    found = words.where("not known").join(patterns, "pattern").groupBy("text_id").agg(F.sort_array(F.collect_set(key)).alias("keys"))
    spans = F.concat("base", F.coalesce("keys", F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    return rows.drop("words").join(found, "text_id", "left").select("doc_id", "text_id", "base", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; all other
    columns stay. Spans that overlap are replaced together, by the kind of the first."""
    found = find_private(docs).where(F.size("spans") > 0).groupBy("text_id").agg(F.first("spans").alias("spans"))
    ordered = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def cut(done: Column, x: Column) -> Column:
        mark = F.concat(F.substring(F.col("text"), done["at"] + 1, x["start"] - done["at"]), F.element_at(names, x["kind"] + 1))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.concat(done["text"], F.when(x["start"] >= done["at"], mark).otherwise("")).alias("text"))

    end = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, end)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    marked = docs.select(others, "text", F.xxhash64("doc_id", "text").alias("text_id")).join(found, "text_id", "left")
    marked = marked.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean))
    return marked.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")
