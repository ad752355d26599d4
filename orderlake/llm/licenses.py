"""Find license notices in documents by MinHash over text windows.

Notices are templates: one-line notices, file headers and whole license texts.
Words are compared without case and without punctuation at their edges, so line
breaks, quotes and comment marks don't matter. Templates are in classes by their number of five-word shingles. For each
class a document is cut into overlapping windows half again as long as the
largest template, so a template that the document holds fills a known share of
some window. Each class has as many bands as it takes for one of its minima to
agree in all but MISSED of the cases.
The templates found are verified by exact containment: the share of the
template's shingles that the document holds. Licenses that differ in a few words,
such as a version, are told apart by the shingles that one has and the other lacks:
a document must hold half of those, too. All steps are built-in Spark
functions.

Before any window is made, a document must contain a guard word: for each
template the words are chosen so that whoever holds the required share of its
shingles has one of them. This loses nothing and spares most documents the work.

Null and empty texts hold no notice, nor does a template of fewer than five words
match any. Rows that repeat an id are searched one by one.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.store import keep

SHINGLE = 5
MARKS = string.punctuation + "“”‘’„«»–—…©"
EDGE = r"[\x20\x09-\x0D]"
MISSED = 1e-4
_seeds = [int(x) for x in np.random.default_rng(577).integers(-(2**63), 2**63, 1000)]

# Notices that files and pages carry, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This program is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0-only": "Licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
}


def standard_texts() -> list[tuple[str, str]]:
    """License and text of each template: the notices above, and the headers and
    whole texts in license_texts/, named by SPDX identifier."""
    files = sorted(resources.files("orderlake.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return [*NOTICES.items(), *[(f.name.removesuffix(".txt").split("--")[0], f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]]


def word_list(text: str) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return [w for w in (x.strip(MARKS) for x in re.split(EDGE, lowered)) if w]


def shingle_list(text: str) -> list[str]:
    """The distinct five-word shingles of a template."""
    words = word_list(text)
    return list(dict.fromkeys(" ".join(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)))


def guards(template: list[str], share: float) -> set[str]:
    """Words of which one lies in any ``share`` of a template's shingles."""
    open_ = [set(s.split(" ")) for s in template]
    least, out = share * len(open_), set()
    while open_ and len(open_) > least - 1e-9:
        counts = Counter(w for s in open_ for w in s)
        best = max(counts, key=lambda w: (counts[w] * len(w) ** 3, w))  # long words are rare
        out.add(best)
        open_ = [s for s in open_ if best not in s]
    return out


def distinctive(templates: list[tuple[str, list[str]]], share: float) -> list[list[list[str]]]:
    """For each template, its shingles that each variant lacks. A variant is a
    template of another license, at most twice as long, with ``share`` of it."""
    sets = [(license, set(template)) for license, template in templates]
    return [[sorted(mine - t) for other, t in sets if other != license and len(t) <= 2 * len(mine) and len(mine & t) >= share * len(mine)] for license, mine in sets]


def guarded(words: set[str]) -> Column:
    """Whether a text has one of the words, whatever marks are at its edges."""
    edge = r"[\x20\x09-\x0D" + re.escape(MARKS) + "]"
    return F.col("text").rlike(f"(?i)(?:^|{edge})(?:" + "|".join(map(re.escape, sorted(words))) + f")(?:$|{edge})")


def shingles(text: Column) -> Column:
    """Hashes of all five-word shingles, in order."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.transform(F.split(lowered, EDGE + "+"), lambda w: F.btrim(w, F.lit(MARKS))), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE + 1), lambda i: F.xxhash64(F.array_join(F.slice(w, i, SHINGLE), " ")))
    return F.aggregate(F.array(words), F.array().cast("array<bigint>"), lambda _, w: F.when(F.size(w) >= SHINGLE, runs(w)).otherwise(F.array().cast("array<bigint>")))


def step_of(top: int) -> int:
    """How far apart the windows of a class start."""
    return max(1, top // 2)


def bands_of(top: int, containment: float) -> int:
    """Bands of the class of templates with more than top / 2 and up to top shingles."""
    least = 1.0
    for size in range(top // 2 + 1, top + 1):
        shared = math.ceil(containment * size)
        least = min(least, shared / (top + step_of(top) + size - shared))
    return min(len(_seeds), math.ceil(math.log(MISSED) / math.log(1 - least)))


def minima(window: Column, bands: int) -> Column:
    """band and lowest: one MinHash value for each band."""
    one = lambda i, seed: F.struct(F.lit(i).alias("band"), F.array_min(F.transform(window, lambda h: F.xxhash64(h.bitwiseXOR(F.lit(seed))))).alias("lowest"))
    return F.array(*[one(i, seed) for i, seed in enumerate(_seeds[:bands])])


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.75) -> DataFrame:
    """doc_id, license and containment, for each notice in each document."""
    spark: SparkSession = docs.sparkSession
    texts = standard_texts() if notices is None else list(notices.items())
    known = [(k, t) for k, t in ((k, shingle_list(text)) for k, text in texts) if t]
    classes: dict[int, set[str]] = {}  # guard words by the largest size of a class
    rows = []
    for number, ((license, template), own) in enumerate(zip(known, distinctive(known, containment))):
        top = 1 << (len(template) - 1).bit_length()
        classes[top] = classes.get(top, set()) | guards(template, containment)
        rows.append((number, license, top, template, own))
    hashed = lambda c: F.transform(c, lambda s: F.xxhash64(s))
    templates = spark.createDataFrame(rows, "number int, license string, top int, template array<string>, own array<array<string>>")
    templates = keep(templates.select("number", "license", "top", hashed("template").alias("template"), F.transform("own", hashed).alias("own")))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    searched = docs.where(guarded(set().union(*classes.values()) or {"\0"}))
    tops = F.array_compact(F.array(*[F.when(guarded(words), top) for top, words in classes.items()])) if classes else F.array().cast("array<int>")
    rows = keep(searched.select("doc_id", F.expr("uuid()").alias("row"), tops.alias("tops"), shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0))
    spread = rows.repartition(tasks, "row")  # few documents are left, in files of any size
    candidates = rows.select("row", F.lit(0).alias("number")).limit(0)
    for top in sorted(classes):
        bands = bands_of(top, containment)
        starts = F.sequence(F.lit(1), F.size("shingles"), F.lit(step_of(top)))
        fitting = spread.where(F.array_contains("tops", top) & (F.size("shingles") >= containment * (top // 2)))
        windows = fitting.select("row", F.explode(F.transform(starts, lambda i: F.slice("shingles", i, top + step_of(top)))).alias("window"))
        sketched = windows.select("row", F.inline(minima(F.col("window"), bands)))
        lowest = templates.where(F.col("top") == top).select("number", F.inline(minima(F.col("template"), bands)))
        candidates = candidates.union(sketched.join(F.broadcast(lowest), ["band", "lowest"]).select("row", "number"))
    held = lambda c: F.size(F.array_intersect(c, "shingles"))
    found = candidates.distinct().join(F.broadcast(templates), "number").join(rows, "row")
    found = found.withColumn("containment", held("template") / F.size("template"))
    found = found.where((F.col("containment") >= containment) & F.forall("own", lambda o: 2 * held(o) >= F.size(o)))
    return found.groupBy("row", "doc_id", "license").agg(F.max("containment").alias("containment")).drop("row")
