"""Filter urls by rules and by a Bloom filter cascade over their hosts.

The cascade answers exactly for every key of the corpus, without a join: the
first Bloom filter holds the listed keys, the second the other keys that the
first one lets through by mistake, the third the listed keys that the second one
lets through, and so on until no mistake is left. A key's answer is the first
filter that does not hold it. A filter is an array of 64-bit words made by an
aggregation and reaches the rows as a scalar subquery.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.store import keep

MOST_WORDS = 1 << 21  # of one filter: 16 MB
HASHES = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), upper, lower)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does. A rule
    is a host with the start of a path, and also fits all subdomains."""
    ordered = sorted(rules, key=lambda r: -len(r[0]))

    def first(pick: int) -> Column:
        tests = []
        for rule in ordered:
            name, _, start = rule[0].partition("/")
            fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
            tests.append(F.when(fits, F.lit(rule[pick])))
        return F.coalesce(*tests, F.lit(None).cast("string"))

    return first(0), first(1)


def _bit(key: Column, level: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words))


def bloom_filter(keys: DataFrame, level: int, hashes: int, words: int) -> DataFrame:
    """One row with ``words``, the filter of a column ``key``."""
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, i, words) for i in range(hashes)])).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    full = bits.select((F.col("bit") / 64).cast("long").alias("word"), one.alias("value")).union(keys.sparkSession.range(words).select("id", F.lit(0).cast("long")))
    merged = full.groupBy("word").agg(F.bit_or("value").alias("value"))
    return merged.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "value"))), lambda x: x["value"]).alias("words"))


def filter_words(n: int, hashes: int) -> int:
    """Size of a filter of n keys with half of its bits set."""
    return math.ceil(n * hashes / math.log(2) / 64)


class Cascade:
    """Exact membership for the keys it was built from."""

    def __init__(self, keys: DataFrame):
        """keys has distinct ``key`` and ``listed``."""
        self.levels: list[tuple[DataFrame, int, int]] = []
        held, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
        n, m = held.count(), others.count()
        while n:
            level = len(self.levels)
            hashes = min(16, HASHES + (math.ceil(math.log2(max(1, m / n))) if not level else 0))
            words = filter_words(n, hashes)
            self.levels.append((keep(bloom_filter(held, level, hashes, words)), hashes, words))
            wrong = keep(others.where(self._passes(F.col("key"), level)))
            held, others, n, m = wrong, held, wrong.count(), n

    def _passes(self, key: Column, level: int) -> Column:
        rows, hashes, words = self.levels[level]
        bits = rows.select("words").scalar()
        test = None
        for i in range(hashes):
            at = _bit(key, level, i, words)
            hit = F.getbit(F.get(bits, (at / 64).cast("int")), (at % 64).cast("int")) == 1
            test = hit if test is None else test & hit
        return test

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._passes(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def with_listed(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """rows with ``listed``: whether the list holds the value of ``column``.

    keys has distinct ``key`` and ``listed`` and every value of the column. Keys are
    dealt into shards, each with a cascade whose filters have MOST_WORDS at most. The
    rows pass one shard after another, so a task holds the filters of one shard."""
    largest = keys.agg(F.greatest(F.count_if("listed"), F.count_if(~F.col("listed")))).first()[0]
    shards = math.ceil(1.2 * filter_words(largest, 16) / MOST_WORDS) or 1  # 1.2: shards differ in size
    shard = lambda key: F.pmod(F.xxhash64(key, F.lit("shard")), F.lit(shards))
    if shards == 1:
        return rows.withColumn("listed", Cascade(keys).holds(F.col(column)))
    rows = rows.withColumn("listed", F.lit(False))
    for s in range(shards):
        held = Cascade(keys.where(shard("key") == s)).holds(F.col(column))
        rows = keep(rows.withColumn("listed", F.when(shard(column) == s, held).otherwise(F.col("listed"))))
    return rows


def judge(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of each page.

    listed has the hosts to block, as ``key``. A rule's verdict goes before the
    list's. A null url and one without ``://`` have an empty host and path and
    are allowed unless the list holds the empty host. Every row is answered,
    repeated ones too.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    keys = rows.select(F.col("host").alias("key"), F.lit(False).alias("listed")).union(listed.select("key", F.lit(True)).where("key is not null"))
    rows = with_listed(rows, "host", keep(keys.groupBy("key").agg(F.max("listed").alias("listed"))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"))
