"""A Merkle manifest: one root for a whole data set, and a proof for each row.

Each row is a leaf. The leaves of one source, in order, form a tree whose nodes
are the digests of three consecutive nodes below (fewer at the end); the subroots
of the sources, in order, form the tree above. Whoever holds the root can check a
single row by its witness, the digests beside its path, without the other rows.

Leaves are appended one after the other, and the witness of a leaf is incremental:
it covers the open subtree that the leaf is in, and each sibling that completes
later extends it. Appends are aligned: blocks of leaves are grown side by
side, each in a task, and their roots are then appended to the tree above in the
same way. So no task holds more than a block, however large a source is.

A null field counts as ``-``. Rows that repeat a key are leaves of their own,
ordered by digest. A null source is a source, the first. An empty table has no
root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.llm.store import keep
from orderlake.operators.ranking import ordered_positions

FANOUT = 3
LEVELS = 8  # of a block, which has FANOUT**LEVELS leaves
WITNESS = "array<struct<left: string, right: string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row's fields, each with its length in front."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


class Subtree:
    """A tree that leaves are appended to, with a witness for each of them."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self.open: list[list[tuple[str, int, int]]] = [[]]  # by level: digest, and the leaves below it

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self.open[0].append((digest, at, at + 1))
        level = 0
        while len(self.open[level]) == FANOUT:
            self.complete(level)
            level += 1

    def complete(self, level: int) -> None:
        """Turn the open nodes of a level into one node above, and extend the
        witnesses below each of them by its siblings."""
        nodes, self.open[level] = self.open[level], []
        digests = [n[0] for n in nodes]
        for i, (_, low, high) in enumerate(nodes):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in self.witnesses[low:high]:
                witness.append(step)
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append((sha256("".join(digests).encode()).hexdigest(), nodes[0][1], nodes[-1][2]))

    def close(self, levels: int | None = None) -> str:
        """The root: that of exactly so many levels, or else the first node that
        is alone."""
        level = 0
        while level < levels if levels is not None else len(self.open[level]) != 1 or any(self.open[level + 1 :]):
            if self.open[level]:
                self.complete(level)
            level += 1
        return self.open[level][0][0]


def grow(block: pa.Table, levels: int) -> pa.Table:
    """Add the witness of each node within its block, and the block's root."""
    block = block.sort_by("pos")
    tree = Subtree()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    top = tree.close(levels if block["n"][0].as_py() > FANOUT**levels else None)
    steps = [[{"left": a, "right": b} for a, b in w] for w in tree.witnesses]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return block.append_column("witness", pa.array(steps, kind)).append_column("top", pa.array([top] * len(steps), pa.string()))


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes with their ``witness`` and the ``top`` of their tree.

    nodes has tree, pos (from 0), n (nodes of the tree) and digest; other columns
    stay. Blocks are grown side by side, then their roots in the same way.
    """
    size = FANOUT**levels
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / size))
    schema = StructType([*nodes.schema.fields, *StructType.fromDDL(f"witness {WITNESS}, top string").fields])
    done = keep(nodes.groupBy("tree", "block").applyInArrow(lambda block: grow(block, levels), schema))
    if done.where(F.col("n") > size).isEmpty():
        return done.drop("block")
    roots = done.where(F.col("pos") % size == 0).select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"))
    above = climb(roots, levels).select("tree", F.col("pos").alias("block"), F.col("witness").alias("higher"), F.col("top").alias("root"))
    found = done.drop("top").join(above, ["tree", "block"])
    return found.withColumn("witness", F.concat("witness", "higher")).withColumnRenamed("root", "top").drop("block", "higher")


def build(rows: DataFrame, digest: Column, source: Column, order: Column, levels: int = LEVELS) -> DataFrame:
    """``row`` (the columns of rows), ``leaf``, ``subroot``, ``root`` and
    ``witness`` of each row. digest, source and order are columns of rows."""
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))  # null first
    leaves = rows.select(F.struct(*rows.columns).alias("row"), tree.alias("tree"), order.alias("key"), digest.alias("digest"))
    placed = ordered_positions(leaves, [F.col("key").asc_nulls_first(), F.col("digest").asc()], ["tree"])
    position = [(F.col("_pos") - 1).alias("pos"), F.col("_n").alias("n")]
    placed = placed.select("row", "tree", *position, "digest", F.floor((F.col("_pos") - 1) / FANOUT**levels).alias("part"))
    leaves = keep(climb(placed, levels))
    sources = ordered_positions(leaves.where("pos = 0").select("tree", F.col("top").alias("digest")), [F.col("tree").asc()])
    sources = climb(sources.select(F.col("tree").alias("of"), F.lit("").alias("tree"), *position, "digest"), levels)
    # One row for each block of a source, so that a large source is no hot key.
    above = leaves.where(F.col("pos") % FANOUT**levels == 0).select("tree", "part").join(
        sources.select(F.col("of").alias("tree"), F.col("witness").alias("higher"), F.col("top").alias("root")), "tree"
    )
    return leaves.join(above, ["tree", "part"]).select(
        "row", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("witness", "higher").alias("witness")
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and a witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(witness: Column) -> Column:
    """Digest of all sibling digests of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)
