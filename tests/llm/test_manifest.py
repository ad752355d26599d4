"""Manifest trees against a plain version."""

import zlib
from hashlib import sha256

import pytest

from orderlake.llm import manifest, queries


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each node, the digests beside its path."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 3 * 3
            proofs[leaf] += [n for i, n in enumerate(nodes[run : run + 3], run) if i != place]
            at[leaf] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain(docs):
    encode = lambda row: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
    sources = {}
    for row in docs:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {s: plain_tree([encode(r) for r in sorted(sources[s], key=lambda r: r[0])]) for s in names}
    root, higher = plain_tree([trees[s][0] for s in names])
    want = {}
    for s, above in zip(names, higher):
        for row, proof in zip(sorted(sources[s], key=lambda r: r[0]), trees[s][1]):
            text = row[4]
            changed = zlib.crc32(str(row[0]).encode()) % 2 == 0 and "\n" in (text or "")
            want[row[0]] = (encode(row), trees[s][0], root, digest(*proof, *above), not changed)
    return want


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_plain_trees(spark, tmp_path, monkeypatch, levels):
    """Small blocks make trees of several rounds."""
    monkeypatch.setattr(manifest.build, "__defaults__", (levels,))
    texts = ["one\ntwo", "", None, "naïve\n", "same", "same"]
    docs = [(i * 7 % 101, ["a", "b", None, "é", ""][min(4, i % 9)], None if i % 4 else "en", i, texts[i % 6]) for i in range(70)]
    docs.append((500, "alone", "de", None, "x\ny"))
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    want = plain(docs)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in got.items()} == want
    assert {r.verified for r in got.values()} == {True, False}
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_empty_and_repeated_rows(spark, tmp_path):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree string, top string"
    rows = [(1, "a", "en", 1, "x", "t", "u"), (1, "a", "en", 1, "x", "t", "u"), (None, None, None, None, None, None, None)]
    for name, data in (("none", []), ("some", rows)):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = queries.document_manifest(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == len(data) and all(r.verified for r in got if r.doc_id is None)
