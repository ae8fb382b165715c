"""The manifest against a hash tree built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest

from tokenscope.llm import merkle

DOCS = "doc_id long, text string, lang string, source string, n_chars long, seen long, digest string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climbed(nodes, fanout):
    """The root of a list of digests, and each one's siblings, level by level."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, spot in zip(paths, spots, strict=True):
            first = spot // fanout * fanout
            path.append(("".join(nodes[first:spot]), "".join(nodes[spot + 1:first + fanout])))
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        spots = [spot // fanout for spot in spots]
    return nodes[0], paths


def expected(rows, fanout):
    framed = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaves = [(r[2] or "", r[2] is not None, -1 if r[0] is None else r[0], digest(*(framed(r[i]) for i in (0, 3, 2, 4, 1))),
               digest(*(framed(r[i]) for i in (0, 3, 2, 5, 1)))) for r in rows]
    langs = sorted({(leaf[1], leaf[0].encode()) for leaf in leaves})
    groups = [sorted(x[2:] for x in leaves if (x[1], x[0].encode()) == lang) for lang in langs]
    trees = [climbed([x[1] for x in group], fanout) for group in groups]
    root, upper = climbed([top for top, _ in trees], fanout)
    result = []
    for group, (top, paths), above in zip(groups, trees, upper, strict=True):
        for (doc_id, leaf, seen), path in zip(group, paths, strict=True):
            node = seen
            for before, after in path + above:
                node = digest(before, node, after)
            proof = digest(*(a + b for a, b in path + above))
            result.append((None if doc_id < 0 else doc_id, leaf, top, root, proof, node, node == root))
    return result


@pytest.mark.parametrize(("fanout", "block_rows"), [(2, 8), (3, 9), (2, 1024)])
def test_manifest_equals_a_plain_hash_tree(spark, monkeypatch, fanout, block_rows):
    monkeypatch.setattr(merkle, "BLOCK_ROWS", block_rows)
    sizes = {"en": 77, "de": 8, "é": 1, None: 5, "": 2, "fr": 3}
    rows = [(None, None, None, None, None, None, "x")]
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            rows.append((i * 37 % 1009, "" if i % 9 == 0 else f"téxt {i}", lang, None if i % 5 == 0 else "s", i, i + (i % 7 == 0), "x"))
    rows += [rows[20], rows[20]]
    found = merkle.document_manifest(spark.createDataFrame(rows, DOCS), {"n_chars": "seen"}, fanout).drop("path").collect()
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows, fanout), key=key)
    assert sum(not r.verified for r in found) > 5


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, 1, "x")], DOCS)
    (row,) = merkle.document_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.path == [] and row.verified
    assert merkle.document_manifest(docs.where("false")).count() == 0
