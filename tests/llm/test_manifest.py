"""Hash trees and proofs against a direct computation."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from stockroom.llm.manifest import document_proofs, proven_leaves


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and for each node the siblings left and right of its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            start = i - i % fanout
            way.append((nodes[start:i], nodes[i + 1 : start + fanout]))
        at = [i // fanout for i in at]
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], ways


def expected(rows, fanout):
    """Result rows for (lang, id, leaf, presented)."""
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((own, *tree([r[2] for r in own], fanout)))
    root, upper = tree([t[1] for t in trees], fanout)
    out = []
    for (own, subroot, ways), above in zip(trees, upper, strict=True):
        for (_, id_, leaf, presented), way in zip(own, ways, strict=True):
            folded = presented or leaf
            for left, right in way + above:
                folded = digest(*left, folded, *right)
            proof = digest(*(x for left, right in way + above for x in left + right))
            out.append((id_, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout, levels", [(2, 1), (2, 3), (3, 2)])
def test_equals_a_plain_tree(spark, fanout, levels):
    rows = [("en", i, digest(str(i)), digest("other") if i % 5 == 0 else None) for i in range(37)]
    rows += [("é", 2**60 + i, digest("x", str(i)), None) for i in range(4)]
    rows += [(None, None, digest("none"), None), (None, 7, digest("same"), None), (None, 7, digest("same"), None)]
    rows += [("one", 1, digest("alone"), None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, doc_id long, leaf string, presented string, root int")
    found = proven_leaves(table, fanout, levels)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, fanout)


def test_one_leaf_and_none(spark):
    table = spark.createDataFrame([("en", 1, digest("a"), None)], "lang string, doc_id long, leaf string, presented string")
    row = proven_leaves(table).first()
    assert (row.subroot, row.root, row.proof_sha256, row.verified) == (row.leaf, row.leaf, digest(), True)
    assert proven_leaves(table.limit(0)).count() == 0


def test_tampered_documents_fail(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: digest(
        *map(field, (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text))
    )
    tampered = lambda r: r.n_chars is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0
    rows = [(r.lang, r.doc_id, leaf(r), leaf(r, 1) if tampered(r) else None) for r in docs]
    found = document_proofs(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, 2)
    assert {r.verified for r in found} == {True, False}
