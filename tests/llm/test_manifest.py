"""The manifest's digests and proofs equal those of trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, row string, place int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                       for v in (row[0], row[1], row[2], row[3], row[4])))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree, and each leaf's digests to the left and right per level."""
    proofs = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                sides = ("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k))
                for owner in below[k]:
                    proofs[owner].append(sides)
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
        below = [[owner for j in run for owner in below[j]] for run in runs]
    return nodes[0], proofs


def expected(rows) -> dict[int, tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = [sorted((r for r in rows if r[2] == name), key=lambda r: r[0]) for name in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([top for top, _ in trees])
    return {r[0]: (leaf(r), top, root, proof + upper)
            for g, (top, proofs), upper in zip(groups, trees, above, strict=True)
            for r, proof in zip(g, proofs, strict=True)}


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [65, 7, 1], [3] * 10])
def test_proofs(spark, sizes):
    names = [None, "de", "en", "é", "zz", "", "a", "b", "c", "d"]
    rows, doc = [], 0
    for lang, n in zip(names, sizes):
        for _ in range(n):
            doc += 7
            text = [None, "", "Texté\n", "x" * 5000][doc % 4]
            rows.append((doc % 1000 - 50, None if doc % 3 else "web", lang, doc if doc % 5 else None, text,
                         "r", 1, "d"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    built = manifest.build(docs, ("place",))
    found = manifest.proofs(built).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof")))
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()}
    assert got == expected(rows)
    assert found.where("folded <> root OR place <> 1").count() == 0
    some = manifest.proofs(built, built.leaves.where("place % 5 = 2")).collect()
    assert all(got[r.doc_id][3] == [tuple(s) for s in r.proof] for r in some)
    assert len(some) == sum(len(range(2, n, 5)) for n in sizes)


def test_a_changed_document_gives_another_root(spark):
    rows = [(i, "web", "en", 1, f"Text {i}", "r", 1, "d") for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("seen", manifest.leaf_digest(text=F.lower("text")))
    proved = manifest.proofs(manifest.build(docs, ("seen",)))
    assert proved.where(manifest.folded_root(F.col("seen"), F.col("proof")) == F.col("root")).count() == 0


def test_equal_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "web", "en", 1, "a", "r", 1, "d")] * 30, SCHEMA)
    proved = manifest.proofs(manifest.build(docs))
    assert proved.where(manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 30
    assert manifest.proofs(manifest.build(docs.where("false"))).collect() == []
