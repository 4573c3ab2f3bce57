"""A Merkle manifest of a document table: one digest for the whole, and a proof for each document.

Documents are leaves. Per language they ascend by ``doc_id``; every eight consecutive nodes have one
parent, level by level, until a single node is left, and the languages' last nodes form another such
tree. Each parent is stored as a record from its digest to its children's digests. Proofs are found by
descending from the root through these records: the digits of a leaf's rank choose the child at each
step, and the children not chosen are what a verifier needs besides the leaf.

A null field is hashed as ``-`` and so differs from an empty one; documents without language come
first. Equal rows are leaves of their own. An empty table has no root and no proofs. Only the fields
named in ``FIELDS`` count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import written
from tessera.operators.ordering import with_position

#: Children of a node.
FAN_OUT = 8
#: Fields of a document in the order in which they are hashed.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


class Trees(NamedTuple):
    """Trees of digests: ``digest, children`` records, ``tree, height, digest`` tops, greatest height."""

    records: list[DataFrame]
    tops: DataFrame
    height: int


class Manifest(NamedTuple):
    """``leaves`` has ``tree, place, leaf`` and the columns carried along; ``languages`` are its trees."""

    leaves: DataFrame
    languages: Trees
    whole: Trees


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each after its length in bytes; some may be given in place."""

    def sized(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[sized(changed.get(f, F.col(f))) for f in FIELDS]), 256)


def _grown(level: DataFrame) -> Trees:
    """The trees above ``tree, place, last, digest`` rows; places of a tree run from 0 to ``last``."""
    last = level.agg(F.max("last")).first()[0] or 0
    height, records = 0, []
    tops = level.where("last = 0").select("tree", F.lit(0).alias("height"), "digest")
    while last:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]  # eight at most
        parents = level.where("last > 0").groupBy(
            "tree", F.expr(f"place div {FAN_OUT}").alias("place"),
            F.expr(f"last div {FAN_OUT}").alias("last")).agg(run.alias("children"))
        level = written(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)),
                        "manifest-level")
        records.append(level.select("digest", "children"))
        last, height = last // FAN_OUT, height + 1
        tops = tops.unionByName(level.where("last = 0").select("tree", F.lit(height).alias("height"),
                                                               "digest"))
    return Trees(records, tops, height)


def build(docs: DataFrame, carried: tuple[str, ...] = ()) -> Manifest:
    """Hash every document once and store the parents above them; ``carried`` columns stay with the leaves."""
    hashed = written(docs.select("doc_id", "lang", leaf_digest().alias("leaf"),
                                 F.struct("doc_id", *carried).alias("row")), "manifest-leaves")
    ranked = with_position(hashed, [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                                    F.col("leaf")])
    # One small row per language, written so that its size is known before it is joined.
    spans = written(ranked.groupBy(F.col("lang").alias("of")).agg(
        F.min("position").alias("tree"), F.count(F.lit(1)).alias("n")), "manifest-languages")
    leaves = written(ranked.join(spans, F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), (F.col("n") - 1).alias("last"),
        "leaf", "row"), "manifest-ranked")
    languages = _grown(leaves.withColumnRenamed("leaf", "digest"))
    tops = with_position(languages.tops, [F.col("tree")])
    n = tops.count()
    whole = _grown(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"),
                               F.lit(n - 1).cast("long").alias("last"), "digest"))
    return Manifest(leaves, languages._replace(tops=tops), whole)


def _descended(trees: Trees, tops: DataFrame, wanted: DataFrame) -> DataFrame:
    """Steps from the top of each tree to the ``tree, place, row`` leaves wanted, with the top's columns.

    ``tops`` has ``tree, height, digest, steps, top``. Leaves below one node share its steps, so the
    nodes on the way travel once, whatever the number of leaves.
    """
    lone = tops.where("height = 0").join(wanted.where("place = 0"), "tree").select("row", "top", "steps")
    if not trees.height:
        return lone
    records = trees.records[0]
    for more in trees.records[1:]:
        records = records.unionByName(more)
    records = records.dropDuplicates(["digest"])
    nodes = None
    for height in range(trees.height, 0, -1):
        entering = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("place"), "digest", "steps", "top")
        nodes = entering if nodes is None else nodes.unionByName(entering)
        below = FAN_OUT ** (height - 1)
        digit = F.expr(f"cast((place div {below}) % {FAN_OUT} as int)").alias("digit")
        chosen = wanted.groupBy("tree", F.expr(f"place div {below * FAN_OUT}").alias("place")).agg(
            F.collect_set(F.struct(digit, "row") if height == 1 else F.struct(digit)).alias("chosen"))
        opened = nodes.join(chosen, ["tree", "place"]).join(records, "digest").select(
            "tree", "place", "children", "steps", "top", F.explode("chosen").alias("c"))
        at = F.col("c.digit")
        step = F.struct(F.array_join(F.slice("children", F.lit(1), at), "").alias("left"),
                        F.array_join(F.slice("children", at + 2, F.lit(FAN_OUT)), "").alias("right"))
        nodes = opened.select(
            "tree", (F.col("place") * FAN_OUT + at).alias("place"), F.get("children", at).alias("digest"),
            F.concat("steps", F.array(step)).alias("steps"), "top",
            *(["c.row"] if height == 1 else []))
    return lone.unionByName(nodes.select("row", "top", "steps"))


def proofs(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The carried columns, ``leaf, subroot, root, proof`` of the leaves wanted (default: all).

    ``proof`` holds for each level, from the leaf up, the digests to its ``left`` and ``right``.
    """
    none = F.array().cast("array<struct<left: string, right: string>>")
    root = manifest.whole.tops.select("tree", "height", "digest", none.alias("steps"),
                                      F.struct(F.col("digest").alias("root")).alias("top"))
    tops = manifest.languages.tops.select(
        F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"),
        F.struct("tree", "height", "digest").alias("row"))
    subroots = written(_descended(manifest.whole, root, tops).select(
        "row.*", "steps", F.struct("top.root", F.col("row.digest").alias("subroot")).alias("top")),
        "manifest-subroots")
    leaves = (manifest.leaves if wanted is None else wanted).select(
        "tree", "place", F.struct("leaf", "row").alias("row"))
    found = _descended(manifest.languages, subroots, leaves)
    return found.select("row.row.*", "row.leaf", "top.subroot", "top.root", F.reverse("steps").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give; it differs from the manifest's for any changed document."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
