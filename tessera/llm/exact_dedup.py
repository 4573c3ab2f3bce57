"""Find equal texts by naming their blocks with integers, level by level.

Texts are compared without white space. Each is cut into blocks of fixed size; sorting the
distinct blocks gives every block an integer name. Adjacent names are then paired and the
distinct pairs named again, until one name is left per text. Names stand for contents, never
for hashes, so two texts get the same identity exactly when they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import WHITE_SPACE, text_hash, text_or_empty, written

BLOCK_CHARS = 4096
_ROW = ["doc_id", "signature", "length"]


def normalised():
    return F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")


def named(rows: DataFrame, content: list[str], step: str) -> DataFrame:
    """Add ``name``: an integer that equal ``content`` columns share and no others have.

    Equal contents meet in one task by their hash. Each task sorts its distinct contents and numbers
    them in that order, so no contents are sampled to find ranges. The numbering is written before
    it is used, so a repeated task cannot change it.
    """
    names = written(rows.select(*content).distinct().sortWithinPartitions(*content).withColumn(
        "name", F.monotonically_increasing_id()), step)
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(names[c]) for c in content])
    return rows.join(names, same).select(*[rows[c] for c in rows.columns if c not in content],
                                         names["name"])


def text_identities(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One collision-free identity per row of ``doc_id, signature, length, normal``.

    Returns the first three columns with ``level`` and ``name``, which together identify the
    text. A text leaves the rounds once a single name is left, so a very long text costs further
    rounds for itself only. Repeated rows come back once.
    """
    last = F.greatest(F.ceil(F.col("length") / block_chars) - 1, F.lit(0)).cast("int")
    blocks = (texts.withColumn("place", F.explode(F.sequence(F.lit(0), last)))
              .select(*_ROW, last.alias("last"), "place", F.substring(
                  "normal", F.col("place") * block_chars + 1, F.lit(block_chars)).alias("block")))
    level, done = 0, []
    names = written(named(written(blocks, "blocks"), ["block"], "block-names"), "names")
    while True:
        done.append(names.where("last = 0").select(*_ROW, F.lit(level).alias("level"), "name"))
        names = names.where("last > 0")
        if names.isEmpty():
            break
        pairs = (names.groupBy(*_ROW, F.expr("last div 2").cast("int").alias("last"),
                               F.expr("place div 2").cast("int").alias("place"))
                 .agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right")))
        names = written(named(written(pairs, "pairs"), ["left", "right"], "pair-names"), "names")
        level += 1
    return reduce(DataFrame.unionByName, done).distinct()


def equal_text_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The group of equal texts that each row of ``docs`` (``doc_id, text``) belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts, the row with most
    characters before normalising stays, then the smallest id. Null counts as the empty text, and
    all empty texts are equal. Should one id come with several texts, each row is judged by its
    own text; fully repeated rows share one answer.

    A first pass takes a length and a 64-bit hash of every text. A text that is alone with its
    length and hash has no equal, so it is its own identity; all others are named block by block.
    """
    normal = normalised()
    marked = docs.select(
        F.col("doc_id"), F.char_length(text_or_empty()).alias("chars"), normal.alias("normal"))
    marked = marked.select(
        "doc_id", "chars", "normal", F.char_length("normal").alias("length"),
        text_hash(F.col("normal"), 1).alias("signature"))
    rows = written(marked.select("doc_id", "chars", "length", "signature",
                                 F.sha2("normal", 256).alias("text_sha256")), "signatures")
    shared = (rows.groupBy("length", "signature").agg(F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("length", "signature"))
    contested = marked.join(shared, ["length", "signature"], "left_semi")
    identities = written(text_identities(contested, block_chars), "identities")

    def same_row(a: DataFrame, b: DataFrame):
        return (a.doc_id.eqNullSafe(b.doc_id) & (a.signature == b.signature)
                & (a.length == b.length))

    placed = written(rows.join(identities, same_row(rows, identities), "left").select(
        rows.doc_id, rows.chars, rows.text_sha256, "level", "name"), "placed")
    best = F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id").alias("id")))
    groups = (placed.where("name IS NOT NULL").groupBy("level", "name")
              .agg(best.alias("best"), F.count(F.lit(1)).alias("n")))
    grouped = (placed.where("name IS NOT NULL").join(groups, ["level", "name"])
               .select("doc_id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
                       "text_sha256"))
    # Texts of their own take no part in the join: they all have the same, missing, name.
    alone = placed.where("name IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    return grouped.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
