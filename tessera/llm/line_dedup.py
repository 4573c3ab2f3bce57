"""Keep each repeated line only in the first document that holds it.

Documents arrive in batches, lowest ids first. The hashes of all lines kept so far lie in runs:
tables bucketed and sorted by hash. A batch is merge-anti-joined with every run; what is left is
new and becomes a run of its own. Once a level holds ``FANOUT`` runs, they are compacted into one
run of the next level, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import text_hash, text_or_empty, written
from tessera.workspace import run_path

MIN_CHARS = 10
N_BATCHES = 4
FANOUT = 3
_BLANKS = " \t\x0b\x0c\r"
_KEY = ["hash1", "hash2"]


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed(line: Column, seed: int) -> Column:
    """Hash a line with A-Z lower-cased and all other letters told apart.

    Lower-casing the UTF-8 bytes as if they were Latin-1 maps every lead byte to one of its own,
    so different lines stay different, and it needs no pass over single characters.
    """
    return text_hash(F.lower(F.decode(line.cast("binary"), "ISO-8859-1")), seed)


def keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, place, hash1, hash2`` of each line with at least ``min_chars`` characters.

    Lines are taken without white space at both ends; white space around a line feed is dropped
    by the split, that at the ends of the text by the trim.
    """
    # A separator starts at the first blank of a run, so long runs are scanned once.
    trimmed = F.split(F.btrim(text_or_empty(), F.lit(_BLANKS)),
                      f"(?:(?<![{_BLANKS}])|\\G)[{_BLANKS}]*+\n[{_BLANKS}]*")
    return (docs.select("doc_id", F.posexplode(trimmed).alias("place", "line"))
            .where(F.char_length("line") >= min_chars)
            .select("doc_id", "place", _hashed(F.col("line"), 1).alias("hash1"),
                    _hashed(F.col("line"), 2).alias("hash2")))


class LineRuns:
    """The levelled runs of line hashes that were kept so far."""

    def __init__(self, spark):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.names: list[str] = []

    def _run(self, keys: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *_KEY).write.bucketBy(self.buckets, *_KEY).sortBy(*_KEY)
         .option("path", run_path(self.spark, "corpus", name)).saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take this object's runs out of the catalogue; their files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hashes are in no run."""
        for run in (run for level in self.levels for run in level):
            keys = keys.hint("merge").join(run.select(*_KEY), _KEY, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> DataFrame:
        """Store ``keys``, which no run holds yet, as a new run and compact full levels."""
        new = self._run(keys)
        self.levels[0].append(new)
        for depth, level in enumerate(self.levels):
            if len(level) < FANOUT:
                break
            merged = self._run(reduce(DataFrame.unionByName, [r.select(*_KEY) for r in level]))
            level.clear()
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)
        return new


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                   n_batches: int = N_BATCHES) -> DataFrame:
    """The places of all lines to drop: ``doc_id, places`` for documents that lose any.

    A line of at least ``min_chars`` characters that several documents hold stays only in the one
    with the lowest id, there with all its copies. Rows that share an id count as one document,
    and rows without an id as one that comes first. The batches divide the range of ids evenly
    by rows; their number does not change the result.
    """
    spark = docs.sparkSession
    ids = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(2 ** 63))).alias("doc_id"), "text")
    shares = [b / n_batches for b in range(1, n_batches)]
    cuts = set(ids.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
               ) if shares else set()
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") > c).cast("int") for c in cuts],
                   F.lit(0))
    lines = run_path(spark, "corpus", "lines")
    (keyed_lines(ids, min_chars).withColumn("batch", batch)
     .write.partitionBy("batch").parquet(lines))
    schema = "doc_id long, place int, hash1 long, hash2 long, batch int"
    runs, dropped = LineRuns(spark), []
    for number in range(len(cuts) + 1):
        own = spark.read.schema(schema).parquet(lines).where(F.col("batch") == number)
        first = own.groupBy(*_KEY).agg(F.min("doc_id").alias("holder"))
        new = runs.add(runs.unseen(first))
        dropped.append(own.join(new, _KEY, "left")
                       .where("holder IS NULL OR holder <> doc_id").select("doc_id", "place"))
    places = reduce(DataFrame.unionByName, dropped).groupBy("doc_id").agg(
        F.collect_set("place").alias("places"))
    result = written(places.withColumn("doc_id", F.when(
        F.col("doc_id") > -(2 ** 63), F.col("doc_id"))), "dropped-lines")
    runs.forget()
    return result


def without_lines(docs: DataFrame, dropped: DataFrame, n_dropped: str | None = None) -> DataFrame:
    """``docs`` with the given lines cut from ``text``; other columns stay as they are.

    ``n_dropped`` names a further column for the number of lines cut. Texts that lose no line,
    null ones included, stay untouched. The two sides are always merged, never broadcast: what is
    dropped grows with the documents.
    """
    gone = dropped.select(F.col("doc_id").alias("__id"), F.col("places").alias("__places"))
    lines = lines_of(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
    # As fields of a lambda's variable, the lines are split once and not again for every line kept.
    both = F.array(F.struct(lines.alias("lines"), kept.alias("kept")))
    joined_lines = F.transform(both, lambda t: F.array_join(
        F.transform(t["kept"], lambda i: F.get(t["lines"], i)), "\n"))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(joined_lines[0])
    joined = docs.join(gone.hint("merge"), docs["doc_id"].eqNullSafe(gone["__id"]), "left")
    extra = [F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias(n_dropped)
             ] if n_dropped else []
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns],
                         *extra)
