"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are densities of a learned lexicon, how often its words stand near a second-person
word, and rates of capitals, punctuation and disguised words. An isotonic fit on rows that the
trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tessera.llm.columns import text_or_empty, tidied, written

#: Labelled rows that the model is fitted to at most.
SAMPLE_ROWS = 20_000
#: Lexicon entries kept at most, strongest first.
LEXICON_SIZE = 5_000
#: A lexicon entry occurs in so many toxic texts at least, and so purely in them.
MIN_TOXIC, MIN_PURITY = 3, 0.8
STEMS = (4, 5, 6)
NEAR_WORDS = 3
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre "
    "tú ti usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
PUNCTUATION = ".,;:!?\"'()[]{}<>-–—…*&%#"
_CACHE = 300_000

_KIND = np.zeros(256, np.uint8)
_KIND[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[ord(c) for c in ".,;:'\"()-*&%#$@"]] = 2
_KIND[[ord(c) for c in "!?"]] = 3
_KIND[[ord(c) for c in "0123456789"]] = 4


def entries_of(word: Column) -> Column:
    """The lexicon keys of a word: itself, and its first letters with a trailing hyphen."""
    stems = [F.when(F.char_length(word) > n, F.concat(F.substring(word, 1, n), F.lit("-")))
             for n in STEMS]
    return F.array_compact(F.array(word, *stems))


def lexicon(rows: DataFrame) -> list[str]:
    """Words and word stems that almost only toxic texts have.

    ``rows`` has ``text, label``. Equal texts count once, so that the copies of one text cannot make
    its rare words look toxic; texts that only begin alike count each with its own label.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0))
    once = rows.groupBy("text").agg(F.max("label").alias("label"))
    counted = (once.select("label", F.array_distinct(F.flatten(
        F.transform(words, entries_of))).alias("entries"))
        .select("label", F.explode("entries").alias("entry")).groupBy("entry")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")))
    best = (counted.where((F.col("toxic") >= MIN_TOXIC)
                          & (F.col("toxic") >= MIN_PURITY * F.col("all")))
            .orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE))
    return [r.entry for r in best.collect()]


class WordCodes(dict):
    """Codes of words, found once per word: 1 second person, 2 disguised, 4 in the lexicon."""

    def __init__(self, entries: list[str]):
        self.entries = frozenset(entries)

    def __missing__(self, word: str) -> int:
        plain = word.lower().strip(PUNCTUATION)
        clear = plain.translate(DISGUISES)
        code = int(plain in SECOND_PERSON)
        if clear != plain and any(c.isalpha() for c in plain):
            code += 2
        for form in {plain, clear}:
            if form in self.entries or any(
                    len(form) > n and form[:n] + "-" in self.entries for n in STEMS):
                code |= 4
        self[word] = code
        return code


def text_features(text: str, codes: WordCodes) -> tuple[float, ...]:
    """Length; density, number and variety of lexicon words; their density near a second person;
    rates of capitals, punctuation, shouting marks, digits and disguised words."""
    words = text.split()
    code = np.fromiter(map(codes.__getitem__, words), np.int8, len(words))
    kinds = np.bincount(_KIND[np.frombuffer(text.encode(), np.uint8)], minlength=5)
    n, size = max(len(words), 1), max(len(text), 1)
    hits = np.flatnonzero(code & 4)
    you = np.flatnonzero(code & 1)
    near = 0
    if len(hits) and len(you):
        right = np.searchsorted(you, hits)
        gap = np.minimum(np.abs(you[np.minimum(right, len(you) - 1)] - hits),
                         np.abs(you[np.maximum(right - 1, 0)] - hits))
        near = int((gap <= NEAR_WORDS).sum())
    return tuple(map(float, (
        np.log1p(len(words)), len(hits) / n, np.log1p(len(hits)),
        len({words[i].lower() for i in hits}), near / n, kinds[1] / size, kinds[2] / size,
        kinds[3] / size, kinds[4] / size, (code & 2 > 0).sum() / n)))


def with_features(docs: DataFrame, entries: list[str]) -> DataFrame:
    """``row``, each input row as a struct, and the ``features`` of its text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(entries)
        for batch in batches:
            rows = []
            for text in batch.column(0).field("text"):
                rows.append(text_features(text.as_py() or "", codes))
                if len(codes) > _CACHE:
                    codes.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                names=["row", "features"])

    rows = docs.select(F.struct("*").alias("row"))
    schema = StructType([*rows.schema.fields, StructField("features", ArrayType(DoubleType()))])
    return rows.mapInArrow(tidied(features), schema).select(
        "row", array_to_vector("features").alias("features"))


class ToxicityModel:
    """Lexicon, boosted trees and calibration, fitted together to labelled texts."""

    def __init__(self, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7):
        """``labelled`` has ``doc_id, text, label`` (0 or 1); at most ``sample_rows`` are used.

        The rows are dealt into two halves. Each half gets its features from the lexicon of the
        other, so the trees learn how far to trust a lexicon on new texts. A fifth of the rows is
        kept from the trees for the calibration.
        """
        order = F.xxhash64(F.lit(seed), "doc_id")
        rows = written(labelled.where("label IS NOT NULL").select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"),
            F.col("label").cast("int"), order.alias("deal")).orderBy("deal").limit(sample_rows),
            "labelled")
        halves = [rows.where(F.pmod("deal", F.lit(2)) == h) for h in (0, 1)]
        self.entries = lexicon(rows)
        fitted = with_features(halves[0], lexicon(halves[1])).unionByName(
            with_features(halves[1], lexicon(halves[0]))).select("row.deal", "row.label", "features")
        fitted = written(fitted.repartition(4, "deal").sortWithinPartitions("deal"), "features")
        self.constant = None
        held = F.pmod(F.shiftright("deal", 1), F.lit(5)) == 0
        if fitted.where(~held).select("label").distinct().count() < 2:  # nothing to tell apart
            self.constant = float((fitted.agg(F.max("label")).first()[0]) or 0)
            return
        self.trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2,
                                   seed=seed).fit(fitted.where(~held))
        self.calibration = None
        if not fitted.where(held).isEmpty():
            self.calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(
                self._margins(fitted.where(held)))

    def _margins(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn(
            "margin", vector_to_array("rawPrediction")[1]).drop(
                "prediction", "rawPrediction", "probability")

    def scored(self, docs: DataFrame) -> DataFrame:
        """``row``, each row of ``docs`` as a struct, and its ``score`` from 0 to 1.

        Only ``text`` is looked at; null and empty texts get a score too.
        """
        rows = with_features(docs, self.entries)
        if self.constant is not None:
            return rows.select("row", F.lit(self.constant).alias("score"))
        if self.calibration is None:  # too few labels to keep any back: the trees' own probability
            return self.trees.transform(rows).select("row", vector_to_array("probability")[1].alias("score"))
        return self.calibration.transform(self._margins(rows)).select(
            "row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))).alias("score"))
