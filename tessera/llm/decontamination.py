"""Find training documents that contain test items, edited copies included.

Every three-word run of the test items is a seed: a document that holds one may hold the item.
Around the seeds, a Smith-Waterman alignment of the words scores how much of the item is there,
whatever was inserted, dropped or replaced. Passages with too few of the item's words to reach the
lowest score are not aligned. A copy without three successive words of the item is not found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import text_or_empty, written
from tessera.llm.words import document_words, shingled

SEED_WORDS = 3
#: Test items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Share of an item's best possible alignment score from which a document counts as leaked.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
_PUNCTUATION = r"""[!-/:-@\[-`{-~]+"""


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text, without regard to case and ASCII punctuation."""
    plain = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""),
                                       _PUNCTUATION, " ")
    for _, _, _, _, hashes in document_words(plain):
        yield hashes


def runs_of(words: np.ndarray) -> np.ndarray:
    return shingled(words, SEED_WORDS)


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment: its share of a full match of ``item``, and the passage words up to its end.

    One row per item word. Gaps along the passage need no inner loop: the best start of a gap is a
    running maximum once every cell is raised by the gap costs up to it.
    """
    steps = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best / (MATCH * len(item)), end


class Items:
    """Seeds and words of the test items of one pass."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = ids, words
        places = defaultdict(list)
        for k, own in enumerate(words):
            for at, run in enumerate(runs_of(own).tolist()):
                places[run].append((k, at))
        self.places = dict(places)
        self.seeds = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))

    def found_in(self, words: np.ndarray, min_score: float) -> list[tuple[int, float, int, int]]:
        """Items in a text: item, score, and the first and last word that were aligned."""
        runs = runs_of(words)
        if not len(runs) or not len(self.seeds):
            return []
        near = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        starts = defaultdict(set)
        for at in np.flatnonzero(self.seeds[near] == runs):
            for item, place in self.places[int(runs[at])]:
                starts[item].add(int(at) - place)
        found = []
        for item, begins in starts.items():
            own, best, reach = self.words[item], (0.0, 0, 0), -1
            slack = len(own) // 2 + 2
            for begin in sorted(begins):
                if begin <= reach:  # the last passage covers this start too
                    continue
                lo, reach = max(0, begin - slack), begin + slack // 2
                passage = words[lo:reach + len(own) + slack]
                if np.isin(own, passage).mean() < min_score:  # no alignment scores more
                    continue
                score, end = alignment(own, passage)
                best = max(best, (score, lo, lo + end))
            score, lo, end = best
            if score >= min_score:  # aligned backwards from its end, the match ends where it starts
                length = alignment(own[::-1], words[lo:end][::-1])[1]
                found.append((self.ids[item], score, end - length, end - 1))
        return found


def leaked_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Which test items each document contains: ``doc_id, item_id, score, first_word, last_word``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; both keep their rows apart
    even if ids repeat. Null and empty texts contain nothing, and items without words are in no
    document. ``score`` is the aligned share of the item, 1 for a literal copy. The items are
    searched for in passes of ``ITEMS_PER_PASS``, each over all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spark, schema = docs.sparkSession, ("doc_id long, item_id long, score double, "
                                        "first_word long, last_word long")
    rows = written(items.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
                   .withColumn("row", F.monotonically_increasing_id()), "test-items")
    found, after = spark.createDataFrame([], schema), -1
    while block := rows.where(F.col("row") > after).orderBy("row").limit(ITEMS_PER_PASS).collect():
        after = block[-1].row
        words = list(words_of(pa.array([r.text for r in block])))
        kept = [k for k, w in enumerate(words) if len(w)]
        if not kept:
            continue
        ids, words = [block[k].item_id for k in kept], [words[k] for k in kept]
        known = Items(ids, words)

        def search(batches: Iterator[pa.RecordBatch], known: Items = known
                   ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc, *hit) for doc, words in zip(batch.column(0).to_pylist(),
                                                          words_of(batch.column(1)))
                        for hit in known.found_in(words, min_score)]
                columns = list(zip(*hits)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (
                        pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "item_id", "score", "first_word", "last_word"])

        found = found.unionByName(docs.mapInArrow(search, schema))
    return found
