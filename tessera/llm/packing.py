"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths, which block-diagonal attention pays). Each piece goes to the open sequence that fits it
under all three and is left with the smallest weighted residual, or has the largest weighted dot
product with the piece.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import tidied, written

#: Pieces that one task packs together; more pieces make more groups, not larger ones.
GROUP_PIECES = 8192
#: Distinct words whose ids a Python worker remembers before it starts anew.
WORD_CACHE = 1_000_000
#: Characters that one library splits at and the other does not; such texts are encoded whole.
_ODD_SPACE = r"[\x1C-\x1F]"
#: ASCII punctuation but the apostrophe, between a letter or digit and white space. The letter U+0130
#: is left out: its lower case ends in an accent, which tokenizers join to the punctuation.
_LAST_MARKS = r"([^\P{L}\x{130}]|\p{N})([!-&(-/:-@\[-`{-~]+)(\s|$)"
_BAR = "|"
#: New words that are encoded as one line.
_LINE_WORDS = 50
#: Lines that are encoded at a time; what the tokenizer returns takes far more memory than the ids.
_BATCH_LINES = 64
#: Documents whose words are looked up together.
SLICE_ROWS = 500
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts, found once per distinct word.

    Valid for tokenizers whose normaliser and splitter never look across white space, where the
    ids of a text are those of its words in turn. Texts with special-token strings or separators
    that count as white space to one library alone are encoded whole. Where the tokenizer ignores
    case and cuts punctuation off, words are looked up in lower case and without what follows them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_ODD_SPACE, *map(re.escape, special)])
        self.plain = self._ids("Ab.") == self._ids("ab .")
        self.bar = self._ids(_BAR)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        """Encode many words at a time, told apart by the id of a bar between them."""
        joined = [w for w in words if _BAR not in w] if len(self.bar) == 1 else []
        lines = [f" {_BAR} ".join(joined[at:at + _LINE_WORDS])
                 for at in range(0, len(joined), _LINE_WORDS)]
        ids = array("I")
        for at in range(0, len(lines), _BATCH_LINES):
            for encoding in self.tokenizer.encode_batch_fast(lines[at:at + _BATCH_LINES],
                                                             add_special_tokens=False):
                ids.extend(encoding.ids)
                ids.extend(self.bar)
        data = ids.tobytes()
        ends = np.flatnonzero(np.array(ids, np.uint32) == self.bar[:1]).tolist()
        start = 0
        for word, end in zip(joined, ends, strict=True):
            self.known[word] = data[4 * start:4 * end]
            start = end + 1
        for word in words:
            if word not in self.known:
                self.known[word] = array("I", self._ids(word)).tobytes()

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (null: none) as little-endian 32-bit bytes."""
        if len(self.known) > WORD_CACHE:
            self.known.clear()
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.whole).to_pylist()
        plain = texts
        if self.plain:
            plain = pc.replace_substring_regex(pc.ascii_lower(texts), _LAST_MARKS, r"\1 \2\3")
        split = pc.utf8_split_whitespace(plain)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        own = [self.known[w] for w in words]
        length = np.fromiter(map(len, own), np.int64, len(own)) // 4
        start, code = np.cumsum(length) - length, coded.indices.to_numpy()
        n = length[code]
        end = np.cumsum(n)
        ids = np.frombuffer(b"".join(own), np.uint32)[
            np.repeat(start[code] - end + n, n) + np.arange(n.sum())]
        offsets = split.offsets.to_numpy()
        cuts = np.concatenate([[0], end])[offsets - offsets[0]]
        for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if whole[k]:
                yield array("I", self._ids(texts[k].as_py())).tobytes()
            else:
                yield ids[lo:hi].tobytes()


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words per Python worker, which serves many tasks."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut only what is longer than ``capacity`` tokens.

    Every document is followed by ``end_id``; a null text is just that id. Returns one row per
    piece with its place, length and the checksum of its ids. The texts stay in the scan.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_ids(tokenizer_path), array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        rows.append((doc, k, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidied(cut), _PIECES)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and token offset of each piece; pieces are placed longest first.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost. ``rule`` is
    ``"norm"`` (least weighted residual after placing) or ``"dot"`` (largest weighted dot product
    of piece and residual). A piece that fits no open bin opens one; a piece beyond a capacity
    even in an empty bin gets a bin to itself.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    residual = np.empty((3, max(len(lengths), 1)))
    number = np.empty(max(len(lengths), 1), np.int64)
    used = opened = 0
    shortest = lengths.min(initial=0)
    scale = (weights / capacity)[:, None]
    for i in order:
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])[:, None]
        left = residual[:, :used]
        after = left - need
        fits = np.flatnonzero((after >= 0).all(axis=0))
        if len(fits):
            if rule == "norm":
                score = ((after[:, fits] * scale) ** 2).sum(axis=0)
            else:
                score = -((left[:, fits] * scale) * (need * scale)).sum(axis=0)
            b = fits[np.argmin(score)]
        else:
            b, number[used] = used, opened
            residual[:, b] = capacity
            used, opened = used + 1, opened + 1
        bins[i], offsets[i] = number[b], capacity[0] - residual[0, b]
        residual[:, b] -= need[:, 0]
        if residual[0, b] < shortest or residual[1, b] < 1:  # full: the last open bin moves here
            used -= 1
            residual[:, b], number[b] = residual[:, used], number[used]
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         max_documents: int = 2048, max_attention: float = 2048.0 ** 2,
         weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         rule: str = "norm") -> DataFrame:
    """Pack all of ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.
    Empty and null texts take one token. Repeated rows are packed as documents of their own, and
    an empty table gives an empty result. Pieces are dealt at random into groups of about
    ``GROUP_PIECES``, and each group is packed by one task; a group wastes a part of one
    sequence at most compared with packing everything together.
    """
    pieces = written(token_pieces(docs, tokenizer_path, capacity, end_id).withColumn(
        "row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    limits = np.array([capacity, max_documents, max_attention], float)
    schema = f"{_PIECES}, sequence_id long, offset long"

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table["length"].to_numpy(), limits, np.array(weights), rule)
        first = table["group"][0].as_py() << 32
        return (table.select(["doc_id", "piece", "start", "length", "ids_crc32"])
                .append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets)))

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("group").applyInArrow(fill, schema))
