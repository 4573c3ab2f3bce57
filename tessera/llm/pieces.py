"""Encode texts with a SentencePiece BPE model, and decode ids, in whole Arrow batches.

Each distinct word is encoded once. New words lie in flat arrays of symbols and are merged in
rounds: every word takes its best-ranked pair, merges all its occurrences from left to right, and
leaves the arrays once no pair is left. The ids are those of the sentencepiece library.

A null text counts as empty and gives no ids; a text of any length is encoded whole. A null list of
ids, an empty one and one of control symbols alone decode to an empty text.
"""

from __future__ import annotations

import codecs
import heapq
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task-side functions travel with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The sign that stands for a blank inside pieces.
BLANK = "▁"
#: Rank of a pair that merges to no piece.
NO_RANK = np.int64(1) << 40
#: Slots of the hash table of pairs, a power of two far above their number.
SLOTS = 1 << 20
#: Distinct words that a task remembers before it starts anew, and the longest one it remembers.
WORD_CACHE, CACHED_CHARS = 400_000, 64
#: Bytes of text that are encoded together; longer texts are cut between words.
BLOCK_BYTES = 1 << 21
#: Rows that a task takes at a time.
SLICE_ROWS = 500


def _slot(key: np.ndarray) -> np.ndarray:
    return ((key * np.int64(0x1E3779B97F4A7C15)) >> 40) & (SLOTS - 1)


class PieceModel:
    """The pieces of a SentencePiece BPE model, with tables of what merges to what."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(n)]
        reserved = {i for i in range(n) if library.is_byte(i) or library.is_control(i)
                    or library.is_unknown(i)}
        pieces = {names[i]: i for i in range(n) if i not in reserved}
        if any(library.is_unused(i) for i in pieces.values()):
            raise ValueError("models with unused pieces are not supported")
        # Every other character is a symbol of its own, numbered by code point.
        symbols = {chr(c): n + c for c in {ord(c) for name in pieces for c in name}} | pieces
        self.symbol_of = np.arange(n, n + 0x110000)
        for name, i in pieces.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = i
        order = {s: r for r, s in enumerate(sorted({-library.get_score(i) for i in pieces.values()}))}
        keys, ranks, merged = [], [], []
        for name, i in pieces.items():
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(order[-library.get_score(i)])
                    merged.append(i)
        self.keys = np.array([*keys, -1], np.int64)
        self.ranks = np.array([*ranks, NO_RANK], np.int64)
        self.merged = np.array([*merged, -1], np.int64)
        self.nowhere = len(keys)
        self.slots = self._hashed()
        self.n = n
        self.bytes = {library.id_to_piece(i): i for i in range(n) if library.is_byte(i)}
        self.known: dict[str, bytes] = {}
        # Words are encoded apart: no piece holds a blank after another character, or a line break.
        self.has_words = not any(re.search(f"[^{BLANK}]{BLANK}", name) for name in pieces)
        self.breaks = [ord(c) for c in "\n\r\t" if not any(c in name and len(name) > 1 for name in pieces)]
        self.controls = {i for i in range(n) if library.is_control(i)}
        self.blank_first = {i for name, i in pieces.items() if name.startswith(BLANK)}
        self.texts = [b"" if i in self.controls else
                      library.decode([i]).encode() if library.is_unknown(i) else
                      bytes([int(names[i][3:-1], 16)]) if library.is_byte(i) else
                      names[i].replace(BLANK, " ").encode() for i in range(n)]
        self.table = pa.array(self.texts, pa.binary())
        self.special = [*self.controls, library.unk_id()]
        self.opens_blank = np.isin(np.arange(n), [*self.blank_first])

    def _hashed(self) -> np.ndarray:
        """A hash table of the pairs: each slot holds a place in ``keys``; full slots pass on to the next."""
        slots = np.full(SLOTS, self.nowhere)
        left = np.arange(self.nowhere)
        slot = _slot(self.keys[left])
        while len(left):
            free = slots[slot] == self.nowhere
            slots[slot[free]] = left[free]
            stays = slots[slot] != left
            left, slot = left[stays], (slot[stays] + 1) % SLOTS
        return slots

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where the merge of each pair stands in the tables (``nowhere``: it merges to no piece)."""
        key = left << 32 | right
        slot = _slot(key)
        found = self.slots[slot]
        other = np.flatnonzero((self.keys[found] != key) & (found != self.nowhere))
        while len(other):
            slot[other] = (slot[other] + 1) % SLOTS
            at = found[other] = self.slots[slot[other]]
            other = other[(self.keys[at] != key[other]) & (at != self.nowhere)]
        return found

    def _spelled(self, symbol: int) -> list[int]:
        """Ids of a symbol; a character that is no piece gives its bytes, or the unknown piece."""
        if symbol < self.n:
            return [symbol]
        ids = [self.bytes.get(f"<0x{b:02X}>") for b in chr(symbol - self.n).encode()]
        return [self.library.unk_id()] if None in ids else ids

    def _merged_one_by_one(self, symbols: list[int]) -> list[int]:
        """Merge the best pair, leftmost first, until none is left; keeps the pairs in a heap."""
        symbols = list(symbols)
        before, after = [*range(-1, len(symbols) - 1)], [*range(1, len(symbols) + 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(left: list[int], right: list[int]) -> None:
            places = self._pairs(np.array([symbols[i] for i in left], np.int64),
                                 np.array([symbols[i] for i in right], np.int64))
            for a, b, p in zip(left, right, places.tolist(), strict=True):
                if p < self.nowhere:
                    heapq.heappush(heap, (int(self.ranks[p]), a, symbols[a], symbols[b], p))

        offer([*range(len(symbols) - 1)], [*range(1, len(symbols))])
        while heap:
            _, a, left, right, place = heapq.heappop(heap)
            b = after[a]
            if symbols[a] != left or b >= len(symbols) or symbols[b] != right:
                continue  # one of the two has been merged since
            symbols[a], symbols[b], after[a] = int(self.merged[place]), -1, after[b]
            if after[a] < len(symbols):
                before[after[a]] = a
            ends = [i for i in (before[a], a) if i >= 0 and after[i] < len(symbols)]
            offer(ends, [after[i] for i in ends])
        return [s for s in symbols if s >= 0]

    def _merged_in_rounds(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words; returns symbols and words in order of the words."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        place = np.full(len(symbols), self.nowhere)
        place[:-1] = np.where(word[:-1] == word[1:], self._pairs(symbols[:-1], symbols[1:]), place[:-1])
        while len(symbols):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            rank = self.ranks[place]
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(word)))
            if (finished := best == NO_RANK).any():
                done.append((symbols[finished], word[finished]))
                symbols, word, place, rank, best = (
                    a[~finished] for a in (symbols, word, place, rank, best))
                if not len(symbols):
                    break
            # Of overlapping occurrences every other one merges, from the left.
            hit = rank == best
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            nth = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[nth % 2 == 0]
            new = self.merged[place[at]]
            after = np.append(symbols, [-1, -1])[at + 2]
            alone = np.append(word, [-1, -1])[at + 2] != word[at]
            right = np.where(alone, self.nowhere, self._pairs(new, after))
            old, kept = symbols, np.ones(len(symbols), bool)
            symbols = symbols.copy()
            symbols[at] = new
            kept[at + 1] = False
            previous = np.where(np.isin(at - 2, at), at - 2, at - 1)
            first = (previous < 0) | (word[np.maximum(previous, 0)] != word[at])
            left = np.where(first, self.nowhere, self._pairs(symbols[previous], new))
            # A merge that opens one as good would come before the next occurrence.
            early = np.minimum(self.ranks[right], self.ranks[left]) <= best[at]
            if early.any():
                odd = np.isin(word, word[at[early]])
                for w in np.unique(word[odd]):
                    ids = np.array(self._merged_one_by_one(old[word == w].tolist()), np.int64)
                    done.append((ids, np.full(len(ids), w)))
                kept &= ~odd
            place[at] = right
            place[previous[~first]] = left[~first]
            symbols, word, place = symbols[kept], word[kept], place[kept]
            # A pair whose right side has merged as well is looked up again.
            stale = np.flatnonzero(np.isin(np.flatnonzero(kept), at))
            stale = stale[stale < len(word) - 1]
            stale = stale[word[stale] == word[stale + 1]]
            place[stale] = self._pairs(symbols[stale], symbols[stale + 1])
        symbols = np.concatenate([s for s, _ in done])
        word = np.concatenate([w for _, w in done])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, as 32-bit integers in bytes."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        symbols, word = self._merged_in_rounds(symbols, np.repeat(np.arange(len(words)), length))
        if len(other := np.unique(symbols[symbols >= self.n])):
            spelled = [self._spelled(int(s)) for s in other]
            n_ids = np.ones(len(symbols), np.int64)
            which = np.searchsorted(other, symbols)
            odd = symbols >= self.n
            n_ids[odd] = np.array([len(s) for s in spelled])[which[odd]]
            first = np.cumsum(n_ids) - n_ids
            word, symbols = np.repeat(word, n_ids), np.repeat(symbols, n_ids)
            for k, ids in enumerate(spelled):
                at = first[odd & (which == k)]
                for j, i in enumerate(ids):
                    symbols[at + j] = i
        cut = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        data = symbols.astype("<i4").tobytes()
        return {w: data[cut[k]:cut[k + 1]] for k, w in enumerate(words)}

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Where words start in UTF-8 text: at runs of blanks, and at and after line breaks."""
        if not self.has_words:
            return np.empty(0, np.int64)
        first, second, third = BLANK.encode()
        blank = np.flatnonzero(data[:-2] == first) if len(data) > 2 else np.empty(0, np.int64)
        blank = blank[(data[blank + 1] == second) & (data[blank + 2] == third)]
        breaks = np.flatnonzero(np.isin(data, self.breaks))
        return np.concatenate([blank[np.diff(blank, prepend=-9) != 3], breaks, breaks + 1])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text start and end."""
        plain = [self.library.normalize(t).encode() for t in texts]
        rows = np.cumsum([0, *map(len, plain)])
        data = np.frombuffer(b"".join(plain), np.uint8)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[self._word_starts(data)] = is_start[rows] = True
        starts = np.flatnonzero(is_start)
        n_ids, ids, at = [np.zeros(1, np.int64)], [np.empty(0, np.int32)], 0
        while at < len(starts) - 1:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
            end = min(end, len(starts) - 1)
            n, block = self._encoded_words(data[starts[at]:starts[end]], starts[at:end + 1] - starts[at])
            n_ids.append(n)
            ids.append(block)
            at = end
        return np.concatenate(ids), np.cumsum(np.concatenate(n_ids))[np.searchsorted(starts, rows)]

    def _encoded_words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word in a block of text, and the ids."""
        words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [
            None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > WORD_CACHE:
            self.known.clear()
        known = self.known
        new = [w for w in distinct if w not in known]
        learned = self._learn(new) if new else {}
        known.update((w, i) for w, i in learned.items() if len(w) <= CACHED_CHARS)
        own = [known[w] if w in known else learned[w] for w in distinct]
        length = np.fromiter(map(len, own), np.int64, len(own)) // 4
        code = words.indices.to_numpy()
        n = length[code]
        place = np.repeat((np.cumsum(length) - length)[code] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return n, np.frombuffer(b"".join(own), "<i4")[place]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        runs, start = [], 0  # control symbols keep the bytes on either side apart
        for end in [k for k, i in enumerate(ids) if i in self.controls] + [len(ids)]:
            runs.append(b"".join([self.texts[i] for i in ids[start:end]]).decode("utf-8", "each-byte"))
            start = end + 1
        text = "".join(runs)
        first = next((i for i in ids if i not in self.controls), None)
        return text[1:] if first in self.blank_first else text


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def with_ids(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each text, without begin or end ids; other columns stay as they are.

    ``model`` is the content of a ``.model`` file, so that executors need no path to it.
    """
    return _mapped(docs, text, "string", ids, "array<int>", model, _encoded)


def with_text(tokens: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for."""
    return _mapped(tokens, ids, "array<int>", text, "string", model, _decoded)


def _encoded(model: PieceModel, texts: pa.Array) -> pa.Array:
    ids, offsets = model.encode([t or "" for t in texts.to_pylist()])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _decoded(model: PieceModel, ids: pa.Array) -> pa.Array:
    codecs.register_error("each-byte", _each_byte)
    values, n = ids.flatten(), ids.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum([0, *n])
    pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), model.table.take(values))
    joined = pc.binary_join(pieces, pa.scalar(b"", pa.binary()))
    numbers = values.to_numpy()
    if len(numbers) and not np.isin(numbers, model.special).any():
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            pass
        else:
            blank = model.opens_blank[numbers[np.minimum(offsets[:-1], len(numbers) - 1)]] & (n > 0)
            return pc.if_else(pa.array(blank), pc.utf8_slice_codeunits(texts, 1), texts)
    return pa.array([model.decode(i or []) for i in ids.to_pylist()], pa.string())


def _mapped(df: DataFrame, source: str, source_type: str, target: str, target_type: str,
            model: bytes, convert) -> DataFrame:
    """Add a column that ``convert`` makes from another, a slice of rows at a time."""
    others = [c for c in df.columns if c != target]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                       F.col(f"`{source}`").cast(source_type).alias("source"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([part["row"], convert(pieces, part["source"])],
                                                 ["row", "made"])

    row_type = packed.schema["row"].dataType.simpleString()
    made = packed.mapInArrow(run, f"row {row_type}, made {target_type}")
    return made.select("row.*", F.col("made").alias(target))
