"""Hash the words of texts in bulk: A-Z lower-cased, split at white space, 64 bits a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20)
_LETTER = _random.integers(1, 2 ** 63, 256, np.uint64)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = _random.integers(1, 2 ** 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed at a time; a longer text is hashed by itself.
BLOCK_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    table = np.full(max(n, 1), _BASE)
    table[0] = 1
    return np.multiply.accumulate(table)


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = _LETTER[data[inside[1:-1].view(bool)]]
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.add.reduceat(letters * powers(int(lengths.max()))[place], first)
    return starts, ends, mixed(sums + lengths.astype(np.uint64))


def shingled(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words give one run of them all."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, np.uint64(n))
    for k in range(n):
        total += words[k:len(words) - n + k + 1] * _ODD[k]
    return mixed(total)


def texts_in_blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column as UTF-8, in blocks, each with the place of its first text."""
    block, size, at = [], 0, 0
    for text in column.cast(pa.large_binary()):
        block.append(text.as_py() or b"")
        size += len(block[-1]) + 1
        if size >= BLOCK_BYTES:
            yield at, block
            at, block, size = at + len(block), [], 0
    if block:
        yield at, block


def document_words(column: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Place, text, word starts, word ends and word hashes of each text in a column."""
    for at, block in texts_in_blocks(column):
        starts, ends, hashes = hashed_words(np.frombuffer(b"\n".join(block), np.uint8))
        offset = np.cumsum([0, *[len(t) + 1 for t in block]])
        cut = np.searchsorted(starts, offset)
        for k, text in enumerate(block):
            own = slice(cut[k], cut[k + 1])
            yield at + k, text, starts[own] - offset[k], ends[own] - offset[k], hashes[own]
