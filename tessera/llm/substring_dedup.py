"""Find every string of a given length that occurs more than once in a corpus.

Each window of ``length`` bytes has an anchor: the lowest-hashed 50-byte string in it. Equal
windows have equal anchors, and neighbouring windows mostly share one, so a text falls into runs of
windows around one anchor each. Runs meet by anchor. Where whole runs are equal, everything in them
is repeated. Runs that only share the anchor lie at the edge of a repeated passage; their windows
are suffix-sorted, comparing two suffixes through prefix hashes: a binary search finds how far they
agree, and the next byte decides. Neighbours in that order that agree over the full length are
checked byte by byte. An anchor with too many differing runs for one sort has them sorted in slices;
what the slices have in common is found through the hashes of their windows and then sorted too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import written
from tessera.llm.words import mixed

ANCHOR_BYTES = 50
#: Runs that one task matches; more runs make more parts, not larger ones.
PART_RUNS = 1_000_000
#: Runs whose windows are suffix-sorted at a time.
SORTED_RUNS = 3000
_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(3).integers(1, 2 ** 63, 256, np.uint64)
_tables: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the longest text so far."""
    if not _tables or len(_tables[0]) < n:
        size = max(n, 1 << 17)
        _tables.clear()
        for base in (_BASE, pow(_BASE, -1, 2 ** 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _tables.append(np.multiply.accumulate(table))
    return _tables


class PrefixHashes:
    """Polynomial hashes of all prefixes of some bytes, and so of any part of them."""

    def __init__(self, data: np.ndarray):
        self.data = data
        power, self.inverse = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def agreement(self, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``x`` and ``y``, up to ``most``."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), most)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(x, x + middle) == self.of(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, x: np.ndarray, y: np.ndarray, most: int, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``x`` sorts before that at ``y``."""
        common = self.agreement(x, y, most)
        equal = common == most
        at = np.minimum(common, most - 1)
        return np.where(equal, or_equal, self.data[x + at] < self.data[y + at])


def suffix_sorted(hashes: PrefixHashes, suffix: np.ndarray, bucket: np.ndarray,
                  most: int) -> np.ndarray:
    """Order of ``suffix`` by its first ``most`` bytes inside each run of equal ``bucket``.

    A bottom-up mergesort over all buckets at once: each suffix finds its rank in the neighbouring
    sorted run by binary search. Buckets that are sorted already take no part.
    """
    first = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1))
    size = np.diff(first, append=len(bucket))
    begin, end = np.repeat(first, size), np.repeat(first + size, size)
    order, width = np.arange(len(suffix)), 1
    while width < size.max(initial=0):
        active = np.flatnonzero(end - begin > width)
        lo_edge, hi_edge = begin[active], end[active]
        run, place = np.divmod(active - lo_edge, width)
        start = np.minimum(lo_edge + (run ^ 1) * width, hi_edge)
        low, high = start.copy(), np.minimum(start + width, hi_edge)
        own, right = suffix[order[active]], run % 2 == 1
        while (search := np.flatnonzero(low < high)).size:
            middle = (low[search] + high[search]) // 2
            earlier = hashes.before(suffix[order[middle]], own[search], most, right[search])
            low[search] = np.where(earlier, middle + 1, low[search])
            high[search] = np.where(earlier, high[search], middle)
        merged = order.copy()
        merged[lo_edge + (run // 2) * 2 * width + place + low - start] = order[active]
        order, width = merged, 2 * width
    return order


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first and last start, anchor place, anchor and run hash."""
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    gram = mixed(hashes.of(at, at + ANCHOR_BYTES))
    bits = np.uint64(len(at).bit_length())
    key = (gram >> bits << bits) | at.astype(np.uint64)  # ties go to the first place
    span = length - ANCHOR_BYTES + 1
    blocks = np.full(-(-len(key) // span) * span, np.uint64(2 ** 64 - 1))
    blocks[:len(key)] = key
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    anchor = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], windows) - 1
    whole = mixed(hashes.of(first, last + length) + (last - first).astype(np.uint64))
    return first, last, anchor[first], gram[anchor[first]], whole


_RUN = np.dtype([("anchor", "u8"), ("run", "u8"), ("doc", "i8"), ("first", "i4"), ("last", "i4"),
                 ("place", "i4"), ("known", "i4")])
_SPANS = "doc_id long, kind int, spans binary"
#: Kinds of spans: repeated for certain, to be compared, needed for comparing others, and either of
#: these two where too many runs share the anchor.
REPEATED, OPEN, WITNESS, CROWDED = 0, 1, 2, 3


def _runs(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """All runs, packed by part of the anchor.

    Runs that a batch holds several times are known to be repeated; one of them goes to its part
    as a witness for others and the rest only reports itself, so common passages stay small.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                first, last, place, anchor, run = anchored_runs(data, length)
                rows = np.empty(len(first), _RUN)
                for name, column in zip(_RUN.names, (anchor, run, doc, first, last, place, 0)):
                    rows[name] = column
                found.append(rows)
            rows = np.concatenate(found) if found else np.empty(0, _RUN)
            rows = rows[np.lexsort((rows["run"], rows["anchor"]))]
            same = (rows["anchor"][1:] == rows["anchor"][:-1]) & (rows["run"][1:] == rows["run"][:-1])
            rows["known"][1:][same] = 2
            rows["known"][:-1][same & (rows["known"][:-1] == 0)] = 1
            part = (rows["anchor"] % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order]
            cut = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            packed = [rows[lo:hi].tobytes() for lo, hi in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cut[:-1]], pa.int32()), pa.array(packed, pa.binary())],
                names=["part", "runs"])

    return docs.mapInArrow(collect, "part int, runs binary")


def _by_document(rows: np.ndarray, kind: int, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per document with its spans, as packed 64-bit columns."""
    order = np.argsort(rows["doc"], kind="stable")
    doc = rows["doc"][order]
    table = np.stack([c.astype(np.int64)[order] for c in columns], axis=1)
    cut = np.append(np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1)), len(doc))
    packed = [table[lo:hi].tobytes() for lo, hi in zip(cut[:-1], cut[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[cut[:-1]]), pa.array([kind] * len(packed), pa.int32()),
         pa.array(packed, pa.binary())], names=["doc_id", "kind", "spans"])


def _matched(runs: DataFrame, length: int, parts: int, sorted_runs: int) -> DataFrame:
    """Spans of runs that occur again, and runs whose anchor alone occurs again."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            rows = np.concatenate([np.frombuffer(b.as_py(), _RUN) for b in batch.column(1)]
                                  or [np.empty(0, _RUN)])
            done = rows[rows["known"] == 2]
            if len(done):
                yield _by_document(done, REPEATED, done["first"], done["last"] + length)
            rest.append(rows[rows["known"] < 2])
        rows = np.concatenate(rest) if rest else np.empty(0, _RUN)
        if not len(rows):
            return
        rows = rows[np.lexsort((rows["run"], rows["anchor"]))]
        new_anchor = np.diff(rows["anchor"], prepend=rows["anchor"][:1] - np.uint64(1)) != 0
        new_run = new_anchor | (np.diff(rows["run"], prepend=rows["run"][:1]) != 0)
        at = np.flatnonzero(new_run)
        copies = np.diff(at, append=len(rows))
        repeated = np.repeat((copies > 1) | (np.maximum.reduceat(rows["known"], at) > 0), copies)
        if repeated.any():
            done = rows[repeated]
            yield _by_document(done, REPEATED, done["first"], done["last"] + length)
        one, open_ = rows[at], ~repeated[at]
        group = np.flatnonzero(new_anchor[at])
        size = np.diff(group, append=len(at))
        look = np.repeat((size > 1) & (np.add.reduceat(open_.astype(int), group) > 0), size)
        crowded = np.repeat(size > sorted_runs, size)
        for kind, chosen in ((OPEN, one[look & open_ & ~crowded]),
                             (WITNESS, one[look & ~open_ & ~crowded]), (CROWDED, one[look & crowded])):
            if len(chosen):
                yield _by_document(chosen, kind, chosen["first"], chosen["last"] + length,
                                   chosen["place"], chosen["anchor"].view(np.int64))

    return runs.repartition(parts, "part").mapInArrow(match, _SPANS)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Union of ``[start, end)`` rows as disjoint, sorted rows; spans that touch become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], axis=1)


def _unpacked(values: list | None, kind: int, width: int) -> np.ndarray:
    own = [np.frombuffer(v["spans"], np.int64).reshape(-1, width) for v in values or ()
           if v["kind"] == kind]
    return np.concatenate(own) if own else np.empty((0, width), np.int64)


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts beside the spans found in them; the spans of one document fit its length."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "spans")).alias("found"))
    return docs.join(own.hint("shuffle_hash"), "doc_id", "left")


def _edges(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The bytes of all runs that are still to be compared, and of their witnesses."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1),
                                        batch.column(2).to_pylist()):
                data = text.as_py().encode()
                for kind in (OPEN, WITNESS, CROWDED):
                    for first, end, place, anchor in _unpacked(found, kind, 4).tolist():
                        rows.append((anchor, doc, first, place - first, data[first:end],
                                     kind == CROWDED))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(
                        zip(*rows), (*[pa.int64()] * 4, pa.binary(), pa.bool_()))],
                    names=["anchor", "doc_id", "first", "place", "bytes", "crowded"])

    needed = spans.where(F.col("kind") != REPEATED)
    return _with_spans(docs, needed).where("found IS NOT NULL").mapInArrow(
        cut, "anchor long, doc_id long, first long, place long, bytes binary, crowded boolean")


def _repeated_windows(runs: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Spans of windows that another of ``runs`` holds too."""
    anchor, doc, start, place = (runs[c].to_numpy() for c in ("anchor", "doc_id", "first", "place"))
    texts = runs["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = PrefixHashes(data)
    begin = np.cumsum(sizes) - sizes
    _, group = np.unique(anchor, return_inverse=True)
    windows = sizes - length + 1
    run = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Equal windows hold their anchor at the same place: only those are compared.
    bucket = group[run] * (length + 1) + place[run] - inside
    order = np.argsort(bucket, kind="stable")
    bucket, suffix = bucket[order], (begin[run] + inside)[order]
    sort = suffix_sorted(hashes, suffix, bucket, length)
    order, suffix = order[sort], suffix[sort]
    near = np.flatnonzero(bucket[1:] == bucket[:-1])
    near = near[hashes.agreement(suffix[near], suffix[near + 1], length) == length]
    true = np.ones(len(near), bool)
    for k in range(length):  # rules out hash collisions
        true &= data[suffix[near] + k] == data[suffix[near + 1] + k]
    hit = np.unique(np.concatenate([order[near[true]], order[near[true] + 1]]))
    if not len(hit):
        return
    owner = run[hit]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    last = np.append(first[1:], len(hit)) - 1
    own = owner[first]
    rows = np.zeros(len(own), _RUN)
    rows["doc"] = doc[own]
    # Windows of one run overlap, so all between the first and the last hit is covered.
    yield _by_document(rows, REPEATED, start[own] + inside[hit[first]],
                       start[own] + inside[hit[last]] + length)


def _compared(edges: DataFrame, length: int, parts: int) -> DataFrame:
    """Repeated spans among runs with equal anchors, by suffix sort."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("anchor")
        anchor = table["anchor"].to_numpy()
        first = np.append(np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1)), len(anchor))
        at = 0
        while at < len(anchor):  # whole groups, as many as fit
            end = max(first[np.searchsorted(first, at + SORTED_RUNS, side="right") - 1],
                      first[np.searchsorted(first, at, side="right")])
            yield from _repeated_windows(table.slice(at, end - at), length)
            at = end

    return edges.repartition(parts, "anchor").mapInArrow(compare, _SPANS)


def _slices(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.Table]:
    for batch in batches:
        for at in range(0, len(batch), n):
            yield pa.Table.from_batches([batch.slice(at, n)])


def _repeated_in_slices(edges: DataFrame, length: int, sorted_runs: int) -> DataFrame:
    """Repeated spans among the runs that lie in one slice."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _slices(batches, sorted_runs):
            yield from _repeated_windows(runs, length)

    return edges.mapInArrow(compare, _SPANS)


def _common_windows(edges: DataFrame, length: int, sorted_runs: int) -> DataFrame:
    """Windows that several slices hold, as runs of their own whose anchor is the window's hash.

    Each slice gives one of its equal windows, so no hash has more windows than there are slices.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _slices(batches, sorted_runs):
            texts = runs["bytes"].to_pylist()
            sizes = np.array([len(t) for t in texts])
            hashes = PrefixHashes(np.frombuffer(b"".join(texts), np.uint8))
            count = sizes - length + 1
            run = np.repeat(np.arange(len(sizes)), count)
            inside = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            start = (np.cumsum(sizes) - sizes)[run] + inside
            key, one = np.unique(mixed(hashes.of(start, start + length)), return_index=True)
            doc, first = (runs[c].to_numpy()[run[one]] for c in ("doc_id", "first"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(doc), pa.array(first),
                 pa.array(inside[one])], names=["window", "doc_id", "first", "inside"])

    common = (edges.select("doc_id", "first", "bytes")
              .mapInArrow(windows, "window long, doc_id long, first long, inside long")
              .groupBy("window").agg(F.collect_list(F.struct("doc_id", "first", "inside")).alias("at"))
              .where(F.size("at") > 1).select("window", F.explode("at").alias("at"))
              .select("window", "at.*"))
    return common.join(edges.select("doc_id", "first", "bytes"), ["doc_id", "first"]).select(
        F.col("window").alias("anchor"), "doc_id", (F.col("first") + F.col("inside")).alias("first"),
        F.lit(0).cast("long").alias("place"),
        F.substring("bytes", F.col("inside").cast("int") + 1, F.lit(length)).alias("bytes"))


def repeated_spans(docs: DataFrame, length: int = 200, sorted_runs: int = SORTED_RUNS) -> DataFrame:
    """Byte spans of ``docs`` (``doc_id, text``) whose ``length``-byte strings occur elsewhere too.

    Returns ``doc_id, kind, spans``, several rows per document, with packed ``start, end`` pairs
    that may overlap. Strings are compared within and across documents, on UTF-8 bytes; null texts
    and texts shorter than ``length`` have none. Rows without an id are left out, and ids are
    taken to be unique. At most ``sorted_runs`` differing runs with one anchor are sorted together.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"),
                                                   F.col("text").cast("string"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(12, 2 * volume // (length - ANCHOR_BYTES) // PART_RUNS)
    found = written(_matched(_runs(docs, length, parts), length, parts, sorted_runs), "spans")
    edges, done = _edges(docs, found), found.where(F.col("kind") == REPEATED)
    if not found.where(F.col("kind") == CROWDED).isEmpty():
        edges = written(edges, "edges")
        crowded = edges.where("crowded")
        done = (done.unionByName(written(_repeated_in_slices(crowded, length, sorted_runs), "slices"))
                .unionByName(written(_compared(_common_windows(crowded, length, sorted_runs), length,
                                               2 * parts), "common-windows")))
    return done.unionByName(written(
        _compared(edges.where("NOT crowded"), length, 2 * parts), "edge-spans"))


def without_repeats(docs: DataFrame, length: int = 200, sorted_runs: int = SORTED_RUNS) -> DataFrame:
    """What stays of each text once all repeated spans are cut.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``. ``kept`` holds the rest as
    bytes, for a cut may fall inside a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data = (text.as_py() or "").encode()
                spans = merged_spans(_unpacked(found, REPEATED, 2))
                edges = [0, *spans.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(spans),
                             hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, (
                    *[pa.int64()] * 3, pa.string(), pa.binary()))]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _with_spans(docs, repeated_spans(docs, length, sorted_runs)).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
             "kept binary")
