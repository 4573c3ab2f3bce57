"""Link documents whose word shingles overlap, found through parity sketches.

A document's shingle hashes fall into a million chunks, and each chunk keeps the exclusive or of
its hashes. One shingle more or less changes one chunk, so the number of chunks in which two
sketches differ is at most the number of shingles that only one document has. At a similarity of
``t``, sets of ``n`` shingles differ in at most ``n * (1 - t) / t`` (in the size band of partners
from ``t * n`` to ``n / t``). Of one chunk more than that, one must be equal in both: each document
offers so many, and documents with an equal chunk become candidates.

A second, small sketch holds one parity bit per pair of shingles or less. The Hamming distance of
two such sketches is a lower bound too and rules out nearly all chance candidates; the sets of the
others are compared in full.

All documents offer their chunks in one common order, those with the fewest shingles in the whole
corpus first. Passages that many documents share are thus offered only by documents that consist
of little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import tidied, written
from tessera.llm.components import components
from tessera.llm.words import document_words, mixed, shingled

CHUNK_BITS = 20
#: Chunks that one task compares; more chunks make more parts, not larger ones.
PART_CHUNKS = 1_500_000
#: Neighbours by size that a document is compared with for each chunk, besides the lowest id.
NEIGHBOURS = 3
#: Documents of a large group that one task compares with as many others.
BLOCK_DOCS = 2_000
_SLICES = 16


def shingle_sets(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    for _, _, _, _, hashes in document_words(column):
        yield np.unique(shingled(hashes, n_words))


def parity_bits(shingles: np.ndarray) -> bytes:
    """Parities of the shingles that share their low hash bits: two to four bits a shingle."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


def folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches of the next smaller size band: halves combined by exclusive or."""
    half = sketches.shape[-1] // 2
    return sketches[..., :half] ^ sketches[..., half:]


def may_link(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray,
             similarity: float) -> np.ndarray:
    """Whether the sketch distance allows ``similarity`` to each of ``others``, of one band."""
    while sketch.shape[-1] > others.shape[-1]:
        sketch = folded(sketch)
    while sketch.shape[-1] < others.shape[-1]:
        others = folded(others)
    distance = np.bitwise_count(sketch ^ others).sum(axis=-1, dtype=np.int64)
    return distance * (1 + similarity) <= (size + sizes) * (1 - similarity) + 1e-6


def _summaries(docs: DataFrame, n_words: int) -> DataFrame:
    """A row per document with size, digest and parity bits of its set; partial chunk loads."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(1 << CHUNK_BITS, np.int64)
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column(1), n_words):
                np.add.at(loads, (s >> np.uint64(64 - CHUNK_BITS)).astype(np.int64), 1)
                rows.append((len(s), int(mixed(s).sum().view(np.int64)),
                             int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0,
                             parity_bits(s)))
            if rows:
                size, d1, d2, sketch = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(c, pa.int64()) for c in (size, d1, d2)],
                     pa.nulls(len(rows), pa.int32()), pa.array(sketch, pa.binary())],
                    names=["doc_id", "size", "digest1", "digest2", "slice", "bits"])
        parts = [p.tobytes() for p in np.split(loads, _SLICES)]
        empty = pa.nulls(_SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [empty, empty, empty, empty, pa.array(range(_SLICES), pa.int32()), pa.array(parts)],
            names=["doc_id", "size", "digest1", "digest2", "slice", "bits"])

    return docs.mapInArrow(
        tidied(summarise), "doc_id long, size long, digest1 long, digest2 long, slice int, bits binary")


def _chunk_loads(partial: DataFrame) -> np.ndarray:
    """Shingles per chunk over all documents: a table of fixed size, summed on the executors."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[key] = sums.get(key, 0) + np.frombuffer(data.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()],
                                                        pa.binary())], names=["slice", "loads"])

    rows = (partial.select("slice", F.col("bits").alias("loads")).repartition(_SLICES, "slice")
            .mapInArrow(tidied(total), "slice int, loads binary").collect())
    found = {r[0]: np.frombuffer(r[1], np.int64) for r in rows}
    empty = np.zeros((1 << CHUNK_BITS) // _SLICES, np.int64)
    return np.concatenate([found.get(k, empty) for k in range(_SLICES)])


def offered_chunks(shingles: np.ndarray, rank: np.ndarray, similarity: float) -> np.ndarray:
    """The sketch chunks that a set must offer, as one 64-bit value each."""
    chunk = (shingles >> np.uint64(64 - CHUNK_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(chunk, prepend=-1))
    parity = np.bitwise_xor.reduceat(shingles, first)
    differ = int(len(shingles) * (1 - similarity) / similarity + 1e-9)
    if differ + 1 < len(first):
        own = chunk[first]
        order = np.argsort((rank[own].astype(np.int64) << CHUNK_BITS) | own)
        parity = parity[order[:differ + 1]]
    return mixed(parity + np.uint64(1))


def _offers(docs: DataFrame, n_words: int, similarity: float, rank: np.ndarray,
            parts: int) -> DataFrame:
    """All offered chunks, packed by part: ids and sizes of documents, then their chunks."""

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen, owner, values = batch.column(0).to_numpy(), set(), [], []
            sizes = np.zeros(len(ids), np.int64)
            for k, s in enumerate(shingle_sets(batch.column(1), n_words)):
                sizes[k] = len(s)
                digest = s.tobytes() if len(s) < 8 else (len(s), int(mixed(s).sum()))
                if not len(s) or digest in seen:  # an equal set of this batch offers them
                    continue
                seen.add(digest)
                values.append(offered_chunks(s, rank, similarity))
                owner.append(np.full(len(values[-1]), k, np.int32))
            if not values:
                continue
            value, who = np.concatenate(values), np.concatenate(owner)
            part = (value >> np.uint64(32)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            value, who, part = value[order].astype(np.uint32), who[order], part[order]
            cut = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            rows = []
            for lo, hi in zip(cut[:-1], cut[1:]):
                docs_here, counts = np.unique(who[lo:hi], return_counts=True)
                rows.append((int(part[lo]), ids[docs_here].tobytes(), sizes[docs_here].tobytes(),
                             counts.astype(np.int32).tobytes(), value[lo:hi].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                names=["part", "ids", "sizes", "counts", "chunks"])

    return docs.mapInArrow(
        tidied(offer), "part int, ids binary, sizes binary, counts binary, chunks binary")


def _candidates(offers: DataFrame, similarity: float, parts: int) -> DataFrame:
    """Documents with an equal chunk: pairs ``a, b``, or members ``a`` of a large ``chunk``.

    Up to ``NEIGHBOURS + 1`` documents with a chunk give all their pairs. Larger groups give each
    member's nearest by size and the pair with the lowest id, and are listed for a second look.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for part, ids, sizes, counts, chunks in zip(*(c.to_pylist() for c in batch.columns)):
                n = np.frombuffer(counts, np.int32)
                columns[0].append(np.frombuffer(chunks, np.uint32).astype(np.int64) | part << 32)
                columns[1].append(np.repeat(np.frombuffer(sizes, np.int64), n))
                columns[2].append(np.repeat(np.frombuffer(ids, np.int64), n))
        if not columns[0]:
            return
        chunk, size, doc = (np.concatenate(c) for c in columns)
        columns.clear()
        order = np.argsort(chunk, kind="stable")
        shared = np.diff(chunk[order], prepend=-1) == 0
        shared[:-1] |= shared[1:]
        order = order[shared]
        order = order[np.lexsort((doc[order], size[order], chunk[order]))]
        chunk, size, doc = chunk[order], size[order], doc[order]
        if not len(chunk):
            return
        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        length = np.diff(first, append=len(chunk))
        lowest = np.repeat(np.minimum.reduceat(doc, first), length)
        pairs = [(lowest, doc)]
        for k in range(1, NEIGHBOURS + 1):
            near = (chunk[k:] == chunk[:-k]) & (size[:-k] >= similarity * size[k:])
            pairs.append((doc[:-k][near], doc[k:][near]))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(both[0]), pa.array(both[1]), pa.nulls(both.shape[1], pa.int64())],
            names=["a", "b", "chunk"])
        members = np.add.reduceat(mixed(doc.astype(np.uint64)), first)
        large = np.flatnonzero(length > NEIGHBOURS + 1)
        _, one = np.unique(members[large], return_index=True)  # the same group needs one look
        rows = np.isin(np.repeat(np.arange(len(first)), length), large[one])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.nulls(int(rows.sum()), pa.int64()), pa.array(chunk[rows])],
            names=["a", "b", "chunk"])

    return offers.repartition(parts, "part").mapInArrow(tidied(compare), "a long, b long, chunk long")


def _near(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b, parts``) that sizes and parity bits do not rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y, m, n in zip(*(batch[c].to_pylist() for c in ("bits_a", "bits_b", "size_a",
                                                                  "size_b"))):
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                good.append(min(m, n) >= similarity * max(m, n) - 1e-6
                            and bool(may_link(x, m, y, n, similarity)))
            yield batch.select(["a", "b", "parts"]).filter(pa.array(good, pa.bool_()))

    rows = (pairs.join(sketches.toDF("a", "size_a", "bits_a"), "a")
            .join(sketches.toDF("b", "size_b", "bits_b"), "b")
            .select("a", "b", "parts", "bits_a", "bits_b", "size_a", "size_b"))
    return rows.mapInArrow(tidied(compare), "a long, b long, parts long")


def linked(pairs: DataFrame, docs: DataFrame, n_words: int, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets are as similar as asked, compared in full."""

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), n_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.large_binary())],
                                             names=["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = written(docs.join(needed, "doc_id", "left_semi").select("doc_id", "text")
                   .mapInArrow(tidied(as_sets), "id long, shingles binary"), "shingle-sets")
    rows = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b"))
    return written(rows.mapInArrow(tidied(compare), "a long, b long"), "links")


def similar_groups(docs: DataFrame, n_words: int = 5, similarity: float = 0.75) -> DataFrame:
    """Groups of documents that links join: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of ``n_words``-word shingles have a Jaccard similarity of at
    least ``similarity``. Texts with fewer words are one shingle; texts without words link with
    nothing. A component's id is its lowest ``doc_id``. Rows with equal sets are one node, so
    repeated rows cost nothing more; rows without an id come back as groups of their own.

    A first round compares each document with its likeliest partner, a second with the other
    candidates that are not connected by then. The third looks again at all large groups with an
    equal chunk and compares the pairs that still are not.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = written(_summaries(docs, n_words), "summaries")
    loads = _chunk_loads(summary.where("slice IS NOT NULL"))
    rank = np.round(8 * np.log2(loads + 1.0)).astype(np.uint8 if loads.max() < 2 ** 31 else np.int16)
    parts = max(12, int(loads.sum() * (1 - similarity) / similarity) // PART_CHUNKS)
    known = summary.where("slice IS NULL")
    digest = ["size", "digest1", "digest2"]
    lowest = known.where("size > 0").groupBy(*digest).agg(F.min("doc_id").alias("same_as"))
    same = written(known.join(lowest, digest, "left").select(
        "doc_id", "size", F.coalesce("same_as", "doc_id").alias("same_as")), "equal-sets")
    sketches = (known.join(same.select("same_as").distinct(), F.col("doc_id") == F.col("same_as"),
                           "left_semi").select("doc_id", "size", "bits"))
    node = same.where("doc_id IS NOT NULL").select("doc_id", "same_as").distinct()

    found = written(_candidates(_offers(docs.where("doc_id IS NOT NULL"), n_words, similarity,
                                        rank, parts), similarity, parts), "candidates")
    to_a, to_b = node.toDF("a", "node_a"), node.toDF("b", "node_b")
    pairs = (found.where("b IS NOT NULL").groupBy("a", "b").count().join(to_a, "a")
             .join(to_b, "b").where("node_a <> node_b")
             .groupBy(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
             .agg(F.sum("count").alias("parts")))
    pairs = written(_near(pairs, sketches, similarity), "pairs")
    best = pairs.groupBy("b").agg(F.max(F.struct("parts", (-F.col("a")).alias("a"))).alias("m"))
    links = linked(best.select((-F.col("m.a")).alias("a"), "b"), docs, n_words, similarity)

    def labelled() -> DataFrame:
        groups = components(links)
        return written(node.join(groups, node.same_as == groups.node, "left").select(
            "doc_id", "same_as", F.coalesce("component", "same_as").alias("component")), "labels")

    label = labelled()
    ends = label.select("doc_id", "component")
    rest = (pairs.select("a", "b").join(ends.toDF("a", "ca"), "a").join(ends.toDF("b", "cb"), "b")
            .where("ca <> cb").select("a", "b"))
    links = links.unionByName(linked(written(rest, "rest"), docs, n_words, similarity))

    label = labelled()
    members = (found.where("chunk IS NOT NULL").join(label, F.col("a") == F.col("doc_id"))
               .select("chunk", "same_as", "component").distinct())
    open_chunks = (members.groupBy("chunk").agg(F.min("component").alias("l"),
                                                F.max("component").alias("h"))
                   .where("l < h").select("chunk"))
    members = written(members.join(open_chunks, "chunk", "left_semi").join(
        sketches.withColumnRenamed("doc_id", "same_as"), "same_as"), "open-groups")
    rest = _unconnected(members, similarity).join(pairs.select("a", "b"), ["a", "b"], "left_anti")
    links = links.unionByName(linked(written(rest, "rest"), docs, n_words, similarity))

    groups = written(components(links), "components")
    return same.join(groups, same.same_as == groups.node, "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.coalesce("component", "same_as").alias("component_id"))


def _unconnected(members: DataFrame, similarity: float, block: int = BLOCK_DOCS) -> DataFrame:
    """Pairs with an equal chunk that links do not connect yet, though sizes and bits allow it.

    Only documents outside the largest component of a chunk search for partners, so a chunk of many
    near copies costs little more than its few outsiders. Searchers and partners are dealt into
    blocks of about ``block`` documents, and each task compares one block with another.
    """
    chunks = (members.groupBy("chunk", "component").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("chunk").agg(F.sum("n").alias("total"),
                                    F.max(F.struct("n", "component")).alias("largest")))
    dealt = F.xxhash64("same_as")
    rows = members.join(chunks, "chunk").select(
        "chunk", "same_as", "component", "size", "bits",
        (F.col("component") != F.col("largest.component")).alias("outside"),
        F.ceil((F.col("total") - F.col("largest.n")) / block).alias("n_searching"),
        F.ceil(F.col("total") / block).alias("n_partners"))
    own = ["chunk", "same_as", "component", "size", "bits"]
    searching = rows.where("outside").select(
        *own, F.lit(True).alias("searches"), F.pmod(dealt, "n_searching").alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_partners") - 1)).alias("column"))
    partners = rows.select(
        *own, F.lit(False).alias("searches"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_searching") - 1)).alias("row"),
        F.pmod(dealt, "n_partners").alias("column"))

    def compare(table: pa.Table) -> pa.Table:
        doc, part, size, searches = (table[c].to_numpy() for c in (
            "same_as", "component", "size", "searches"))
        bits = table["bits"].to_pylist()
        width = np.array([len(x) for x in bits])
        found = [np.empty((2, 0), np.int64)]
        for w in np.unique(width[~searches]):
            band = np.flatnonzero((width == w) & ~searches)
            band = band[np.argsort(size[band], kind="stable")]
            own, sizes = np.frombuffer(b"".join(bits[i] for i in band), np.uint8), size[band]
            own = own.reshape(-1, w)
            for i in np.flatnonzero(searches):
                lo = np.searchsorted(sizes, size[i] * similarity - 1e-6)
                hi = np.searchsorted(sizes, size[i] / similarity + 1e-6, side="right")
                if lo == hi:
                    continue
                near = part[band[lo:hi]] != part[i]
                near &= may_link(np.frombuffer(bits[i], np.uint8), size[i], own[lo:hi],
                                 sizes[lo:hi], similarity)
                other = doc[band[lo:hi][near]]
                found.append(np.stack([np.minimum(other, doc[i]), np.maximum(other, doc[i])]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return searching.unionByName(partners).groupBy("chunk", "row", "column").applyInArrow(
        compare, "a long, b long").distinct()
