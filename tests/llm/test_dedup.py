"""Duplicate search at all levels, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, line_dedup, shingle_join, substring_dedup
from tessera.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_strings_are_cut(docs, no_docs, corpus):
    data = {i: (t or "").encode() for i, t in corpus}
    count = Counter(t[k:k + 200] for t in data.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if count[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[i] = (len(t), len(t) - len(kept), (b"\0" + gone).count(b"\0\1"), sha(kept))
    found = {r[0]: tuple(r[1:5]) for r in substring_dedup.without_repeats(docs).collect()}
    assert found == expected
    assert sum(e[1] for e in expected.values()) > 1000
    assert substring_dedup.without_repeats(no_docs).count() == 0


def test_a_passage_in_many_surroundings_is_sorted_in_slices(spark):
    rng = np.random.default_rng(8)
    prose = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    passage, near = prose(400), [prose(90) for _ in range(5)]
    texts = [prose(150) + near[k % 5][k % 7:] + passage + near[k % 4][:90 - k % 9] + prose(150)
             for k in range(60)]
    count = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    expected = {}
    for i, t in enumerate(texts):
        gone = {j for k in range(len(t) - 199) if count[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        expected[i] = sha("".join(c for j, c in enumerate(t) if j not in gone).encode())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for most in (4, 3000):
        found = substring_dedup.without_repeats(docs, sorted_runs=most)
        assert {r.doc_id: r.kept_sha256 for r in found.collect()} == expected
    runs = spark.createDataFrame([(i, 0, t.encode()) for i, t in enumerate(texts)],
                                 "doc_id long, first long, bytes binary").coalesce(1)
    common = substring_dedup._common_windows(runs, 200, 20).groupBy("anchor").count()
    assert 1 < common.agg(F.max("count")).first()[0] < 60


def test_suffix_sort_orders_each_bucket():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 500).astype(np.uint8)
    suffix, bucket = rng.integers(0, 480, 300), np.sort(rng.integers(0, 9, 300))
    order = substring_dedup.suffix_sorted(substring_dedup.PrefixHashes(data), suffix, bucket, 20)
    text = data.tobytes()
    keys = [(bucket[i], text[suffix[i]:suffix[i] + 20]) for i in order]
    assert sorted(order) == list(range(300)) and keys == sorted(keys)


def test_repeated_lines_stay_in_the_first_document(docs, no_docs, corpus):
    holder: dict[str, set[int]] = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, t in corpus:
        for line in (t or "").split("\n"):
            holder[key(line)].add(i)
    expected = {}
    for i, t in corpus:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holder[key(x)]) == i]
        expected[i] = (len(lines) - len(kept), "\n".join(kept))
    for batches in (1, 4):
        dropped = line_dedup.repeated_lines(docs, n_batches=batches)
        cut = line_dedup.without_lines(docs, dropped, "gone")
        assert {r.doc_id: (r.gone, r.text or "") for r in cut.collect()} == expected
    assert cut.columns == [*docs.columns, "gone"]
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_equal_texts_share_one_identity(docs, no_docs, corpus):
    groups = defaultdict(list)
    for i, t in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, sha(text.encode()))
                for text, g in groups.items() for _, i in g}
    for block in (16, 4096):  # many rounds of naming, and mostly one
        found = exact_dedup.equal_text_groups(docs, block)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert exact_dedup.equal_text_groups(no_docs).count() == 0


def test_similar_texts_are_grouped(docs, no_docs, corpus):
    sets = {}
    for i, t in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = {i: (len(sets[i]), group[i]) for i in sets}
    found = shingle_join.similar_groups(docs)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert len(set(group.values())) < len(group) - 8
    assert shingle_join.similar_groups(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 2 ** 63, 40, np.uint64) for _ in range(6)]
    sets = [np.concatenate([base[k % 6][k % 5:], rng.integers(0, 2 ** 63, 1, np.uint64)])
            for k in range(60)]
    part = [k % 6 if k % 3 else 100 + k for k in range(60)]
    rows = [(9, k, part[k], len(s), bytearray(shingle_join.parity_bits(s)))
            for k, s in enumerate(sets)]
    members = spark.createDataFrame(
        rows, "chunk long, same_as long, component long, size long, bits binary")
    whole, blocks = ({tuple(r) for r in shingle_join._unconnected(members, 0.75, n).collect()}
                     for n in (1000, 7))
    similar = {(i, j) for j in range(60) for i in range(j) if part[i] != part[j]
               and len(np.intersect1d(sets[i], sets[j])) >= 0.75 * len(np.union1d(sets[i], sets[j]))}
    assert whole == blocks and similar <= whole and len(similar) > 50


def test_sketch_distance_is_a_lower_bound():
    rng = np.random.default_rng(2)
    for n, m in ((5, 6), (300, 390), (1000, 1020)):
        both = rng.integers(0, 2 ** 63, n + m, np.uint64)
        a, b = both[:n], both[n // 3:n // 3 + m]
        x, y = (np.frombuffer(shingle_join.parity_bits(s), np.uint8) for s in (a, b))
        while len(x) < len(y):
            y = shingle_join.folded(y)
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(101, 100), (102, 101), (100, 102), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(chain.unionByName(apart)).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_many_lines_and_long_blank_runs(spark):
    """Made-up documents with 60,000 lines, half of them shared, and with 100,000 blanks in a row."""
    shared = [f"a shared line {i}" for i in range(30_000)]
    own = [f"a line of its own {i}" for i in range(30_000)]
    blanks = " " * 100_000
    rows = [(1, "\n".join(shared)), (2, "\n".join(x for pair in zip(shared, own) for x in pair)),
            (3, f"{blanks}x{blanks}y\n \t\n{blanks}\n\na shared line 7{blanks}\nz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert kept == {1: rows[0][1], 2: "\n".join(own), 3: f"{blanks}x{blanks}y\n \t\n{blanks}\n\nz"}
