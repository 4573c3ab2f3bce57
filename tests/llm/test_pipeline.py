"""The whole pipeline on a small made-up data folder: what must go goes, and the rest is packed."""

from __future__ import annotations

import random
from array import array

from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline(spark, tmp_path, tokenizer_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    # Made-up insults stand for toxic words; the benchmark item is made up as well.
    texts = [prose(rng.randint(40, 90)) + (" you grubble you snorfink" if k % 4 == 0 else "") for k in range(200)]
    item, line = prose(40), prose(12)
    texts += [f"{prose(30)} {item} {prose(30)}", texts[1], texts[2] + " more", None, "",
              f"{line}\n{prose(50)}", f"{line}\n{prose(50)}"]
    rows = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k % 4 == 0)) for k in range(160)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "line_dedup", "near_copies", "decontamination", "packing"]
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    clean = {k for k in range(200) if k % 4}
    assert len(clean - kept) <= 2 and len(kept & {k for k in range(0, 200, 4)}) <= 2
    assert kept & {200, 201, 202, 203, 204, 205, 206} == {201, 203, 204, 205, 206}
    assert [p.length for p in pieces if p.doc_id == 201] == [1]  # its only line is in an earlier document
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = len(array("I", tokenizer.encode(texts[206].split("\n")[1], add_special_tokens=False).ids)) + 1
    assert [p.length for p in pieces if p.doc_id == 206] == [expected]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048
