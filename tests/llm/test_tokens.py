"""Sentence pieces: ids and decoded texts equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_documents_encode_and_decode_as_in_the_library(docs, corpus, model):
    library = SentencePieceProcessor(model_proto=model)
    clashing = docs.withColumnRenamed("row", "ids").withColumnRenamed("score", "source")
    encoded = pieces.with_ids(clashing, model)
    rows = pieces.with_text(encoded, model).collect()
    assert len(rows) == len(corpus)
    texts = dict(corpus)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.decoded == library.decode(expected)
        assert row.source == 0.5


def test_no_documents(no_docs, model):
    assert pieces.with_text(pieces.with_ids(no_docs, model), model).collect() == []


def test_odd_texts(model):
    rng = random.Random(3)
    own, library = pieces.PieceModel(model), SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 30_000, 7)]
    texts = ["", " ", "▁", "<s> a </s>", "<0x41>", "\x00", "é́ 日本語", "😀x", "﻿a", "a b", " " * 5000]
    texts += [" " * n + "x" for n in range(40)]
    texts += ["".join(rng.choices("abe th\n\t▁.'éß日😀A1", k=rng.randint(1, 80))) for _ in range(3000)]
    texts += ["".join(rng.choices(names, k=rng.randint(1, 30))) for _ in range(3000)]
    texts.append("one two " * 500_000)  # longer than a block
    ids, offsets = own.encode(texts)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == library.encode(text), text[:80]


def test_any_ids_decode_as_in_the_library(spark, model):
    rng = random.Random(4)
    library = SentencePieceProcessor(model_proto=model)
    lists = [[rng.randrange(rng.choice([3, 259, 32_000])) for _ in range(rng.randint(0, 9))]
             for _ in range(2000)]
    rows = pieces.with_text(spark.createDataFrame([(i,) for i in [*lists, None]], "ids array<int>"), model)
    assert [r.decoded for r in rows.collect()] == [library.decode(i) for i in lists] + [""]
