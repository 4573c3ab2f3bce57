"""Corpus jobs: read a data folder's tables, apply one operator each, return its decisions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat,
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    pieces,
    sharding,
    shingle_join,
    substring_dedup,
    toxicity,
    warc,
)
from tessera.llm.columns import read, text_or_empty
from tessera.workspace import run_path


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document has them, digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.without_lines(
        docs.withColumn("n_lines", F.size(line_dedup.lines_of(text_or_empty())).cast("long")),
        line_dedup.repeated_lines(docs), "n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(text_or_empty(), 256).alias("kept_sha256"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation that no longer one continues, as marked-up chat text."""
    return chat.chat_texts(read(spark, data_dir, "conversations"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, balanced by bytes, and its place there."""
    placed = sharding.shard_by_bytes(read(spark, data_dir, "documents"), 40,
                                     run_path(spark, "corpus", "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def group_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the document that stays of those with the same text, and their number."""
    return exact_dedup.equal_text_groups(read(spark, data_dir, "documents"))


#: Documents that score at least this much count as toxic.
TOXIC_SCORE = 0.7


def _held_out():
    """A third of the documents, by id, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model fitted to the labelled documents that are not held out."""
    labels = (read(spark, data_dir, "labels").where(~_held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).where("label IS NOT NULL"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE_ROWS)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.ToxicityModel(docs.join(F.broadcast(sample), "doc_id"))  # bounded sample


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's calibrated toxicity, and whether it counts as toxic."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, data_dir).scored(docs).select("row.doc_id", "score")
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file())


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its sentence-piece ids, and digest of the text they decode to."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = pieces.with_ids(read(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = pieces.with_text(encoded.select("doc_id", "ids"), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of five-word shingles and its group of near copies."""
    return shingle_join.similar_groups(read(spark, data_dir, "documents"))


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes covered by 200-byte strings found elsewhere too, and the rest's digest."""
    return substring_dedup.without_repeats(read(spark, data_dir, "documents")).drop("kept")


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with how much of each is there."""
    return decontamination.leaked_items(read(spark, data_dir, "documents"),
                                        read(spark, data_dir, "benchmark"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives say about each."""
    path = run_path(spark, "corpus", "warc")
    warc.write_archives(read(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
