"""Prepare a document corpus for language-model training, from raw documents to packed sequences.

    run(spark, "/data/folder").write.parquet("/out/sequences")

Each stage gets the documents that the stage before it kept, with the same columns. Between stages
the documents are written to the session's shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, jobs, line_dedup, packing, shingle_join
from tessera.llm.columns import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scored = jobs.toxicity_model(spark, data_dir).scored(docs)
    return scored.where(F.col("score") < jobs.TOXIC_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that an earlier document has; every document stays, if only as an empty text."""
    cut = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.coalesce(F.char_length("text"), F.col("n_chars"))
                          .cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id of each group of near copies."""
    groups = shingle_join.similar_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id",
                     "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaked = decontamination.leaked_items(docs, read(spark, data_dir, "benchmark"))
    return docs.join(leaked.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_similar),
    ("decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of a data folder; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
