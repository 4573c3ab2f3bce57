"""Imports: text exports become a data folder that every other job can read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import pixel_files
from tessera.sources.schemas import DIGIT_TRAIN
from tessera.sources.tables import KEPT, OUTCOME, table_path
from tessera.sources.text_exports import BAD_FIELDS, BAD_VALUES, FORMATS, import_lines
from tessera.workspace import materialize, run_path


def import_text_exports(spark: SparkSession, exports: str, data_dir: str | None = None) -> DataFrame:
    """Lines kept and rejected per source: friend lists, profiles, businesses, reviews and ratings.

    ``exports`` holds a text file or folder per source. The tables are written to ``data_dir``, by
    default a new folder, which can be given to any job as its data folder.
    """
    target = data_dir or run_path(spark, "tables", "imported")

    def n(outcome: str):
        return F.sum((F.col(OUTCOME) == outcome).cast("long"))

    counts = [import_lines(spark, exports, target, name).agg(
        F.count(F.lit(1)).alias("n_lines"), n(KEPT).alias("n_kept"), n(BAD_FIELDS).alias("n_bad_fields"),
        n(BAD_VALUES).alias("n_bad_values")).na.fill(0).select(F.lit(name).alias("source"), "*")
        for name in FORMATS]
    return materialize(reduce(DataFrame.unionByName, counts), run_path(spark, "reports", "imports"))


def import_pixel_files(spark: SparkSession, labeled: str, unlabeled: str, data_dir: str | None = None,
                       n_pixels: int = 784) -> DataFrame:
    """``source, image_no, label, pixels`` of the digit images in two sets of CSV files with headers.

    Each set becomes a table of ``data_dir`` (by default a new folder), ready for all image jobs, with
    the text of rejected lines beside it. Images are numbered in file order; rejected lines keep their number.
    """
    target = data_dir or run_path(spark, "tables", "imported")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DIGIT_TRAIN)
    kept = []
    for name, files in (("digit_train", labeled), ("digit_test", unlabeled)):
        lines = pixel_files.numbered_lines(spark, files)
        path = table_path(target, name)
        pixel_files.routed_images(lines, name == "digit_train", n_pixels).withColumnRenamed(
            "image_no", "image_id").write.partitionBy(OUTCOME).mode("errorifexists").parquet(path)
        table = spark.read.schema(f"{schema}, {OUTCOME} string").parquet(path)
        kept.append(table.where(F.col(OUTCOME) == KEPT).select(
            F.lit(name).alias("source"), F.col("image_id").alias("image_no"), "label", "pixels"))
    return kept[0].unionByName(kept[1])
