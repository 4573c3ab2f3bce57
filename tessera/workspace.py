"""Where jobs keep intermediate tables, reports, models and stream checkpoints.

All of it lives under the shared folder named by ``spark.checkpoint.dir``, so that every
executor and a restarted driver see the same files. Only a local-mode session without that
setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # SparkContext appends a per-application folder; keep our files beside it.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return root


def _key(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:12]


def stable_path(spark: SparkSession, kind: str, name: str, *keys: object) -> str:
    """A folder that is the same for the same job and inputs, across runs and restarts."""
    key = _key("|".join(str(k) for k in keys))
    return f"{checkpoint_root(spark)}/tessera/{kind}/{name}/{key}"


def run_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new folder for one run of a job; nothing is ever overwritten."""
    return f"{checkpoint_root(spark)}/tessera/{kind}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written table.

    Later steps and the caller then read files instead of recomputing the lineage, and a
    lost executor costs only a re-read.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame, key: str) -> DataFrame:
    """Keep ``df`` on the executors, dealt by ``key`` once, so that joins on that column do not shuffle it.

    The caller unpersists it.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key).persist()


def save_models(spark: SparkSession, base: str, **models) -> str:
    """Save fitted models together as a new version under ``base``; returns its folder.

    The version is listed once everything is written, so a run that breaks off leaves nothing
    that a later run would load or stumble over.
    """
    folder = f"{base}/{time.time_ns():020d}"
    for name, model in models.items():
        model.write().save(f"{folder}/{name}")
    spark.createDataFrame([(folder,)], "folder STRING").coalesce(1).write.mode("append").parquet(
        f"{base}/versions")
    return folder


def latest_models(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete version under ``base``, if there is one."""
    try:
        versions = spark.read.schema("folder STRING").parquet(f"{base}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((r.folder for r in versions.collect()), default=None)
