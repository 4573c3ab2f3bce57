"""Run one job on a data folder and write its result as Parquet.

    python -m tessera JOB DATA_DIR OUTPUT
    spark-submit --py-files tessera.zip tessera/__main__.py JOB DATA_DIR OUTPUT

JOB is the name of a function in ``tessera.plans.*_jobs`` or ``tessera.streaming.messages``,
for example ``top_mutual_friend_pairs`` or ``drain_message_stream``. Side outputs go under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.plans import graph_jobs, image_jobs, rating_jobs, review_jobs, text_jobs
from tessera.streaming import messages

MODULES = [graph_jobs, review_jobs, rating_jobs, text_jobs, image_jobs, messages]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    find_job(args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
