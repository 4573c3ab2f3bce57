"""Reproducible random splits and ordered head splits.

A seeded ``randomSplit`` depends on how rows fall into partitions, so the same data can split
differently on another cluster. Here each row's part is a pure function of the seed and the
row's own columns: the first 52 bits of the MD5 digest of ``seed|col1|col2|...`` (columns as
text) are mapped to [0, 1) and compared with the cumulative weights. MD5 is available in SQL
engines too, so a split can be reproduced outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position

# Name of the hashing rule, part of the key of anything fitted on a split.
SPLIT_METHOD = "md5-52"
_HEX_DIGITS = 13


def unit_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    """A uniform value in [0, 1) from the seed and the given columns."""
    text = F.concat_ws("|", F.lit(str(seed)),
                       *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    digits = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / float(16 ** _HEX_DIGITS)


def seeded_split(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
                 key: Sequence[str | Column] | None = None, col: str = "split") -> DataFrame:
    """Add ``col`` naming each row's part; ``key`` defaults to all columns."""
    total = float(sum(weights))
    u = unit_hash(seed, key if key is not None else df.columns)
    bound, branch = 0.0, None
    for weight, name in zip(weights[:-1], names[:-1]):
        bound += weight / total
        branch = (F.when(u < bound, F.lit(name)) if branch is None
                  else branch.when(u < bound, F.lit(name)))
    part = F.lit(names[-1]) if branch is None else branch.otherwise(F.lit(names[-1]))
    return df.withColumn(col, part)


def head_split(df: DataFrame, order: Sequence[str], fraction: float, first: str, rest: str,
               col: str = "split") -> DataFrame:
    """The first floor(n * fraction) rows in ``order`` get ``first``, the others ``rest``."""
    n = df.count()
    cut = int(n * fraction)
    positioned = with_position(df, [F.col(c) for c in order], "_position")
    part = F.when(F.col("_position") <= cut, F.lit(first)).otherwise(F.lit(rest))
    return positioned.withColumn(col, part).drop("_position")
