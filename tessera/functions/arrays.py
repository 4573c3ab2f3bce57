"""Array expressions for images and class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape_grid(pixels: Column, height: int = 28, width: int = 28) -> Column:
    """Flat row-major pixels to ``height`` rows of ``width`` values: grid[r][c] = pixels[r*width + c]."""
    return F.transform(F.sequence(F.lit(0), F.lit(height - 1)),
                       lambda r: F.slice(pixels, r * width + 1, F.lit(width)))


def argmax(scores: Column) -> Column:
    """0-based position of the largest score; the lowest position wins ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def all_in_range(values: Column, low: float, high: float) -> Column:
    """True when no element is null and every element lies in [low, high] (NaN does not)."""
    return F.forall(values, lambda x: x.isNotNull() & (x >= low) & (x <= high))
