"""Array-of-double vector expressions, evaluated inside the JVM with higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(x: Column, y: Column) -> Column:
    """Squared Euclidean distance between two equally long double arrays (no square root)."""
    return F.aggregate(
        F.zip_with(x, y, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda acc, v: acc + v
    )
