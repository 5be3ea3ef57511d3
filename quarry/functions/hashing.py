"""Repeatable pseudo-random numbers derived from row keys.

A row's variate depends only on the seed and the row's id, so a sample drawn with it is the same
under any partitioning, ordering or task retry, and the same in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def uniform_variate(key: Column, seed: int) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<seed>:<key>') as an unsigned int over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_TO_32)


def bucket_of(key: Column, buckets: int) -> Column:
    """A stable bucket number in [0, buckets) for spreading hot keys."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
