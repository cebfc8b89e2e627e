"""Seeded random choice of one row per group, as a plain aggregation.

Each candidate row gets a 64-bit hash of (seed, group key, row content); the row with the
smallest hash wins. Because the choice is an aggregate (``min`` of a struct led by the
hash), Spark combines map-side before the shuffle, so even a group holding a third of all
rows ships one candidate per task. The result does not depend on partitioning, row order
or task retries, and a different day or seed gives an independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_key(seed, *columns: str) -> Column:
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in columns])


def pick_min(condition: Column, key: Column, *fields: str) -> Column:
    """Aggregate: among rows where ``condition`` holds, the ``fields`` of the row with the
    smallest ``key`` (a struct; NULL when no row qualifies)."""
    return F.min(F.when(condition, F.struct(key.alias("_key"), *[F.col(f) for f in fields])))
