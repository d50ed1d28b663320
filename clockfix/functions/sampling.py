"""Repeatable uniform samples of an exact size without gathering the data in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 64
_LOW = -(1 << 63)


def smallest_by_hash(df: DataFrame, key: Column, tie: str, n: int, population: int) -> DataFrame:
    """The ``n`` rows with the smallest 64-bit ``key`` (ties broken by column ``tie``).

    The key is a seeded hash, so it is uniform: keeping only keys below the quantile
    ``2n / population`` leaves about ``2n`` rows, over which the exact top-``n`` is cheap. When
    fewer than ``n`` rows survive (rare), the threshold widens and the filter is repeated; the
    result is the same as ordering the whole table.
    """
    keyed = df.withColumn("_key", key)
    fraction = min(1.0, 2.0 * n / max(population, 1))
    while True:
        if fraction >= 1.0:
            candidates = keyed
        else:
            threshold = _LOW + int(fraction * _SPAN)
            candidates = keyed.where(F.col("_key") < F.lit(threshold))
            if candidates.count() < n:
                fraction *= 2
                continue
        return candidates.orderBy(F.col("_key"), F.col(tie)).limit(n).drop("_key")
