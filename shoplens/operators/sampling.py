"""Repeatable sampling decided per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row whose (seed, key) hash falls below ``fraction``.

    The decision depends only on the seed and the key, so the sample does
    not change with partitioning, row order or task retries, and a row kept
    at one fraction is kept at every larger one.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.col(key))
    u = F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)
    return df.where(u < F.lit(float(fraction)))
