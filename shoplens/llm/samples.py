"""Bounded samples that don't depend on how rows are dealt over partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def below_hash(rows: DataFrame, hashed: Column, wanted: int) -> DataFrame:
    """About ``wanted`` of ``rows``, those whose 64-bit hash is lowest, and a few more rather than fewer.

    All rows are returned if there aren't more. Rows with equal hashes stay or go together.
    """
    share = (wanted + 6 * wanted**0.5 + 20) / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(hashed < int((2 * share - 1) * (1 << 63)))


def hash_sample(rows: DataFrame, hashed: Column, wanted: int) -> DataFrame:
    """The ``wanted`` rows with the lowest hashes, or all if there aren't more.

    Rows are cut by their hash before the last choice, so the task that makes it reads little
    more than ``wanted`` rows, however many partitions there are.
    """
    return below_hash(rows, hashed, wanted).orderBy(hashed).limit(wanted)
