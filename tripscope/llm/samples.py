"""Samples of a set size that reruns draw again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP = (1 << 63) - 1


def hash_limit(rows: int, total: int) -> int:
    """The hash, from 0 to ``TOP``, below which ``rows`` of ``total`` rows lie almost surely, and few more."""
    return min(TOP, int((1.2 * rows + 100) * TOP) // max(total, 1))


def drawn_by_hash(table: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """The ``rows`` rows of ``table`` with the least hash of ``key``; all, if it has no more.

    ``total`` is the number of its rows.  Only about ``rows`` of them are sorted.
    """
    drawn = table.withColumn("_drawn", F.xxhash64(key).bitwiseAND(F.lit(TOP)))
    return drawn.where(F.col("_drawn") <= hash_limit(rows, total)).orderBy("_drawn").limit(rows).drop("_drawn")
