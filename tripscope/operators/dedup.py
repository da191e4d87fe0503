"""Collapse repeated deliveries of a trip to its latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_deliveries(
    trips: DataFrame,
    key: str = "trip_id",
    version: str = "received_at",
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``version``.

    Deliveries that share ``key`` and ``version`` are identical copies, so the
    choice is unique.  With ``count_as`` the number of deliveries of the key
    (repeats included) is added under that name.

    Plan: an aggregate per ``key`` of ``max(struct(version, ...))`` -- the
    struct orders by ``version`` first.  Each task first keeps the latest
    delivery it holds of every trip (partial aggregation), then one shuffle on
    ``key`` brings the candidates together; no sort of the whole table is
    needed.  Even a trip id delivered a huge number of times costs one row per
    task in the shuffle, because the partial step has already reduced it.  The
    struct carries every column of ``trips``: project the columns an analysis
    reads before calling, and the Parquet scan reads only those.
    """
    others = [c for c in trips.columns if c not in (key, version)]
    aggs = [F.max(F.struct(version, *others)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = trips.groupBy(key).agg(*aggs)
    keep = [key, f"_latest.{version}", *[f"_latest.{c}" for c in others]]
    if count_as:
        keep.append(count_as)
    return out.select(*keep).select(*trips.columns, *([count_as] if count_as else []))
