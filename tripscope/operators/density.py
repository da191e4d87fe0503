"""Clusters of points by density (DBSCAN), of any shape, over a DataFrame.

A point is a core of a cluster if enough weight lies within a radius of it.
Cores within the radius of each other belong to one cluster, other points to
that of the nearest core in reach; what has none in reach belongs to none.

The plane is cut into blocks so small that all points of a block are within
the radius of each other.  That keeps crowded places cheap:

* Where a block holds enough weight, all its points are cores without a look
  at their surroundings.  Only points of light blocks are compared with others.
* The cores of a block are one cluster, so links are sought between blocks,
  and only from the rim of one to the rim of the other.  A rim has one point
  for each coordinate in the block.

Clusters are the connected components of the linked blocks.  All joins are
merge joins, so no table of points or blocks is gathered in the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.components import connected_labels
from tripscope.operators.lineage import cut_lineage

REACH = 2  # blocks on every side that hold points within the radius


def _squared(a: str, b: str) -> Column:
    dx, dy = F.col(f"{a}.x") - F.col(f"{b}.x"), F.col(f"{a}.y") - F.col(f"{b}.y")
    return dx * dx + dy * dy


def _in_reach(of: DataFrame, points: DataFrame, radius: float, offsets: list[tuple[int, int]]) -> DataFrame:
    """Pairs ``a`` (of ``of``) and ``b`` (of ``points``) within ``radius``, where the block of ``b`` is at one of ``offsets`` from that of ``a``."""
    # Blocks are numbered row by row, so a step to another one is always the same distance.
    steps = F.explode(F.array(*(F.lit((dx << 32) + dy) for dx, dy in offsets)))
    looking = of.withColumn("step", steps).withColumn("to", F.col("block") + F.col("step"))
    return looking.alias("a").join(points.alias("b").hint("merge"), (F.col("a.to") == F.col("b.block")) & (_squared("a", "b") <= radius * radius))


def _block_links(cores: DataFrame, radius: float) -> DataFrame:
    """``src`` and ``dst``: blocks with cores within ``radius`` of each other."""
    links = None
    beside = [(dx, dy) for dx in range(1, REACH + 1) for dy in range(-REACH, REACH + 1)]
    above = [(0, dy) for dy in range(1, REACH + 1)]
    # Of the points on one line across, the last is nearest to all blocks further on.
    for across, along, offsets in (("x", "y", beside), ("y", "x", above)):
        rims = cores.groupBy("block", along)
        last, first = (rims.agg(end(across).alias(across)) for end in (F.max, F.min))
        found = _in_reach(last, first, radius, offsets).select(F.col("a.block").alias("src"), F.col("b.block").alias("dst"))
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def density_clusters(points: DataFrame, radius: float, least_weight: float) -> DataFrame:
    """``points`` (``id``, ``x``, ``y``, ``w``) with ``core`` and ``cluster``, the id of the cluster's heaviest core.

    Ids are unique.  Points without coordinates are left out.  Points as far
    from two clusters, to three decimals of the squared distance, go to the
    core with the smaller id; of equally heavy cores the smaller id names the
    cluster.
    """
    if radius <= 0:
        raise ValueError("the radius must be above 0")
    width = radius / math.sqrt(2) * (1 - 1e-9)
    column, row = (F.floor(F.col(c) / width) for c in ("x", "y"))
    placed = points.select("id", F.col("x").cast("double"), F.col("y").cast("double"), "w").where("x IS NOT NULL AND y IS NOT NULL")
    placed = cut_lineage(placed.withColumn("block", F.shiftleft(column, 32) + row))
    heavy = placed.groupBy("block").agg((F.sum("w") >= least_weight).alias("heavy"))
    placed = placed.join(heavy.hint("merge"), "block")

    everywhere = [(dx, dy) for dx in range(-REACH, REACH + 1) for dy in range(-REACH, REACH + 1)]
    light = placed.where("NOT heavy")
    around = _in_reach(light, placed, radius, everywhere).groupBy("a.id").agg(F.sum("b.w").alias("around"))
    dense = around.where(F.col("around") >= least_weight).select("id", F.lit(True).alias("dense"))
    core = F.col("heavy") | F.coalesce("dense", F.lit(False))
    placed = cut_lineage(placed.join(dense.hint("merge"), "id", "left").select("id", "x", "y", "w", "block", core.alias("core")))

    cores = placed.where("core")
    labels = connected_labels(cores.select(F.col("block").alias("id")).distinct(), _block_links(cores, radius))
    cores = cores.join(labels.select(F.col("id").alias("block"), "label").hint("merge"), "block")
    names = cores.groupBy("label").agg(F.min(F.struct((-F.col("w")).alias("w"), "id")).alias("first"))
    cores = cut_lineage(cores.join(names.hint("merge"), "label").select("id", "x", "y", "w", "block", F.col("first.id").alias("cluster")))

    others = placed.where("NOT core")
    nearest = F.min(F.struct(F.round(_squared("a", "b"), 3).alias("far"), F.col("b.id").alias("id"), F.col("b.cluster").alias("cluster")))
    reached = _in_reach(others, cores, radius, everywhere).groupBy("a.id").agg(nearest.alias("core"))
    others = others.select("id", "x", "y", "w").join(reached.select("id", F.col("core.cluster").alias("cluster")).hint("merge"), "id", "left")
    columns = ["id", "x", "y", "w", "core", "cluster"]
    return cores.withColumn("core", F.lit(True)).select(columns).unionByName(others.withColumn("core", F.lit(False)).select(columns))
