"""Spatial groupings of pickups: hotspot clusters, clusters by density and
connected regions of busy cells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import in_period
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.clustering import weighted_kmeans
from tripscope.operators.components import connected_labels
from tripscope.operators.density import density_clusters
from tripscope.operators.lineage import cut_lineage
from tripscope.plans.common import POINT, latest_trips

# Bounding box of the service area used for hotspot clustering (degrees).
CITY_LAT = (40.4, 41.1)
CITY_LON = (-74.3, -73.6)
METRES_PER_DEGREE = 111_195


def pickup_hotspot_clusters(
    spark: SparkSession, tables_dir: str, year: int = 2016, k: int = 8
) -> DataFrame:
    """``k`` pickup hotspots of ``year`` by weighted k-means on (lat, lon).

    Each distinct pickup point becomes one weighted row (a partial count per
    task), so the iterations run over distinct points, not trips.
    """
    rows = latest_trips(spark, tables_dir, *POINT).where(
        in_period("pickup_ts", year)
        & F.col("pickup_lat").between(*CITY_LAT)
        & F.col("pickup_lon").between(*CITY_LON)
    )
    points = rows.groupBy(F.col("pickup_lat").alias("x"), F.col("pickup_lon").alias("y")).agg(
        F.count(F.lit(1)).alias("w")
    )
    found = weighted_kmeans(points, k)
    return found.select(
        "cluster", F.col("cx").alias("center_lat"), F.col("cy").alias("center_lon"), "n", "sse"
    )


def cell_grid(key) -> tuple:
    """Integer grid coordinates of a four-decimal ``(lat,lon)`` key: each
    number read as an exact decimal and scaled by 10^4."""
    lat = F.regexp_extract(key, r"^\((-?\d+\.\d+),", 1).cast("decimal(20,4)")
    lon = F.regexp_extract(key, r",(-?\d+\.\d+)\)$", 1).cast("decimal(20,4)")
    return (lat * 10000).cast("long"), (lon * 10000).cast("long")


def busy_cell_regions(
    spark: SparkSession, tables_dir: str, year: int = 2016, min_count: int = 20
) -> DataFrame:
    """Busy cells (at least ``min_count`` pickups in ``year``) joined into
    regions of touching cells (eight neighbours).

    Neighbours are found with an equi-join on integer grid coordinates: every
    busy cell proposes its nine grid positions, so no pair of cells is
    compared unless they touch.  The joins are merge joins, so no table is
    gathered in the driver, however many cells are busy.
    """
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year) & has_location())
    counts = rows.groupBy(location_cell().alias("key")).agg(F.count(F.lit(1)).alias("n"))
    gy, gx = cell_grid(F.col("key"))
    busy = cut_lineage(counts.where(F.col("n") >= min_count).select("key", "n", gy.alias("gy"), gx.alias("gx")))
    offsets = F.explode(F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                                  for dy in (-1, 0, 1) for dx in (-1, 0, 1)]))
    proposals = busy.select(F.col("key").alias("src"), "gy", "gx", offsets.alias("_o")).select(
        "src", (F.col("gy") + F.col("_o.dy")).alias("gy"), (F.col("gx") + F.col("_o.dx")).alias("gx")
    )
    edges = proposals.join(busy.select(F.col("key").alias("dst"), "gy", "gx").hint("merge"), ["gy", "gx"]).select("src", "dst")
    labels = connected_labels(busy.select(F.col("key").alias("id")), edges)
    tagged = busy.join(labels.select(F.col("id").alias("key"), F.col("label").alias("region")).hint("merge"), "key")
    sizes = tagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("region_cells"), F.sum("n").alias("region_pickups")
    )
    return tagged.join(sizes.hint("merge"), "region").select("key", "n", "region", "region_cells", "region_pickups")


def pickup_density_clusters(
    spark: SparkSession, tables_dir: str, year: int = 2016, metres: float = 100, min_pickups: int = 20
) -> DataFrame:
    """Location cells of the city joined into clusters where pickups of ``year`` are dense.

    A cell is dense if ``min_pickups`` lie within ``metres`` of it, its own
    included.  Clusters take any shape, such as that of a busy avenue, and are
    named after their busiest dense cell.  Cells near none have no cluster.
    """
    city = F.col("pickup_lat").between(*CITY_LAT) & F.col("pickup_lon").between(*CITY_LON)
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year) & city)
    cells = rows.groupBy(location_cell().alias("id")).agg(F.count(F.lit(1)).alias("w"))
    gy, gx = cell_grid(F.col("id"))
    # On a map that is true to scale in the middle of the city, and to half a percent at its edges.
    across = METRES_PER_DEGREE * math.cos(math.radians(sum(CITY_LAT) / 2))
    points = cells.withColumns({"x": gx / 10000 * across, "y": gy / 10000 * METRES_PER_DEGREE})
    found = density_clusters(points, metres, min_pickups)
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_cells"), F.sum("w").alias("cluster_pickups"))
    return found.join(sizes.where("cluster IS NOT NULL").hint("merge"), "cluster", "left").select(
        F.col("id").alias("key"), F.col("w").alias("n"), F.col("core").alias("dense"), "cluster", "cluster_cells", "cluster_pickups"
    )
