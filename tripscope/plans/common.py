"""Shared inputs of the trip analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators.dedup import latest_deliveries
from tripscope.sources.tables import read_table


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered trip record, repeats and corrections included."""
    return read_table(spark, tables_dir, "trips")


def latest_trips(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One record per trip: the delivery with the latest ``received_at``.

    ``columns`` names the trip columns the analysis reads (all when empty);
    only those are scanned and carried through the shuffle.
    """
    t = trips(spark, tables_dir)
    if columns:
        t = t.select("trip_id", "received_at", *[c for c in columns if c not in ("trip_id", "received_at")])
    return latest_deliveries(t)


# Column sets read by the analyses.
PICKUP = ("pickup_ts",)
TIMES = ("pickup_ts", "dropoff_ts")
DISTANCE = ("pickup_ts", "trip_distance")
POINT = ("pickup_ts", "pickup_lat", "pickup_lon")
EVERYTHING_USED = ("pickup_ts", "dropoff_ts", "trip_distance", "pickup_lat", "pickup_lon")


# DuckDB: the latest delivery per trip, as a CTE for the DuckDB statements.
LATEST_TRIPS_CTE = """latest AS (
    SELECT * FROM trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
)"""

# DuckDB: four-decimal '(lat,lon)' cell text, rounding the widened double.
CELL_SQL = "printf('(%.4f,%.4f)', round(pickup_lat::DOUBLE, 4), round(pickup_lon::DOUBLE, 4))"

# DuckDB: usable pickup point.
HAS_LOCATION_SQL = "pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND NOT (pickup_lat = 0 AND pickup_lon = 0)"
