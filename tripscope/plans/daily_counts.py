"""Daily pickup counts per location cell, kept in a stored table.

New deliveries change few dates.  ``refresh_daily_counts`` finds the dates
they touch, adds the changes to what is stored for them, and replaces those
dates only; the files of all others stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.location import has_location, location_cell
from tripscope.operators.dedup import latest_deliveries
from tripscope.operators.lineage import checkpoint_dir, cut_lineage
from tripscope.plans.common import trips


def _date() -> Column:
    return F.to_date("pickup_ts").alias("pickup_date")


def _write(counts: DataFrame, path: str, mode: str) -> None:
    ordered = counts.repartitionByRange("pickup_date", "key").sortWithinPartitions("pickup_date", "key")
    ordered.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(path)


def _spread(deliveries: DataFrame) -> DataFrame:
    """The same rows in parts of bounded size, however large the pieces are that a scan reads.

    Each part is sorted to find its latest deliveries.  Those of one trip may lie in several parts.
    """
    return deliveries.repartition("trip_id", "received_at")


def _located(deliveries: DataFrame, change: int) -> DataFrame:
    latest = latest_deliveries(deliveries).where(has_location())
    return latest.select(_date(), location_cell().alias("key"), F.lit(change).cast("long").alias("n"))


def store_daily_counts(deliveries: DataFrame, path: str) -> None:
    """Store pickups per date and cell of all ``deliveries`` so far in a new table at ``path``."""
    counts = _located(_spread(deliveries), 1).groupBy("pickup_date", "key").agg(F.sum("n").alias("n"))
    _write(counts.withColumn("rewritten", F.lit(False)), path, "errorifexists")


def refresh_daily_counts(path: str, earlier: DataFrame, later: DataFrame) -> None:
    """Bring the table at ``path``, stored from ``earlier`` deliveries, up to date with ``later`` ones.

    A later delivery touches its own pickup date and the one its trip had
    before.  What its trip counted for is taken off, and what it counts for
    now is added.  A date left without trips keeps one row without a key, so
    that its old rows are replaced too.
    """
    spark = later.sparkSession
    # Few trips are delivered again; theirs are found once, not for each use below.
    before = cut_lineage(earlier.join(later.select("trip_id"), "trip_id", "left_semi"))
    touched = later.select(_date()).union(latest_deliveries(before).select(_date())).distinct()
    changes = _located(before, -1).union(_located(_spread(later.unionByName(before)), 1))
    stored = spark.read.parquet(path).join(touched, "pickup_date", "left_semi").select("pickup_date", "key", "n")
    emptied = touched.select("pickup_date", F.lit(None).cast("string").alias("key"), F.lit(0).cast("long").alias("n"))
    counts = stored.union(changes).union(emptied).groupBy("pickup_date", "key").agg(F.sum("n").alias("n"))
    # Written in full before the dates are replaced that it was read from.
    counts = cut_lineage(counts.where("n > 0 OR key IS NULL").withColumn("rewritten", F.lit(True)))
    _write(counts, path, "overwrite")


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """``pickup_date``, ``key``, ``n`` and whether the last refresh rewrote the date."""
    return spark.read.parquet(path).where("n > 0").select("pickup_date", "key", "n", "rewritten")


def daily_location_counts_refreshed(
    spark: SparkSession, tables_dir: str, stored_before: dt.datetime = dt.datetime(2016, 2, 1)
) -> DataFrame:
    """Daily counts stored from the deliveries before a time, then refreshed with all later ones.

    The table stays under the checkpoint folder.
    """
    columns = ("trip_id", "received_at", "pickup_ts", "pickup_lat", "pickup_lon")
    deliveries = trips(spark, tables_dir).select(*columns)
    cut = F.lit(stored_before.isoformat(sep=" ")).cast("timestamp_ntz")
    earlier, later = deliveries.where(F.col("received_at") < cut), deliveries.where(F.col("received_at") >= cut)
    path = f"{checkpoint_dir(spark).rstrip('/')}/daily-counts-{uuid.uuid4().hex}"
    store_daily_counts(earlier, path)
    refresh_daily_counts(path, earlier, later)
    return read_daily_counts(spark, path)


# The same result in DuckDB SQL.
DAILY_LOCATION_COUNTS_REFRESHED_SQL = """
WITH latest AS (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
),
first_state AS (
    SELECT trip_id, pickup_ts::DATE AS pickup_date FROM trips WHERE received_at < TIMESTAMP '2016-02-01'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
),
later AS (SELECT trip_id, pickup_ts::DATE AS pickup_date FROM trips WHERE received_at >= TIMESTAMP '2016-02-01'),
touched AS (
    SELECT pickup_date FROM later
    UNION SELECT pickup_date FROM first_state WHERE trip_id IN (SELECT trip_id FROM later)
)
SELECT pickup_ts::DATE AS pickup_date,
       printf('(%.4f,%.4f)', round(pickup_lat::DOUBLE, 4), round(pickup_lon::DOUBLE, 4)) AS key, count(*)::BIGINT AS n,
       pickup_ts::DATE IN (SELECT pickup_date FROM touched) AS rewritten
FROM latest
WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND NOT (pickup_lat = 0 AND pickup_lon = 0)
GROUP BY ALL
"""
