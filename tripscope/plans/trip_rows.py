"""Row-by-row views of the trip table: period and location filters, calendar
parts, durations and cells.  Each keeps one row per delivered record
(repeats included) and adds no shuffle: they are scans with projections and
pushed-down filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import clock_seconds, elapsed_seconds, in_period, seconds_of_day, weekday_name
from tripscope.functions.location import has_location, location_cell
from tripscope.plans.common import CELL_SQL, HAS_LOCATION_SQL, trips


def trips_in_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Every record picked up in ``year``, all columns unchanged."""
    return trips(spark, tables_dir).where(in_period("pickup_ts", year))


def trips_in_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Every record picked up in one month: id, pickup and drop-off times."""
    return trips(spark, tables_dir).where(in_period("pickup_ts", year, month)).select(
        "trip_id", "pickup_ts", "dropoff_ts"
    )


def trips_with_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with a usable pickup point: id and both coordinates."""
    return trips(spark, tables_dir).where(has_location()).select("trip_id", "pickup_lon", "pickup_lat")


def trip_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day, date and weekday name of each record's pickup."""
    ts = F.col("pickup_ts")
    return trips(spark, tables_dir).select(
        "trip_id",
        F.year(ts).alias("pickup_year"),
        F.month(ts).alias("pickup_month"),
        F.dayofmonth(ts).alias("pickup_day"),
        F.to_date(ts).alias("pickup_date"),
        weekday_name(ts).alias("weekday"),
    )


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds of day of pickup and drop-off, elapsed and clock-only duration."""
    return trips(spark, tables_dir).select(
        "trip_id",
        seconds_of_day("pickup_ts").alias("pickup_seconds_of_day"),
        seconds_of_day("dropoff_ts").alias("dropoff_seconds_of_day"),
        elapsed_seconds("pickup_ts", "dropoff_ts").alias("elapsed_seconds"),
        clock_seconds("pickup_ts", "dropoff_ts").alias("clock_seconds"),
    )


def trip_cells(spark: SparkSession, tables_dir: str, digits: int = 4) -> DataFrame:
    """Four-decimal ``(lat,lon)`` cell of every record with both coordinates."""
    return (
        trips(spark, tables_dir)
        .where(F.col("pickup_lat").isNotNull() & F.col("pickup_lon").isNotNull())
        .select("trip_id", location_cell(digits=digits).alias("cell"))
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

TRIPS_IN_YEAR_SQL = "SELECT * FROM trips WHERE pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'"

TRIPS_IN_MONTH_SQL = """
SELECT trip_id, pickup_ts, dropoff_ts FROM trips
WHERE pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01'
"""

TRIPS_WITH_LOCATION_SQL = f"SELECT trip_id, pickup_lon, pickup_lat FROM trips WHERE {HAS_LOCATION_SQL}"

TRIP_CALENDAR_PARTS_SQL = """
SELECT trip_id, year(pickup_ts)::INTEGER AS pickup_year, month(pickup_ts)::INTEGER AS pickup_month,
       day(pickup_ts)::INTEGER AS pickup_day, pickup_ts::DATE AS pickup_date, upper(dayname(pickup_ts)) AS weekday
FROM trips
"""

TRIP_DURATIONS_SQL = """
SELECT trip_id,
       (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts))::BIGINT AS pickup_seconds_of_day,
       (hour(dropoff_ts) * 3600 + minute(dropoff_ts) * 60 + second(dropoff_ts))::BIGINT AS dropoff_seconds_of_day,
       date_diff('second', pickup_ts, dropoff_ts)::BIGINT AS elapsed_seconds,
       ((hour(dropoff_ts) * 3600 + minute(dropoff_ts) * 60 + second(dropoff_ts))
        - (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts)))::BIGINT AS clock_seconds
FROM trips
"""

TRIP_CELLS_SQL = f"SELECT trip_id, {CELL_SQL} AS cell FROM trips WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL"
