"""The core trip analyses: mean distance, mean duration, pickups by location
and by weekday with rankings, the busiest keys and the top locations.

Every analysis first collapses repeated deliveries to the latest record per
trip, then filters the pickup period, then aggregates.  Year and month are
parameters; the defaults are 2016 and January 2016.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import clock_seconds, elapsed_seconds, in_period, weekday_name
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.aggregates import count_by, labelled_mean
from tripscope.operators.ranking import keep_max, top_k, with_positions
from tripscope.plans.common import (
    CELL_SQL,
    DISTANCE,
    HAS_LOCATION_SQL,
    LATEST_TRIPS_CTE,
    PICKUP,
    POINT,
    TIMES,
    latest_trips,
)

DURATION_MODES = ("elapsed", "clock")
RANK_ORDERS = ("numeric", "text")


def rank_order(order: str = "numeric"):
    """Sort keys of a ranked count table: ascending count, then key bytes.

    ``'text'`` compares the count's decimal text byte by byte (10 and 100
    before 9), the order a text-keyed shuffle sort produces.
    """
    if order == "numeric":
        return [F.col("n"), F.col("key")]
    if order == "text":
        return [F.col("n").cast("string"), F.col("key")]
    raise ValueError(f"order must be one of {RANK_ORDERS}")


# ---------------------------------------------------------------- DataFrame level


def mean_distance(trips: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """``(metric, value)``: mean distance of trips picked up in the period.

    Null distances are left out; zero, negative and absurd ones count.
    """
    rows = trips.where(in_period("pickup_ts", year, month))
    return labelled_mean(rows, "trip_distance", "Average Distance")


def trip_duration(mode: str = "elapsed"):
    if mode == "elapsed":
        return elapsed_seconds("pickup_ts", "dropoff_ts")
    if mode == "clock":
        return clock_seconds("pickup_ts", "dropoff_ts")
    raise ValueError(f"mode must be one of {DURATION_MODES}")


def mean_duration(trips: DataFrame, year: int, month: int | None = None, mode: str = "elapsed") -> DataFrame:
    """``(metric, value)``: mean duration in seconds of trips picked up in the
    period.  ``mode='elapsed'`` measures wall-clock time; ``'clock'`` subtracts
    times of day and ignores dates.  Zero and negative durations count."""
    rows = trips.where(in_period("pickup_ts", year, month) & F.col("dropoff_ts").isNotNull())
    return labelled_mean(rows, trip_duration(mode), "Average Duration")


def location_counts(trips: DataFrame, digits: int = 4) -> DataFrame:
    """``(key, n)``: pickups per location cell, unusable points left out.

    The count is partial per task before the shuffle, so a hot cell (an
    airport stand) sends one row per task, not one per trip.
    """
    located = trips.where(has_location("pickup_lat", "pickup_lon"))
    return count_by(located, location_cell("pickup_lat", "pickup_lon", digits).alias("key"))


def weekday_counts(trips: DataFrame) -> DataFrame:
    """``(key, n)``: pickups per weekday name; absent weekdays give no row."""
    return count_by(trips, weekday_name("pickup_ts").alias("key"))


def ranked(counts: DataFrame, order: str = "numeric") -> DataFrame:
    """``(key, n, position)`` ranked by ascending count then key."""
    return with_positions(counts, rank_order(order)).select("key", "n", "position")


def ranked_location_counts(
    trips: DataFrame, year: int = 2016, month: int | None = 1, digits: int = 4
) -> DataFrame:
    """Ranked pickups per cell in the period for any trip DataFrame, every
    row counted (no collapsing of repeated deliveries)."""
    rows = trips.where(in_period("pickup_ts", year, month))
    return ranked(location_counts(rows, digits))


# ---------------------------------------------------------------- queries


def mean_distance_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Mean trip distance of trips picked up in ``year``."""
    return mean_distance(latest_trips(spark, tables_dir, *DISTANCE), year)


def mean_duration_month(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1, mode: str = "elapsed"
) -> DataFrame:
    """Mean duration in seconds of trips picked up in one month."""
    return mean_duration(latest_trips(spark, tables_dir, *TIMES), year, month, mode)


def mean_duration_month_clock(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Mean duration measured from times of day only (dates ignored)."""
    return mean_duration_month(spark, tables_dir, year, month, mode="clock")


def pickups_by_location(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int | None = None, digits: int = 4
) -> DataFrame:
    """Pickups per location cell in the period, ranked by ascending count."""
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year, month))
    return ranked(location_counts(rows, digits))


def pickups_by_location_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Pickups per 4-decimal cell in ``year``, ranked by ascending count."""
    return pickups_by_location(spark, tables_dir, year)


def pickups_by_location_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Pickups per 4-decimal cell in one month, ranked by ascending count."""
    return pickups_by_location(spark, tables_dir, year, month)


def pickups_by_coarse_cell_year(spark: SparkSession, tables_dir: str, year: int = 2016, digits: int = 2) -> DataFrame:
    """Pickups per cell at a coarser precision (two decimals by default)."""
    return pickups_by_location(spark, tables_dir, year, digits=digits)


def pickups_by_weekday(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int | None = 1, order: str = "numeric"
) -> DataFrame:
    """Pickups per weekday in the period, ranked by count (numeric or text)."""
    rows = latest_trips(spark, tables_dir, *PICKUP).where(in_period("pickup_ts", year, month))
    return ranked(weekday_counts(rows), order)


def pickups_by_weekday_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Pickups per weekday in one month, ranked by ascending numeric count."""
    return pickups_by_weekday(spark, tables_dir, year, month, "numeric")


def pickups_by_weekday_month_text_order(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1
) -> DataFrame:
    """Pickups per weekday in one month, ranked by the count's decimal text."""
    return pickups_by_weekday(spark, tables_dir, year, month, "text")


def busiest_location_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """The cell or cells with the most pickups in the month; ties kept."""
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year, month))
    return keep_max(location_counts(rows), "n").select("key", "n")


def busiest_weekday_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """The weekday or weekdays with the most pickups in the month; ties kept."""
    rows = latest_trips(spark, tables_dir, *PICKUP).where(in_period("pickup_ts", year, month))
    return keep_max(weekday_counts(rows), "n").select("key", "n")


def top_locations_year(spark: SparkSession, tables_dir: str, year: int = 2016, k: int = 10) -> DataFrame:
    """The ``k`` cells with the most pickups in ``year``; ties at the cut are
    broken by key."""
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year))
    return top_k(location_counts(rows), k, [F.col("n").desc(), F.col("key")]).select("rank", "key", "n")


# ---------------------------------------------------------------- the same results in DuckDB SQL

_JAN = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01'"
_Y2016 = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'"

MEAN_DISTANCE_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT 'Average Distance' AS metric, avg(trip_distance::DOUBLE) AS value
FROM latest WHERE {_Y2016} AND trip_distance IS NOT NULL
GROUP BY 1
"""

MEAN_DURATION_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT 'Average Duration' AS metric, avg(date_diff('second', pickup_ts, dropoff_ts)::DOUBLE) AS value
FROM latest WHERE {_JAN} AND dropoff_ts IS NOT NULL
GROUP BY 1
"""

MEAN_DURATION_MONTH_CLOCK_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT 'Average Duration' AS metric,
       avg(((hour(dropoff_ts) * 3600 + minute(dropoff_ts) * 60 + second(dropoff_ts))
          - (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts)))::DOUBLE) AS value
FROM latest WHERE {_JAN} AND dropoff_ts IS NOT NULL
GROUP BY 1
"""


def _location_rank_sql(period: str, cell: str = CELL_SQL) -> str:
    return f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {cell} AS key, count(*)::BIGINT AS n
    FROM latest WHERE {period} AND {HAS_LOCATION_SQL}
    GROUP BY 1
)
SELECT key, n, (row_number() OVER (ORDER BY n, key))::INTEGER AS position FROM counts
"""


PICKUPS_BY_LOCATION_YEAR_SQL = _location_rank_sql(_Y2016)
PICKUPS_BY_LOCATION_MONTH_SQL = _location_rank_sql(_JAN)
PICKUPS_BY_COARSE_CELL_YEAR_SQL = _location_rank_sql(
    _Y2016, "printf('(%.2f,%.2f)', round(pickup_lat::DOUBLE, 2), round(pickup_lon::DOUBLE, 2))"
)


def _weekday_rank_sql(order: str) -> str:
    return f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS n
    FROM latest WHERE {_JAN} GROUP BY 1
)
SELECT key, n, (row_number() OVER (ORDER BY {order}, key))::INTEGER AS position FROM counts
"""


PICKUPS_BY_WEEKDAY_MONTH_SQL = _weekday_rank_sql("n")
PICKUPS_BY_WEEKDAY_MONTH_TEXT_ORDER_SQL = _weekday_rank_sql("n::VARCHAR")

BUSIEST_LOCATION_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {CELL_SQL} AS key, count(*)::BIGINT AS n
    FROM latest WHERE {_JAN} AND {HAS_LOCATION_SQL} GROUP BY 1
)
SELECT key, n FROM counts WHERE n = (SELECT max(n) FROM counts)
"""

BUSIEST_WEEKDAY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS n
    FROM latest WHERE {_JAN} GROUP BY 1
)
SELECT key, n FROM counts WHERE n = (SELECT max(n) FROM counts)
"""

TOP_LOCATIONS_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {CELL_SQL} AS key, count(*)::BIGINT AS n
    FROM latest WHERE {_Y2016} AND {HAS_LOCATION_SQL} GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY n DESC, key))::INTEGER AS rank, key, n
FROM counts ORDER BY n DESC, key LIMIT 10
"""
