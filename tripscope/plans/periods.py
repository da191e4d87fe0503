"""Analyses over every pickup period at once, and finer breakdowns of one
period: per-year and per-month means, per-month rankings and leaders, daily
and hourly profiles, histograms, exact quantiles and period-over-period
changes.  All collapse repeated deliveries to the latest record per trip
first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.calendar import (
    clock_seconds,
    elapsed_seconds,
    in_period,
    month_label,
    weekday_name,
)
from tripscope.functions.location import both_zero, has_location, location_cell
from tripscope.operators.ranking import keep_max, with_positions
from tripscope.operators.quantiles import exact_quantiles
from tripscope.plans.common import (
    CELL_SQL,
    DISTANCE,
    EVERYTHING_USED,
    HAS_LOCATION_SQL,
    LATEST_TRIPS_CTE,
    PICKUP,
    POINT,
    TIMES,
    latest_trips,
)


def _by_month_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = latest_trips(spark, tables_dir, *POINT).where(has_location())
    return rows.groupBy(month_label("pickup_ts").alias("month"), location_cell().alias("key")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _by_month_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        latest_trips(spark, tables_dir, *PICKUP)
        .groupBy(month_label("pickup_ts").alias("month"), weekday_name("pickup_ts").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def mean_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance for every pickup year with distances."""
    rows = latest_trips(spark, tables_dir, *DISTANCE).where(F.col("trip_distance").isNotNull())
    return rows.groupBy(F.year("pickup_ts").alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.col("trip_distance").cast("double")).alias("mean_distance")
    )


def mean_duration_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean elapsed and mean clock-only duration per pickup month."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(F.col("dropoff_ts").isNotNull())
    return rows.groupBy(month_label("pickup_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(elapsed_seconds("pickup_ts", "dropoff_ts").cast("double")).alias("mean_elapsed"),
        F.avg(clock_seconds("pickup_ts", "dropoff_ts").cast("double")).alias("mean_clock"),
    )


def pickups_by_location_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per (month, cell) with each cell's place inside its month."""
    counts = _by_month_location_counts(spark, tables_dir)
    return with_positions(counts, ["n", "key"], within=["month"]).select("month", "key", "n", "position")


def pickups_by_weekday_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per (month, weekday) with the weekday's share of the month."""
    counts = _by_month_weekday_counts(spark, tables_dir)
    totals = counts.groupBy("month").agg(F.sum("n").alias("_month_n"))
    ranked = with_positions(counts, ["n", "key"], within=["month"])
    return ranked.join(totals, "month").select(
        "month", "key", "n", (F.col("n") / F.col("_month_n")).alias("share"), "position"
    )


def busiest_location_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell or cells with the most pickups in every month; ties kept."""
    return keep_max(_by_month_location_counts(spark, tables_dir), "n", within=["month"]).select("month", "key", "n")


def busiest_weekday_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday or weekdays with the most pickups in every month."""
    return keep_max(_by_month_weekday_counts(spark, tables_dir), "n", within=["month"]).select("month", "key", "n")


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pickup month: trips, deliveries, located and (0,0) trips,
    mean distance, mean elapsed duration and distinct cells."""
    latest = latest_trips(spark, tables_dir, *EVERYTHING_USED)
    month = month_label("pickup_ts").alias("month")
    located = has_location()
    summary = latest.groupBy(month).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(located, 1)).alias("located"),
        F.count(F.when(both_zero(), 1)).alias("at_zero"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
        F.avg(elapsed_seconds("pickup_ts", "dropoff_ts").cast("double")).alias("mean_elapsed"),
        F.count_distinct(F.when(located, location_cell())).alias("cells"),
    )
    deliveries = spark.read.parquet(f"{tables_dir.rstrip('/')}/trips.parquet").groupBy(month).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return summary.join(deliveries, "month").select(
        "month", "trips", "deliveries", "located", "at_zero", "mean_distance", "mean_elapsed", "cells"
    )


def daily_pickup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups and located pickups per calendar day, with the weekday."""
    rows = latest_trips(spark, tables_dir, *POINT)
    return rows.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(has_location(), 1)).alias("located")
    ).select("pickup_date", weekday_name("pickup_date").alias("weekday"), "n", "located")


def hourly_pickup_profile_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Pickups and mean elapsed duration per (weekday, hour of day)."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(in_period("pickup_ts", year, month))
    return rows.groupBy(weekday_name("pickup_ts").alias("weekday"), F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(elapsed_seconds("pickup_ts", "dropoff_ts").cast("double")).alias("mean_elapsed"),
    )


def _location_counts_in(spark: SparkSession, tables_dir: str, year: int, month: int | None = None) -> DataFrame:
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year, month) & has_location())
    return rows.groupBy(location_cell().alias("key")).agg(F.count(F.lit(1)).alias("n"))


def frequent_locations_year(spark: SparkSession, tables_dir: str, year: int = 2016, min_count: int = 50) -> DataFrame:
    """Cells with at least ``min_count`` pickups in ``year`` and their share of
    all located pickups of the year."""
    counts = _location_counts_in(spark, tables_dir, year)
    total = counts.agg(F.sum("n")).scalar()
    frequent = counts.where(F.col("n") >= min_count)
    return frequent.select("key", "n", (F.col("n") / total).alias("share"))


def mean_distance_by_location_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Trips, mean and largest distance per pickup cell in one month."""
    rows = latest_trips(spark, tables_dir, *EVERYTHING_USED).where(
        in_period("pickup_ts", year, month) & has_location() & F.col("trip_distance").isNotNull()
    )
    return rows.groupBy(location_cell().alias("key")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("trip_distance").cast("double")).alias("mean_distance"),
        F.max("trip_distance").alias("max_distance"),
    )


def mean_duration_by_weekday_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Trips, mean elapsed duration and negative durations per weekday."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(
        in_period("pickup_ts", year, month) & F.col("dropoff_ts").isNotNull()
    ).withColumn("_elapsed", elapsed_seconds("pickup_ts", "dropoff_ts"))
    return rows.groupBy(weekday_name("pickup_ts").alias("key")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("_elapsed").cast("double")).alias("mean_elapsed"),
        F.count(F.when(F.col("_elapsed") < 0, 1)).alias("negative"),
    )


def duration_histogram_month(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1, bucket_seconds: int = 300
) -> DataFrame:
    """Elapsed durations in fixed buckets (five minutes by default); negative
    durations fall in negative buckets."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(
        in_period("pickup_ts", year, month) & F.col("dropoff_ts").isNotNull()
    )
    bucket = F.floor(elapsed_seconds("pickup_ts", "dropoff_ts") / F.lit(bucket_seconds)).cast("long")
    return rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", (F.col("bucket") * bucket_seconds).alias("lower_seconds"), "n"
    )


# Distance bands: label and half-open upper bound, in increasing order.
DISTANCE_BANDS = (("0-1", 1), ("1-2", 2), ("2-5", 5), ("5-10", 10), ("10-50", 50), ("50-1000", 1000))


def distance_band(d):
    """Band label of a 32-bit distance compared exactly."""
    band = F.when(d.isNull(), F.lit("null")).when(d < 0, F.lit("negative")).when(d == 0, F.lit("zero"))
    for label, upper in DISTANCE_BANDS:
        band = band.when(d < upper, F.lit(label))
    return band.otherwise(F.lit("absurd"))


def distance_histogram_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Trips per distance band in ``year`` and each band's share."""
    rows = latest_trips(spark, tables_dir, *DISTANCE).where(in_period("pickup_ts", year))
    counts = rows.groupBy(distance_band(F.col("trip_distance")).alias("band")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("band", "n", (F.col("n") / total).alias("share"))


def median_distance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of distance per pickup month (value at place ceil(q*n))."""
    rows = latest_trips(spark, tables_dir, *DISTANCE).where(F.col("trip_distance").isNotNull()).select(
        month_label("pickup_ts").alias("month"), "trip_distance"
    )
    q = exact_quantiles(rows, "trip_distance", [0.25, 0.5, 0.75], within=["month"])
    return q.select(
        "month", "n", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75")
    )


def median_duration_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Exact median elapsed duration of the month's trips (lower median)."""
    rows = latest_trips(spark, tables_dir, *TIMES).where(
        in_period("pickup_ts", year, month) & F.col("dropoff_ts").isNotNull()
    ).select(elapsed_seconds("pickup_ts", "dropoff_ts").alias("elapsed"))
    q = exact_quantiles(rows, "elapsed", [0.5])
    return q.select("n", F.col("q_0").alias("median_seconds"))


def pickups_by_location_and_weekday_month(
    spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1
) -> DataFrame:
    """Pickups per (cell, weekday) in one month and the weekday's share of
    the cell's month."""
    rows = latest_trips(spark, tables_dir, *POINT).where(in_period("pickup_ts", year, month) & has_location())
    counts = rows.groupBy(location_cell().alias("key"), weekday_name("pickup_ts").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("key").agg(F.sum("n").alias("_cell_n"))
    return counts.join(totals, "key").select(
        "key", "weekday", "n", (F.col("n") / F.col("_cell_n")).alias("share_of_cell")
    )


def location_change_year_over_year(
    spark: SparkSession, tables_dir: str, before: tuple[int, int] = (2016, 1), after: tuple[int, int] = (2017, 1)
) -> DataFrame:
    """Pickups per cell in one month against the same cell in another month:
    both counts, their difference and ratio (null when nothing before)."""
    rows = latest_trips(spark, tables_dir, *POINT).where(has_location())
    in_before = in_period("pickup_ts", *before)
    in_after = in_period("pickup_ts", *after)
    counts = (
        rows.where(in_before | in_after)
        .groupBy(location_cell().alias("key"))
        .agg(F.count(F.when(in_before, 1)).alias("n_before"), F.count(F.when(in_after, 1)).alias("n_after"))
    )
    return counts.select(
        "key",
        "n_before",
        "n_after",
        (F.col("n_after") - F.col("n_before")).alias("change"),
        F.when(F.col("n_before") > 0, F.col("n_after") / F.col("n_before")).alias("ratio"),
    )


def location_change_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every (month, cell) with pickups, the count of the calendar month
    before (0 if none) and the change.

    The previous month is found by an equi-join on ``(key, month)`` against
    the same counts shifted forward one month -- no window over a cell's whole
    history, so a busy cell is not gathered into one task.
    """
    counts = _by_month_location_counts(spark, tables_dir)
    shifted = counts.select("key", next_month("month").alias("month"), F.col("n").alias("prev_n"))
    joined = counts.join(shifted, ["key", "month"], "left")
    return joined.select(
        "month",
        "key",
        "n",
        F.coalesce("prev_n", F.lit(0)).cast("long").alias("prev_n"),
        (F.col("n") - F.coalesce("prev_n", F.lit(0))).cast("long").alias("change"),
    )


def next_month(label):
    """The ``yyyy-MM`` label of the calendar month after ``label``."""
    label = F.col(label) if isinstance(label, str) else label
    index = F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def peak_trips_under_way_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every date the greatest number of trips under way at one moment, and
    the first moment it is reached.  A trip is under way from its pickup until
    just before its drop-off.

    Starts and ends are summed per moment, and each date begins with the trips
    still under way at midnight.  Those come from a running sum over one row
    per date, so that the moments of different dates are counted apart.
    """
    t = latest_trips(spark, tables_dir, *TIMES).where(F.col("dropoff_ts") > F.col("pickup_ts"))
    starts_and_ends = F.inline(
        F.array(
            F.struct(F.col("pickup_ts").alias("ts"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_ts").alias("ts"), F.lit(-1).alias("change")),
        )
    )
    changes = t.select(starts_and_ends).groupBy("ts").agg(F.sum("change").alias("change"))
    dates = Window.orderBy("date")
    days = (
        changes.groupBy(F.to_date("ts").alias("date")).agg(F.sum("change").alias("change"))
        .withColumn("left", F.sum("change").over(dates))
        .withColumn("next", F.lead("date").over(dates))
    )
    carried = days.where(F.col("left") > 0).select(
        F.explode(F.sequence(F.date_add("date", 1), F.col("next"))).alias("date"), F.col("left").alias("change")
    ).select(F.col("date").cast("timestamp_ntz").alias("ts"), "change")
    moments = (
        changes.unionByName(carried).groupBy(F.to_date("ts").alias("date"), "ts").agg(F.sum("change").alias("change"))
        .withColumn("n", F.sum("change").over(Window.partitionBy("date").orderBy("ts")))
    )
    best = moments.groupBy("date").agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "ts")).alias("best"))
    return best.where(F.col("best.minus_n") < 0).select(
        "date", (-F.col("best.minus_n")).alias("peak"), F.col("best.ts").alias("peak_from")
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

_MONTH = "strftime(pickup_ts, '%Y-%m')"
_JAN = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01'"
_Y2016 = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'"
_ELAPSED = "date_diff('second', pickup_ts, dropoff_ts)"
_CLOCK = (
    "((hour(dropoff_ts) * 3600 + minute(dropoff_ts) * 60 + second(dropoff_ts))"
    " - (hour(pickup_ts) * 3600 + minute(pickup_ts) * 60 + second(pickup_ts)))"
)

MEAN_DISTANCE_BY_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT year(pickup_ts)::INTEGER AS pickup_year, count(*)::BIGINT AS trips, avg(trip_distance::DOUBLE) AS mean_distance
FROM latest WHERE trip_distance IS NOT NULL GROUP BY 1
"""

MEAN_DURATION_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT {_MONTH} AS month, count(*)::BIGINT AS trips, avg({_ELAPSED}::DOUBLE) AS mean_elapsed,
       avg({_CLOCK}::DOUBLE) AS mean_clock
FROM latest WHERE dropoff_ts IS NOT NULL GROUP BY 1
"""

_MONTH_CELL_COUNTS = f"""month_counts AS (
    SELECT {_MONTH} AS month, {CELL_SQL} AS key, count(*)::BIGINT AS n
    FROM latest WHERE {HAS_LOCATION_SQL} GROUP BY 1, 2
)"""

_MONTH_WEEKDAY_COUNTS = f"""month_counts AS (
    SELECT {_MONTH} AS month, upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS n
    FROM latest GROUP BY 1, 2
)"""

PICKUPS_BY_LOCATION_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}, {_MONTH_CELL_COUNTS}
SELECT month, key, n, (row_number() OVER (PARTITION BY month ORDER BY n, key))::INTEGER AS position
FROM month_counts
"""

PICKUPS_BY_WEEKDAY_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}, {_MONTH_WEEKDAY_COUNTS}
SELECT month, key, n, n / sum(n) OVER (PARTITION BY month) AS share,
       (row_number() OVER (PARTITION BY month ORDER BY n, key))::INTEGER AS position
FROM month_counts
"""

BUSIEST_LOCATION_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}, {_MONTH_CELL_COUNTS}
SELECT month, key, n FROM month_counts QUALIFY n = max(n) OVER (PARTITION BY month)
"""

BUSIEST_WEEKDAY_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}, {_MONTH_WEEKDAY_COUNTS}
SELECT month, key, n FROM month_counts QUALIFY n = max(n) OVER (PARTITION BY month)
"""

MONTHLY_TRIP_SUMMARY_SQL = f"""
WITH {LATEST_TRIPS_CTE},
summary AS (
    SELECT {_MONTH} AS month, count(*)::BIGINT AS trips,
           count(*) FILTER (WHERE {HAS_LOCATION_SQL})::BIGINT AS located,
           count(*) FILTER (WHERE pickup_lat = 0 AND pickup_lon = 0)::BIGINT AS at_zero,
           avg(trip_distance::DOUBLE) AS mean_distance,
           avg({_ELAPSED}::DOUBLE) AS mean_elapsed,
           count(DISTINCT CASE WHEN {HAS_LOCATION_SQL} THEN {CELL_SQL} END)::BIGINT AS cells
    FROM latest GROUP BY 1
),
deliveries AS (SELECT {_MONTH} AS month, count(*)::BIGINT AS deliveries FROM trips GROUP BY 1)
SELECT s.month, trips, deliveries, located, at_zero, mean_distance, mean_elapsed, cells
FROM summary s JOIN deliveries d USING (month)
"""

DAILY_PICKUP_COUNTS_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT pickup_ts::DATE AS pickup_date, upper(dayname(pickup_ts::DATE)) AS weekday, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE {HAS_LOCATION_SQL})::BIGINT AS located
FROM latest GROUP BY 1, 2
"""

HOURLY_PICKUP_PROFILE_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT upper(dayname(pickup_ts)) AS weekday, hour(pickup_ts)::INTEGER AS hour, count(*)::BIGINT AS n,
       avg({_ELAPSED}::DOUBLE) AS mean_elapsed
FROM latest WHERE {_JAN} GROUP BY 1, 2
"""

FREQUENT_LOCATIONS_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (SELECT {CELL_SQL} AS key, count(*)::BIGINT AS n FROM latest WHERE {_Y2016} AND {HAS_LOCATION_SQL} GROUP BY 1)
SELECT key, n, n / (SELECT sum(n) FROM counts) AS share FROM counts WHERE n >= 50
"""

MEAN_DISTANCE_BY_LOCATION_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT {CELL_SQL} AS key, count(*)::BIGINT AS trips, avg(trip_distance::DOUBLE) AS mean_distance,
       max(trip_distance) AS max_distance
FROM latest WHERE {_JAN} AND {HAS_LOCATION_SQL} AND trip_distance IS NOT NULL GROUP BY 1
"""

MEAN_DURATION_BY_WEEKDAY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT upper(dayname(pickup_ts)) AS key, count(*)::BIGINT AS trips, avg({_ELAPSED}::DOUBLE) AS mean_elapsed,
       count(*) FILTER (WHERE {_ELAPSED} < 0)::BIGINT AS negative
FROM latest WHERE {_JAN} AND dropoff_ts IS NOT NULL GROUP BY 1
"""

DURATION_HISTOGRAM_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}
SELECT floor({_ELAPSED} / 300)::BIGINT AS bucket, (floor({_ELAPSED} / 300) * 300)::BIGINT AS lower_seconds,
       count(*)::BIGINT AS n
FROM latest WHERE {_JAN} AND dropoff_ts IS NOT NULL GROUP BY 1, 2
"""

DISTANCE_HISTOGRAM_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE},
banded AS (
    SELECT CASE WHEN trip_distance IS NULL THEN 'null' WHEN trip_distance < 0 THEN 'negative'
                WHEN trip_distance = 0 THEN 'zero' WHEN trip_distance < 1 THEN '0-1'
                WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5'
                WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 50 THEN '10-50'
                WHEN trip_distance < 1000 THEN '50-1000' ELSE 'absurd' END AS band
    FROM latest WHERE {_Y2016}
)
SELECT band, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM banded GROUP BY 1
"""

MEDIAN_DISTANCE_BY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
ordered AS (
    SELECT {_MONTH} AS month, trip_distance,
           row_number() OVER (PARTITION BY {_MONTH} ORDER BY trip_distance) AS pos,
           count(*) OVER (PARTITION BY {_MONTH}) AS n
    FROM latest WHERE trip_distance IS NOT NULL
)
SELECT month, n::BIGINT AS n,
       max(trip_distance) FILTER (WHERE pos = ceil(0.25 * n)) AS p25,
       max(trip_distance) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       max(trip_distance) FILTER (WHERE pos = ceil(0.75 * n)) AS p75
FROM ordered GROUP BY month, n
"""

MEDIAN_DURATION_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
ordered AS (
    SELECT {_ELAPSED} AS elapsed, row_number() OVER (ORDER BY {_ELAPSED}) AS pos, count(*) OVER () AS n
    FROM latest WHERE {_JAN} AND dropoff_ts IS NOT NULL
)
SELECT n::BIGINT AS n, elapsed::BIGINT AS median_seconds FROM ordered WHERE pos = ceil(n / 2)
"""

PICKUPS_BY_LOCATION_AND_WEEKDAY_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {CELL_SQL} AS key, upper(dayname(pickup_ts)) AS weekday, count(*)::BIGINT AS n
    FROM latest WHERE {_JAN} AND {HAS_LOCATION_SQL} GROUP BY 1, 2
)
SELECT key, weekday, n, n / sum(n) OVER (PARTITION BY key) AS share_of_cell FROM counts
"""

LOCATION_CHANGE_YEAR_OVER_YEAR_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {CELL_SQL} AS key,
           count(*) FILTER (WHERE {_JAN})::BIGINT AS n_before,
           count(*) FILTER (WHERE pickup_ts >= TIMESTAMP '2017-01-01' AND pickup_ts < TIMESTAMP '2017-02-01')::BIGINT AS n_after
    FROM latest WHERE {HAS_LOCATION_SQL} GROUP BY 1
)
SELECT key, n_before, n_after, n_after - n_before AS change,
       CASE WHEN n_before > 0 THEN n_after / n_before END AS ratio
FROM counts WHERE n_before > 0 OR n_after > 0
"""

LOCATION_CHANGE_MONTH_OVER_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE}, {_MONTH_CELL_COUNTS}
SELECT c.month, c.key, c.n, coalesce(p.n, 0)::BIGINT AS prev_n, (c.n - coalesce(p.n, 0))::BIGINT AS change
FROM month_counts c
LEFT JOIN month_counts p
  ON p.key = c.key AND strftime(strptime(p.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') = c.month
"""

PEAK_TRIPS_UNDER_WAY_BY_DAY_SQL = f"""
WITH {LATEST_TRIPS_CTE},
span AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM latest WHERE dropoff_ts > pickup_ts),
moments AS (
    SELECT a AS t FROM span
    UNION SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM span
),
counted AS (SELECT t, count(*) AS n FROM moments JOIN span ON a <= t AND b > t GROUP BY t)
SELECT t::DATE AS date, n AS peak, t AS peak_from FROM counted
QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY n DESC, t) = 1
"""
