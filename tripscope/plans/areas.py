"""Trips by area: flows between areas, totals at every level of detail, hot
spots in space and time, and how unusual a trip is among its peers.

An area is the two-decimal ``(lat,lon)`` text of a point, about a kilometre
wide.  Counting per area comes first in every analysis, so a busy area, such
as an airport, costs one row per task from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import elapsed_seconds, in_period, month_label, period_bounds, weekday_name
from tripscope.functions.location import has_location, location_cell
from tripscope.operators.aggregates import count_by
from tripscope.operators.quantiles import running_counts
from tripscope.operators.ranking import with_positions
from tripscope.plans.common import LATEST_TRIPS_CTE, latest_trips

DIGITS = 2


def area(lat: str = "pickup_lat", lon: str = "pickup_lon") -> Column:
    return location_cell(lat, lon, digits=DIGITS)


# ---------------------------------------------------------------- DataFrame level


def flows(trips: DataFrame, year: int) -> DataFrame:
    """Trips per pickup and drop-off area, their share of the pickup area's
    trips and their place among them, most trips first."""
    kept = trips.where(in_period("pickup_ts", year) & has_location() & has_location("dropoff_lat", "dropoff_lon"))
    pairs = count_by(kept, area().alias("pickup_area"), area("dropoff_lat", "dropoff_lon").alias("dropoff_area"))
    totals = pairs.groupBy("pickup_area").agg(F.sum("n").alias("_all"))
    shares = pairs.join(totals, "pickup_area").select(
        "pickup_area", "dropoff_area", "n", (F.col("n") / F.col("_all")).alias("share")
    )
    return with_positions(shares, [-F.col("n"), "dropoff_area"], within=["pickup_area"])


def totals_all_levels(trips: DataFrame) -> DataFrame:
    """Trips, distinct pickup cells and revenue for every subset of month,
    weekday and area; ``ALL`` stands for a column that a row sums over.

    Trips are first added up per month, weekday, area and cell.  The cube is
    built over those far fewer rows, and still counts a cell once per row.
    """
    known = has_location() & ~F.isnan("pickup_lat") & ~F.isnan("pickup_lon")
    levels = {
        "month": month_label("pickup_ts"),
        "weekday": weekday_name("pickup_ts"),
        "area": F.when(known, area()).otherwise("unknown"),
    }
    money = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    finest = trips.groupBy(*(c.alias(n) for n, c in levels.items()), F.when(known, location_cell()).alias("cell")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(money).alias("revenue")
    )
    cube = finest.cube(*levels).agg(
        F.sum("trips").alias("trips"), F.count_distinct("cell").alias("cells"), F.sum("revenue").alias("revenue")
    )
    return cube.select(*(F.coalesce(n, F.lit("ALL")).alias(n) for n in levels), "trips", "cells", "revenue")


def hotspots(
    trips: DataFrame,
    year: int,
    month: int,
    latitudes: tuple[float, float] = (40.50, 40.90),
    longitudes: tuple[float, float] = (-74.25, -73.70),
) -> DataFrame:
    """Getis-Ord score of every area and date of a month inside a box.

    A block is an area on a date.  Its neighbours differ by one step at most
    in latitude, longitude and date, and count themselves.  Only blocks with
    trips are spread to their neighbours; empty ones are added from the grid,
    whose size the box and the month fix.
    """
    (south, north), (west, east) = ((round(100 * a), round(100 * b)) for a, b in (latitudes, longitudes))
    first, end = period_bounds(year, month)
    sizes = {"lat": north - south + 1, "lon": east - west + 1, "day": (end - first).days}
    blocks = sizes["lat"] * sizes["lon"] * sizes["day"]

    counts = count_by(trips.where(in_period("pickup_ts", year, month) & has_location()), area().alias("area"), F.to_date("pickup_ts").alias("date"))
    points = F.split(F.expr("substring(area, 2, length(area) - 2)"), ",")
    steps = [F.round(F.get(points, i).try_cast("double") * 100).cast("int") for i in (0, 1)]
    counts = counts.select(
        (steps[0] - south).alias("lat"), (steps[1] - west).alias("lon"), F.date_diff("date", F.lit(first.date())).alias("day"), "n"
    ).where(F.col("lat").between(0, sizes["lat"] - 1) & F.col("lon").between(0, sizes["lon"] - 1))

    spread = counts
    for axis in sizes:
        spread = spread.withColumn(axis, F.explode(F.array(*(F.col(axis) + i for i in (-1, 0, 1)))))
    around = spread.groupBy(*sizes).agg(F.sum("n").alias("s"))

    place = F.col("id")
    grid = trips.sparkSession.range(blocks).select(
        F.expr(f"cast(id div {sizes['lon'] * sizes['day']} AS int)").alias("lat"),
        F.expr(f"cast(id div {sizes['day']} % {sizes['lon']} AS int)").alias("lon"),
        (place % sizes["day"]).cast("int").alias("day"),
    )
    neighbours = F.lit(1)
    for axis, size in sizes.items():
        neighbours = neighbours * (1 + (F.col(axis) > 0).cast("int") + (F.col(axis) < size - 1).cast("int"))
    mean = counts.agg(F.coalesce(F.sum("n"), F.lit(0)) / blocks).scalar()
    squares = counts.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)) / blocks).scalar()
    w, s = neighbours.cast("double"), F.coalesce("s", F.lit(0))
    scale = F.sqrt((squares - mean * mean) * (blocks * w - w * w) / (blocks - 1))
    return grid.join(counts, list(sizes), "left").join(around, list(sizes), "left").select(
        F.format_string(f"(%.{DIGITS}f,%.{DIGITS}f)", (F.col("lat") + south) / 100, (F.col("lon") + west) / 100).alias("area"),
        F.date_add(F.lit(first.date()), F.col("day")).alias("pickup_date"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(scale > 0, (s - mean * w) / scale).alias("z"),
    )


def _rarity(trips: DataFrame, value: str) -> DataFrame:
    """``hour``, ``value`` and how rare it is to be as far out: the lesser share
    of the hour's known values at most, or at least, that large."""
    known = trips.where(F.col(value).isNotNull())
    upto = running_counts(known, value, ["hour"])
    totals = known.groupBy("hour").agg(F.count(F.lit(1)).alias("_all"))
    outside = F.least("n_upto", F.col("_all") - F.col("n_upto") + F.col("n_value"))
    return upto.join(totals, "hour").select("hour", value, (0.0 - F.log10(outside / F.col("_all"))).alias(f"{value}_part"))


def ranked_anomalies(trips: DataFrame) -> DataFrame:
    """Score every trip by how rare its distance, duration and area are among
    the trips of the same pickup hour, and rank each day's trips by it.

    The shares come from tables of distinct values with running counts, one
    per measure, that the trips look themselves up in.
    """
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance") + F.lit(0).cast("float"))  # one zero, not two
    rows = trips.select(
        "trip_id", F.to_date("pickup_ts").alias("pickup_date"), F.hour("pickup_ts").alias("hour"),
        distance.alias("distance"), elapsed_seconds("pickup_ts", "dropoff_ts").alias("duration"),
        F.when(has_location() & ~F.isnan("pickup_lat") & ~F.isnan("pickup_lon"), area()).alias("place"),
    )
    located = rows.where(F.col("place").isNotNull())
    totals = count_by(located, "hour", name="_all")
    places = count_by(located, "hour", "place").join(totals, "hour")
    places = places.select("hour", "place", (0.0 - F.log10(F.col("n") / F.col("_all"))).alias("place_part"))
    scored = rows
    for lookup, value in ((_rarity(rows, "distance"), "distance"), (_rarity(rows, "duration"), "duration"), (places, "place")):
        scored = scored.join(lookup, ["hour", value], "left")
    parts = [F.coalesce(f"{p}_part", F.lit(0.0)).alias(f"{p}_part") for p in ("distance", "duration", "place")]
    scored = scored.select("trip_id", "pickup_date", *parts)
    score = F.round(F.col("distance_part") + F.col("duration_part") + F.col("place_part"), 6)
    scored = scored.select("trip_id", "pickup_date", score.alias("score"), "distance_part", "duration_part", "place_part")
    return with_positions(scored, [-F.col("score"), "trip_id"], within=["pickup_date"])


# ---------------------------------------------------------------- queries over the trip table


def trip_flows_between_areas(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Where the trips of ``year`` go from each pickup area, ranked by trips."""
    points = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    return flows(latest_trips(spark, tables_dir, "pickup_ts", *points), year)


def trip_totals_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distinct pickup cells and revenue by month, weekday and area, with subtotals at every level."""
    return totals_all_levels(latest_trips(spark, tables_dir, "pickup_ts", "pickup_lat", "pickup_lon", "total_amount"))


def space_time_hotspots_month(spark: SparkSession, tables_dir: str, year: int = 2016, month: int = 1) -> DataFrame:
    """Where and when the month's pickups cluster: a z-score for every area and date of the city."""
    return hotspots(latest_trips(spark, tables_dir, "pickup_ts", "pickup_lat", "pickup_lon"), year, month)


def anomaly_score_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's trips ranked by how unusual their distance, duration and place are."""
    columns = ("pickup_ts", "dropoff_ts", "trip_distance", "pickup_lat", "pickup_lon")
    return ranked_anomalies(latest_trips(spark, tables_dir, *columns)).select(
        "trip_id", "pickup_date", "position", "score", "distance_part", "duration_part", "place_part"
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL


def _area_sql(point: str) -> str:
    return f"printf('(%.2f,%.2f)', round({point}_lat::DOUBLE, 2), round({point}_lon::DOUBLE, 2))"


def _located_sql(point: str) -> str:
    return f"{point}_lat IS NOT NULL AND {point}_lon IS NOT NULL AND NOT ({point}_lat = 0 AND {point}_lon = 0)"


TRIP_FLOWS_BETWEEN_AREAS_SQL = f"""
WITH {LATEST_TRIPS_CTE},
pairs AS (
    SELECT {_area_sql('pickup')} AS pickup_area, {_area_sql('dropoff')} AS dropoff_area, count(*)::BIGINT AS n
    FROM latest
    WHERE pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'
      AND {_located_sql('pickup')} AND {_located_sql('dropoff')}
    GROUP BY 1, 2
)
SELECT pickup_area, dropoff_area, n, n / sum(n) OVER (PARTITION BY pickup_area) AS share,
       (row_number() OVER (PARTITION BY pickup_area ORDER BY n DESC, dropoff_area))::INTEGER AS position
FROM pairs
"""

TRIP_TOTALS_ALL_LEVELS_SQL = f"""
WITH {LATEST_TRIPS_CTE},
t AS (
    SELECT strftime(pickup_ts, '%Y-%m') AS month, upper(dayname(pickup_ts)) AS weekday,
           {_located_sql('pickup')} AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) AS known,
           {_area_sql('pickup')} AS area,
           printf('(%.4f,%.4f)', round(pickup_lat::DOUBLE, 4), round(pickup_lon::DOUBLE, 4)) AS cell,
           CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount
    FROM latest
),
u AS (
    SELECT month, weekday, CASE WHEN known THEN area ELSE 'unknown' END AS area,
           CASE WHEN known THEN cell END AS cell, amount
    FROM t
)
SELECT coalesce(month, 'ALL') AS month, coalesce(weekday, 'ALL') AS weekday, coalesce(area, 'ALL') AS area,
       count(*)::BIGINT AS trips, count(DISTINCT cell)::BIGINT AS cells, sum(amount) AS revenue
FROM u GROUP BY CUBE (month, weekday, area)
"""

SPACE_TIME_HOTSPOTS_MONTH_SQL = f"""
WITH {LATEST_TRIPS_CTE},
counts AS (
    SELECT {_area_sql('pickup')} AS area, pickup_ts::DATE AS pickup_date, count(*)::BIGINT AS n
    FROM latest
    WHERE pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01' AND {_located_sql('pickup')}
    GROUP BY 1, 2
),
grid AS (
    SELECT la, lo, d, printf('(%.2f,%.2f)', la / 100.0, lo / 100.0) AS area, DATE '2016-01-01' + d::INTEGER AS pickup_date
    FROM range(4050, 4091) a(la), range(-7425, -7369) b(lo), range(0, 31) c(d)
),
blocks AS (SELECT la, lo, d, area, pickup_date, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (area, pickup_date)),
stats AS (SELECT count(*) AS k, avg(n) AS m, sqrt(avg(n * n) - avg(n) * avg(n)) AS sd FROM blocks),
around AS (
    SELECT la + i AS la, lo + j AS lo, d + t AS d, count(*) AS w, sum(n) AS s
    FROM blocks, range(-1, 2) x(i), range(-1, 2) y(j), range(-1, 2) z(t) GROUP BY 1, 2, 3
)
SELECT area, pickup_date, n,
       CASE WHEN sd > 0 THEN (s - m * w) / (sd * sqrt((k * w - w * w) / (k - 1))) END AS z
FROM blocks JOIN around USING (la, lo, d), stats
"""

ANOMALY_SCORE_RANKING_SQL = f"""
WITH {LATEST_TRIPS_CTE},
t AS (
    SELECT trip_id, pickup_ts::DATE AS pickup_date, hour(pickup_ts) AS h,
           CASE WHEN NOT isnan(trip_distance) THEN trip_distance + 0 END AS distance,
           CASE WHEN dropoff_ts IS NOT NULL THEN trunc((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1000000)::BIGINT END AS duration,
           CASE WHEN {_located_sql('pickup')} AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) THEN {_area_sql('pickup')} END AS place
    FROM latest
),
shares AS (
    SELECT trip_id, pickup_date, distance, duration, place,
           count(distance) OVER (PARTITION BY h ORDER BY distance) AS d_most,
           count(distance) OVER (PARTITION BY h ORDER BY distance DESC) AS d_least, count(distance) OVER (PARTITION BY h) AS d_all,
           count(duration) OVER (PARTITION BY h ORDER BY duration) AS u_most,
           count(duration) OVER (PARTITION BY h ORDER BY duration DESC) AS u_least, count(duration) OVER (PARTITION BY h) AS u_all,
           count(place) OVER (PARTITION BY h, place) AS p_same, count(place) OVER (PARTITION BY h) AS p_all
    FROM t
),
parts AS (
    SELECT trip_id, pickup_date,
           CASE WHEN distance IS NULL THEN 0 ELSE 0 - log10(least(d_most, d_least) / d_all) END AS distance_part,
           CASE WHEN duration IS NULL THEN 0 ELSE 0 - log10(least(u_most, u_least) / u_all) END AS duration_part,
           CASE WHEN place IS NULL THEN 0 ELSE 0 - log10(p_same / p_all) END AS place_part
    FROM shares
),
scored AS (SELECT *, round(distance_part + duration_part + place_part, 6) AS score FROM parts)
SELECT trip_id, pickup_date,
       (row_number() OVER (PARTITION BY pickup_date ORDER BY score DESC, trip_id))::INTEGER AS position,
       score, distance_part, duration_part, place_part
FROM scored
"""
