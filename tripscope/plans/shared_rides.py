"""Pairs of trips that could have shared one taxi.

Trips fit if they start within minutes of each other, and both start and end
near each other.  Fitting pairs are found by a join over blocks of time and
space with an exact check: a trip lies in one block, and is looked for from
every block that its surroundings touch.  The blocks cover the pick-up and the
drop-off, so a busy stand is split by where its riders go and when.

Of the fitting pairs those with the shortest wait are taken first, each trip
once.  That order needs no single task: a pair is next in line for both its
trips at some point, and all such pairs can be taken at once.  Rounds go on
until no pair is left.

The more trips there are, the more of them fit each one.  Of many trips, pairs
with a very short wait are therefore found and taken first, and longer waits
looked at only for the trips that are left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.calendar import in_period
from tripscope.functions.location import has_location, in_coordinate_range
from tripscope.operators.lineage import cut_lineage
from tripscope.plans.common import latest_trips

EARTH_METRES = 6_371_000
TRIPS_AT_ONCE = 6_000_000  # more trips are paired in several steps of growing waits
BLOCK_FACTOR = 5  # blocks are this many times as wide as what they are searched for


def _metres(lat: Column, lon: Column) -> list[Column]:
    """The point in space, so that near points differ little in each of three numbers, at the poles and the date line too."""
    lat, lon = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    return [EARTH_METRES * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def fitting_pairs(trips: DataFrame, seconds: int = 300, metres: int = 1000) -> DataFrame:
    """``gap`` (microseconds between pickups), ``low`` and ``high`` (trip ids) of all trips that fit each other.

    ``trips`` has ``trip_id``, ``pickup_ts`` and both points.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col("pickup_ts"))
    points = [*_metres(F.col("pickup_lat"), F.col("pickup_lon")), *_metres(F.col("dropoff_lat"), F.col("dropoff_lon"))]
    rows = trips.select("trip_id", micros.alias("at"), *(p.alias(f"p{i}") for i, p in enumerate(points)))
    # Straight through the earth, trips are as near as this if they are ``metres`` apart over ground.
    chord = 2 * EARTH_METRES * math.sin(metres / (2 * EARTH_METRES)) * (1 + 1e-12)
    reach = {"at": seconds * 1_000_000, **{f"p{i}": chord + 1e-3 for i in range(6)}}

    def block(value: Column, width: float) -> Column:
        return F.floor(value / (BLOCK_FACTOR * width))

    # On the ground two of the three numbers of a point tell places apart; blocks over the third would only need more
    # copies of every trip.  The third is the one that is greatest where most trips are.
    sizes = rows.agg(*[F.avg(F.abs(f"p{i}")) for i in range(6)]).first()
    spare = {f"p{max(end, key=lambda i: sizes[i] or 0)}" for end in (range(3), range(3, 6))}
    blocked = {c: r for c, r in reach.items() if c not in spare}

    home = rows.withColumn("block", F.xxhash64(*(block(F.col(c), r) for c, r in blocked.items())))
    found = rows
    for i, (c, r) in enumerate(blocked.items()):
        # Each pair is looked for once, from its later trip.
        high = F.col(c) if c == "at" else F.col(c) + r
        found = found.withColumn(f"b{i}", F.explode(F.sequence(block(F.col(c) - r, r), block(high, r))))
    found = found.select(*rows.columns, F.xxhash64(*(f"b{i}" for i in range(len(blocked)))).alias("block"))

    a, b = home.alias("a"), found.alias("b")
    gap = F.col("b.at") - F.col("a.at")
    in_order = (gap > 0) | ((gap == 0) & (F.col("b.trip_id") > F.col("a.trip_id")))

    def apart(numbers: range) -> Column:
        squares = [F.pow(F.col(f"a.p{i}") - F.col(f"b.p{i}"), F.lit(2)) for i in numbers]
        return F.sqrt(squares[0] + squares[1] + squares[2])

    near = (apart(range(3)) <= chord) & (apart(range(3, 6)) <= chord)
    pairs = a.join(b, (F.col("a.block") == F.col("b.block")) & in_order & (gap <= reach["at"]) & near)
    return pairs.select(
        gap.alias("gap"), F.least("a.trip_id", "b.trip_id").alias("low"), F.greatest("a.trip_id", "b.trip_id").alias("high")
    )


def shortest_first(pairs: DataFrame) -> DataFrame:
    """The ``pairs`` taken in order of ``gap``, ``low``, ``high``, leaving out those with a trip already taken."""
    left, taken = cut_lineage(pairs), None
    while taken is None or not left.isEmpty():
        pair = F.struct("gap", "low", "high")
        first = left.select(F.explode(F.array("low", "high")).alias("trip"), pair.alias("pair")).groupBy("trip").agg(F.min("pair").alias("pair"))
        new = cut_lineage(first.groupBy("pair").count().where("count = 2").select("pair.*"))
        gone = new.select(F.explode(F.array("low", "high")).alias("trip"))
        for end in ("low", "high"):
            left = left.join(gone.withColumnRenamed("trip", end), end, "left_anti")
        left = cut_lineage(left)
        taken = new if taken is None else taken.unionByName(new)
    return taken


def shared_rides(trips: DataFrame, seconds: int = 300, metres: int = 1000) -> DataFrame:
    """``gap``, ``low`` and ``high`` of the trips that share a taxi, each paired once, shortest wait first."""
    left, taken = cut_lineage(trips), None
    steps = max(0, math.ceil(math.log(max(left.count(), 1) / TRIPS_AT_ONCE, 4)))
    for wait in sorted({math.ceil(seconds / 4**i) for i in range(steps + 1)}):
        if taken is not None:
            gone = taken.select(F.explode(F.array("low", "high")).alias("trip_id"))
            left = cut_lineage(left.join(gone, "trip_id", "left_anti"))
        new = shortest_first(fitting_pairs(left, wait, metres))
        taken = new if taken is None else taken.unionByName(new)
    return taken


def shared_ride_pairs_year(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Trips of ``year`` that could have shared one taxi, each paired once, shortest wait first."""
    ends = [("pickup_lat", "pickup_lon"), ("dropoff_lat", "dropoff_lon")]
    trips = latest_trips(spark, tables_dir, "pickup_ts", *ends[0], *ends[1]).where(in_period("pickup_ts", year))
    for lat, lon in ends:
        trips = trips.where(has_location(lat, lon) & in_coordinate_range(lat, lon))
    pairs = shared_rides(trips)
    return pairs.select(F.col("low").alias("trip_id"), F.col("high").alias("partner_id"), F.expr("gap div 1000000").alias("gap_seconds"))
