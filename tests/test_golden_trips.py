"""The eleven hand-made trips: period edges, midnight, rounding ties,
(0,0) points and negative durations, run through the core analyses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope.plans import trip_analyses as ta

# Made-up trips for the test; columns follow the trip table's names.
GOLDEN = [
    (1, "2016-01-01 00:00:00", "2016-01-01 00:10:00", 1.0, -73.99, 40.75),
    (2, "2016-01-01 08:00:00", "2016-01-01 08:05:00", 2.0, -73.99002, 40.75003),
    (3, "2016-01-02 12:00:00", "2016-01-02 12:20:00", 3.0, -73.96875, 40.78125),
    (4, "2016-01-31 23:50:00", "2016-02-01 00:10:00", 4.0, -73.99, 40.75),
    (5, "2016-01-04 09:00:00", "2016-01-04 09:00:00", 0.0, 0.0, 0.0),
    (6, "2016-01-08 10:00:00", "2016-01-08 10:15:00", 5.0, -73.98, 0.0),
    (7, "2016-01-09 10:00:00", "2016-01-09 09:59:00", 1.0, -73.98015, 40.75015),
    (8, "2016-02-01 00:00:00", "2016-02-01 00:30:00", 6.0, -73.96875, 40.78125),
    (9, "2016-12-31 23:59:59", "2017-01-01 00:09:59", 5.0, -73.96875, 40.78125),
    (10, "2015-12-31 23:59:59", "2016-01-01 00:09:59", 100.0, -73.99, 40.75),
    (11, "2017-01-01 00:00:00", "2017-01-01 00:10:00", 100.0, -73.99, 40.75),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (i, dt.datetime.fromisoformat(p), dt.datetime.fromisoformat(d), dist, lon, lat)
        for i, p, d, dist, lon, lat in GOLDEN
    ]
    df = spark.createDataFrame(
        rows, "trip_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance float, "
        "pickup_lon float, pickup_lat float"
    )
    return df


def test_mean_distance_of_2016(golden):
    [row] = ta.mean_distance(golden, 2016).collect()
    assert row.metric == "Average Distance"
    assert row.value == pytest.approx(27 / 9)


def test_mean_duration_elapsed_and_clock(golden):
    [elapsed] = ta.mean_duration(golden, 2016, 1, "elapsed").collect()
    [clock] = ta.mean_duration(golden, 2016, 1, "clock").collect()
    assert elapsed.value == pytest.approx(4140 / 7)
    assert clock.value == pytest.approx(-82260 / 7)


def _ranked(df):
    return [(r.n, r.key) for r in df.orderBy("position").collect()]


def test_locations_of_2016(golden):
    rows = golden.where(F.col("pickup_ts") >= "2016-01-01").where(F.col("pickup_ts") < "2017-01-01")
    got = _ranked(ta.ranked(ta.location_counts(rows)))
    assert got == [
        (1, "(0.0000,-73.9800)"), (1, "(40.7501,-73.9801)"), (3, "(40.7500,-73.9900)"), (3, "(40.7813,-73.9688)")
    ]


def test_locations_of_january(golden):
    got = _ranked(ta.ranked_location_counts(golden, 2016, 1))
    assert got == [
        (1, "(0.0000,-73.9800)"), (1, "(40.7501,-73.9801)"), (1, "(40.7813,-73.9688)"), (3, "(40.7500,-73.9900)")
    ]


def test_weekdays_of_january(golden):
    rows = golden.where(F.col("pickup_ts") >= "2016-01-01").where(F.col("pickup_ts") < "2016-02-01")
    got = _ranked(ta.ranked(ta.weekday_counts(rows)))
    assert got == [(1, "MONDAY"), (1, "SUNDAY"), (2, "SATURDAY"), (3, "FRIDAY")]


def test_text_order_puts_ten_before_nine(spark):
    counts = spark.createDataFrame([("A", 9), ("B", 10), ("C", 100)], "key string, n long")
    numeric = [r.key for r in ta.ranked(counts, "numeric").orderBy("position").collect()]
    text = [r.key for r in ta.ranked(counts, "text").orderBy("position").collect()]
    assert numeric == ["A", "B", "C"]
    assert text == ["B", "C", "A"]


def test_no_trips_give_no_rows(golden):
    assert ta.mean_distance(golden, 1999).count() == 0
    assert ta.mean_duration(golden, 1999, 1).count() == 0
    assert ta.ranked_location_counts(golden, 1999, 1).count() == 0
