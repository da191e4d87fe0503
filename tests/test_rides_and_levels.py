"""Shared rides, level shifts, trailing distinct cells and silent senders against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tripscope.functions import has_location
from tripscope.functions.location import location_cell
from tripscope.plans import approximate, daily_counts, level_shifts, monthly_files, shared_rides, trip_analyses
from tripscope.plans.common import trips
from tripscope.sources.named_files import write_line_files
from tripscope.streaming.silent_senders import start_silent_sender_alerts


def _apart(a, b):
    """Metres over ground between two (lat, lon)."""
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def test_shared_rides_are_paired_shortest_wait_first(spark):
    rnd = random.Random(4)
    start = dt.datetime(2016, 3, 1, 8)
    # Made-up trips around a stand, near a pole and on the date line, many at the same moment.
    spots = [(40.75, -73.99), (89.999, 10.0), (0.0, 179.9999)]
    rows = []
    for i in range(420):
        lat, lon = spots[i % 3] if i % 5 else spots[0]
        jitter = lambda x: x + rnd.uniform(-0.008, 0.008)
        lon = jitter(lon)
        rows.append((
            i, start + dt.timedelta(seconds=rnd.randrange(5400), microseconds=rnd.choice([0, 0, 400_000])),
            min(90.0, jitter(lat)), lon - 360 if lon > 180 else lon, jitter(40.7), jitter(-74.0),
        ))
    schema = "trip_id long, pickup_ts timestamp_ntz, pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double"
    pairs = shared_rides.fitting_pairs(spark.createDataFrame(rows, schema))
    fitting = set()
    for a, b in itertools.combinations(rows, 2):
        gap = abs(a[1] - b[1])
        if gap <= dt.timedelta(seconds=300) and _apart(a[2:4], b[2:4]) <= 1000 and _apart(a[4:], b[4:]) <= 1000:
            fitting.add((gap // dt.timedelta(microseconds=1), *sorted((a[0], b[0]))))
    assert {tuple(r) for r in pairs.select("gap", "low", "high").collect()} == fitting and len(fitting) > 300
    used, expected = set(), []
    for pair in sorted(fitting):
        if not used & set(pair[1:]):
            used |= set(pair[1:])
            expected.append(pair)
    assert sorted(map(tuple, shared_rides.shortest_first(pairs).collect())) == expected
    assert shared_rides.shortest_first(pairs.where("gap < 0")).count() == 0


def test_steady_runs_have_the_greatest_sum():
    rnd = np.random.default_rng(2)
    series = np.concatenate([rnd.poisson(3, (20, 9)), np.repeat(rnd.poisson(9, (20, 3)), 3, axis=1), np.zeros((1, 9))]).astype(float)

    def score(row, cuts):
        total = 0.0
        for a, b in itertools.pairwise((0, *cuts, 9)):
            n = row[a:b].sum()
            total += (n * math.log(n / (b - a)) if n else 0.0) - 2.0
        return total

    splits = [c for k in range(9) for c in itertools.combinations(range(1, 9), k)]
    for row, runs in zip(series, level_shifts.steady_runs(series, 2.0)):
        best = max(score(row, c) for c in splits)
        ties = [c for c in splits if score(row, c) > best - 1e-6]
        expected = min(ties, key=lambda c: (0, *c)[::-1])
        assert [r[0] for r in runs] == [0, *expected]
        assert [r[2] for r in runs] == [row[a:b].sum() for a, b in itertools.pairwise((0, *expected, 9))]


def test_level_runs_cover_the_year(spark, small_dir):
    runs = level_shifts.pickup_level_shifts_year(spark, small_dir).collect()
    areas = {r.key: r.n for r in trip_analyses.pickups_by_coarse_cell_year(spark, small_dir).collect()}
    assert {r.area for r in runs} == areas.keys()
    for key, held in itertools.groupby(sorted(runs, key=lambda r: (r.area, r.first_date)), key=lambda r: r.area):
        held = list(held)
        assert held[0].first_date == dt.date(2016, 1, 1) and held[-1].last_date == dt.date(2016, 12, 31)
        assert all(a.last_date + dt.timedelta(1) == b.first_date for a, b in itertools.pairwise(held))
        assert sum(r.n for r in held) == areas[key]


def test_trailing_cells_are_within_five_percent(spark, table_set):
    folder, _ = table_set
    rows = trips(spark, folder).where(has_location()).select(F.to_date("pickup_ts").alias("d"), location_cell().alias("cell"))
    seen = {}
    for d, cell in rows.distinct().collect():
        seen.setdefault(d, set()).add(cell)
    got = {r.pickup_date: r.approx_cells for r in approximate.approx_cells_trailing_28_days(spark, folder).collect()}
    assert got.keys() == seen.keys()
    for d, estimate in got.items():
        exact = len(set().union(*(seen.get(d - dt.timedelta(i), ()) for i in range(28))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_refreshed_daily_counts(spark, table_set):
    folder, duck = table_set
    assert_same_rows(daily_counts.daily_location_counts_refreshed(spark, folder), duck, daily_counts.DAILY_LOCATION_COUNTS_REFRESHED_SQL)


def test_a_refresh_leaves_other_dates_alone_and_empties_dates(spark, scratch_dir):
    def deliveries(*rows):
        schema = "trip_id long, received_at timestamp_ntz, pickup_ts timestamp_ntz, pickup_lat float, pickup_lon float"
        rows = [(i, dt.datetime(2016, 1, r), dt.datetime(2016, 1, d, 9), lat, -73.99) for i, r, d, lat in rows]
        return spark.createDataFrame(rows, schema)

    path = os.path.join(scratch_dir, "counts")
    first = deliveries((1, 10, 1, 40.75), (2, 10, 2, 40.75), (3, 10, 3, 40.75))
    daily_counts.store_daily_counts(first, path)
    files = lambda day: sorted(os.listdir(os.path.join(path, f"pickup_date=2016-01-0{day}")))
    untouched = files(1)
    # Trip 2 moves to another date, trip 3 loses its point.
    daily_counts.refresh_daily_counts(path, first, deliveries((2, 20, 4, 40.76), (3, 20, 3, None)))
    got = sorted((r.pickup_date.day, r.key, r.n, r.rewritten) for r in daily_counts.read_daily_counts(spark, path).collect())
    assert got == [(1, "(40.7500,-73.9900)", 1, False), (4, "(40.7600,-73.9900)", 1, True)]
    assert files(1) == untouched


def test_many_trips_share_the_same_rides_in_steps(spark, monkeypatch, sf_dir):
    rows = {tuple(r) for r in shared_rides.shared_ride_pairs_year(spark, sf_dir).collect()}
    waits, found = [], shared_rides.fitting_pairs
    monkeypatch.setattr(shared_rides, "TRIPS_AT_ONCE", 300)
    monkeypatch.setattr(shared_rides, "fitting_pairs", lambda trips, wait, metres: waits.append(wait) or found(trips, wait, metres))
    assert {tuple(r) for r in shared_rides.shared_ride_pairs_year(spark, sf_dir).collect()} == rows != set()
    assert waits == [5, 19, 75, 300]


def test_monthly_files(spark, table_set):
    folder, duck = table_set
    assert_same_rows(monthly_files.monthly_trip_files(spark, folder), duck, monthly_files.MONTHLY_TRIP_FILES_SQL)


def test_text_files_are_whole_over_many_arrow_batches(spark, scratch_dir):
    """Made-up lines: empty ones, ones beyond ASCII, and files that end within a batch."""
    lines = {f"{f}.csv": [["", "é" * (i % 7), f"{f},{i}", "\r"][i % 4] for i in range(5 + 40 * f)] for f in range(6)}
    rows = [(f, at, line) for f, of in lines.items() for at, line in enumerate(of)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = spark.createDataFrame(rows, "file_name string, byte_offset long, line string").repartition(3)
        assert write_line_files(table, scratch_dir + "/files") == 6
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for f, of in lines.items():
        with open(f"{scratch_dir}/files/{f}", "rb") as file:
            assert file.read() == "".join(line + "\n" for line in of).encode()


def test_silences_are_reported_once_whatever_the_batches(spark, scratch_dir):
    start = dt.datetime(2016, 1, 1)
    rnd = random.Random(7)
    minutes = sorted(rnd.sample(range(6000), 90))
    rows = [(rnd.choice([1, 1, 2, None]), start + dt.timedelta(minutes=m)) for m in minutes]
    rows += [(2, rows[40][1] + dt.timedelta(hours=1)), (None, rows[-1][1] + dt.timedelta(minutes=60))]
    rows.sort(key=lambda r: r[1])
    clock, expected = rows[-1][1], set()
    hour = dt.timedelta(hours=1)
    for vendor in (1, 2):
        times = sorted({t for v, t in rows if v == vendor})
        expected |= {(vendor, a, a + hour) for a, b in itertools.zip_longest(times, times[1:], fillvalue=clock) if b > a + hour}
    for cuts in ([0, 92], [0, 30, 31, 60, 92]):
        root = os.path.join(scratch_dir, str(len(cuts)))
        for i, (a, b) in enumerate(itertools.pairwise(cuts)):  # one run of the job for each part that lands
            part = spark.createDataFrame(rows[a:b], "vendor_id int, received_at timestamp_ntz").coalesce(1)
            part.write.mode("append").parquet(f"{root}/landing")
            stream = spark.readStream.schema(part.schema).parquet(f"{root}/landing")
            start_silent_sender_alerts(stream, f"{root}/alerts", f"{root}/state", f"{root}/ck").awaitTermination()
        alerts = spark.read.parquet(f"{root}/alerts").select("vendor_id", "silent_since", "alert_at").collect()
        assert len(alerts) == len(expected) and {tuple(r) for r in alerts} == expected


def test_daily_counts_do_not_sort_whole_pieces_of_a_scan(spark, scratch_dir, monkeypatch):
    """Made-up deliveries: they are spread before the latest of each trip are found."""
    from tripscope.operators.dedup import latest_deliveries
    from tripscope.plans import daily_counts

    plans = []

    def latest(deliveries):
        plans.append(deliveries._jdf.queryExecution().executedPlan().toString())
        return latest_deliveries(deliveries)

    monkeypatch.setattr(daily_counts, "latest_deliveries", latest)
    made = "id % 5 AS trip_id, TIMESTAMP_NTZ '2016-01-05 08:00:00' + make_dt_interval(id) AS received_at"
    rows = spark.range(10).selectExpr(*made.split(", ", 1), "TIMESTAMP_NTZ '2016-01-04 08:00:00' AS pickup_ts", "FLOAT(40.75) AS pickup_lat", "FLOAT(-73.99) AS pickup_lon")
    daily_counts.store_daily_counts(rows, f"{scratch_dir}/counts")
    assert len(plans) == 1 and "hashpartitioning(trip_id" in plans[0]
    assert [r.n for r in daily_counts.read_daily_counts(spark, f"{scratch_dir}/counts").collect()] == [5]
