"""Approximate, sampled, spatial and learned results checked against exact
answers, their stated error bounds or the laws they must obey."""

from __future__ import annotations

import datetime
import math

import pytest

from tripscope.plans import approximate, spatial
from tripscope.plans.common import CELL_SQL, HAS_LOCATION_SQL, LATEST_TRIPS_CTE

_Y2016 = "pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2017-01-01'"


def test_distinct_cells_within_five_percent(spark, sf_dir, duck):
    exact = dict(duck.execute(
        f"SELECT strftime(pickup_ts, '%Y-%m'), count(DISTINCT {CELL_SQL}) FROM trips WHERE {HAS_LOCATION_SQL} GROUP BY 1"
    ).fetchall())
    got = {r.month: r.approx_cells for r in approximate.approx_distinct_cells_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_distance_quantiles_within_rank_error(spark, sf_dir, duck):
    values = sorted(v for (v,) in duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT trip_distance FROM latest WHERE {_Y2016} AND trip_distance IS NOT NULL"
    ).fetchall())
    n = len(values)
    rows = approximate.approx_distance_quantiles_year(spark, sf_dir).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        assert r.value in set(values)
        le = sum(1 for v in values if v <= r.value)
        lt = sum(1 for v in values if v < r.value)
        assert le >= (r.q - 0.01) * n and lt <= (r.q + 0.01) * n


def test_median_duration_within_rank_error(spark, sf_dir, duck):
    per_month = {}
    for month, v in duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT strftime(pickup_ts, '%Y-%m'), date_diff('second', pickup_ts, dropoff_ts) "
        "FROM latest WHERE dropoff_ts IS NOT NULL"
    ).fetchall():
        per_month.setdefault(month, []).append(v)
    got = {r.month: r.median_seconds for r in approximate.approx_median_duration_by_month(spark, sf_dir).collect()}
    assert set(got) == set(per_month)
    for month, vals in per_month.items():
        n, m = len(vals), got[month]
        assert m in set(vals)
        assert sum(v <= m for v in vals) >= 0.49 * n and sum(v < m for v in vals) <= 0.51 * n


def test_top_locations_cover_one_percent(spark, sf_dir, duck):
    counts = dict(duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT {CELL_SQL}, count(*) FROM latest WHERE {_Y2016} AND {HAS_LOCATION_SQL} GROUP BY 1"
    ).fetchall())
    total = sum(counts.values())
    got = {r.key: r.approx_n for r in approximate.approx_top_locations_year(spark, sf_dir).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    for key, n in got.items():
        assert counts[key] >= 0.009 * total
        assert abs(n - counts[key]) <= 0.001 * total


def test_sampled_weekdays_within_bound(spark, sf_dir, duck):
    exact = dict(duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT upper(dayname(pickup_ts)), count(*) FROM latest "
        "WHERE pickup_ts >= TIMESTAMP '2016-01-01' AND pickup_ts < TIMESTAMP '2016-02-01' GROUP BY 1"
    ).fetchall())
    rows = approximate.sampled_weekday_counts_month(spark, sf_dir).collect()
    assert rows
    for r in rows:
        n = exact[r.key]
        assert r.est_n == pytest.approx(r.sampled / 0.1)
        assert abs(r.est_n - n) <= 5 * math.sqrt(n * 0.9 / 0.1) + 10


def test_hotspot_clusters_are_a_fixed_point(spark, sf_dir, duck):
    points = duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT pickup_lat::DOUBLE, pickup_lon::DOUBLE FROM latest WHERE {_Y2016} "
        "AND pickup_lat BETWEEN 40.4 AND 41.1 AND pickup_lon BETWEEN -74.3 AND -73.6"
    ).fetchall()
    rows = sorted(spatial.pickup_hotspot_clusters(spark, sf_dir).collect(), key=lambda r: r.cluster)
    assert len(rows) == 8
    assert sum(r.n for r in rows) == len(points)
    centres = [(r.center_lat, r.center_lon) for r in rows]
    sums = {i: [0.0, 0.0, 0, 0.0] for i in range(len(centres))}
    for x, y in points:
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centres]
        best = min(range(len(d)), key=lambda i: (d[i], i))
        s = sums[best]
        s[0] += x
        s[1] += y
        s[2] += 1
        s[3] += d[best]
    for r in rows:
        sx, sy, n, sse = sums[r.cluster]
        assert n == r.n
        assert abs(sx / n - r.center_lat) < 1e-6 and abs(sy / n - r.center_lon) < 1e-6
        assert sse == pytest.approx(r.sse, rel=1e-6, abs=1e-9)


def test_busy_regions_match_brute_force(spark, sf_dir, duck):
    from decimal import Decimal

    counts = duck.execute(
        f"WITH {LATEST_TRIPS_CTE} SELECT {CELL_SQL}, count(*) FROM latest WHERE {_Y2016} AND {HAS_LOCATION_SQL} "
        "GROUP BY 1 HAVING count(*) >= 20"
    ).fetchall()
    grid = {}
    for key, n in counts:
        lat, lon = key.strip("()").split(",")
        grid[key] = (int(Decimal(lat) * 10000), int(Decimal(lon) * 10000), n)
    keys = sorted(grid)
    label = {k: k for k in keys}
    changed = True
    while changed:  # brute force: compare every pair
        changed = False
        for a in keys:
            for b in keys:
                if abs(grid[a][0] - grid[b][0]) <= 1 and abs(grid[a][1] - grid[b][1]) <= 1 and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    got = {r.key: (r.n, r.region, r.region_cells, r.region_pickups) for r in spatial.busy_cell_regions(spark, sf_dir).collect()}
    assert set(got) == set(keys)
    for k in keys:
        members = [m for m in keys if label[m] == label[k]]
        assert got[k] == (grid[k][2], label[k], len(members), sum(grid[m][2] for m in members))
