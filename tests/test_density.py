"""Density clusters against a plain version that measures all distances."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripscope.operators.density import density_clusters
from tripscope.plans import spatial
from tripscope.plans.common import CELL_SQL, LATEST_TRIPS_CTE


def _plain(points, radius, least):
    """``{id: (core, cluster)}`` of ``(id, x, y, w)``."""
    ids = [p[0] for p in points]
    x, y, w = (np.array([p[i] for p in points], float) for i in (1, 2, 3))
    near = [np.flatnonzero((x - x[i]) ** 2 + (y - y[i]) ** 2 <= radius * radius) for i in range(len(ids))]
    core = [w[n].sum() >= least for n in near]
    cluster = [None] * len(ids)
    for i in sorted(range(len(ids)), key=lambda i: (-w[i], ids[i])):
        if core[i] and cluster[i] is None:
            todo, cluster[i] = [i], ids[i]
            while todo:
                for j in near[todo.pop()]:
                    if core[j] and cluster[j] is None:
                        cluster[j] = ids[i]
                        todo.append(j)
    out = {}
    for i in range(len(ids)):
        reach = [(round((x[i] - x[j]) ** 2 + (y[i] - y[j]) ** 2, 3), ids[j], cluster[j]) for j in near[i] if core[j]]
        out[ids[i]] = (bool(core[i]), cluster[i] if core[i] else min(reach)[2] if reach else None)
    return out


@pytest.mark.parametrize("step", [0, 1])
def test_clusters_equal_the_plain_version(spark, step):
    """Made-up points: a crowd, a ring around it, a thin line, scattered ones; free or on a grid, where distances tie."""
    rnd = random.Random(8)
    places = {(rnd.gauss(0, 3), rnd.gauss(0, 3)) for _ in range(500)}
    places |= {(25 * math.cos(a / 40), 25 * math.sin(a / 40)) for a in range(250)}
    places |= {(40 + i * 0.9, -30 + i * 0.4) for i in range(80)}
    places |= {(rnd.uniform(-60, 120), rnd.uniform(-60, 60)) for _ in range(500)}
    if step:
        places = {(float(round(x)), float(round(y))) for x, y in places}
    points = [(i, x, y, rnd.choice([1, 1, 1, 2, 9])) for i, (x, y) in enumerate(sorted(places))]
    frame = spark.createDataFrame([*points, (-1, None, 1.0, 50)], "id long, x double, y double, w long")
    got = {r["id"]: (r["core"], r["cluster"]) for r in density_clusters(frame, 5, 12).collect()}
    assert got == _plain(points, 5, 12)
    assert len({c for _, c in got.values()}) > 3 and {(True, False), (False, False), (False, True)} == {(k, c is None) for k, c in got.values()}
    assert density_clusters(frame.where("x > 1000"), 5, 12).isEmpty()


def test_density_clusters_are_found_outside_the_driver(spark, executed_plans):
    street = spark.range(300).selectExpr("id", "id * 2.0 AS x", "0.0 AS y", "1L AS w")
    found = density_clusters(street, 5, 3)
    assert [tuple(r) for r in found.groupBy("core", "cluster").count().collect()] == [(True, 0, 300)]
    assert executed_plans and not [p for p in executed_plans if "BroadcastExchange" in p]


def test_pickup_cells_by_density(spark, table_set):
    folder, con = table_set
    cells = con.execute(f"""WITH {LATEST_TRIPS_CTE} SELECT {CELL_SQL}, count(*) FROM latest
        WHERE year(pickup_ts) = 2016 AND pickup_lat BETWEEN 40.4 AND 41.1 AND pickup_lon BETWEEN -74.3 AND -73.6 GROUP BY 1""").fetchall()
    points = []
    for key, n in cells:
        lat, lon = map(float, key.strip("()").split(","))
        points.append((key, lon * 111_195 * math.cos(math.radians(40.75)), lat * 111_195, n))
    rows = spatial.pickup_density_clusters(spark, folder).collect()
    assert len(rows) == len(cells) and {r["key"]: r["n"] for r in rows} == dict(cells)
    assert {r["key"]: (r["dense"], r["cluster"]) for r in rows} == _plain(points, 100, 20)
    for name in {r["cluster"] for r in rows} - {None}:
        own = [r for r in rows if r["cluster"] == name]
        assert {(r["cluster_cells"], r["cluster_pickups"]) for r in own} == {(len(own), sum(r["n"] for r in own))}
